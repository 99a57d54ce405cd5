"""Operators that prepare text corpora for language-model training, each a Spark job.

Tasks carry this subpackage's code with them, so executors need only the public libraries it uses."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
