"""Run one job from the command line.

    python -m propwatch <job> <tables folder> [--out <folder>] [--show <n>]

``<job>`` is a job of ``propwatch.plans.jobs`` without its ``_job`` suffix, for example
``district_summary`` or ``replay_card_days``. With ``--out`` the result is written as
Parquet to a new folder; otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import os
import sys

from propwatch.plans import jobs
from propwatch.session import BASE_CONF, local_session


def job_names() -> list[str]:
    return sorted(n[: -len("_job")] for n in dir(jobs) if n.endswith("_job") and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="propwatch", description="Run one listings job over a folder of tables.")
    p.add_argument("job", choices=job_names())
    p.add_argument("root", help="folder holding <table>.parquet files")
    p.add_argument("--out", help="write the result as Parquet to this new folder")
    p.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    p.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    a = p.parse_args(argv)
    if a.master:
        inner = a.master.strip().removeprefix("local").strip("[]")
        spark = local_session(cores=int(inner) if inner.isdigit() else (os.cpu_count() or 8))
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.getOrCreate()
        # SQL settings the jobs rely on, where the submitted configuration leaves them unset.
        submitted = spark.sparkContext.getConf()
        for k, v in BASE_CONF.items():
            if k.startswith("spark.sql.") and not submitted.contains(k):
                spark.conf.set(k, v)
    df = getattr(jobs, f"{a.job}_job")(spark, a.root)
    if a.out:
        df.write.mode("errorifexists").parquet(a.out)
    else:
        df.show(a.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
