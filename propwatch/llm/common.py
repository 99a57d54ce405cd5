"""Helpers shared by the corpus operators: Arrow passes over texts and written intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propwatch.session import work_dir

#: Text bytes handed to a text function at once, so that long texts don't pile up in a worker.
SLICE_BYTES = 4 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Nothing needs the shuffle files behind a table once it is written, so they go at once instead of at some
    later garbage collection: long jobs would pile them up on the executors' disks."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: cuts the lineage and computes it once."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    with shuffle_files_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def written_by_block(df: DataFrame, name: str, column: str = "block") -> DataFrame:
    """``df`` written like ``written``, but bucketed on ``column``: later groupings and joins on it read it
    without a shuffle. Rows that lie apart should be repartitioned on the column first, for fewer files."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    table = "corpus_" + path.rpartition("-")[2]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with shuffle_files_removed(spark):
        df.write.bucketBy(buckets, column).option("path", path).saveAsTable(table)
    return spark.table(table)


def text_blocks(batches: Iterator[pa.RecordBatch], limit: int = 2 * SLICE_BYTES) -> Iterator[tuple[int, pa.Table]]:
    """Rows with about ``limit`` bytes of ``text`` at a time, each with a number of its own among all tasks."""
    task, made = TaskContext.get().partitionId() << 32, 0
    held, size = [], 0
    for batch in batches:
        for part in slices(batch, "text", limit):
            n = pc.sum(pc.binary_length(part.column("text"))).as_py() or 0
            if held and size + n > limit:
                yield task + made, pa.Table.from_batches(held)
                held, size, made = [], 0, made + 1
            held.append(part)
            size += n
    if held:
        yield task + made, pa.Table.from_batches(held)


def shuffled(df: DataFrame) -> DataFrame:
    """``df``, to be joined through a shuffle at every size: for tables that grow with the documents."""
    return df.hint("shuffle_hash")


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``limit`` bytes; a longer value stands alone."""
    start, held = 0, 0
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    for i, n in enumerate(sizes):
        if held and held + n > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < len(sizes):
        yield batch.slice(start)


def with_text_columns(df: DataFrame, column: str, fields: list[T.StructField],
                      make: Callable[[], Callable[[list[str]], list[list]]], keep_text: bool = True) -> DataFrame:
    """Append ``fields``, computed in Arrow batches from the texts in ``column`` (null: empty).

    ``make`` runs once per task and returns a function from a list of texts to one list of
    values per field. Columns of ``df`` named like a new field are replaced. ``keep_text=False`` leaves the
    texts out of the result."""
    kept = df.drop(*[f.name for f in fields if f.name.lower() != column.lower()])
    passed = [f for f in kept.schema.fields if keep_text or f.name != column]
    schema = T.StructType([*passed, *fields])
    types = [pa.list_(pa.int64() if f.dataType.elementType == T.LongType() else pa.int32())
             if isinstance(f.dataType, T.ArrayType) else
             {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_(), "double": pa.float64(),
              "binary": pa.binary()}[f.dataType.simpleString()] for f in fields]

    def run(batches):
        work = make()
        for batch in batches:
            for part in slices(batch, column):
                texts = [t or "" for t in part.column(column).to_pylist()]
                new = [pa.array(v, t) for v, t in zip(work(texts), types, strict=True)]
                old = [part.column(f.name) for f in passed]
                yield pa.RecordBatch.from_arrays([*old, *new], names=schema.names)

    return kept.mapInArrow(run, schema)


def text_or_empty(column: str = "text"):
    return F.coalesce(F.col(column), F.lit(""))
