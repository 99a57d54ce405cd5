"""Requested pages, their fetches and the report on them, on pages worked out by hand; files per stored partition."""

import datetime as dt
import os

from pyspark.sql import functions as F
from propwatch.sources.store import latest_partition_folders, write_partition_versions

DAY, NEXT = dt.date(2026, 3, 12), dt.date(2026, 3, 13)
at = lambda hour: dt.datetime(2026, 3, 12, hour)
# Fetches made up for the test: page_id, run date, url, time, status, html.
FETCHES = [
    (1, DAY, "a", at(8), 200, "old"), (2, DAY, "a", at(9), 200, "new"), (3, DAY, "a", at(10), 500, "error page"),
    (4, DAY, "b", at(8), 200, "low id"), (5, DAY, "b", at(8), 200, "high id"),
    (6, DAY, "c", at(8), 404, "gone"), (7, DAY, "c", at(9), 503, None),
    (8, DAY, "d", at(8), 200, "text"), (9, DAY, "d", at(9), 200, ""),
    (10, DAY, "e", at(8), 200, "text"), (11, DAY, "e", at(9), 302, None),
    (12, DAY, "f", at(8), 200, "twice"), (12, DAY, "f", at(8), 200, "twice"),
    (13, NEXT, "g", at(8), 200, "another day"), (14, DAY, "not requested", at(8), 200, "x"),
    (15, DAY, "h", None, 200, "no time"), (16, DAY, "i", at(8), None, "no status"),
]
REQUESTS = [(DAY, 1 if url < "e" else 2, i, url) for i, url in enumerate("abcdefghi", 1)]


def tables(spark):
    fetches = spark.createDataFrame(FETCHES, "page_id long, run_date date, url string, fetched_at timestamp, status int, html string")
    return spark.createDataFrame(REQUESTS, "run_date date, search_id long, page_no int, url string"), fetches


def test_partitions_get_few_files_and_large_ones_several_tasks(spark, scratch):
    district = F.when(F.col("id") % 4 > 0, "large").otherwise(F.concat(F.lit("d"), F.col("id") % 5))
    rows = spark.range(0, 400_000, numPartitions=40).select(district.alias("district"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "4m")
    try:
        write_partition_versions(rows, f"{scratch}/store", "district")
    finally:
        spark.conf.set(size, before)
    folders = latest_partition_folders(spark, f"{scratch}/store", "district")
    files = {d: sum(f.endswith(".parquet") for f in os.listdir(path.removeprefix("file:"))) for d, path in folders.items()}
    assert set(files) == {"large", "d0", "d1", "d2", "d3", "d4"}
    assert 2 <= files.pop("large") <= 12 and max(files.values()) <= 2
    assert spark.read.parquet(*folders.values()).count() == 400_000
