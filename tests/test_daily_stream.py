"""The streamed daily run: equal to a batch catch-up, also when it stops between two layers of a day."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from propwatch.plans import daily
from propwatch.sources.tables import read_table

TABLES = ["bronze_listings", "gold_listings", "listing_history", "scraped_cards", "landed_pages", "search_runs", "districts"]


@pytest.fixture()
def days(spark, small, scratch):
    """Tables of the last two scraped days and the first two days with pages, and a function that lands some rows."""
    t = {name: read_table(spark, small, name) for name in TABLES}
    dates = daily.run_dates(t["scraped_cards"])[-2:] + daily.run_dates(t["landed_pages"])[:2]
    for name in ("scraped_cards", "landed_pages", "search_runs"):
        t[name] = t[name].where(F.col("run_date").isin(dates))

    def land(name, rows, part):
        rows.coalesce(1).write.parquet(f"{scratch}/parts/{name}-{part}")
        os.makedirs(f"{scratch}/in/{name}.parquet", exist_ok=True)
        shutil.copy(glob.glob(f"{scratch}/parts/{name}-{part}/part-*")[0], f"{scratch}/in/{name}.parquet/{part}.parquet")

    return t, dates, land


def test_a_day_does_not_read_closed_history(spark, scratch, days):
    t, dates, _ = days
    store = daily.layer_store(spark, f"{scratch}/store")
    pipe = daily.ListingPipeline(spark, store, *[t[name] for name in TABLES[:3]])
    for d in dates[:2]:
        pipe.finish_day(t["scraped_cards"].where(F.col("run_date") == d), t["search_runs"], d)
    reads = []
    read, store.read = store.read, lambda layer, version, *a: reads.append((layer, version)) or read(layer, version, *a)
    pipe._history = lambda upto: None
    pipe.refresh_history(dates[1])
    assert ("history_closed", dates[0]) not in reads and ("history_ends", dates[0]) in reads
