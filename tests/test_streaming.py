"""Streaming jobs equal their batch counterparts, also when stopped and restarted from the
checkpoint while files are still arriving."""

import glob
import os
import shutil

from pyspark.sql import functions as F

from propwatch.operators import analytics as an
from propwatch.sources.tables import read_table
from propwatch.streaming.cards import card_counts_view, start_card_counts

from helpers import rows_of


def _land(df, folder, name, dates, prefix="part-"):
    """Write one file per run date into the table's folder (as files landing one by one)."""
    for d in dates:
        (df.where(F.col("run_date") == d).coalesce(1).write.mode("overwrite")
         .parquet(f"{folder}/_tmp_{name}_{d}"))
        src = glob.glob(f"{folder}/_tmp_{name}_{d}/part-*.parquet")[0]
        os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
        shutil.copy(src, f"{folder}/{name}.parquet/{prefix}{d}.parquet")


def test_stream_card_counts_with_restart_and_redelivery(spark, small, scratch):
    cards = read_table(spark, small, "scraped_cards")
    dates = sorted(r[0].isoformat() for r in cards.select("run_date").distinct().collect())
    src = f"{scratch}/in"
    _land(cards, src, "scraped_cards", dates[:4])
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    start_card_counts(spark, src, sink, ckpt, max_files_per_trigger=2).awaitTermination()
    _land(cards, src, "scraped_cards", dates[4:])
    # A day delivered a second time, in another file.
    _land(cards, src, "scraped_cards", dates[2:3], prefix="again-")
    start_card_counts(spark, src, sink, ckpt, max_files_per_trigger=3).awaitTermination()
    assert rows_of(card_counts_view(spark, sink)) == rows_of(an.active_inventory_daily(cards))
