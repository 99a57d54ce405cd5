"""Streaming over scraped cards: running per-day, per-district card and listing counts.

Each micro-batch appends its cards (deduplicated by card_id within the batch) to a
card log partitioned by run date, then recomputes the exact counts of only the
run dates it touched and appends them; the newest counts of a date win. Cards
delivered twice, in one batch or in two, count once because the counts are
distinct counts over the log; late cards land under their own run date.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwatch.operators.scrape import MAX_ID_LEN, split_card_text
from propwatch.sources.store import LayerStore
from propwatch.sources.tables import stream_source
from propwatch.streaming.pages import batch_version


def _counts(log: DataFrame) -> DataFrame:
    return log.groupBy("run_date", "district").agg(
        F.count_distinct("card_id").alias("cards"), F.count_distinct("listing").alias("listings"))


def start_card_counts(spark: SparkSession, root: str, sink: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the stream over the ``scraped_cards`` files in ``root``.

    Batches are versions named by batch id in two append-only layers: ``card_log``
    (card_id, run_date, district, valid identifier) and ``counts`` (exact counts of the
    run dates the batch touched, recomputed from the whole log of those dates)."""
    stream = stream_source(spark, root, "scraped_cards", max_files_per_trigger)
    store = LayerStore(spark, sink)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        s = split_card_text(batch.distinct())
        valid = (F.col("n_tokens") == 3) & (F.length("identifier") <= MAX_ID_LEN) & F.col("price").isNotNull()
        rows = s.select("run_date", "district", "card_id", F.when(valid, F.col("identifier")).alias("listing"))
        version = batch_version(batch_id)
        store.write(rows, "card_log", version, ["run_date"])
        # The run dates of one batch: a handful of values, so the log scan opens their partitions only.
        touched = [r[0] for r in store.read("card_log", version).select("run_date").distinct().collect()]
        log = store.read_all("card_log").where(F.col("run_date").isin(touched))
        store.write(_counts(log), "counts", version)

    w = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def card_counts_view(spark: SparkSession, sink: str) -> DataFrame:
    """Per (run_date, district): the counts from the newest batch that touched the date."""
    store = LayerStore(spark, sink)
    versions = store.versions("counts")
    if not versions:
        return spark.createDataFrame([], "run_date date, district int, cards bigint, listings bigint")
    parts = [store.read("counts", v).withColumn("_v", F.lit(v)) for v in versions]
    allc = reduce(DataFrame.unionByName, parts)
    newest = allc.groupBy("run_date").agg(F.max("_v").alias("_v"))
    return allc.join(newest, ["run_date", "_v"], "left_semi").select("run_date", "district", "cards", "listings")
