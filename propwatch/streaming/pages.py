"""Streaming over landed result pages: card extraction and the source-health gate.

Both read the files of ``landed_pages`` in a folder with ``readStream`` and keep a checkpoint; a restart
resumes from it. Sinks are append-only and idempotent per micro-batch: a batch that
is run again after a failure adds a newer attempt of its own version, which readers
use instead of the older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwatch.operators.common import pick_last
from propwatch.operators.pages import HEALTH_MARKER
from propwatch.sources.html_cards import CARD_SCHEMA, extract_cards
from propwatch.sources.store import LayerStore
from propwatch.sources.tables import stream_source


def batch_version(batch_id: int) -> str:
    """Sortable version name of a micro-batch."""
    return f"{batch_id:012d}"


def start_extract_cards(spark: SparkSession, root: str, sink: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Extract cards from result pages as they land.

    Every batch appends the cards of its successful result pages (layer ``cards``) and
    the fetch identities (run_date, url, fetched_at, page_id; layer ``fetches``) as
    versions named by the batch id; a batch run again after a failure adds a newer
    attempt of the same version. ``extracted_cards`` keeps only the latest fetch of
    each (run_date, url), so a later fetch replaces the cards of an earlier one."""
    stream = stream_source(spark, root, "landed_pages", max_files_per_trigger)
    store = LayerStore(spark, sink)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        ok = batch.where((F.col("page_no") >= 1) & (F.col("status") == 200) & F.col("html").isNotNull())
        store.write(ok.select("run_date", "url", "fetched_at", "page_id"), "fetches", batch_version(batch_id))
        store.write(extract_cards(ok), "cards", batch_version(batch_id))

    w = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def extracted_cards(spark: SparkSession, sink: str) -> DataFrame:
    """Cards of the latest fetch per (run_date, url) among everything extracted so far."""
    store = LayerStore(spark, sink)
    fetches = store.read_all("fetches")
    if fetches is None:
        return spark.createDataFrame([], CARD_SCHEMA)
    latest = pick_last(fetches, ["run_date", "url"], ["fetched_at", "page_id"], ["page_id"])
    # The same fetch can reach two batches only if the source re-delivers a file.
    cards = store.read_all("cards").distinct()
    return cards.join(latest.select("page_id"), "page_id", "left_semi")


def start_source_health(spark: SparkSession, root: str, sink: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Maintain per (run_date, search_id) whether a healthy landing page was seen.

    The streaming aggregation keeps one small state row per search and day; each
    batch writes the complete result as a new version, and readers take the newest."""
    stream = stream_source(spark, root, "landed_pages", max_files_per_trigger)
    healthy = (F.col("page_no") == 0) & (F.col("status") == 200) & F.coalesce(
        F.col("html").contains(HEALTH_MARKER), F.lit(False))
    agg = stream.groupBy("run_date", "search_id").agg(F.max(healthy.cast("int")).alias("ok"))

    store = LayerStore(spark, sink)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, "health", batch_version(batch_id))

    w = (agg.writeStream.outputMode("complete").foreachBatch(per_batch)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def source_health_view(spark: SparkSession, sink: str) -> DataFrame:
    """Per run date: healthy and the number of failing searches, from the maintained state."""
    store = LayerStore(spark, sink)
    latest = store.latest("health")
    if latest is None:
        return spark.createDataFrame([], "run_date date, healthy boolean, failing_searches bigint")
    s = store.read("health", latest)
    return s.groupBy("run_date").agg(
        (F.max("ok") == 1).alias("healthy"), F.count_if(F.col("ok") == 0).alias("failing_searches"))
