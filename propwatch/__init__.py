"""propwatch: daily property-listing snapshots turned into clean, historied tables on Spark.

Layers:

* ``sources``   - reading the landed tables, HTML card extraction, the bronze store
                  and versioned layer directories.
* ``functions`` - column expressions: white-space stripping, card splitting and the
                  text-to-number cleaning of rooms, area, price and dates.
* ``operators`` - DataFrame -> DataFrame building blocks: change capture, gold
                  maintenance, type-2 history, data checks, page handling, analytics.
* ``plans``     - multi-step jobs (daily run, replays, backfills) that write each
                  layer between steps, and the per-query jobs taking ``(spark, root)``.
* ``streaming`` - Structured Streaming variants of the incremental jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
