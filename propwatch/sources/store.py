"""Stored layers on any Hadoop-compatible path. Nothing is ever overwritten or deleted:
every write goes to a fresh folder, and readers take the newest finished one.

* ``LayerStore``: versioned layers, ``<root>/<layer>/as_of=<yyyy-MM-dd>/run=<stamp>/``.
  A version counts once one of its attempts has a ``_SUCCESS`` marker, so a stopped
  job resumes from the last finished day, a half-written attempt is never read, and a
  rerun of a finished day simply adds a newer attempt. Plain Parquet cannot be
  updated in place, and a plan may not overwrite a path it reads, so each run writes
  a new version from the previous one.

  Layers can be stored bucketed on their key (``bucketed={layer: (n, cols)}``). The
  bucket of a row is the same hash partitioning a shuffle on those columns uses, so a
  join or aggregation on the key reads a bucketed version without shuffling it: the
  daily ingest then shuffles only the day's scrape, never the stored state. An
  attempt's folder name ends in its number of buckets, so any later session reads it
  as it was written, whatever its own number of shuffle partitions.

* Per-partition versions: a table whose partitions are replaced one at a time (district
  tables of bronze text rows, dates of raw landing data) is stored as
  ``<root>/as_of=<stamp>/_<column>=<value>/``. A write stores the partitions present in
  its rows as their new versions; others keep their last version. An ingest thus
  writes only the districts that changed, a rewrite of one landing date touches only
  that date, and a district scan reads one folder.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propwatch import schemas
from propwatch.functions.text import district_of_table
from propwatch.session import settings

#: How much a task reads from files or shuffles while a store with ``partitions`` is written.
TASK_SIZE = "8m"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def _stamp(earlier: list[str]) -> str:
    """Sortable, unique name of a write attempt: time first, then a random suffix. It sorts after the
    ``earlier`` attempts ("run=..." or "as_of=...") even if this machine's clock is behind."""
    times = [int(m[1]) for name in earlier if (m := re.match(r"[a-z_]+=(\d{15})-", name))]
    return f"{max([int(time.time() * 1000), *[t + 1 for t in times]]):015d}-{uuid.uuid4().hex[:8]}"


def _finished(spark: SparkSession, folder: str) -> str | None:
    """The newest ``run=`` attempt under ``folder`` that has a ``_SUCCESS`` marker."""
    for name in reversed(list_dirs(spark, folder)):
        if name.startswith("run=") and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            return f"{folder}/{name}"
    return None


class LayerStore:
    """Versioned layers under one root: each (layer, run date) is a complete folder."""

    def __init__(self, spark: SparkSession, root: str, bucketed: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bucketed = dict(bucketed or {})
        self.partitions: int | None = None

    def split_finer(self, partitions: int) -> None:
        """Write later versions in at least so many buckets, and plan these writes with as many shuffle partitions,
        so that joins and sorts of large tables fit into the memory of a task."""
        self.partitions = max(partitions, self.partitions or 0, *[n for n, _ in self.bucketed.values()])
        self.bucketed = {layer: (self.partitions, cols) for layer, (_, cols) in self.bucketed.items()}

    def path(self, layer: str, version: str) -> str:
        return f"{self.root}/{layer}/as_of={version}"

    def versions(self, layer: str) -> list[str]:
        """Finished versions, oldest first."""
        out = []
        for name in list_dirs(self.spark, f"{self.root}/{layer}"):
            if name.startswith("as_of=") and _finished(self.spark, f"{self.root}/{layer}/{name}"):
                out.append(name[len("as_of="):])
        return sorted(out)

    def latest(self, layer: str, before: str | None = None) -> str | None:
        """The newest finished version, or the newest one strictly before ``before``."""
        vs = [v for v in self.versions(layer) if before is None or v < before]
        return vs[-1] if vs else None

    def read_all(self, layer: str, versions: list[str] | None = None) -> DataFrame | None:
        """Rows of every finished version of ``layer`` (or of ``versions``), each version
        read from its newest finished attempt; None when there is none."""
        chosen = self.versions(layer) if versions is None else versions
        paths = [_finished(self.spark, self.path(layer, v)) for v in chosen]
        paths = [p for p in paths if p]
        if not paths:
            return None
        # One base for all versions, so that layers partitioned by a column read together.
        return self.spark.read.option("basePath", f"{self.root}/{layer}").parquet(*paths).drop("as_of", "run")

    def read(self, layer: str, version: str, schema: T.StructType | None = None) -> DataFrame:
        path = _finished(self.spark, self.path(layer, version))
        if path is None:
            raise FileNotFoundError(f"no finished {layer} version {version} under {self.root}")
        if layer in self.bucketed and "-buckets" in path:
            df = self.spark.table(self._register(layer, path))
            return df if schema is None else df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def write(self, df: DataFrame, layer: str, version: str, partition_by: list[str] | None = None) -> str:
        """Write one version as a new attempt; earlier attempts stay untouched."""
        path = f"{self.path(layer, version)}/run={_stamp(list_dirs(self.spark, self.path(layer, version)))}"
        sizes = {"spark.sql.shuffle.partitions": str(self.partitions), "spark.sql.files.maxPartitionBytes": TASK_SIZE,
                 "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_SIZE} if self.partitions else {}
        with settings(df.sparkSession, sizes):
            return self._write(df, layer, path, partition_by)

    def _write(self, df: DataFrame, layer: str, path: str, partition_by: list[str] | None) -> str:
        if layer in self.bucketed:
            n, cols = self.bucketed[layer]
            path += f"-buckets{n}"
            (df.write.mode("errorifexists").option("compression", "zstd").bucketBy(n, *cols).sortBy(*cols).option("path", path)
             .saveAsTable(self._table_name(path)))
            return path
        if partition_by:
            df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        else:
            df.write.mode("errorifexists").parquet(path)
        return path

    # -- bucketed layers are catalog tables over their folders ----------------------
    def _table_name(self, path: str) -> str:
        return "propwatch_" + hashlib.sha1(path.encode()).hexdigest()[:20]

    def _register(self, layer: str, path: str) -> str:
        """Register a bucketed version folder as a table (idempotent; metadata only)."""
        name = self._table_name(path)
        if not self.spark.catalog.tableExists(name):
            n, cols = int(path.rpartition("-buckets")[2]), self.bucketed[layer][1]
            schema = self.spark.read.parquet(path).schema
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            keys = ", ".join(f"`{c}`" for c in cols)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet "
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {n} BUCKETS LOCATION '{path}'"
            )
        return name


# ------------------------------------------------------------------------------------
# Per-partition versions (district tables, landing dates)
# ------------------------------------------------------------------------------------


def write_partition_versions(df: DataFrame, root: str, column: str) -> str:
    """Store ``df`` as new versions of the partitions (values of ``column``) it holds:
    ``<root>/as_of=<stamp>/_<column>=<value>/``. The column also stays in the files, so
    any set of partition folders reads back in one scan.

    Rows are gathered by partition first, so each gets few files; a large one is still written by several tasks."""
    root = root.rstrip("/")
    path = f"{root}/as_of={_stamp(list_dirs(df.sparkSession, root))}"
    out = df.withColumn(f"_{column}", F.col(column)).hint("rebalance", f"_{column}")
    out.write.mode("errorifexists").partitionBy(f"_{column}").parquet(path)
    return path


def latest_partition_folders(spark: SparkSession, root: str, column: str) -> dict[str, str]:
    """Newest finished folder of every partition value in the store."""
    latest: dict[str, str] = {}
    prefix = f"_{column}="
    root = root.rstrip("/")
    for name in list_dirs(spark, root):
        folder = f"{root}/{name}"
        if not name.startswith("as_of=") or not path_exists(spark, f"{folder}/_SUCCESS"):
            continue
        for part in list_dirs(spark, folder):
            if part.startswith(prefix):
                latest[part[len(prefix):]] = f"{folder}/{part}"
    return latest


def read_partition_versions(spark: SparkSession, root: str, column: str, schema: T.StructType,
                            values: list[str] | None = None) -> DataFrame:
    """Current rows of all partitions (or of ``values``); empty and typed without any."""
    folders = latest_partition_folders(spark, root, column)
    chosen = [f for v, f in sorted(folders.items()) if values is None or v in values]
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*chosen).select(*schema.fieldNames())


def bronze_write(df: DataFrame, path: str) -> None:
    """Store rows in their district tables, creating the store on first use.

    The tables present in ``df`` get a new version holding exactly these rows; the
    district column is set from the target table, not from the row."""
    out = df.withColumn("district", district_of_table("source_table")).select(*schemas.BRONZE_COLS)
    write_partition_versions(out, path, "source_table")


def bronze_store_rows(df: DataFrame, path: str) -> None:
    """Store rows as they are (district column kept) as new versions of their tables."""
    write_partition_versions(df.select(*schemas.BRONZE_COLS), path, "source_table")


def bronze_read(spark: SparkSession, path: str, tables: list[str] | None = None) -> DataFrame:
    """The current state of every district table, or of ``tables`` (empty and typed without a store)."""
    return read_partition_versions(spark, path, "source_table", schemas.BRONZE, tables)


def bronze_scan(spark: SparkSession, path: str, district: int) -> DataFrame:
    """One district table, reading only its folder; a table that does not exist is empty."""
    return read_partition_versions(spark, path, "source_table", schemas.BRONZE, [f"ker_{district}_listings"])
