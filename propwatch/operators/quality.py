"""Declarative data checks on the staging models and gold, and the cleaning report.

A check passes when it finds nothing. The single checks return the failing
values or rows; ``check_suite`` evaluates all declared checks with two grouped
passes per layer and reports one row per check, including empty models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwatch.functions.text import (
    clean_area, clean_date, clean_price, clean_rooms, district_of_table, table_of,
)
from propwatch.schemas import ACTIVE, INACTIVE

N_DISTRICTS = 23
STATUSES = [ACTIVE, INACTIVE]
FINAL_MODEL = "final_listings"


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` seen more than once, with their row counts."""
    c = F.col(column)
    return (df.where(c.isNotNull()).groupBy(c.cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Non-null values outside ``values`` (exact comparison), with their row counts."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(c.cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n")))


def check_district_routing(bronze: DataFrame) -> DataFrame:
    """Rows of a district table whose district names another district, per (table, district)."""
    n = district_of_table("source_table")
    bad = F.col("district").isNotNull() & ~F.col("district").eqNullSafe(n)
    return bronze.where(bad).groupBy("source_table", "district").agg(F.count(F.lit(1)).alias("n"))


def _layer_failures(df: DataFrame, model: F.Column, expected_district: F.Column | None) -> DataFrame:
    """Failures of the five checks per model of one layer, in two grouped passes."""
    keyed = df.select(model.alias("model"), "identifier", "district", "is_active")
    by_id = keyed.groupBy("model", "identifier").agg(F.count(F.lit(1)).alias("n")).groupBy("model").agg(
        F.count_if(F.col("identifier").isNotNull() & (F.col("n") > 1)).alias("unique_identifier"),
        F.coalesce(F.sum(F.when(F.col("identifier").isNull(), F.col("n"))), F.lit(0)).alias("nn_identifier"),
    )
    vals = keyed.groupBy("model", "district", "is_active").agg(F.count(F.lit(1)).alias("n"))
    if expected_district is None:
        bad_district = F.col("district").isNotNull() & ~F.col("district").between(1, N_DISTRICTS)
    else:
        bad_district = F.col("district").isNotNull() & ~F.col("district").eqNullSafe(expected_district)
    bad_status = F.col("is_active").isNotNull() & ~F.col("is_active").isin(STATUSES)
    by_val = vals.groupBy("model").agg(
        F.coalesce(F.sum(F.when(F.col("district").isNull(), F.col("n"))), F.lit(0)).alias("nn_district"),
        F.count_distinct(F.when(bad_district, F.col("district"))).alias("av_district"),
        F.count_distinct(F.when(bad_status, F.col("is_active"))).alias("av_is_active"),
    )
    return by_id.join(by_val, "model", "full_outer")


def check_suite(spark: SparkSession, bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """All 120 declared checks: unique and not_null on identifier, not_null and accepted
    district, accepted status, on the 23 staging models and on gold."""
    stg_model = F.concat(F.lit("stg_"), F.col("source_table"))
    known = district_of_table("source_table").between(1, N_DISTRICTS) & (
        F.col("source_table") == table_of(district_of_table("source_table")))
    stg = _layer_failures(bronze.where(known), stg_model,
                          district_of_table(F.regexp_replace("model", "^stg_", "")))
    fin = _layer_failures(gold, F.lit(FINAL_MODEL), None)
    fails = stg.unionByName(fin)
    models = spark.range(1, N_DISTRICTS + 1).select(
        F.concat(F.lit("stg_ker_"), F.col("id").cast("string"), F.lit("_listings")).alias("model")
    ).unionByName(spark.range(1).select(F.lit(FINAL_MODEL).alias("model")))
    wide = models.join(fails, "model", "left").fillna(0)
    checks = [
        ("identifier", "unique", "unique_identifier"),
        ("identifier", "not_null", "nn_identifier"),
        ("district", "not_null", "nn_district"),
        ("district", "accepted_values", "av_district"),
        ("is_active", "accepted_values", "av_is_active"),
    ]
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(k).alias("check"), F.col(v).cast("bigint").alias("failures"))
        for c, k, v in checks
    ])).alias("c")
    out = wide.select("model", stack).select("model", "c.column", "c.check", "c.failures")
    return out.withColumn("passed", F.col("failures") == 0)


def cleaning_failures(bronze: DataFrame) -> DataFrame:
    """Per text field: total rows, null inputs, unparseable inputs and parsed values."""
    fields = [("room", clean_rooms), ("area", clean_area), ("price", clean_price),
              ("date_updated", clean_date)]
    aggs = [F.count(F.lit(1)).alias("total")]
    for name, fn in fields:
        aggs += [
            F.count_if(F.col(name).isNull()).alias(f"{name}__null"),
            F.count_if(F.col(name).isNotNull() & fn(name).isNull()).alias(f"{name}__bad"),
        ]
    wide = bronze.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col("total").alias("total"),
                 F.col(f"{name}__null").alias("null_input"), F.col(f"{name}__bad").alias("unparseable"))
        for name, _ in fields
    ])).alias("r")
    out = wide.select(rows).select("r.*")
    return out.withColumn("parsed", F.col("total") - F.col("null_input") - F.col("unparseable"))
