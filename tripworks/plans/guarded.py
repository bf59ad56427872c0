"""Loads that are checked before they replace anything.

A file whose format changed can parse without an error and still lose most of its trips.
The share of rows that cleaning keeps shows that, so a load is only accepted if the share is close to that of the
year's last accepted load.  Every decision is kept in a log with its reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripworks.config import DEFAULT_CONFIG, CleaningConfig
from tripworks.operators.outliers import trim_bounds
from tripworks.operators.validation import valid_trips, with_source_year
from tripworks.plans.cleaning import clean_trips, count_trimmed_trips
from tripworks.session import checkpoint_root
from tripworks.sources.published import publish_trips, read_published
from tripworks.sources.tables import read_folder

# Most points by which the kept share may fall from one accepted load to the next.
LARGEST_DROP = 10.0

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("raw_rows", T.LongType()),
    T.StructField("kept_pct", T.DoubleType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("published", T.LongType()),
])


def read_load_log(spark: SparkSession, log: str) -> DataFrame:
    """One row per year and attempt; no rows before the first load."""
    return read_folder(spark, log, LOAD_LOG_SCHEMA)


def checked_publish(raw: DataFrame, zones: DataFrame, root: str, log: str, exact: bool = True,
                    largest_drop: float = LARGEST_DROP, config: CleaningConfig = DEFAULT_CONFIG) -> None:
    """Cleans every year in ``raw`` and replaces those years under ``root`` that pass the check.

    A year is refused if cleaning keeps none of its rows, or if the share it
    keeps is more than ``largest_drop`` points below that of the year's last
    accepted load.  A refused year keeps its published rows.  The outcome is
    added to the log after the write.
    """
    spark = raw.sparkSession
    before = read_load_log(spark, log).groupBy("year").agg(
        F.max("attempt").alias("attempt"), F.max_by("kept_pct", F.when(F.col("accepted"), F.col("attempt"))).alias("last_pct"))
    checkpoint_root(spark)
    # One row per year, for the check and for the cleaning.
    bounds = trim_bounds(valid_trips(raw, config), exact, config).checkpoint()
    share = F.lit(100.0) * F.col("kept") / F.col("raw_rows")
    loads = count_trimmed_trips(raw, bounds, config).join(before, "year", "left").select(
        "year", (F.coalesce("attempt", F.lit(0)) + 1).alias("attempt"), "raw_rows", share.alias("kept_pct"), "last_pct").collect()  # one row per year
    reasons = {}
    for load in loads:
        if load["kept_pct"] == 0:
            reasons[load["year"]] = "cleaning keeps no row"
        elif load["last_pct"] is not None and load["kept_pct"] < load["last_pct"] - largest_drop:
            reasons[load["year"]] = f"cleaning keeps {load['kept_pct']:.1f}% of the rows, {load['last_pct']:.1f}% in the last accepted load"
    accepted = [load["year"] for load in loads if load["year"] not in reasons]
    if accepted:
        publish_trips(clean_trips(with_source_year(raw).where(F.col("year").isin(accepted)).drop("year"), zones, exact, config, bounds), root, accepted)
    loaded = F.col("year").isin([load["year"] for load in loads])
    published = {r["year"]: r["count"] for r in read_published(spark, root).where(loaded).groupBy("year").count().collect()}
    rows = [(x["year"], x["attempt"], x["raw_rows"], x["kept_pct"], x["year"] in accepted, reasons.get(x["year"]), published.get(x["year"], 0)) for x in loads]
    if rows:
        spark.createDataFrame(rows, LOAD_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)
