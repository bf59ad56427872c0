"""Per-year outlier bounds and the fare floor, and the trimming filter that uses them.

The bounds are a grouped aggregate keyed by file year, so any number of yearly
files is cleaned in one plan and years are never pooled.  The bounds table
has one row per file year and is broadcast to the trips; no percentile goes
through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks.config import DEFAULT_CONFIG, CleaningConfig
from tripworks.operators.percentiles import approx_percentiles, exact_percentiles, quantile_label
from tripworks.schema import BOUNDED_COLUMNS

FLOOR_MEASURE = "positive_effective_fare"


# The columns whose bounds decide which trips are trimmed.
TRIMMED_COLUMNS = ("trip_distance", "total_amount")


def _statistics(valid: DataFrame, exact: bool, config: CleaningConfig, columns: Sequence[str] = BOUNDED_COLUMNS) -> DataFrame:
    measures = {name: F.col(name) for name in columns}
    measures[FLOOR_MEASURE] = F.when(F.col("effective_fare") > 0, F.col("effective_fare"))
    qs = [config.lower_quantile, config.upper_quantile, config.floor_quantile]
    if exact:
        return exact_percentiles(valid, ["year"], measures, qs)
    return approx_percentiles(valid, ["year"], measures, qs, config.approx_accuracy)


def column_bounds(valid: DataFrame, exact: bool = True, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """``year, column_name, lo, hi`` for each bounded column of each year with valid rows.

    A column without values in a year gets ``[0, +inf]``.
    """
    stats = _statistics(valid, exact, config).where(F.col("measure") != FLOOR_MEASURE)
    lo, hi = quantile_label(config.lower_quantile), quantile_label(config.upper_quantile)
    return stats.select(
        "year",
        F.col("measure").alias("column_name"),
        F.coalesce(F.col(lo), F.lit(0.0)).alias("lo"),
        F.coalesce(F.col(hi), F.lit(float("inf"))).alias("hi"),
    )


def fare_floor(valid: DataFrame, exact: bool = True, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """``year, min_fare``: the floor percentile of positive effective fares, 0.0 if none."""
    label = quantile_label(config.floor_quantile)
    positive = valid.select("year", F.when(F.col("effective_fare") > 0, F.col("effective_fare")).alias("ef"))
    measures = {FLOOR_MEASURE: F.col("ef")}
    qs = [config.floor_quantile]
    if exact:
        stats = exact_percentiles(positive, ["year"], measures, qs)
    else:
        stats = approx_percentiles(positive, ["year"], measures, qs, config.approx_accuracy)
    return stats.select("year", F.coalesce(F.col(label), F.lit(0.0)).alias("min_fare"))


def trim_bounds(valid: DataFrame, exact: bool = True, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per year: distance and total bounds and the fare floor, from one aggregation."""
    lo, hi, fl = (quantile_label(q) for q in (config.lower_quantile, config.upper_quantile, config.floor_quantile))
    stats = _statistics(valid, exact, config, TRIMMED_COLUMNS)

    def pick(measure: str, label: str):
        return F.max(F.when(F.col("measure") == measure, F.col(label)))

    return stats.groupBy("year").agg(
        pick("trip_distance", lo).alias("distance_lo"),
        pick("trip_distance", hi).alias("distance_hi"),
        pick("total_amount", lo).alias("total_lo"),
        pick("total_amount", hi).alias("total_hi"),
        pick(FLOOR_MEASURE, fl).alias("min_fare"),
    )


def inside_bounds(distance: str = "trip_distance", total: str = "total_amount") -> Column:
    """The test of :func:`filter_outliers` on rows that carry their year's bounds; NULL fails."""
    d_lo = F.coalesce(F.col("distance_lo"), F.lit(0.0))
    d_hi = F.coalesce(F.col("distance_hi"), F.lit(float("inf")))
    t_lo = F.greatest(F.coalesce(F.col("total_lo"), F.lit(0.0)), F.coalesce(F.col("min_fare"), F.lit(0.0)))
    t_hi = F.coalesce(F.col("total_hi"), F.lit(float("inf")))
    inside = F.col(distance).cast("double").between(d_lo, d_hi) & F.col(total).cast("double").between(t_lo, t_hi)
    return F.coalesce(inside, F.lit(False))


def filter_outliers(valid: DataFrame, bounds: DataFrame) -> DataFrame:
    """Keeps distance in [lo, hi] and total in [max(lo, floor), hi], inclusive.

    The floor comes from the effective fare but is applied to the total amount.
    ``bounds`` holds one row per file year, hence the broadcast.
    """
    b = F.broadcast(bounds.alias("b"))
    d_lo = F.coalesce(F.col("b.distance_lo"), F.lit(0.0))
    d_hi = F.coalesce(F.col("b.distance_hi"), F.lit(float("inf")))
    t_lo = F.greatest(F.coalesce(F.col("b.total_lo"), F.lit(0.0)), F.coalesce(F.col("b.min_fare"), F.lit(0.0)))
    t_hi = F.coalesce(F.col("b.total_hi"), F.lit(float("inf")))
    distance = F.col("t.trip_distance").cast("double")
    total = F.col("t.total_amount").cast("double")
    keep = distance.between(d_lo, d_hi) & total.between(t_lo, t_hi)
    return valid.alias("t").join(b, F.col("t.year") == F.col("b.year"), "left").where(keep).select("t.*")
