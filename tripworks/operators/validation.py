"""Parsing and row validity: the steps before any statistic is taken."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks.config import DEFAULT_CONFIG, CleaningConfig
from tripworks.functions.columns import effective_fare, file_year, parse_trip_time, trip_seconds

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Reasons a raw row fails, in the order they are checked.
REJECT_REASONS = [
    "bad_pickup_time",
    "bad_dropoff_time",
    "outside_file_year",
    "bad_distance",
    "bad_duration",
    "bad_passengers",
]


def with_source_year(df: DataFrame, strict: bool = True) -> DataFrame:
    """Adds ``year`` from the file name; a name without a year fails the job when strict."""
    return df.withColumn("year", file_year("source_file", strict=strict))


def parse_trip_times(df: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Parses both trip times in place; text not in the fixed form becomes NULL."""
    return df.withColumns(
        {PICKUP: parse_trip_time(PICKUP, config), DROPOFF: parse_trip_time(DROPOFF, config)}
    )


def with_pickup_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.month(PICKUP))


def in_file_year() -> Column:
    """Pickup in [1 January of the file year, 1 January of the next year)."""
    return F.coalesce(F.year(PICKUP) == F.col("year"), F.lit(False))


def has_valid_measures() -> Column:
    """Positive distance, positive duration and at least one passenger; NULL fails."""
    return F.coalesce(
        (F.col("trip_distance") > 0) & (trip_seconds(PICKUP, DROPOFF) > 0) & (F.col("passenger_count") >= 1),
        F.lit(False),
    )


def filter_source_year(df: DataFrame) -> DataFrame:
    return df.where(in_file_year())


def filter_valid_trips(df: DataFrame) -> DataFrame:
    return df.where(has_valid_measures())


def with_effective_fare(df: DataFrame) -> DataFrame:
    return df.withColumn("effective_fare", effective_fare())


def prepare_trips(raw: DataFrame, config: CleaningConfig = DEFAULT_CONFIG, strict: bool = True) -> DataFrame:
    """Year, parsed times and month, before any row is dropped."""
    return with_pickup_month(parse_trip_times(with_source_year(raw, strict), config))


def valid_trips(raw: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows that pass the year filter and the basic filters, with the effective fare."""
    return with_effective_fare(filter_valid_trips(filter_source_year(prepare_trips(raw, config))))


def reject_reason(config: CleaningConfig = DEFAULT_CONFIG) -> Column:
    """First failed check of a raw row with a ``year`` column, or NULL if it passes all.

    Works on the raw time texts, so the row itself can be kept unchanged.
    """
    pu = parse_trip_time(PICKUP, config)
    do = parse_trip_time(DROPOFF, config)
    return (
        F.when(pu.isNull(), F.lit("bad_pickup_time"))
        .when(do.isNull(), F.lit("bad_dropoff_time"))
        .when(F.year(pu) != F.col("year"), F.lit("outside_file_year"))
        .when(~F.coalesce(F.col("trip_distance") > 0, F.lit(False)), F.lit("bad_distance"))
        .when(~(trip_seconds(pu, do) > 0), F.lit("bad_duration"))
        .when(~F.coalesce(F.col("passenger_count") >= 1, F.lit(False)), F.lit("bad_passengers"))
    )
