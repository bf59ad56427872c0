"""Labels, the pickup-zone lookup and the final column layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks.config import DEFAULT_CONFIG, CleaningConfig
from tripworks.functions.columns import payment_type_name, store_flag
from tripworks.schema import CLEAN_COLUMNS


def with_payment_name(df: DataFrame) -> DataFrame:
    return df.withColumn("payment_type_name", payment_type_name("payment_type"))


def normalize_store_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("store_and_fwd_flag", store_flag("store_and_fwd_flag"))


def broadcast_if_small(df: DataFrame, row_limit: int) -> DataFrame:
    """Hints a broadcast only after counting the rows of ``df``.

    Above the limit the join stays a shuffle join and adaptive execution
    splits skewed keys.
    """
    return F.broadcast(df) if df.count() <= row_limit else df


def join_pickup_zone(df: DataFrame, zones: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Left join adding Borough, Zone and service_zone on the pickup id.

    ``zones`` has ``pu_location_id`` and the three zone columns.  Unmatched or
    NULL ids keep NULL zone columns; an id listed twice repeats the trip.
    A broadcast also keeps the hot airport zone from skewing a shuffle.
    """
    lookup = zones.select("pu_location_id", "Borough", "Zone", "service_zone")
    return df.join(broadcast_if_small(lookup, config.broadcast_row_limit), "pu_location_id", "left")


def ends_elsewhere() -> Column:
    """Drop-off outside the pickup zone; a NULL id on either side passes."""
    return F.coalesce(F.col("pu_location_id") != F.col("do_location_id"), F.lit(True))


def has_positive_fare() -> Column:
    return F.coalesce(F.col("fare_amount") > 0, F.lit(False))


def filter_same_zone(df: DataFrame) -> DataFrame:
    """Drops trips that end in their pickup zone; a NULL id on either side keeps the row."""
    return df.where(ends_elsewhere())


def filter_positive_fare(df: DataFrame) -> DataFrame:
    """Keeps trips with a positive fare; NULL drops."""
    return df.where(has_positive_fare())


def select_clean_columns(df: DataFrame) -> DataFrame:
    return df.select(*CLEAN_COLUMNS)
