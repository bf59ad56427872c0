"""The zone lookup: a small CSV with an all-text header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripworks.functions.columns import zone_id


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads the lookup CSV by header name, every column as text."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def zone_lookup(zones: DataFrame) -> DataFrame:
    """The lookup with ``LocationID`` read as a pickup zone id.

    Text that is not a whole number in smallint range gives a NULL id, never
    an error; the three descriptive columns are copied unchanged and every
    row is kept, duplicates included.
    """
    return zones.select(zone_id("LocationID").alias("pu_location_id"), "Borough", "Zone", "service_zone")
