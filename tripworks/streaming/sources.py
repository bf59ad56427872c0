"""Streaming sources of raw trip rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.schema import PICKUP_SCHEMA, RAW_COLUMNS, RAW_TRIP_SCHEMA, TRIP_RECORD_COLUMNS, TRIP_RECORD_SCHEMA


def trip_record_stream(
    spark: SparkSession, folder: str, glob: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Raw trip rows of the Parquet files arriving in ``folder``.

    ``glob`` restricts the stream to matching file names; with
    ``files_per_trigger`` each micro-batch takes at most that many files.
    """
    reader = spark.readStream.schema(TRIP_RECORD_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder).select(*TRIP_RECORD_COLUMNS)


def trip_csv_stream(
    spark: SparkSession, folder: str, glob: str = "*.csv", files_per_trigger: int | None = None
) -> DataFrame:
    """Raw trip rows of the headed CSV files arriving in ``folder``, bound by position.

    Each row carries ``source_file``, the base name of its file, as the batch
    reader does.
    """
    reader = (spark.readStream.schema(RAW_TRIP_SCHEMA).option("header", True).option("mode", "PERMISSIVE")
              .option("pathGlobFilter", glob))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return reader.csv(folder).select(name.alias("source_file"), *RAW_COLUMNS)


def pickup_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The live pickup feed: ``pickup_id, pickup_time, pu_location_id`` of the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(PICKUP_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)
