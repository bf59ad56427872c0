"""The landing area: object keys, sizes and upload times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.functions.columns import base_name


def read_landing_dir(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Lists the files under ``path`` as ``key, size_bytes, last_modified``.

    File contents are never selected, so Spark reads only file metadata.
    ``glob`` restricts the listing to matching names, e.g. ``*.csv``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select(
        F.col("path").alias("key"), F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"))


def landing_names(listing: DataFrame) -> DataFrame:
    """One row per distinct base name: its keys, largest size and latest upload.

    The base name is the part of a key after its last '/', blanks trimmed;
    folder markers (empty base names) are ignored.
    """
    named = listing.select(base_name("key").alias("base_name"), "key", "size_bytes", "last_modified")
    return named.where(F.col("base_name") != "").groupBy("base_name").agg(
        F.count(F.lit(1)).alias("keys"),
        F.max("size_bytes").alias("size_bytes"),
        F.max("last_modified").alias("last_modified"),
    )
