"""Raw trip rows, from landing CSV files or from a staged table."""

from __future__ import annotations

from collections.abc import Sequence

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.functions.columns import declared_years

from tripworks.schema import RAW_COLUMNS, RAW_TRIP_SCHEMA, TRIP_RECORD_COLUMNS, TRIP_RECORD_SCHEMA


def read_trip_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Reads headed trip CSV files with the fixed 18-column schema.

    Columns bind by position; a field whose text does not fit its type is
    NULL, extra trailing fields are ignored and short rows are padded.  Each
    row carries ``source_file``, the base name of its file.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = (
        spark.read.schema(RAW_TRIP_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .csv(paths)
    )
    # The metadata file name is URL-encoded; a literal '+' must survive decoding.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return df.select(name.alias("source_file"), *RAW_COLUMNS)


def input_file_years(df: DataFrame) -> list[int]:
    """Years declared by the names of the files ``df`` reads, from Spark's file listing.

    No data is scanned, which matters for raw CSV, where a distinct over a
    column would read every byte.
    """
    names = [unquote(path.rstrip("/").rsplit("/", 1)[-1]) for path in df.inputFiles()]
    return declared_years(names)


def read_trip_records(spark: SparkSession, path: str) -> DataFrame:
    """Reads a staged table of raw trip rows with its ``source_file`` column."""
    return spark.read.schema(TRIP_RECORD_SCHEMA).parquet(path).select(*TRIP_RECORD_COLUMNS)
