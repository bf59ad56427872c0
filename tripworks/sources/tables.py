"""The staged input tables of a deployment, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripworks.sources.trips import read_trip_records
from tripworks.sources.zones import zone_lookup


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_folder(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows of a partitioned Parquet folder; one that nothing was written to yet gives no rows."""
    try:
        return spark.read.schema(schema).option("basePath", root).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trip rows of every landing file, bound to the fixed schema."""
    return read_trip_records(spark, table_path(tables_dir, "trip_records"))


def taxi_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup with its key read as a pickup zone id."""
    return zone_lookup(read_table(spark, tables_dir, "taxi_zones"))
