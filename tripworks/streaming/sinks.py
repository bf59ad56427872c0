"""Idempotent micro-batch sinks and readers of their final state."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripworks.sources.tables import read_folder


def write_batch(df: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Writes one micro-batch to ``path/batch_id=N``, replacing an earlier attempt of it."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/batch_id={batch_id}")


def batch_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)

    return write


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows written by :func:`write_batch`, without the batch column."""
    full = StructType([*schema.fields]).add("batch_id", "long")
    return read_folder(spark, path, full).select(*schema.names)


def latest_per_key(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """Final value of each key of an update-mode aggregation: the row of its latest batch."""
    full = StructType([*schema.fields]).add("batch_id", "long")
    rows = read_folder(spark, path, full)
    values = [c for c in schema.names if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
