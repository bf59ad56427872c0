"""The file-tracking ledger: an append-only log of load events.

Parquet has no UPDATE, so a status change is a new event row: ``new`` when a
file is registered, ``done`` after its year was written, ``reopened`` before a
file that was uploaded again is loaded once more.  The current state of a file
folds its events.  A crash between two events leaves the file at ``new``, which
a later resume repairs.  One writer at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.schema import LEDGER_SCHEMA


class FileLedger:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _append(self, rows: DataFrame) -> None:
        rows.select(*LEDGER_SCHEMA.names).write.mode("append").parquet(self.path)

    def seed(self, existing: DataFrame) -> None:
        """Imports rows of an existing ledger table (file_name, status, created_at, transformed_at)."""
        self._append(existing.select(
            F.col("file_name").cast("string"), F.col("status").cast("string"),
            F.col("created_at").cast("timestamp"), F.col("transformed_at").cast("timestamp")))

    def events(self) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)

    def state(self) -> DataFrame:
        """One row per tracked file: ``done`` if any event is done and none reopened it since, else ``new``."""
        return state_of(self.events())

    def _events(self, names: Iterable[str], status: str, now: dt.datetime) -> DataFrame:
        created = None if status == "done" else now
        done = now if status == "done" else None
        rows = [(n, status, created, done) for n in names]
        return self.spark.createDataFrame(rows, LEDGER_SCHEMA)

    def register(self, names: Iterable[str], now: dt.datetime) -> None:
        self._append(self._events(names, "new", now))

    def reopen(self, names: Iterable[str], now: dt.datetime) -> None:
        """Puts loaded files back to ``new`` until their next completion."""
        self._append(self._events(names, "reopened", now))

    def complete(self, name: str, now: dt.datetime) -> None:
        self._append(self._events([name], "done", now))


def state_of(events: DataFrame) -> DataFrame:
    """Folds ledger rows into one row per file name."""
    reopened = F.max(F.when(F.col("status") == "reopened", F.col("created_at")))
    completed = F.max(F.when(F.col("status") == "done", F.col("transformed_at")))
    open_again = F.coalesce(reopened > completed, reopened.isNotNull())
    return events.groupBy("file_name").agg(
        F.when((F.max(F.when(F.col("status") == "done", 1)) == 1) & ~open_again, F.lit("done")).otherwise(F.lit("new")).alias("status"),
        F.min(F.when(F.col("status") != "reopened", F.col("created_at"))).alias("created_at"),
        F.max("transformed_at").alias("transformed_at"),
    )
