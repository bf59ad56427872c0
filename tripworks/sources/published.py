"""The published clean-trip table: Parquet under ``root/year=Y/month=M``.

Writing replaces each loaded year whole, including months that the new data
lacks, and leaves other years alone.  Readers pass the schema explicitly, so
an empty table reads as an empty frame and partition columns keep their types.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.functions.columns import file_year
from tripworks.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from tripworks.sources.tables import read_folder


def file_years(raw: DataFrame) -> list[int]:
    """Years declared by the names of the files in ``raw``, one per file year.

    Only distinct file names travel to the driver, one row per landing file.
    """
    names = raw.select("source_file").distinct()
    return sorted({r["year"] for r in names.select(file_year("source_file").alias("year")).collect()})


def _part_files(spark: SparkSession, root: str) -> dict[tuple[int, int], set[str]]:
    """Data files of each (year, month) under ``root``, from the file listing alone."""
    found: dict[tuple[int, int], set[str]] = {}
    for path in read_published(spark, root).inputFiles():
        place = re.search(r"/year=(-?\d+)/month=(\d+)/", path)
        if place:
            found.setdefault((int(place[1]), int(place[2])), set()).add(path)
    return found


def publish_trips(clean: DataFrame, root: str, years: Iterable[int]) -> None:
    """Replaces each year of ``years`` under ``root`` with the rows of ``clean``.

    All rows are written beside the table first and then take the place of
    their months, so a load that fails while cleaning or writing leaves the old
    rows as they were.  Months that the new data lacks are emptied last; a load
    that stops before that is completed by running it again.
    """
    years = sorted(set(years))
    spark = clean.sparkSession
    before = _part_files(spark, root)
    # Rebalancing on the partitions lets adaptive execution split a large month over
    # several writers and merge small ones, instead of one file per task and month.
    (
        clean.select(*CLEAN_COLUMNS)
        .where(F.col("year").isin(years))
        .hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(root)
    )
    after = _part_files(spark, root)
    empty = spark.createDataFrame([], CLEAN_SCHEMA).drop("year", "month")
    for (year, month), files in sorted(before.items()):
        if year in years and after.get((year, month)) == files:
            empty.write.mode("overwrite").parquet(f"{root}/year={year}/month={month}")


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """All clean trips under ``root``, partition columns last."""
    return read_folder(spark, root, CLEAN_SCHEMA)


def scan_period(spark: SparkSession, root: str, year: int, months: Sequence[int]) -> DataFrame:
    """Clean trips of some months of one year, reading only those partitions."""
    return read_published(spark, root).where((F.col("year") == year) & F.col("month").isin(list(months)))


def register_table(spark: SparkSession, name: str, root: str) -> DataFrame:
    """Registers ``root`` as an external partitioned table and discovers its partitions.

    Registering again re-creates the table entry (the files stay), so months
    removed from the folders disappear and new ones appear.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CLEAN_SCHEMA.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (year, month) LOCATION '{root}'"
    )
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
