"""Jobs on the published table: partition scans, catalog registration, year reloads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.functions.columns import file_year, parse_trip_time
from tripworks.plans.cleaning import clean_trips
from tripworks.runs.cleaning import CLEAN_TRIPS_EXACT_SQL, RULE_STEPS_SQL, clean_and_publish
from tripworks.session import run_folder
from tripworks.sources.published import publish_trips, read_published, register_table, scan_period as scan
from tripworks.sources.tables import taxi_zones, trip_records

PERIOD_YEAR = 2023
PERIOD_MONTHS = [1, 2, 3]


def scan_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips of January to March 2023: publishes that year and reads only those partitions."""
    root = run_folder(spark, "scan_period")
    raw = trip_records(spark, tables_dir).where(file_year() == PERIOD_YEAR)
    publish_trips(clean_trips(raw, taxi_zones(spark, tables_dir), exact=True), root, [PERIOD_YEAR])
    return scan(spark, root, PERIOD_YEAR, PERIOD_MONTHS)


SCAN_PERIOD_SQL = f"SELECT * FROM ({CLEAN_TRIPS_EXACT_SQL}) c WHERE year = 2023 AND month BETWEEN 1 AND 3"


def publish_trip_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registers the published folders as a table and counts trips per discovered partition."""
    root = clean_and_publish(spark, tables_dir, "publish_trip_table", exact=True)
    name = f"clean_trips_{uuid.uuid4().hex[:12]}"
    register_table(spark, name, root)
    return spark.sql(f"SELECT year, month, count(*) AS trips FROM {name} GROUP BY year, month")


PUBLISH_TRIP_TABLE_SQL = f"SELECT year, month, count(*) AS trips FROM ({CLEAN_TRIPS_EXACT_SQL}) c GROUP BY year, month"

RELOAD_YEAR = 2024
RELOAD_MONTHS = [1]


def reload_year_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes every year, then reloads 2024 from its January rows only; counts per partition.

    The reduced input keeps the 2024 file's rows whose pickup text parses to
    January; bounds are recomputed on it and the whole 2024 folder is replaced.
    """
    root = clean_and_publish(spark, tables_dir, "reload_year_months", exact=True)
    raw = trip_records(spark, tables_dir)
    pickup = parse_trip_time("tpep_pickup_datetime")
    partial = raw.where((F.col("source_file") == f"{RELOAD_YEAR}_taxi_data.csv")
                        & F.month(pickup).isin(RELOAD_MONTHS))
    cleaned = clean_trips(partial, taxi_zones(spark, tables_dir), exact=True)
    publish_trips(cleaned, root, [RELOAD_YEAR])
    return read_published(spark, root).groupBy("year", "month").agg(F.count(F.lit(1)).alias("trips"))


# The 2024 file reduced to rows whose pickup text parses to January.
_REDUCED_RULE_STEPS_SQL = RULE_STEPS_SQL.replace(
    "FROM trip_records",
    r"""FROM (SELECT * FROM trip_records WHERE source_file = '2024_taxi_data.csv'
      AND month(CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
                THEN try_strptime(tpep_pickup_datetime, '%m/%d/%Y %I:%M:%S %p') END) = 1) trip_records""",
)

RELOAD_YEAR_MONTHS_SQL = f"""
WITH a AS (SELECT year, month FROM ({CLEAN_TRIPS_EXACT_SQL}) c WHERE year <> 2024),
z AS (SELECT CASE WHEN regexp_full_match(trim(LocationID), '[+-]?[0-9]+') THEN try_cast(trim(LocationID) AS SMALLINT) END AS id
      FROM taxi_zones),
b AS (SELECT t.year, CAST(month(t.pu) AS INTEGER) AS month
      FROM ({_REDUCED_RULE_STEPS_SQL} SELECT * FROM trimmed) t LEFT JOIN z ON z.id = t.pu_location_id)
SELECT year, month, count(*) AS trips FROM (SELECT * FROM a UNION ALL SELECT * FROM b) GROUP BY year, month"""
