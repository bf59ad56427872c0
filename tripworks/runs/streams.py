"""Streaming jobs over the staged trip rows, run to completion.

Each job streams the ``trip_records`` table of the input folder, one file or many, keeps its
progress in a checkpoint of a new run folder and returns the final content
of its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripworks.runs.audits import QUARANTINE_BAD_TRIPS_SQL
from tripworks.runs.cleaning import CLEAN_TRIPS_EXACT_SQL, RULE_STEPS_SQL
from tripworks.schema import QUARANTINE_SCHEMA
from tripworks.session import run_folder
from tripworks.sources.published import read_published
from tripworks.sources.tables import table_path, taxi_zones
from tripworks.streaming import jobs
from tripworks.streaming.alerts import ALERT_SCHEMA, demand_alerts
from tripworks.streaming.sinks import latest_per_key, read_batches
from tripworks.streaming.sources import pickup_stream, trip_record_stream

DAILY_REVENUE_SCHEMA = T.StructType([
    T.StructField("pickup_date", T.DateType()),
    T.StructField("trips", T.LongType()),
    T.StructField("gross", T.DoubleType()),
])

ZONE_HOURLY_SCHEMA = T.StructType([
    T.StructField("pu_location_id", T.ShortType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("trips", T.LongType()),
])


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    # As a pattern, the path may be one file or a folder of files.
    return trip_record_stream(spark, table_path(tables_dir, "trip_record[s]"))


def stream_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_daily_revenue")
    query = jobs.run_to_batch_log(jobs.daily_revenue(_stream(spark, tables_dir)), f"{folder}/sink", f"{folder}/checkpoint")
    query.awaitTermination()
    return latest_per_key(spark, f"{folder}/sink", DAILY_REVENUE_SCHEMA, ["pickup_date"])


STREAM_DAILY_REVENUE_SQL = f"""{RULE_STEPS_SQL}
SELECT CAST(pu AS DATE) AS pickup_date, count(*) AS trips, sum(CAST(total_amount AS DOUBLE)) AS gross
FROM valid GROUP BY 1"""


def stream_zone_hourly_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_zone_hourly_pickups")
    query = jobs.run_to_batch_log(jobs.zone_hourly_pickups(_stream(spark, tables_dir)), f"{folder}/sink",
                                  f"{folder}/checkpoint")
    query.awaitTermination()
    return latest_per_key(spark, f"{folder}/sink", ZONE_HOURLY_SCHEMA, ["pu_location_id", "window_start"])


STREAM_ZONE_HOURLY_PICKUPS_SQL = f"""{RULE_STEPS_SQL}
SELECT pu_location_id, date_trunc('hour', pu) AS window_start, count(*) AS trips FROM valid GROUP BY 1, 2"""


def stream_trip_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes every raw row to the valid or the quarantine sink; returns the quarantined rows."""
    folder = run_folder(spark, "stream_trip_quarantine")
    query = jobs.route_trips(_stream(spark, tables_dir), f"{folder}/valid", f"{folder}/quarantine",
                             f"{folder}/checkpoint")
    query.awaitTermination()
    return read_batches(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)


STREAM_TRIP_QUARANTINE_SQL = QUARANTINE_BAD_TRIPS_SQL


def stream_ingest_trip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes each arriving trip file, cleaned whole with exact percentiles; returns the table."""
    folder = run_folder(spark, "stream_ingest_trip_files")
    root = f"{folder}/trips"
    query = jobs.publish_trip_files(_stream(spark, tables_dir), taxi_zones(spark, tables_dir), root,
                                    f"{folder}/checkpoint", exact=True)
    query.awaitTermination()
    return read_published(spark, root)


STREAM_INGEST_TRIP_FILES_SQL = CLEAN_TRIPS_EXACT_SQL


def stream_demand_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watches the pickup feed to its end and returns each sudden surge of a zone once."""
    folder = run_folder(spark, "stream_demand_alerts")
    demand_alerts(pickup_stream(spark, table_path(tables_dir, "recent_pickup[s]")), folder).awaitTermination()
    return read_batches(spark, f"{folder}/alerts", ALERT_SCHEMA)


STREAM_DEMAND_ALERTS_SQL = """
WITH p AS (SELECT pu_location_id AS z, epoch(pickup_time)::BIGINT AS s FROM recent_pickups WHERE pickup_time IS NOT NULL AND pu_location_id IS NOT NULL),
feed AS (SELECT min(s) // 3600 AS first, (max(s) - 1800) // 3600 AS open FROM p),
c AS (SELECT z, s // 3600 AS h, count(*) AS n FROM p GROUP BY ALL),
u AS (SELECT c.z, c.h, c.n, (SELECT coalesce(sum(o.n), 0) / 4 FROM c o WHERE o.z = c.z AND o.h IN (c.h - 168, c.h - 336, c.h - 504, c.h - 672)) AS usual FROM c),
g AS (SELECT u.* FROM u, feed WHERE h < open AND h >= first + 672 AND n >= 2 * usual AND n - usual >= 6 * greatest(1, sqrt(usual)))
SELECT z AS pu_location_id, make_timestamp(h * 3600000000) AS surge_start, n AS pickups, usual
FROM g WHERE NOT EXISTS (SELECT 1 FROM g o WHERE o.z = g.z AND o.h = g.h - 1)"""
