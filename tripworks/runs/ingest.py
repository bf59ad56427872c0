"""Landing-area and ledger jobs: listing, unseen files, incremental loads and resumes.

The ledger table of the input folder is copied into a new ledger log of the
run, so the input stays untouched and a rerun starts from the same state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.plans import ingest
from tripworks.runs.cleaning import CLEAN_TRIPS_EXACT_SQL
from tripworks.session import run_folder
from tripworks.sources.landing import landing_names
from tripworks.sources.ledger import FileLedger
from tripworks.sources.tables import read_table, taxi_zones, trip_records


def read_zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup with its key read as a pickup zone id; rows and text unchanged."""
    return taxi_zones(spark, tables_dir)


READ_ZONE_LOOKUP_SQL = """
SELECT CASE WHEN regexp_full_match(trim(LocationID), '[+-]?[0-9]+') THEN try_cast(trim(LocationID) AS SMALLINT) END
  AS pu_location_id, Borough, Zone, service_zone
FROM taxi_zones"""


def list_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_names(read_table(spark, tables_dir, "landing_files"))


LIST_LANDING_FILES_SQL = """
SELECT trim(regexp_extract(key, '[^/]*$')) AS base_name, count(*) AS keys, max(size_bytes) AS size_bytes,
  max(last_modified) AS last_modified
FROM landing_files WHERE trim(regexp_extract(key, '[^/]*$')) <> '' GROUP BY 1"""


def unseen_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.unseen_files(read_table(spark, tables_dir, "landing_files"), read_table(spark, tables_dir, "file_ledger"))


UNSEEN_FILES_SQL = """
SELECT DISTINCT trim(regexp_extract(key, '[^/]*$')) AS file_name FROM landing_files
WHERE trim(regexp_extract(key, '[^/]*$')) <> ''
  AND trim(regexp_extract(key, '[^/]*$')) NOT IN (SELECT file_name FROM file_ledger)"""


def file_load_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.file_load_status(
        read_table(spark, tables_dir, "landing_files"), read_table(spark, tables_dir, "file_ledger"))


FILE_LOAD_STATUS_SQL = """
WITH l AS (SELECT DISTINCT trim(regexp_extract(key, '[^/]*$')) AS file_name FROM landing_files
           WHERE trim(regexp_extract(key, '[^/]*$')) <> ''),
g AS (SELECT file_name, CASE WHEN bool_or(status = 'done') THEN 'done' ELSE 'new' END AS status,
        max(transformed_at) AS transformed_at FROM file_ledger GROUP BY file_name)
SELECT coalesce(l.file_name, g.file_name) AS file_name, l.file_name IS NOT NULL AS in_landing, g.status, g.transformed_at
FROM l FULL OUTER JOIN g ON l.file_name = g.file_name"""


class _Run:
    """The tables and a fresh ledger and table folder for one load run."""

    def __init__(self, spark: SparkSession, tables_dir: str, label: str):
        folder = run_folder(spark, label)
        self.listing = read_table(spark, tables_dir, "landing_files")
        self.raw = trip_records(spark, tables_dir)
        self.zones = taxi_zones(spark, tables_dir)
        self.ledger = FileLedger(spark, f"{folder}/ledger")
        self.ledger.seed(read_table(spark, tables_dir, "file_ledger"))
        self.root = f"{folder}/trips"

    def rows_of(self, name: str) -> DataFrame:
        return self.raw.where(F.col("source_file") == name)


def ingest_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the one landing file the ledger has never seen; returns the ledger state after the run."""
    return ingest_new_files_at(spark, tables_dir, None)


def ingest_new_files_at(spark: SparkSession, tables_dir: str, now: dt.datetime | None) -> DataFrame:
    """:func:`ingest_new_files` with a fixed run time (the clock when ``now`` is None)."""
    run = _Run(spark, tables_dir, "ingest_new_files")
    ingest.ingest_new_files(run.listing, run.rows_of, run.zones, run.ledger, run.root, now=now)
    return run.ledger.state()


def resume_stalled_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reloads files left at 'new'; returns file name, status and completion time per tracked file."""
    return resume_stalled_files_at(spark, tables_dir, None)


def resume_stalled_files_at(spark: SparkSession, tables_dir: str, now: dt.datetime | None) -> DataFrame:
    """:func:`resume_stalled_files` with a fixed run time (the clock when ``now`` is None)."""
    run = _Run(spark, tables_dir, "resume_stalled_files")
    ingest.resume_stalled_files(run.listing, run.rows_of, run.zones, run.ledger, run.root, now=now)
    return run.ledger.state().select("file_name", "status", "transformed_at")


def sync_landing_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads all landing files that are untracked, stalled or uploaded again; returns what happened to each name."""
    run = _Run(spark, tables_dir, "sync_landing_area")
    report = ingest.sync_landing_area(run.listing, run.rows_of, run.zones, run.ledger, run.root)
    rows = [(name, action, report.trips.get(name, 0)) for name, action in report.actions.items()]
    return spark.createDataFrame(rows, "file_name string, action string, trips long").join(
        run.ledger.state().select("file_name", "status"), "file_name").select("file_name", "action", "status", "trips")


SYNC_LANDING_AREA_SQL = f"""
WITH l AS (SELECT trim(regexp_extract(key, '[^/]*$')) AS file_name, max(last_modified) AS uploaded FROM landing_files
           WHERE trim(regexp_extract(key, '[^/]*$')) <> '' GROUP BY 1),
g AS (SELECT file_name, bool_or(status = 'done') AS done, max(transformed_at) AS loaded FROM file_ledger GROUP BY file_name),
a AS (SELECT coalesce(l.file_name, g.file_name) AS file_name,
        CASE WHEN l.file_name IS NULL THEN 'absent' WHEN g.file_name IS NULL THEN 'new' WHEN NOT g.done THEN 'stalled'
             WHEN l.uploaded > g.loaded THEN 'changed' ELSE 'kept' END AS action, coalesce(g.done, false) AS done
      FROM l FULL OUTER JOIN g ON l.file_name = g.file_name),
-- Every year comes from one file here.
f AS (SELECT source_file, CAST(split_part(source_file, '_', 1) AS INTEGER) AS year FROM trip_records GROUP BY 1),
t AS (SELECT f.source_file, count(c.year) AS trips FROM f LEFT JOIN ({CLEAN_TRIPS_EXACT_SQL}) c ON c.year = f.year GROUP BY 1)
SELECT a.file_name, a.action,
  CASE WHEN a.action IN ('kept', 'absent') THEN CASE WHEN a.done THEN 'done' ELSE 'new' END
       WHEN t.source_file IS NOT NULL THEN 'done' ELSE 'new' END AS status,
  CASE WHEN a.action IN ('kept', 'absent') THEN 0 ELSE coalesce(t.trips, 0) END AS trips
FROM a LEFT JOIN t ON t.source_file = a.file_name"""
