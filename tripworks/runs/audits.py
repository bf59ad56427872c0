"""Audit jobs over the raw trip rows and the cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripworks.operators.outliers import column_bounds
from tripworks.operators.outliers import fare_floor as floor_of_fares
from tripworks.operators.validation import valid_trips
from tripworks.plans import audits
from tripworks.runs.cleaning import RULE_STEPS_SQL
from tripworks.schema import BOUNDED_COLUMNS, QUARANTINE_SCHEMA, RAW_COLUMNS
from tripworks.session import run_folder
from tripworks.sources.tables import taxi_zones, trip_records

# DuckDB: raw rows with the file year (NULL without one) and both times parsed.
_PARSED_SQL = r"""
SELECT *,
  try_cast(split_part(source_file, '_', 1) AS INTEGER) AS year,
  CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
       THEN try_strptime(tpep_pickup_datetime, '%m/%d/%Y %I:%M:%S %p') END AS pu,
  CASE WHEN regexp_full_match(tpep_dropoff_datetime, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
       THEN try_strptime(tpep_dropoff_datetime, '%m/%d/%Y %I:%M:%S %p') END AS dof
FROM trip_records"""


def file_source_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.file_source_years(trip_records(spark, tables_dir))


FILE_SOURCE_YEARS_SQL = f"""WITH p AS ({_PARSED_SQL})
SELECT source_file, CASE WHEN regexp_full_match(split_part(source_file, '_', 1), '[+-]?[0-9]+')
  THEN try_cast(split_part(source_file, '_', 1) AS INTEGER) END AS year,
  count(*) AS rows, min(pu) AS min_pickup, max(pu) AS max_pickup
FROM p GROUP BY source_file"""


def quarantine_bad_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the failing raw rows, with their reason, to a quarantine table and reads it back."""
    path = f"{run_folder(spark, 'quarantine_bad_trips')}/quarantine"
    audits.quarantined_trips(trip_records(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


QUARANTINE_BAD_TRIPS_SQL = f"""WITH p AS ({_PARSED_SQL}),
r AS (SELECT *, CASE WHEN pu IS NULL THEN 'bad_pickup_time' WHEN dof IS NULL THEN 'bad_dropoff_time'
  WHEN year(pu) <> year THEN 'outside_file_year' WHEN NOT coalesce(trip_distance > 0, false) THEN 'bad_distance'
  WHEN NOT (epoch(dof) - epoch(pu) > 0) THEN 'bad_duration'
  WHEN NOT coalesce(passenger_count >= 1, false) THEN 'bad_passengers' END AS reason FROM p)
SELECT {", ".join(["source_file", *RAW_COLUMNS])}, reason FROM r WHERE reason IS NOT NULL"""


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.raw_column_profile(trip_records(spark, tables_dir))


RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT source_file, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM trip_records GROUP BY source_file"
    for c in RAW_COLUMNS
)


def late_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.late_trip_records(trip_records(spark, tables_dir))


LATE_TRIP_RECORDS_SQL = f"""WITH p AS ({_PARSED_SQL})
SELECT source_file, count(*) FILTER (WHERE year(pu) < year) AS before_year,
  count(*) FILTER (WHERE year(pu) > year) AS after_year,
  min(pu) FILTER (WHERE year(pu) <> year) AS earliest, max(pu) FILTER (WHERE year(pu) <> year) AS latest
FROM p WHERE pu IS NOT NULL GROUP BY source_file"""


def duplicate_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_trip_records(trip_records(spark, tables_dir))


DUPLICATE_TRIP_RECORDS_SQL = f"""WITH g AS (
  SELECT {", ".join(["source_file", *RAW_COLUMNS])}, count(*) AS copies FROM trip_records
  GROUP BY ALL HAVING count(*) > 1),
f AS (SELECT source_file, count(*) AS groups, sum(copies - 1) AS extra_rows,
        sum((copies - 1) * CAST(total_amount AS DOUBLE)) AS extra_total FROM g GROUP BY source_file)
SELECT s.source_file, coalesce(f.groups, 0) AS groups, CAST(coalesce(f.extra_rows, 0) AS BIGINT) AS extra_rows,
  f.extra_total
FROM (SELECT DISTINCT source_file FROM trip_records) s LEFT JOIN f USING (source_file)"""


def total_amount_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.total_amount_mismatch(trip_records(spark, tables_dir))


TOTAL_AMOUNT_MISMATCH_SQL = """WITH p AS (
  SELECT source_file, total_amount IS NOT NULL AND fare_amount IS NOT NULL AS checked,
    abs(CAST(total_amount AS DOUBLE) - (coalesce(CAST(fare_amount AS DOUBLE), 0) + coalesce(CAST(extra AS DOUBLE), 0)
      + coalesce(CAST(mta_tax AS DOUBLE), 0) + coalesce(CAST(tip_amount AS DOUBLE), 0)
      + coalesce(CAST(tolls_amount AS DOUBLE), 0) + coalesce(CAST(improvement_surcharge AS DOUBLE), 0)
      + coalesce(CAST(congestion_surcharge AS DOUBLE), 0))) AS gap
  FROM trip_records)
SELECT source_file, count(*) FILTER (WHERE checked) AS checked, count(*) FILTER (WHERE checked AND gap > 0.011) AS mismatched,
  sum(gap) FILTER (WHERE checked AND gap > 0.011) AS gap
FROM p GROUP BY source_file"""


def trip_time_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.trip_time_anomalies(trip_records(spark, tables_dir))


TRIP_TIME_ANOMALIES_SQL = f"""WITH p AS (SELECT source_file, epoch(dof) - epoch(pu) AS secs FROM ({_PARSED_SQL}))
SELECT source_file, count(*) AS parsed, count(*) FILTER (WHERE secs = 0) AS zero_duration,
  count(*) FILTER (WHERE secs < 0) AS negative_duration, count(*) FILTER (WHERE secs > 86400) AS over_one_day
FROM p WHERE secs IS NOT NULL GROUP BY source_file"""


def refund_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.refund_trips(trip_records(spark, tables_dir))


REFUND_TRIPS_SQL = """SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE total_amount < 0) AS refunds,
  coalesce(sum(CAST(total_amount AS DOUBLE)) FILTER (WHERE total_amount < 0), 0) AS refund_total,
  100.0 * count(*) FILTER (WHERE total_amount < 0) / count(*) AS pct_refunds
FROM trip_records GROUP BY source_file"""


def fare_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file year, the approximate 1st percentile of positive effective fares."""
    return floor_of_fares(valid_trips(trip_records(spark, tables_dir)), exact=False)


def fare_floor_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file year, the exact 1st percentile of positive effective fares."""
    return floor_of_fares(valid_trips(trip_records(spark, tables_dir)), exact=True)


FARE_FLOOR_EXACT_SQL = f"""{RULE_STEPS_SQL}
SELECT year, min_fare FROM bounds"""


def trip_outlier_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_bounds(valid_trips(trip_records(spark, tables_dir)), exact=False)


def trip_outlier_bounds_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_bounds(valid_trips(trip_records(spark, tables_dir)), exact=True)


TRIP_OUTLIER_BOUNDS_EXACT_SQL = f"""{RULE_STEPS_SQL},
long AS (
  {" UNION ALL ".join(
      f"SELECT year, '{c}' AS column_name, CASE WHEN CAST({c} AS VARCHAR) NOT IN ('nan', '-nan') "
      f"THEN CAST({c} AS DOUBLE) END AS v FROM valid" for c in BOUNDED_COLUMNS)}
),
r AS (SELECT year, column_name, v,
        count(v) OVER (PARTITION BY year, column_name ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
        count(v) OVER (PARTITION BY year, column_name) AS n
      FROM long)
SELECT year, column_name,
  coalesce(min(v) FILTER (WHERE v IS NOT NULL AND c * 1000 >= 5 * n), 0) AS lo,
  coalesce(min(v) FILTER (WHERE v IS NOT NULL AND c * 1000 >= 995 * n), 'inf'::DOUBLE) AS hi
FROM r GROUP BY year, column_name"""


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.row_outcomes(trip_records(spark, tables_dir), taxi_zones(spark, tables_dir), exact=True)


def vendor_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.vendor_scorecard(_outcomes(spark, tables_dir))


VENDOR_SCORECARD_SQL = f"""{RULE_STEPS_SQL},
v AS (SELECT vendor_id, year, count(*) AS valid_rows FROM valid GROUP BY 1, 2),
k AS (SELECT vendor_id, year, count(*) AS clean_rows FROM trimmed GROUP BY 1, 2),
r AS (SELECT vendor_id, year, count(*) AS raw_rows FROM parsed GROUP BY 1, 2)
SELECT r.vendor_id, r.year, r.raw_rows, coalesce(v.valid_rows, 0) AS valid_rows, coalesce(k.clean_rows, 0) AS clean_rows,
  100.0 * coalesce(k.clean_rows, 0) / r.raw_rows AS pct_clean
FROM r LEFT JOIN v ON v.vendor_id IS NOT DISTINCT FROM r.vendor_id AND v.year = r.year
LEFT JOIN k ON k.vendor_id IS NOT DISTINCT FROM r.vendor_id AND k.year = r.year"""


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.cleaning_funnel(_outcomes(spark, tables_dir))


CLEANING_FUNNEL_SQL = f"""{RULE_STEPS_SQL},
z AS (SELECT CASE WHEN regexp_full_match(trim(LocationID), '[+-]?[0-9]+') THEN try_cast(trim(LocationID) AS SMALLINT) END AS id
      FROM taxi_zones),
zc AS (SELECT id, count(*) AS copies FROM z WHERE id IS NOT NULL GROUP BY id),
counts AS (
  SELECT y.year,
    (SELECT count(*) FROM parsed p WHERE p.year = y.year) AS s1,
    (SELECT count(*) FROM parsed p WHERE p.year = y.year AND year(p.pu) = p.year) AS s2,
    (SELECT count(*) FROM valid p WHERE p.year = y.year) AS s3,
    (SELECT count(*) FROM trimmed p WHERE p.year = y.year) AS s4,
    (SELECT coalesce(sum(coalesce(zc.copies, 1)), 0) FROM trimmed p LEFT JOIN zc ON zc.id = p.pu_location_id
      WHERE p.year = y.year) AS s5,
    (SELECT min_fare FROM bounds b WHERE b.year = y.year) AS floor
  FROM (SELECT DISTINCT year FROM parsed) y),
steps AS (
  SELECT year, 'raw' AS step, 1 AS step_order, s1 AS rows, floor FROM counts
  UNION ALL SELECT year, 'year_filter', 2, s2, floor FROM counts
  UNION ALL SELECT year, 'basic_filters', 3, s3, floor FROM counts
  UNION ALL SELECT year, 'outlier_filter', 4, s4, floor FROM counts
  UNION ALL SELECT year, 'zone_join', 5, s5, floor FROM counts),
l AS (SELECT *, lag(rows) OVER (PARTITION BY year ORDER BY step_order) AS prev FROM steps)
SELECT year, step, CAST(step_order AS INTEGER) AS step_order, CAST(rows AS BIGINT) AS rows,
  CAST(prev - rows AS BIGINT) AS removed,
  CASE WHEN prev <> 0 THEN 100.0 * (prev - rows) / prev END AS pct_removed,
  CASE WHEN step = 'outlier_filter' THEN coalesce(floor, 0) END AS min_fare
FROM l"""
