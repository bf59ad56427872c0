"""Cleaning jobs: every yearly file cleaned and published under year=Y/month=M."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripworks.config import DEFAULT_CONFIG, STRICT_CONFIG, CleaningConfig
from tripworks.plans.cleaning import clean_trips as clean_plan
from tripworks.session import run_folder
from tripworks.sources.published import file_years, publish_trips, read_published
from tripworks.sources.tables import taxi_zones, trip_records


def clean_and_publish(
    spark: SparkSession, tables_dir: str, label: str, exact: bool, config: CleaningConfig = DEFAULT_CONFIG
) -> str:
    """Cleans every trip file, publishes the result in a new run folder and returns its root."""
    raw = trip_records(spark, tables_dir)
    folder = run_folder(spark, label)
    root = f"{folder}/trips"
    publish_trips(clean_plan(raw, taxi_zones(spark, tables_dir), exact, config), root, file_years(raw))
    return root


def clean_trips_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning job with exact percentiles; returns the published rows read back."""
    return read_published(spark, clean_and_publish(spark, tables_dir, "clean_trips_exact", exact=True))


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning job with approximate percentiles of bounded rank error (the default)."""
    return read_published(spark, clean_and_publish(spark, tables_dir, "clean_trips", exact=False))


def clean_trips_documented(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning job with the stricter rules: no same-zone trips, positive fares only.

    The extra rules apply after the bounds, so they change no percentile.
    """
    return read_published(
        spark, clean_and_publish(spark, tables_dir, "clean_trips_documented", exact=True, config=STRICT_CONFIG)
    )


# DuckDB statement of the cleaning rule with exact percentiles, over the views
# trip_records and taxi_zones: the rows kept before the zone lookup ...
RULE_STEPS_SQL = r"""
WITH parsed AS (
  SELECT *,
    CAST(split_part(source_file, '_', 1) AS INTEGER) AS year,
    CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
         THEN try_strptime(tpep_pickup_datetime, '%m/%d/%Y %I:%M:%S %p') END AS pu,
    CASE WHEN regexp_full_match(tpep_dropoff_datetime, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
         THEN try_strptime(tpep_dropoff_datetime, '%m/%d/%Y %I:%M:%S %p') END AS dof
  FROM trip_records
),
valid AS (
  SELECT *,
    coalesce(CAST(fare_amount AS DOUBLE), 0) + coalesce(CAST(extra AS DOUBLE), 0)
      + coalesce(CAST(mta_tax AS DOUBLE), 0) + coalesce(CAST(improvement_surcharge AS DOUBLE), 0)
      + coalesce(CAST(congestion_surcharge AS DOUBLE), 0) AS ef
  FROM parsed
  WHERE year(pu) = year AND trip_distance > 0 AND epoch(dof) - epoch(pu) > 0 AND passenger_count >= 1
),
measures AS (
  -- NaN is tested on the text form: after a range filter DuckDB may fold isnan() to false.
  SELECT year, 'trip_distance' AS measure,
    CASE WHEN CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan') THEN CAST(trip_distance AS DOUBLE) END AS v
  FROM valid
  UNION ALL SELECT year, 'total_amount',
    CASE WHEN CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') THEN CAST(total_amount AS DOUBLE) END FROM valid
  UNION ALL SELECT year, 'floor', CASE WHEN CAST(ef AS VARCHAR) NOT IN ('nan', '-nan') THEN ef END
  FROM valid WHERE ef > 0
),
ranked AS (
  SELECT year, measure, v,
    count(*) OVER (PARTITION BY year, measure ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
    count(*) OVER (PARTITION BY year, measure) AS n
  FROM measures WHERE v IS NOT NULL
),
pct AS (
  SELECT year, measure,
    min(v) FILTER (WHERE c * 1000 >= 5 * n) AS p_lo,
    min(v) FILTER (WHERE c * 1000 >= 995 * n) AS p_hi,
    min(v) FILTER (WHERE c * 100 >= n) AS p_floor
  FROM ranked GROUP BY year, measure
),
bounds AS (
  SELECT y.year,
    coalesce(d.p_lo, 0) AS d_lo, coalesce(d.p_hi, 'inf'::DOUBLE) AS d_hi,
    coalesce(t.p_lo, 0) AS t_lo, coalesce(t.p_hi, 'inf'::DOUBLE) AS t_hi,
    coalesce(f.p_floor, 0) AS min_fare
  FROM (SELECT DISTINCT year FROM valid) y
  LEFT JOIN pct d ON d.year = y.year AND d.measure = 'trip_distance'
  LEFT JOIN pct t ON t.year = y.year AND t.measure = 'total_amount'
  LEFT JOIN pct f ON f.year = y.year AND f.measure = 'floor'
),
trimmed AS (
  SELECT v.* FROM valid v JOIN bounds b ON v.year = b.year
  WHERE CAST(v.trip_distance AS DOUBLE) BETWEEN b.d_lo AND b.d_hi
    AND CAST(v.total_amount AS DOUBLE) BETWEEN greatest(b.t_lo, b.min_fare) AND b.t_hi
)"""

TRIMMED_TRIPS_EXACT_SQL = RULE_STEPS_SQL + "\nSELECT * FROM trimmed"

# ... and the published clean trips.
CLEAN_TRIPS_EXACT_SQL = RULE_STEPS_SQL + r""",
zones AS (
  SELECT CASE WHEN regexp_full_match(trim(LocationID), '[+-]?[0-9]+')
              THEN try_cast(trim(LocationID) AS SMALLINT) END AS pu_location_id,
         Borough, Zone, service_zone
  FROM taxi_zones
)
SELECT t.pu_location_id, t.vendor_id, t.pu AS tpep_pickup_datetime, t.dof AS tpep_dropoff_datetime,
  t.passenger_count, t.trip_distance, t.rate_code_id,
  coalesce(t.store_and_fwd_flag = 'Y', false) AS store_and_fwd_flag,
  t.do_location_id, t.payment_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount,
  t.improvement_surcharge, t.total_amount, t.congestion_surcharge,
  CASE t.payment_type WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash'
    WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Voided Trip' END AS payment_type_name,
  z.Borough, z.Zone, z.service_zone, t.year, CAST(month(t.pu) AS INTEGER) AS month
FROM trimmed t LEFT JOIN zones z ON t.pu_location_id = z.pu_location_id
"""

# The stricter rules on top of the exact cleaning rule.
CLEAN_TRIPS_DOCUMENTED_SQL = f"""
SELECT * FROM ({CLEAN_TRIPS_EXACT_SQL}) c
WHERE coalesce(c.pu_location_id <> c.do_location_id, true) AND coalesce(c.fare_amount > 0, false)
"""
