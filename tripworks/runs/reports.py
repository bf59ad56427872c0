"""Report jobs over the clean trips of the input tables.

Each job plans the cleaning rule (exact percentiles) and its report as one
lazy DataFrame; nothing is materialised in between.  The DuckDB statements
below each job state the same result over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripworks.plans import reports
from tripworks.plans.cleaning import clean_trips, trimmed_trips
from tripworks.runs.cleaning import CLEAN_TRIPS_EXACT_SQL, TRIMMED_TRIPS_EXACT_SQL
from tripworks.sources.tables import taxi_zones, trip_records

AIRPORT_ZONE = reports.MAIN_AIRPORT_ZONE
FIRST_HALF = list(range(1, 7))

# Every DuckDB statement below reads the exact clean trips as ``clean``.
_WITH_CLEAN = f"WITH clean AS ({CLEAN_TRIPS_EXACT_SQL})"


def exact_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips of every input file, exact percentiles, as a lazy plan."""
    return clean_trips(trip_records(spark, tables_dir), taxi_zones(spark, tables_dir), exact=True)


def annual_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.annual_metrics(exact_clean(spark, tables_dir))


ANNUAL_METRICS_SQL = f"""{_WITH_CLEAN}
SELECT year, sum(CAST(total_amount AS DOUBLE)) AS revenue, count(*) AS trips,
  sum(CAST(total_amount AS DOUBLE)) / count(*) AS avg_trip_cost, avg(CAST(trip_distance AS DOUBLE)) AS avg_distance
FROM clean GROUP BY year"""


def annual_metrics_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.annual_metrics(exact_clean(spark, tables_dir), ["Borough"])


ANNUAL_METRICS_BY_BOROUGH_SQL = f"""{_WITH_CLEAN}
SELECT year, Borough, sum(CAST(total_amount AS DOUBLE)) AS revenue, count(*) AS trips,
  sum(CAST(total_amount AS DOUBLE)) / count(*) AS avg_trip_cost, avg(CAST(trip_distance AS DOUBLE)) AS avg_distance
FROM clean GROUP BY year, Borough"""


def annual_metrics_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.annual_metrics(exact_clean(spark, tables_dir), ["pu_location_id", "Zone"])


ANNUAL_METRICS_BY_ZONE_SQL = f"""{_WITH_CLEAN}
SELECT year, pu_location_id, Zone, sum(CAST(total_amount AS DOUBLE)) AS revenue, count(*) AS trips,
  sum(CAST(total_amount AS DOUBLE)) / count(*) AS avg_trip_cost, avg(CAST(trip_distance AS DOUBLE)) AS avg_distance
FROM clean GROUP BY year, pu_location_id, Zone"""


def zone_period_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main airport zone over January to June 2022."""
    return reports.zone_period_metrics(exact_clean(spark, tables_dir), AIRPORT_ZONE, 2022, FIRST_HALF)


ZONE_PERIOD_METRICS_SQL = f"""{_WITH_CLEAN}
SELECT coalesce(sum(CAST(total_amount AS DOUBLE)), 0) AS revenue, count(*) AS trips,
  CASE WHEN count(*) > 0 THEN coalesce(sum(CAST(total_amount AS DOUBLE)), 0) / count(*) END AS avg_trip_cost,
  avg(CAST(trip_distance AS DOUBLE)) AS avg_distance
FROM clean WHERE pu_location_id = 132 AND year = 2022 AND month BETWEEN 1 AND 6"""


def compare_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main airport zone, January to June, 2022 against 2025."""
    return reports.compare_periods(exact_clean(spark, tables_dir), AIRPORT_ZONE, 2022, 2025, FIRST_HALF)


COMPARE_PERIODS_SQL = f"""{_WITH_CLEAN},
p AS (
  SELECT year, coalesce(sum(CAST(total_amount AS DOUBLE)), 0) AS revenue, CAST(count(*) AS DOUBLE) AS trips,
    avg(CAST(trip_distance AS DOUBLE)) AS avg_distance
  FROM clean WHERE pu_location_id = 132 AND month BETWEEN 1 AND 6 GROUP BY year
),
y AS (
  SELECT coalesce((SELECT revenue FROM p WHERE year = 2022), 0) AS r0, coalesce((SELECT trips FROM p WHERE year = 2022), 0) AS t0,
    (SELECT avg_distance FROM p WHERE year = 2022) AS d0,
    coalesce((SELECT revenue FROM p WHERE year = 2025), 0) AS r1, coalesce((SELECT trips FROM p WHERE year = 2025), 0) AS t1,
    (SELECT avg_distance FROM p WHERE year = 2025) AS d1
),
m AS (
  SELECT 'revenue' AS metric, r0 AS base, r1 AS current FROM y
  UNION ALL SELECT 'trips', t0, t1 FROM y
  UNION ALL SELECT 'avg_trip_cost', CASE WHEN t0 > 0 THEN r0 / t0 END, CASE WHEN t1 > 0 THEN r1 / t1 END FROM y
  UNION ALL SELECT 'avg_distance', d0, d1 FROM y
)
SELECT metric, base, current, current - base AS change,
  CASE WHEN base <> 0 THEN 100.0 * (current - base) / base END AS pct_change
FROM m"""


def top_zones_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_zones_by_revenue(exact_clean(spark, tables_dir), 10)


TOP_ZONES_BY_REVENUE_SQL = f"""{_WITH_CLEAN},
z AS (SELECT year, Zone, sum(CAST(total_amount AS DOUBLE)) AS revenue, count(*) AS trips
      FROM clean WHERE Zone IS NOT NULL GROUP BY year, Zone),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY revenue DESC) AS INTEGER) AS rank FROM z)
SELECT year, Zone, revenue, trips, rank FROM r WHERE rank <= 10"""


def zone_revenue_rank_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.zone_revenue_rank_change(exact_clean(spark, tables_dir))


ZONE_REVENUE_RANK_CHANGE_SQL = f"""{_WITH_CLEAN},
z AS (SELECT year, Zone, sum(CAST(total_amount AS DOUBLE)) AS revenue FROM clean WHERE Zone IS NOT NULL GROUP BY year, Zone),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY revenue DESC) AS INTEGER) AS rank FROM z)
SELECT r.year, r.Zone, r.revenue, r.rank, p.rank AS prev_rank, p.rank - r.rank AS rank_change
FROM r LEFT JOIN r p ON p.Zone = r.Zone AND p.year = r.year - 1"""


def airport_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.zone_monthly_metrics(exact_clean(spark, tables_dir), AIRPORT_ZONE)


AIRPORT_MONTHLY_TREND_SQL = f"""{_WITH_CLEAN}
SELECT year, month, sum(CAST(total_amount AS DOUBLE)) AS revenue, count(*) AS trips,
  sum(CAST(total_amount AS DOUBLE)) / count(*) AS avg_trip_cost, avg(CAST(trip_distance AS DOUBLE)) AS avg_distance
FROM clean WHERE pu_location_id = 132 GROUP BY year, month"""


def airport_trip_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airport_trip_share(exact_clean(spark, tables_dir))


AIRPORT_TRIP_SHARE_SQL = f"""{_WITH_CLEAN}
SELECT year, month, count(*) AS trips, count(*) FILTER (WHERE service_zone = 'Airports') AS airport_trips,
  sum(CAST(total_amount AS DOUBLE)) FILTER (WHERE service_zone = 'Airports') AS airport_revenue,
  100.0 * count(*) FILTER (WHERE service_zone = 'Airports') / count(*) AS share_pct
FROM clean GROUP BY year, month"""


def payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payment_mix(exact_clean(spark, tables_dir))


PAYMENT_MIX_SQL = f"""{_WITH_CLEAN},
g AS (SELECT year, payment_type_name, count(*) AS trips, sum(CAST(total_amount AS DOUBLE)) AS revenue
      FROM clean GROUP BY year, payment_type_name)
SELECT year, payment_type_name, trips, revenue, 100.0 * trips / sum(trips) OVER (PARTITION BY year) AS share_pct FROM g"""


def tip_rate_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tip_rate_by_zone(exact_clean(spark, tables_dir))


TIP_RATE_BY_ZONE_SQL = f"""{_WITH_CLEAN},
g AS (SELECT pu_location_id, count(*) AS card_trips, sum(CAST(tip_amount AS DOUBLE)) AS tips,
        sum(CAST(fare_amount AS DOUBLE)) AS fares FROM clean WHERE payment_type = 1 GROUP BY pu_location_id)
SELECT *, CASE WHEN fares > 0 THEN 100.0 * tips / fares END AS tip_pct FROM g"""


def fare_per_mile_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fare_per_mile_trend(exact_clean(spark, tables_dir))


FARE_PER_MILE_TREND_SQL = f"""{_WITH_CLEAN},
g AS (SELECT year, month, count(*) AS trips, sum(CAST(fare_amount AS DOUBLE)) AS fares,
        sum(CAST(trip_distance AS DOUBLE)) AS miles FROM clean GROUP BY year, month)
SELECT *, CASE WHEN miles <> 0 THEN fares / miles END AS fare_per_mile FROM g"""


def congestion_surcharge_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.congestion_surcharge_coverage(exact_clean(spark, tables_dir))


CONGESTION_SURCHARGE_COVERAGE_SQL = f"""{_WITH_CLEAN}
SELECT year, month, count(*) AS trips, count(*) FILTER (WHERE congestion_surcharge > 0) AS charged,
  count(*) FILTER (WHERE congestion_surcharge = 0) AS zero, count(*) FILTER (WHERE congestion_surcharge IS NULL) AS missing,
  coalesce(sum(CAST(congestion_surcharge AS DOUBLE)), 0) AS charge_total
FROM clean GROUP BY year, month"""


def rate_code_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rate_code_mix(exact_clean(spark, tables_dir))


RATE_CODE_MIX_SQL = f"""{_WITH_CLEAN}
SELECT year, rate_code_id, count(*) AS trips, avg(CAST(total_amount AS DOUBLE)) AS avg_total,
  avg(CAST(fare_amount AS DOUBLE)) AS avg_fare
FROM clean GROUP BY year, rate_code_id"""


def median_fare_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.median_fare_by_zone(exact_clean(spark, tables_dir))


MEDIAN_FARE_BY_ZONE_SQL = f"""{_WITH_CLEAN},
v AS (SELECT year, pu_location_id,
        CASE WHEN CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') THEN CAST(total_amount AS DOUBLE) END AS v
      FROM clean),
r AS (SELECT year, pu_location_id, v,
        count(v) OVER (PARTITION BY year, pu_location_id ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
        count(v) OVER (PARTITION BY year, pu_location_id) AS n
      FROM v)
SELECT year, pu_location_id, count(*) AS trips, min(v) FILTER (WHERE v IS NOT NULL AND c * 2 >= n) AS median_total
FROM r GROUP BY year, pu_location_id"""


def approx_median_fare_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_median_fare_by_zone(exact_clean(spark, tables_dir))


def fare_deciles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fare_deciles_by_year(exact_clean(spark, tables_dir))


FARE_DECILES_BY_YEAR_SQL = f"""{_WITH_CLEAN},
v AS (SELECT year,
        CASE WHEN CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') THEN CAST(fare_amount AS DOUBLE) END AS v
      FROM clean),
r AS (SELECT year, v,
        count(v) OVER (PARTITION BY year ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
        count(v) OVER (PARTITION BY year) AS n
      FROM v),
q AS (SELECT i, CAST(i AS DOUBLE) / 10 AS q FROM range(1, 10) t(i))
SELECT r.year, q.q, min(r.v) FILTER (WHERE r.v IS NOT NULL AND r.c * 10 >= q.i * r.n) AS value
FROM r, q GROUP BY r.year, q.q"""


def distance_fare_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distance_fare_fit(exact_clean(spark, tables_dir))


DISTANCE_FARE_FIT_SQL = f"""{_WITH_CLEAN}
SELECT year, count(*) AS trips,
  CASE WHEN var_pop(CAST(trip_distance AS DOUBLE)) > 0 THEN regr_slope(CAST(fare_amount AS DOUBLE), CAST(trip_distance AS DOUBLE)) END AS slope,
  CASE WHEN var_pop(CAST(trip_distance AS DOUBLE)) > 0 THEN regr_intercept(CAST(fare_amount AS DOUBLE), CAST(trip_distance AS DOUBLE)) END AS intercept,
  CASE WHEN var_pop(CAST(trip_distance AS DOUBLE)) > 0 AND var_pop(CAST(fare_amount AS DOUBLE)) > 0
       THEN power(corr(CAST(fare_amount AS DOUBLE), CAST(trip_distance AS DOUBLE)), 2) END AS r2
FROM clean WHERE fare_amount IS NOT NULL GROUP BY year"""


def rolling_7day_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rolling_7day_trips(exact_clean(spark, tables_dir))


ROLLING_7DAY_TRIPS_SQL = f"""{_WITH_CLEAN},
d AS (SELECT Borough, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips FROM clean GROUP BY 1, 2)
SELECT a.Borough, a.pickup_date, a.trips,
  (SELECT sum(b.trips) FROM d b WHERE b.Borough IS NOT DISTINCT FROM a.Borough
     AND b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date) AS trips_7d
FROM d a"""


def cumulative_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cumulative_monthly_revenue(exact_clean(spark, tables_dir))


CUMULATIVE_MONTHLY_REVENUE_SQL = f"""{_WITH_CLEAN},
m AS (SELECT year, month, sum(CAST(total_amount AS DOUBLE)) AS revenue FROM clean GROUP BY year, month)
SELECT year, month, revenue, sum(revenue) OVER (PARTITION BY year ORDER BY month) AS ytd_revenue FROM m"""


def month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.month_over_month_change(exact_clean(spark, tables_dir))


MONTH_OVER_MONTH_CHANGE_SQL = f"""{_WITH_CLEAN},
m AS (SELECT service_zone, year, month, sum(CAST(total_amount AS DOUBLE)) AS revenue FROM clean GROUP BY 1, 2, 3)
SELECT a.service_zone, a.year, a.month, a.revenue, b.revenue AS prev_revenue,
  CASE WHEN b.revenue <> 0 THEN 100.0 * (a.revenue - b.revenue) / b.revenue END AS change_pct
FROM m a LEFT JOIN m b ON b.service_zone IS NOT DISTINCT FROM a.service_zone
  AND b.year * 12 + b.month = a.year * 12 + a.month - 1"""


def approx_distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_routes(exact_clean(spark, tables_dir))


def daily_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_trip_counts(exact_clean(spark, tables_dir))


DAILY_TRIP_COUNTS_SQL = f"""{_WITH_CLEAN}
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, sum(CAST(total_amount AS DOUBLE)) AS revenue
FROM clean GROUP BY 1"""


def hourly_pickup_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_pickup_profile(exact_clean(spark, tables_dir))


HOURLY_PICKUP_PROFILE_SQL = f"""{_WITH_CLEAN}
SELECT Borough, CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS weekday,
  CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips, avg(CAST(total_amount AS DOUBLE)) AS avg_total
FROM clean GROUP BY 1, 2, 3"""


def origin_destination_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.origin_destination_matrix(exact_clean(spark, tables_dir))


ORIGIN_DESTINATION_MATRIX_SQL = f"""{_WITH_CLEAN}
SELECT year, pu_location_id, do_location_id, count(*) AS trips, avg(CAST(trip_distance AS DOUBLE)) AS avg_distance,
  avg(CAST(total_amount AS DOUBLE)) AS avg_total
FROM clean GROUP BY 1, 2, 3"""


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_routes(exact_clean(spark, tables_dir), 10)


TOP_ROUTES_SQL = f"""{_WITH_CLEAN},
g AS (SELECT year, pu_location_id, do_location_id, count(*) AS trips FROM clean
      WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY trips DESC) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= 10"""


def dropoff_borough_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dropoff_borough_flows(exact_clean(spark, tables_dir), taxi_zones(spark, tables_dir))


DROPOFF_BOROUGH_FLOWS_SQL = f"""{_WITH_CLEAN},
z AS (SELECT CASE WHEN regexp_full_match(trim(LocationID), '[+-]?[0-9]+') THEN try_cast(trim(LocationID) AS SMALLINT) END AS id,
        Borough FROM taxi_zones)
SELECT c.year, c.Borough AS pu_borough, z.Borough AS do_borough, count(*) AS trips
FROM clean c LEFT JOIN z ON z.id = c.do_location_id GROUP BY 1, 2, 3"""


def busiest_hours_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.busiest_hours_by_zone(exact_clean(spark, tables_dir), 3)


BUSIEST_HOURS_BY_ZONE_SQL = f"""{_WITH_CLEAN},
g AS (SELECT pu_location_id, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips FROM clean
      WHERE pu_location_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY pu_location_id ORDER BY trips DESC) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= 3"""


def average_speed_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.average_speed_by_hour(exact_clean(spark, tables_dir))


AVERAGE_SPEED_BY_HOUR_SQL = f"""{_WITH_CLEAN},
g AS (SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
        sum(CAST(trip_distance AS DOUBLE)) AS miles,
        sum(CAST(epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime) AS DOUBLE)) / 3600.0 AS hours
      FROM clean GROUP BY 1)
SELECT *, CASE WHEN hours <> 0 THEN miles / hours END AS mph FROM g"""


def trip_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trip_duration_histogram(exact_clean(spark, tables_dir))


TRIP_DURATION_HISTOGRAM_SQL = f"""{_WITH_CLEAN}
SELECT year, CAST(5 * floor((epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 300) AS INTEGER)
  AS bucket_start_minute, count(*) AS trips
FROM clean GROUP BY 1, 2"""


def passenger_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.passenger_count_distribution(exact_clean(spark, tables_dir))


PASSENGER_COUNT_DISTRIBUTION_SQL = f"""{_WITH_CLEAN},
g AS (SELECT year, passenger_count, count(*) AS trips FROM clean GROUP BY 1, 2)
SELECT *, 100.0 * trips / sum(trips) OVER (PARTITION BY year) AS share_pct FROM g"""


def monthly_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_zone_revenue(exact_clean(spark, tables_dir))


MONTHLY_ZONE_REVENUE_SQL = f"""{_WITH_CLEAN}
SELECT year, month, pu_location_id, count(*) AS trips, sum(CAST(total_amount AS DOUBLE)) AS revenue,
  sum(CAST(tip_amount AS DOUBLE)) AS tips
FROM clean GROUP BY 1, 2, 3"""


def borough_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.borough_revenue_share(exact_clean(spark, tables_dir))


BOROUGH_REVENUE_SHARE_SQL = f"""{_WITH_CLEAN},
g AS (SELECT year, Borough, sum(CAST(total_amount AS DOUBLE)) AS revenue FROM clean GROUP BY 1, 2)
SELECT *, 100.0 * revenue / sum(revenue) OVER (PARTITION BY year) AS share_pct FROM g"""


def yoy_zone_revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yoy_zone_revenue_growth(exact_clean(spark, tables_dir), FIRST_HALF)


YOY_ZONE_REVENUE_GROWTH_SQL = f"""{_WITH_CLEAN},
g AS (SELECT pu_location_id, year, sum(CAST(total_amount AS DOUBLE)) AS h1_revenue FROM clean
      WHERE pu_location_id IS NOT NULL AND month BETWEEN 1 AND 6 GROUP BY 1, 2)
SELECT a.pu_location_id, a.year, a.h1_revenue, b.h1_revenue AS prev_h1_revenue,
  CASE WHEN b.h1_revenue <> 0 THEN 100.0 * (a.h1_revenue - b.h1_revenue) / b.h1_revenue END AS change_pct
FROM g a LEFT JOIN g b ON b.pu_location_id = a.pu_location_id AND b.year = a.year - 1"""


def same_zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.same_zone_trips(exact_clean(spark, tables_dir))


SAME_ZONE_TRIPS_SQL = f"""{_WITH_CLEAN}
SELECT year, count(*) AS trips, count(*) FILTER (WHERE pu_location_id = do_location_id) AS same_zone,
  sum(CAST(total_amount AS DOUBLE)) FILTER (WHERE pu_location_id = do_location_id) AS same_zone_revenue,
  100.0 * count(*) FILTER (WHERE pu_location_id = do_location_id) / count(*) AS pct_same_zone
FROM clean GROUP BY year"""


def store_forward_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.store_forward_rate(exact_clean(spark, tables_dir))


STORE_FORWARD_RATE_SQL = f"""{_WITH_CLEAN}
SELECT vendor_id, year, count(*) AS trips, count(*) FILTER (WHERE store_and_fwd_flag) AS stored,
  100.0 * count(*) FILTER (WHERE store_and_fwd_flag) / count(*) AS pct_stored
FROM clean GROUP BY 1, 2"""


def _trimmed_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trimmed_trips(trip_records(spark, tables_dir), exact=True)


def unmatched_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unmatched_pickup_zones(_trimmed_exact(spark, tables_dir), taxi_zones(spark, tables_dir))


UNMATCHED_PICKUP_ZONES_SQL = f"""WITH t AS ({TRIMMED_TRIPS_EXACT_SQL}),
k AS (SELECT try_cast(trim(LocationID) AS SMALLINT) AS id FROM taxi_zones
      WHERE regexp_full_match(trim(LocationID), '[+-]?[0-9]+'))
SELECT pu_location_id, count(*) AS trips, sum(CAST(total_amount AS DOUBLE)) AS revenue
FROM t WHERE pu_location_id IS NULL OR pu_location_id NOT IN (SELECT id FROM k WHERE id IS NOT NULL)
GROUP BY pu_location_id"""


def zone_join_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.zone_join_audit(_trimmed_exact(spark, tables_dir), taxi_zones(spark, tables_dir))


ZONE_JOIN_AUDIT_SQL = f"""WITH t AS ({TRIMMED_TRIPS_EXACT_SQL}),
z AS (SELECT CASE WHEN regexp_full_match(trim(LocationID), '[+-]?[0-9]+') THEN try_cast(trim(LocationID) AS SMALLINT) END AS id
      FROM taxi_zones),
k AS (SELECT id, count(*) AS copies FROM z WHERE id IS NOT NULL GROUP BY id),
j AS (SELECT t.pu_location_id, k.copies FROM t LEFT JOIN k ON k.id = t.pu_location_id)
SELECT count(*) AS rows_before, CAST(sum(coalesce(copies, 1)) AS BIGINT) AS rows_after,
  count(*) FILTER (WHERE copies IS NULL) AS unmatched,
  (SELECT count(*) FROM k WHERE copies > 1) AS duplicate_keys,
  CAST(sum(coalesce(copies, 1)) AS BIGINT) - count(*) AS multiplied
FROM j"""


def tip_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tip_rate_by_hour(exact_clean(spark, tables_dir))


TIP_RATE_BY_HOUR_SQL = f"""{_WITH_CLEAN},
g AS (SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS card_trips,
        sum(CAST(tip_amount AS DOUBLE)) AS tips, sum(CAST(fare_amount AS DOUBLE)) AS fares
      FROM clean WHERE payment_type = 1 GROUP BY 1)
SELECT *, CASE WHEN fares > 0 THEN 100.0 * tips / fares END AS tip_pct FROM g"""


def flat_fare_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.flat_fare_consistency(exact_clean(spark, tables_dir))


FLAT_FARE_CONSISTENCY_SQL = f"""{_WITH_CLEAN},
f AS (SELECT year, CAST(fare_amount AS DOUBLE) AS fare, count(*) AS n FROM clean
      WHERE rate_code_id = 2 AND fare_amount IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY n DESC, fare) AS pos FROM f)
SELECT year, sum(n) AS trips, count(*) AS distinct_fares, max(fare) FILTER (WHERE pos = 1) AS common_fare,
  100.0 * max(n) FILTER (WHERE pos = 1) / sum(n) AS common_share_pct
FROM r GROUP BY year"""
