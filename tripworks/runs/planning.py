"""Jobs for fleet and price planning over the exact clean trips, each with its DuckDB statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripworks.plans import drift, fleet, revenue
from tripworks.plans.cleaning import trimmed_trips
from tripworks.runs.cleaning import CLEAN_TRIPS_EXACT_SQL, RULE_STEPS_SQL
from tripworks.runs.reports import exact_clean
from tripworks.schema import RAW_TRIP_FIELDS
from tripworks.sources.tables import trip_records


def _trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trimmed_trips(trip_records(spark, tables_dir), exact=True)


def trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, peak and average number of trips under way per clock hour."""
    return fleet.trips_under_way(_trimmed(spark, tables_dir))


TRIPS_UNDER_WAY_SQL = RULE_STEPS_SQL + r""",
spans AS (SELECT pu, dof, unnest(generate_series(date_trunc('hour', pu), dof - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS h FROM trimmed),
parts AS (SELECT h, greatest(pu, h) AS a, least(dof, h + INTERVAL 1 HOUR) AS b FROM spans),
moments AS (SELECT h, a AS t, 1 AS d FROM parts UNION ALL SELECT h, b, -1 FROM parts),
running AS (SELECT h, sum(d) OVER (PARTITION BY h ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM moments),
peaks AS (SELECT h, max(n) AS peak FROM running GROUP BY h)
SELECT p.h AS hour_start, count(*) AS trips, any_value(k.peak) AS peak, sum(epoch(p.b) - epoch(p.a)) / 3600 AS avg_trips
FROM parts p JOIN peaks k ON p.h = k.h GROUP BY p.h"""


def next_pickup_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from a drop-off to the next pickup in its zone, per zone and hour."""
    return fleet.next_pickup_wait(_trimmed(spark, tables_dir))


NEXT_PICKUP_WAIT_SQL = RULE_STEPS_SQL + r""",
starts AS (SELECT DISTINCT pu_location_id AS z, epoch(pu)::BIGINT AS s FROM trimmed WHERE pu_location_id IS NOT NULL),
ends AS (SELECT do_location_id AS z, epoch(dof)::BIGINT AS s, hour(dof) AS hour FROM trimmed WHERE do_location_id IS NOT NULL),
waits AS (SELECT e.z, e.hour, n.s - e.s AS wait FROM ends e ASOF LEFT JOIN starts n ON e.z = n.z AND e.s <= n.s)
SELECT z AS do_location_id, CAST(hour AS INTEGER) AS hour, count(*) AS dropoffs, count(wait) AS followed, avg(wait) AS avg_wait,
  quantile_disc(wait, 0.5) AS median_wait
FROM waits GROUP BY 1, 2"""


def refunded_trip_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly revenue with and without trips that were refunded."""
    return revenue.refunded_trip_revenue(trip_records(spark, tables_dir), _trimmed(spark, tables_dir))


_REFUND_KEY = "source_file, vendor_id, pu, dof, trip_distance, pu_location_id, do_location_id"

REFUNDED_TRIP_REVENUE_SQL = RULE_STEPS_SQL + f""",
refunds AS (SELECT year, {_REFUND_KEY}, -total_amount AS amount,
    row_number() OVER (PARTITION BY {_REFUND_KEY}, total_amount) AS k
  FROM parsed WHERE total_amount < 0 AND pu IS NOT NULL AND dof IS NOT NULL),
numbered AS (SELECT year, {_REFUND_KEY}, total_amount AS amount,
    row_number() OVER (PARTITION BY {_REFUND_KEY}, total_amount) AS k FROM trimmed),
kept AS (SELECT n.year, n.amount, r.k IS NOT NULL AS gone FROM numbered n LEFT JOIN refunds r ON n.k = r.k AND n.amount = r.amount
  AND {' AND '.join(f'n.{c} IS NOT DISTINCT FROM r.{c}' for c in _REFUND_KEY.split(', '))}),
counted AS (SELECT year, count(*) AS refunds FROM refunds GROUP BY year)
SELECT k.year, count(*) AS trips, sum(CAST(amount AS DOUBLE)) AS revenue, coalesce(any_value(c.refunds), 0) AS refunds,
  count(*) FILTER (WHERE gone) AS cancelled, coalesce(sum(CAST(amount AS DOUBLE)) FILTER (WHERE gone), 0) AS cancelled_revenue,
  sum(CAST(amount AS DOUBLE)) - coalesce(sum(CAST(amount AS DOUBLE)) FILTER (WHERE gone), 0) AS net_revenue
FROM kept k LEFT JOIN counted c ON k.year = c.year GROUP BY k.year"""


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each zone's first-half revenue changed from the year before."""
    return revenue.revenue_change_drivers(exact_clean(spark, tables_dir))


_PARTS = revenue.CHARGE_PARTS
_OTHER = " - ".join(["total_amount", *_PARTS])

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_EXACT_SQL}),
s AS (SELECT pu_location_id, year, count(*) AS n,
    {', '.join(f'sum(coalesce(CAST(round(CAST({c} AS DOUBLE) * 100) AS BIGINT), 0))::DOUBLE AS {c}' for c in ['total_amount', *_PARTS])}
  FROM clean WHERE month <= 6 AND pu_location_id IS NOT NULL GROUP BY 1, 2),
o AS (SELECT *, {_OTHER} AS other FROM s),
d AS (
  SELECT b.pu_location_id, b.year, 'trips' AS driver, (b.n - a.n) * a.total_amount / a.n / 100 AS amount, a.total_amount / 100 AS old
  FROM o a JOIN o b ON a.pu_location_id = b.pu_location_id AND a.year = b.year - 1
  {''.join(f"UNION ALL SELECT b.pu_location_id, b.year, '{c}', (b.{c} - b.n * a.{c} / a.n) / 100, a.total_amount / 100 FROM o a JOIN o b ON a.pu_location_id = b.pu_location_id AND a.year = b.year - 1 " for c in [*_PARTS, 'other'])}
)
SELECT pu_location_id, year, driver, CASE WHEN abs(amount) < 0.00001 THEN 0 ELSE amount END AS amount,
  CASE WHEN old <> 0 THEN 100 * CASE WHEN abs(amount) < 0.00001 THEN 0 ELSE amount END / old END AS pct
FROM d"""


def like_for_like_trip_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price change of the same kind of trip per zone and year."""
    return revenue.like_for_like_trip_cost(_trimmed(spark, tables_dir))


LIKE_FOR_LIKE_TRIP_COST_SQL = RULE_STEPS_SQL + r""",
k AS (SELECT pu_location_id AS z, year, rate_code_id AS rate, floor(CAST(trip_distance AS DOUBLE)) AS miles, count(*) AS n, avg(CAST(total_amount AS DOUBLE)) AS c
  FROM trimmed WHERE month(pu) <= 6 AND pu_location_id IS NOT NULL GROUP BY ALL),
y AS (SELECT z, year, sum(n) AS n, sum(n * c) / sum(n) AS c FROM k GROUP BY ALL),
m AS (SELECT b.z, b.year, sum(b.n) AS n, sum(a.n * b.c) AS p, sum(b.n * b.c) AS q, sum(a.n * a.c) AS r, sum(b.n * a.c) AS s
  FROM k a JOIN k b ON a.z = b.z AND a.year = b.year - 1 AND a.miles = b.miles AND a.rate IS NOT DISTINCT FROM b.rate GROUP BY ALL)
SELECT b.z AS pu_location_id, b.year, CAST(b.n AS BIGINT) AS trips, b.c / nullif(a.c, 0) AS cost_ratio, sqrt(m.p * m.q / nullif(m.r * m.s, 0)) AS price_ratio,
  coalesce(100 * m.n / b.n, 0) AS matched_pct
FROM y a JOIN y b ON a.z = b.z AND a.year = b.year - 1 LEFT JOIN m ON m.z = b.z AND m.year = b.year"""


def yearly_file_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values and shifted distributions of each raw column against the year before."""
    return drift.yearly_file_drift(trip_records(spark, tables_dir))


def _drift_column(name: str, kind: str) -> str:
    if kind == "string":
        parsed = {"tpep_pickup_datetime": "pu", "tpep_dropoff_datetime": "dof"}.get(name, name)
        return f"SELECT year, '{name}' AS c, true AS is_text, CASE WHEN {parsed} IS NOT NULL THEN 0.0::DOUBLE END AS v FROM parsed"
    return f"SELECT year, '{name}' AS c, false AS is_text, CASE WHEN CAST({name} AS VARCHAR) NOT IN ('nan', '-nan') THEN CAST({name} AS DOUBLE) END AS v FROM parsed"


YEARLY_FILE_DRIFT_SQL = RULE_STEPS_SQL + f""",
long AS ({' UNION ALL '.join(_drift_column(f.name, f.dataType.typeName()) for f in RAW_TRIP_FIELDS)}),
totals AS (SELECT year, c, any_value(is_text) AS is_text, count(*) AS n, count(v) AS known FROM long GROUP BY ALL),
pairs AS (SELECT b.year, b.c, b.is_text, 100 * (1 - b.known / b.n) AS missing_pct, 100 * (1 - a.known / a.n) AS prev_missing_pct, a.known AS then_n, b.known AS now_n
  FROM totals a JOIN totals b ON a.c = b.c AND a.year = b.year - 1),
points AS (SELECT year, c, v, 1 AS now, 0 AS old FROM long WHERE v IS NOT NULL UNION ALL SELECT year + 1, c, v, 0, 1 FROM long WHERE v IS NOT NULL),
steps AS (SELECT year, c, sum(now) OVER w AS now_upto, sum(old) OVER w AS then_upto FROM points
  WINDOW w AS (PARTITION BY year, c ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT p.year, p.c AS column_name, any_value(missing_pct), any_value(prev_missing_pct),
  CASE WHEN NOT any_value(is_text) THEN max(abs(now_upto / nullif(now_n, 0) - then_upto / nullif(then_n, 0))) END AS shift
FROM pairs p LEFT JOIN steps s ON p.year = s.year AND p.c = s.c GROUP BY p.year, p.c"""
