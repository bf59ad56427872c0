"""Reports on small clean rows built here: empty periods, zero bases, ties and NULL groups."""

from __future__ import annotations

import datetime as dt

import pytest

from tripworks.plans import reports
from tripworks.schema import CLEAN_SCHEMA


def _clean(spark, rows):
    """Made-up clean trips from (pu, do, year, month, total, distance, zone, borough); other columns fixed."""
    out = []
    for pu, do, year, month, total, distance, zone, borough in rows:
        pickup = dt.datetime(year, month, 10, 8, 0)
        out.append((pu, 1, pickup, pickup + dt.timedelta(minutes=20), 1, distance, 1, False, do, 1, total - 5.0,
                    0.0, 0.5, 0.0, 0.0, 0.3, total, 2.5, "Credit Card", borough, zone, "Outer", year, month))
    return spark.createDataFrame(out, CLEAN_SCHEMA)


def test_zone_period_without_trips(spark):
    clean = _clean(spark, [(5, 6, 2022, 3, 20.0, 2.0, "Z5", "B")])
    row = reports.zone_period_metrics(clean, 132, 2022, range(1, 7)).first()
    assert (row["revenue"], row["trips"], row["avg_trip_cost"], row["avg_distance"]) == (0.0, 0, None, None)


def test_compare_periods_with_empty_base(spark):
    clean = _clean(spark, [(132, 6, 2025, 2, 40.0, 10.0, "Air", "B"), (132, 6, 2025, 7, 99.0, 1.0, "Air", "B")])
    rows = {r["metric"]: r for r in reports.compare_periods(clean, 132, 2022, 2025, range(1, 7)).collect()}
    assert list(rows) == ["revenue", "trips", "avg_trip_cost", "avg_distance"]
    assert rows["revenue"]["base"] == 0.0 and rows["revenue"]["current"] == 40.0
    assert rows["revenue"]["pct_change"] is None
    assert rows["trips"]["change"] == 1.0
    assert rows["avg_trip_cost"]["base"] is None and rows["avg_trip_cost"]["current"] == 40.0


def test_compare_periods_change(spark):
    clean = _clean(spark, [(132, 6, 2022, 1, 50.0, 10.0, "Air", "B"), (132, 6, 2025, 1, 75.0, 12.0, "Air", "B")])
    rows = {r["metric"]: r for r in reports.compare_periods(clean, 132, 2022, 2025, [1]).collect()}
    assert rows["revenue"]["change"] == 25.0
    assert rows["revenue"]["pct_change"] == pytest.approx(50.0)
    assert rows["avg_distance"]["pct_change"] == pytest.approx(20.0)


def test_top_zones_keep_ties_and_skip_missing_zones(spark):
    rows = [(1, 2, 2022, 1, 30.0, 1.0, "A", "B"), (2, 2, 2022, 1, 30.0, 1.0, "B", "B"),
            (3, 2, 2022, 1, 10.0, 1.0, "C", "B"), (4, 2, 2022, 1, 99.0, 1.0, None, None)]
    out = sorted((r["Zone"], r["rank"]) for r in reports.top_zones_by_revenue(_clean(spark, rows), 1).collect())
    assert out == [("A", 1), ("B", 1)]


def test_rank_change_needs_the_previous_year(spark):
    rows = [(1, 2, 2022, 1, 30.0, 1.0, "A", "B"), (2, 2, 2022, 1, 20.0, 1.0, "B", "B"),
            (1, 2, 2023, 1, 10.0, 1.0, "A", "B"), (2, 2, 2023, 1, 20.0, 1.0, "B", "B"),
            (1, 2, 2025, 1, 10.0, 1.0, "A", "B")]
    out = {(r["year"], r["Zone"]): (r["rank"], r["prev_rank"], r["rank_change"])
           for r in reports.zone_revenue_rank_change(_clean(spark, rows)).collect()}
    assert out[(2022, "A")] == (1, None, None)
    assert out[(2023, "A")] == (2, 1, -1)
    assert out[(2023, "B")] == (1, 2, 1)
    assert out[(2025, "A")] == (1, None, None)


def test_month_over_month_crosses_the_year_and_skips_gaps(spark):
    rows = [(1, 2, 2022, 12, 40.0, 1.0, "A", "B"), (1, 2, 2023, 1, 50.0, 1.0, "A", "B"),
            (1, 2, 2023, 3, 60.0, 1.0, "A", "B")]
    out = {(r["year"], r["month"]): (r["prev_revenue"], r["change_pct"])
           for r in reports.month_over_month_change(_clean(spark, rows)).collect()}
    assert out[(2023, 1)] == (40.0, pytest.approx(25.0))
    assert out[(2023, 3)] == (None, None)


def test_shares_sum_to_one_hundred_with_a_null_borough(spark):
    rows = [(1, 2, 2022, 1, 30.0, 1.0, "A", "North"), (2, 2, 2022, 1, 10.0, 1.0, "B", None),
            (3, 2, 2022, 2, 60.0, 1.0, "C", "North")]
    out = reports.borough_revenue_share(_clean(spark, rows)).collect()
    assert sum(r["share_pct"] for r in out) == pytest.approx(100.0)
    assert {r["Borough"] for r in out} == {"North", None}


def test_revenue_column_is_a_parameter(spark):
    rows = [(1, 2, 2022, 1, 30.0, 1.0, "A", "B"), (2, 2, 2022, 2, 20.0, 3.0, "B", "B")]
    clean = _clean(spark, rows)
    by_total = reports.annual_metrics(clean).first()
    by_fare = reports.annual_metrics(clean, revenue="fare_amount").first()
    assert by_total["revenue"] == 50.0 and by_fare["revenue"] == 40.0
    assert by_fare["avg_trip_cost"] == 20.0
