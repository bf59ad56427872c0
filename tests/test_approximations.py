"""Approximate results stay within their stated error of the exact ones."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripworks.operators.outliers import column_bounds, fare_floor
from tripworks.operators.percentiles import approx_percentiles, exact_percentiles, quantile_label
from tripworks.operators.validation import valid_trips
from tripworks.plans import reports
from tripworks.runs.reports import exact_clean
from tripworks.sources.tables import trip_records


def _exact(values, q):
    xs = sorted(v for v in values if v is not None and v == v)
    for i, x in enumerate(xs):
        if (i + 1) * 1_000_000 >= round(q * 1_000_000) * len(xs):
            return x
    return None


def test_exact_percentiles_against_sorting(spark):
    rnd = random.Random(5)
    rows = []
    for g in range(3):
        for _ in range(500 + 100 * g):
            v = rnd.choice([None, float("nan"), round(rnd.gauss(10, 3), 1), float(rnd.randint(0, 5))])
            rows.append((g, v))
    df = spark.createDataFrame(rows, "g int, v double")
    qs = [0.005, 0.01, 0.1, 0.5, 0.9, 0.995, 1.0]
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], {"v": F.col("v")}, qs).collect()}
    for g in range(3):
        values = [v for gg, v in rows if gg == g]
        for q in qs:
            assert got[g][quantile_label(q)] == _exact(values, q)


def _rank_ok(values, got, q, tolerance):
    xs = sorted(v for v in values if v is not None and v == v)
    n = len(xs)
    target = next(i for i, x in enumerate(xs) if (i + 1) * 1_000_000 >= round(q * 1_000_000) * n)
    ranks = [i for i, x in enumerate(xs) if x == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tolerance * n + 1


def test_approx_percentiles_rank_error(spark):
    rnd = random.Random(7)
    rows = [(g, rnd.random() * 100) for g in range(2) for _ in range(20_000)]
    df = spark.createDataFrame(rows, "g int, v double").repartition(7)
    qs = [0.005, 0.5, 0.995]
    got = {r["g"]: r for r in approx_percentiles(df, ["g"], {"v": F.col("v")}, qs, 10_000).collect()}
    for g in range(2):
        values = [v for gg, v in rows if gg == g]
        for q in qs:
            assert _rank_ok(values, got[g][quantile_label(q)], q, 0.001)


def test_approx_bounds_and_floor_within_budget(spark, small):
    valid = valid_trips(trip_records(spark, small))
    pdf = valid.select("year", "trip_distance", "total_amount", "effective_fare").toPandas()
    approx = {(r["year"], r["column_name"]): r for r in column_bounds(valid, exact=False).collect()}
    for (year, column), r in approx.items():
        if column not in ("trip_distance", "total_amount"):
            continue
        values = [float(v) for v in pdf[pdf.year == year][column]]
        assert _rank_ok(values, r["lo"], 0.005, 0.001)
        assert _rank_ok(values, r["hi"], 0.995, 0.001)
    for r in fare_floor(valid, exact=False).collect():
        values = [v for v in pdf[pdf.year == r["year"]]["effective_fare"] if v > 0]
        assert _rank_ok(values, r["min_fare"], 0.01, 0.001)


def test_approx_distinct_routes_within_five_percent(spark, small):
    clean = exact_clean(spark, small)
    got = {(r["year"], r["month"]): r["routes"] for r in reports.approx_distinct_routes(clean).collect()}
    exact = clean.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull()).groupBy(
        "year", "month").agg(F.countDistinct("pu_location_id", "do_location_id").alias("n")).collect()
    for r in exact:
        assert got[(r["year"], r["month"])] == pytest.approx(r["n"], rel=0.05)


def test_approx_median_rank_error(spark, small):
    clean = exact_clean(spark, small)
    pdf = clean.select("year", "pu_location_id", "total_amount").toPandas()
    for r in reports.approx_median_fare_by_zone(clean).collect():
        sel = pdf[(pdf.year == r["year"]) & (pdf.pu_location_id.isna() if r["pu_location_id"] is None
                                            else pdf.pu_location_id == r["pu_location_id"])]
        assert len(sel) == r["trips"]
        assert _rank_ok([float(v) for v in sel.total_amount], r["median_total"], 0.5, 0.001)


def test_approximate_cleaning_differs_only_between_bounds(spark, small, bag):
    """Rows of the sketch-based job differ from the exact job's only between the two sets of bounds."""
    from tripworks.operators.outliers import trim_bounds
    from tripworks.plans.cleaning import clean_trips
    from tripworks.sources.tables import taxi_zones

    raw, zones = trip_records(spark, small), taxi_zones(spark, small)
    exact_rows, approx_rows = bag(clean_trips(raw, zones, exact=True).collect()), bag(
        clean_trips(raw, zones, exact=False).collect())
    valid = valid_trips(raw)
    b_exact = {r["year"]: r for r in trim_bounds(valid, True).collect()}
    b_approx = {r["year"]: r for r in trim_bounds(valid, False).collect()}
    columns = clean_trips(raw, zones, exact=True).columns
    i_year, i_dist, i_total = columns.index("year"), columns.index("trip_distance"), columns.index("total_amount")

    def between(v, a, b):
        return min(a, b) <= v <= max(a, b)

    for row in ((exact_rows - approx_rows) + (approx_rows - exact_rows)).elements():
        e, a = b_exact[row[i_year]], b_approx[row[i_year]]
        d, t = float(row[i_dist]), float(row[i_total])
        lo_e, lo_a = max(e["total_lo"], e["min_fare"]), max(a["total_lo"], a["min_fare"])
        assert (between(d, e["distance_lo"], a["distance_lo"]) or between(d, e["distance_hi"], a["distance_hi"])
                or between(t, lo_e, lo_a) or between(t, e["total_hi"], a["total_hi"]))


_values = st.one_of(st.none(), st.just(float("nan")), st.just(-0.0), st.just(0.0),
                    st.floats(min_value=-1000, max_value=1000, allow_nan=False).map(lambda v: round(v, 2)))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(0, 2), _values), min_size=1, max_size=60),
       q=st.sampled_from([0.005, 0.01, 0.25, 0.5, 0.995, 1.0]))
def test_exact_percentiles_property(spark, rows, q):
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], {"v": F.col("v")}, [q]).collect()}
    assert set(got) == {g for g, _ in rows}
    for g in got:
        values = [v for gg, v in rows if gg == g]
        expected = _exact([0.0 if v == 0 else v for v in values], q)
        assert got[g][quantile_label(q)] == expected
        assert got[g]["rows"] == len(values)
