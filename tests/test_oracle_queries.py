"""Every job that has a DuckDB statement returns exactly the rows of that statement."""

from __future__ import annotations

import inspect

import pytest

from tripworks.runs import audits, cleaning, ingest, planning, publishing, reports, streams


def _pairs():
    out = []
    for module in (cleaning, reports, planning, audits, ingest, publishing, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if fn.__module__ == module.__name__ and isinstance(sql, str):
                out.append(pytest.param(fn, sql, id=name))
    return out


PAIRS = _pairs()

# The cleaning core, also checked on the table copy with nulls, repeats and duplicate keys.
CORE = {"clean_trips_exact", "clean_trips_documented", "cleaning_funnel", "zone_join_audit",
        "trip_outlier_bounds_exact", "fare_floor_exact", "quarantine_bad_trips", "duplicate_trip_records",
        "raw_column_profile", "read_zone_lookup", "list_landing_files", "unseen_files", "file_load_status", "trips_under_way", "next_pickup_wait",
        "refunded_trip_revenue", "revenue_change_drivers", "like_for_like_trip_cost", "yearly_file_drift"}


def test_every_statement_has_a_job():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_duckdb_small(spark, small, duck, bag, job, sql):
    assert bag(job(spark, small).collect()) == bag(duck(small, sql))


@pytest.mark.parametrize("job,sql", [p for p in PAIRS if p.id in CORE])
def test_matches_duckdb_odd(spark, odd, duck, bag, job, sql):
    assert bag(job(spark, odd).collect()) == bag(duck(odd, sql))
