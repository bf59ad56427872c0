"""Row-level rules of the cleaning job on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripworks.operators.enrich import join_pickup_zone, normalize_store_flag, with_payment_name
from tripworks.operators.outliers import column_bounds, fare_floor, filter_outliers
from tripworks.operators.validation import (
    filter_source_year,
    filter_valid_trips,
    prepare_trips,
    valid_trips,
    with_effective_fare,
)
from tripworks.functions.columns import parse_trip_time, trip_seconds
from tripworks.plans.cleaning import clean_trips
from tripworks.sources.zones import zone_lookup
from rows import trip, trips_frame, zones_frame


def test_file_name_without_year_fails(spark):
    raw = trips_frame(spark, [trip(source_file="taxi_2022.csv")])
    zones = zone_lookup(zones_frame(spark, [("132", "B", "Z", "Airports")]))
    with pytest.raises(Exception, match="no year prefix"):
        clean_trips(raw, zones, exact=True).collect()


@pytest.mark.parametrize("text,expected", [
    ("01/05/2022 12:00:00 AM", dt.datetime(2022, 1, 5, 0, 0)),
    ("01/05/2022 12:00:00 PM", dt.datetime(2022, 1, 5, 12, 0)),
    ("12/31/2022 11:59:59 PM", dt.datetime(2022, 12, 31, 23, 59, 59)),
    ("1/5/2022 1:00:00 AM", None),
    ("02/30/2022 01:00:00 AM", None),
    ("2022-01-05 01:00:00", None),
    ("01/05/2022 01:00:00 am", None),
    ("01/05/2022 00:30:00 AM", None),
    ("01/05/2022 01:00:00 AM ;x0x0", None),
    ("n/a", None),
    ("", None),
    (None, None),
])
def test_time_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_trip_time("t").alias("ts")).first()["ts"] == expected


def test_durations_over_clock_changes_in_any_session_zone(spark):
    # The clocks of New York go forward on 13 March 2022 at 2:00 and back on 6 November 2022 at 2:00.
    trips = [("03/13/2022 01:50:00 AM", "03/13/2022 03:10:00 AM", 4800), ("03/12/2022 11:00:00 PM", "03/13/2022 11:00:00 PM", 86_400),
             ("11/06/2022 12:30:00 AM", "11/06/2022 03:00:00 AM", 9000), ("11/06/2022 01:40:00 AM", "11/06/2022 01:50:00 AM", 600), ("07/01/2022 01:00:00 PM", None, None)]
    rows = spark.createDataFrame(trips, "pickup string, dropoff string, seconds long")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found = rows.select(trip_seconds(parse_trip_time("pickup"), parse_trip_time("dropoff")).alias("found"), "seconds").collect()
            assert [r.found for r in found] == [r.seconds for r in found]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_year_filter_bounds(spark):
    rows = [
        trip(tpep_pickup_datetime="01/01/2022 12:00:00 AM", tpep_dropoff_datetime="01/01/2022 12:30:00 AM"),
        trip(tpep_pickup_datetime="12/31/2022 11:50:00 PM", tpep_dropoff_datetime="01/01/2023 12:20:00 AM"),
        trip(tpep_pickup_datetime="01/01/2023 12:00:00 AM", tpep_dropoff_datetime="01/01/2023 12:30:00 AM"),
        trip(tpep_pickup_datetime="12/31/2021 11:59:59 PM", tpep_dropoff_datetime="01/01/2022 12:30:00 AM"),
        trip(tpep_pickup_datetime=None),
    ]
    kept = filter_source_year(prepare_trips(trips_frame(spark, rows))).collect()
    assert sorted(r["tpep_pickup_datetime"] for r in kept) == [
        dt.datetime(2022, 1, 1, 0, 0), dt.datetime(2022, 12, 31, 23, 50)]


@pytest.mark.parametrize("change", [
    {"trip_distance": 0.0}, {"trip_distance": -1.0}, {"trip_distance": None},
    {"tpep_dropoff_datetime": "03/15/2022 02:05:00 PM"}, {"tpep_dropoff_datetime": "03/15/2022 02:04:00 PM"},
    {"tpep_dropoff_datetime": None},
    {"passenger_count": 0}, {"passenger_count": None},
])
def test_basic_filters_drop(spark, change):
    df = trips_frame(spark, [trip(**change)])
    assert filter_valid_trips(filter_source_year(prepare_trips(df))).count() == 0


def test_basic_filters_keep_nan_distance(spark):
    df = trips_frame(spark, [trip(trip_distance=float("nan"))])
    assert filter_valid_trips(filter_source_year(prepare_trips(df))).count() == 1


def test_effective_fare_null_parts(spark):
    nulls = dict(fare_amount=None, extra=None, mta_tax=None, improvement_surcharge=None, congestion_surcharge=None)
    df = with_effective_fare(trips_frame(spark, [trip(**nulls), trip()]))
    values = sorted(r["effective_fare"] for r in df.collect())
    assert values[0] == 0.0
    assert values[1] == pytest.approx(45.0 + 0.5 + 0.5 + 0.3 + 2.5)


def test_floor_without_positive_fares_is_zero(spark):
    raw = trips_frame(spark, [trip(fare_amount=-5.0, extra=0.0, mta_tax=0.0, improvement_surcharge=0.0,
                                   congestion_surcharge=0.0)])
    for exact in (True, False):
        assert fare_floor(valid_trips(raw), exact).first()["min_fare"] == 0.0


def test_bounds_of_empty_column(spark):
    raw = trips_frame(spark, [trip(tip_amount=None), trip(tip_amount=None, trip_distance=3.0)])
    for exact in (True, False):
        b = {r["column_name"]: (r["lo"], r["hi"]) for r in column_bounds(valid_trips(raw), exact).collect()}
        assert b["tip_amount"] == (0.0, math.inf)
        assert b["trip_distance"] == (3.0, 15.699999809265137)


def test_outlier_filter_edges(spark):
    rows = [
        trip(trip_distance=2.0, total_amount=20.0),            # on both low bounds
        trip(trip_distance=10.0, total_amount=50.0),           # on both high bounds
        trip(trip_distance=5.0, total_amount=30.0, tip_amount=500.0),  # extreme tip, normal total
        trip(trip_distance=5.0, total_amount=None),            # NULL total
        trip(trip_distance=float("nan"), total_amount=30.0),   # NaN distance
        trip(trip_distance=5.0, total_amount=12.0),            # above the total's low bound, under the floor
        trip(trip_distance=10.5, total_amount=30.0),           # above the high distance bound
    ]
    valid = valid_trips(trips_frame(spark, rows))
    bounds = spark.createDataFrame([(2022, 2.0, 10.0, 10.0, 50.0, 20.0)],
                                   "year int, distance_lo double, distance_hi double, total_lo double, "
                                   "total_hi double, min_fare double")
    kept = sorted((r["trip_distance"], r["total_amount"]) for r in filter_outliers(valid, bounds).collect())
    assert kept == [(2.0, 20.0), (5.0, 30.0), (10.0, 50.0)]


def test_payment_names_and_flag(spark):
    rows = [trip(payment_type=0, store_and_fwd_flag="Y"), trip(payment_type=5, store_and_fwd_flag="y"),
            trip(payment_type=6, store_and_fwd_flag=" N"), trip(payment_type=None, store_and_fwd_flag=None)]
    out = normalize_store_flag(with_payment_name(trips_frame(spark, rows))).collect()
    assert [(r["payment_type_name"], r["store_and_fwd_flag"]) for r in out] == [
        ("Unknown", True), ("Voided Trip", False), (None, False), (None, False)]


def test_zone_join_keeps_unmatched_and_repeats_duplicates(spark):
    rows = [trip(pu_location_id=1), trip(pu_location_id=2), trip(pu_location_id=None), trip(pu_location_id=9)]
    zones = zone_lookup(zones_frame(spark, [
        ("1", "North", "One", "Inner"), (" 2 ", "South", "Two", "Outer"), ("2", "South", "Two annex", "Outer"),
        ("x", "Nowhere", "Bad key", None)]))
    out = join_pickup_zone(trips_frame(spark, rows), zones).collect()
    got = sorted(((r["pu_location_id"] or -1), r["Zone"] or "") for r in out)
    assert got == [(-1, ""), (1, "One"), (2, "Two"), (2, "Two annex"), (9, "")]


def test_zone_lookup_bad_key_is_null(spark):
    out = zone_lookup(zones_frame(spark, [("x", "B", "Z", None), ("70000", "B", "Z", None), ("+5", "B", "Z", None)]))
    assert [r["pu_location_id"] for r in out.collect()] == [None, None, 5]


def test_multi_year_run_equals_single_year_runs(spark, small, bag):
    from tripworks.sources.tables import taxi_zones, trip_records

    raw, zones = trip_records(spark, small), taxi_zones(spark, small)
    whole = bag(clean_trips(raw, zones, exact=True).collect())
    names = [r["source_file"] for r in raw.select("source_file").distinct().collect()]
    parts = sum((bag(clean_trips(raw.where(F.col("source_file") == n), zones, exact=True).collect()) for n in names),
                start=bag([]))
    assert whole == parts
