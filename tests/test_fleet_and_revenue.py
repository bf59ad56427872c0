"""Fleet, revenue and drift jobs on small rows whose results can be worked out by hand.  All trips are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tripworks.plans.drift import yearly_file_drift
from tripworks.plans.fleet import next_pickup_wait, trips_under_way
from tripworks.plans.revenue import like_for_like_trip_cost, refunded_trip_revenue, revenue_change_drivers
from rows import trip, trips_frame

SPANS = "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, pu_location_id smallint, do_location_id smallint"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def spans(spark, rows):
    return spark.createDataFrame(rows, SPANS)


def test_hours_of_a_trip_over_the_year_end(spark):
    rows = [(at("2022-12-31 23:30:00"), at("2023-01-01 02:15:00"), 1, 2), (at("2022-12-31 23:45:00"), at("2023-01-01 00:00:00"), 1, 2),
            (at("2023-01-01 02:15:00"), at("2023-01-01 02:30:00"), 1, 2)]
    found = sorted((r.hour_start.strftime("%d %H"), r.trips, r.peak, r.avg_trips) for r in trips_under_way(spans(spark, rows)).collect())
    assert found == [("01 00", 1, 1, 1.0), ("01 01", 1, 1, 1.0), ("01 02", 2, 1, 0.5), ("31 23", 2, 2, 0.75)]
    assert trips_under_way(spans(spark, [])).count() == 0


def test_under_way_and_waits_equal_a_plain_count(spark):
    rng = random.Random(2)
    start = at("2023-03-01 00:00:00")
    rows = []
    for _ in range(300):
        pickup = start + dt.timedelta(seconds=rng.choice([rng.randrange(5 * 86400), rng.randrange(100) * 3600]))
        rows.append((pickup, pickup + dt.timedelta(seconds=rng.choice([1, 600, 3600, rng.randrange(1, 200_000)])), rng.choice([1, 2, 3, None]), rng.choice([1, 2, 3, 4, None])))
    rows += rows[:20]
    seconds = [(int(a.timestamp()), int(b.timestamp()), pu, do) for a, b, pu, do in rows]
    hours = {}
    for hour in range(min(a for a, *_ in seconds) // 3600, max(b for _, b, *_ in seconds) // 3600 + 1):
        inside = [(max(a, hour * 3600), min(b, hour * 3600 + 3600)) for a, b, *_ in seconds if a < hour * 3600 + 3600 and b > hour * 3600]
        if inside:
            peak = max(sum(a <= moment < b for a, b in inside) for moment, _ in inside)
            hours[hour] = (len(inside), peak, pytest.approx(sum(b - a for a, b in inside) / 3600))
    found = {int(r.hour_start.timestamp()) // 3600: (r.trips, r.peak, r.avg_trips) for r in trips_under_way(spans(spark, rows)).collect()}
    assert found == hours

    waits = defaultdict(list)
    for _, b, _, do in seconds:
        if do is not None:
            waits[do, b // 3600 % 24].append(min((a - b for a, _, pu, _ in seconds if pu == do and a >= b), default=None))
    expected = {}
    for key, all_waits in waits.items():
        known = sorted(w for w in all_waits if w is not None)
        expected[key] = (len(all_waits), len(known), pytest.approx(sum(known) / len(known)) if known else None, known[(len(known) - 1) // 2] if known else None)
    assert {(r.do_location_id, r.hour): (r.dropoffs, r.followed, r.avg_wait, r.median_wait) for r in next_pickup_wait(spans(spark, rows)).collect()} == expected


def test_refunds_cancel_as_many_trips_as_they_can(spark):
    from tripworks.operators.validation import prepare_trips

    kept = [trip()] * 3 + [trip(total_amount=20.0), trip(vendor_id=None, total_amount=10.0)]
    refunds = [trip(total_amount=-64.35)] * 2 + [trip(total_amount=-20.0)] * 3 + [trip(vendor_id=None, total_amount=-10.0), trip(total_amount=-20.0, do_location_id=1),
                                                                                 trip(total_amount=-20.0, tpep_pickup_datetime="n/a"), trip(source_file="2023_taxi_data.csv", total_amount=-5.0)]
    found = refunded_trip_revenue(trips_frame(spark, kept + refunds), prepare_trips(trips_frame(spark, kept))).collect()
    assert [(r.year, r.trips, r.refunds, r.cancelled) for r in found] == [(2022, 5, 7, 4)]
    assert found[0].cancelled_revenue == pytest.approx(2 * 64.35 + 30) and found[0].net_revenue == pytest.approx(64.35)


MONEY = "pu_location_id smallint, year int, month int, fare_amount float, extra float, mta_tax float, tip_amount float, tolls_amount float, improvement_surcharge float, congestion_surcharge float, total_amount float, rate_code_id tinyint, trip_distance float"


def test_drivers_add_up_to_the_change(spark):
    rng = random.Random(3)
    rows = [(zone, year, rng.randint(1, 8), *(rng.choice([None, 0.0, round(rng.uniform(-1, 40), 2)]) for _ in range(7)), round(rng.uniform(5, 90), 2), 1, 1.0)
            for zone in (1, 2) for year in (2022, 2023, 2025) for _ in range(rng.randint(3, 40))]
    sums = Counter()
    for zone, year, month, *_, total, _, _ in rows:
        sums[zone, year] += round(total * 100) * (month <= 6)
    found = revenue_change_drivers(spark.createDataFrame(rows, MONEY)).collect()
    assert len(found) == 18 and {r.year for r in found} == {2023}
    for zone in (1, 2):
        assert sum(r.amount for r in found if r.pu_location_id == zone) == pytest.approx((sums[zone, 2023] - sums[zone, 2022]) / 100)


def test_changed_mix_alone_leaves_prices_unchanged(spark):
    def rows(year, short, far, factor=1.0):
        return [(7, year, 3, *[0.0] * 7, cost * factor, rate, miles) for n, cost, rate, miles in ((short, 10.0, 1, 1.5), (far, 70.0, None, 17.2)) for _ in range(n)]

    found = {r.year: r for r in like_for_like_trip_cost(spark.createDataFrame(rows(2022, 9, 1) + rows(2023, 2, 8) + rows(2024, 5, 5, 1.25) + [(8, 2024, 1, *[0.0] * 8, 1, 1.0)], MONEY)).collect()}
    assert set(found) == {2023, 2024}
    assert found[2023].price_ratio == pytest.approx(1) and found[2023].cost_ratio == pytest.approx(58 / 16) and found[2023].matched_pct == 100
    assert found[2024].price_ratio == pytest.approx(1.25)


def test_drift_ignores_repeats_and_sees_a_changed_column(spark):
    old = [trip(trip_distance=float(k)) for k in range(1, 11)]
    new = [trip(source_file="2023_taxi_data.csv", trip_distance=float(k), passenger_count=None if k % 2 else 1, tpep_pickup_datetime="2023-01-01") for k in range(6, 16)]
    once, twice = ({r.column_name: (r.missing_pct, r.prev_missing_pct, r.shift) for r in yearly_file_drift(trips_frame(spark, old + rows)).collect()} for rows in (new, new * 2))
    assert once == twice and len(once) == 18
    assert once["trip_distance"] == (0, 0, 0.5) and once["passenger_count"] == (50, 0, 0) and once["tpep_pickup_datetime"] == (100, 0, None)
