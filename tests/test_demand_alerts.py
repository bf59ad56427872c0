"""Demand alerts over a made-up feed, in one batch and in many."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tripworks.schema import PICKUP_SCHEMA
from tripworks.streaming.alerts import ALERT_SCHEMA, COUNT_SCHEMA, demand_alerts
from tripworks.streaming.sinks import read_batches
from tripworks.streaming.sources import pickup_stream

START = dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc)


def feed():
    """Five weeks of a quiet and a busier zone, with two surges in the last week, a little out of order."""
    rng = random.Random(1)
    pickups = [(hour, zone) for hour in range(5 * 168) for zone, n in ((1, 1), (2, 9)) for _ in range(n)]
    pickups += [(4 * 168 + 30, 1)] * 20 + [(4 * 168 + 31, 1)] * 30 + [(4 * 168 + 60, 2)] * 40 + [(100, 2)] * 200
    seconds = sorted(((hour * 3600 + rng.randrange(3600), zone) for hour, zone in pickups), key=lambda p: p[0] + rng.randrange(1500))
    return [(k, START + dt.timedelta(seconds=second), zone) for k, (second, zone) in enumerate(seconds)]


@pytest.mark.parametrize("files", [1, 7])
def test_each_surge_is_reported_once(spark, tmp_path, files):
    rows = feed()
    rows = [(-1, None, 1), (-2, START, None)] + rows
    late = (-3, START + dt.timedelta(hours=5), 1)
    step = -(-len(rows) // files)
    for k in range(files):
        part = rows[k * step:(k + 1) * step] + ([late] if k == files - 1 > 0 else [])
        spark.createDataFrame(part, PICKUP_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        # The stream stops after every file and goes on from where it was.
        demand_alerts(pickup_stream(spark, f"{tmp_path}/feed", 1), f"{tmp_path}/run").awaitTermination()
    found = sorted((r.pu_location_id, (r.surge_start.replace(tzinfo=dt.timezone.utc) - START).total_seconds() / 3600, r.pickups, r.usual) for r in read_batches(spark, f"{tmp_path}/run/alerts", ALERT_SCHEMA).collect())
    assert found == [(1, 702, 21, 1.0), (2, 732, 49, 9.0)]
    counts = read_batches(spark, f"{tmp_path}/run/counts", COUNT_SCHEMA).collect()
    assert len({(r.pu_location_id, r.hour_start) for r in counts}) == len(counts) == 2 * (5 * 168 - 1)
    assert [r.pickup_id for r in read_batches(spark, f"{tmp_path}/run/late", PICKUP_SCHEMA).collect()] == ([-3] if files > 1 else [])
