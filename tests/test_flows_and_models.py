"""Graph scores against a direct power iteration, and the learned models' quality."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripworks.plans import flows
from tripworks.runs.reports import exact_clean


def _power_iteration(nodes, edges, damping=0.85, tol=1e-12):
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[index[a], index[b]] += c
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    while True:
        flow = np.zeros(n)
        has_out = out > 0
        flow += (s[has_out, None] * w[has_out] / out[has_out, None]).sum(axis=0)
        new = (1 - damping) / n + damping * (flow + s[~has_out].sum() / n)
        if np.abs(new - s).sum() < tol:
            return dict(zip(nodes, new))
        s = new


def test_zone_flow_rank_matches_power_iteration(spark, small):
    clean = exact_clean(spark, small)
    got = {r["location_id"]: r["score"] for r in flows.zone_flow_rank(clean).collect()}
    pairs = flows.zone_pairs(clean)
    edges = [(r["src"], r["dst"], r["w"]) for r in flows.flow_edges(pairs).collect()]
    nodes = sorted(r["node"] for r in flows.flow_nodes(pairs).collect())
    expected = _power_iteration(nodes, edges)
    assert set(got) == set(expected)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_zone_flow_rank_with_a_dead_end(spark):
    # Made-up trips: zone 3 has arrivals only.
    rows = [(1, 2), (2, 1), (1, 3), (2, 3), (3, 3), (None, 1)]
    clean = spark.createDataFrame(rows, "pu_location_id smallint, do_location_id smallint")
    clean = clean.where(~((F.col("pu_location_id") == 3) & (F.col("do_location_id") == 3)))
    got = {r["location_id"]: r["score"] for r in flows.zone_flow_rank(clean).collect()}
    expected = _power_iteration([1, 2, 3], [(1, 2, 1), (2, 1, 1), (1, 3, 1), (2, 3, 1)])
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


@pytest.fixture(scope="module")
def medium(data_root):
    return f"{data_root}/sf0.01"
