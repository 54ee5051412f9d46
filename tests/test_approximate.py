"""Approximate reports against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from flowmart.functions.times import day_key
from flowmart.operators import normalize
from flowmart.plans import reports, sessions
from flowmart.sources import tables


def test_distinct_subscribers_within_five_percent(spark, sf001):
    approx = {(r.day, r.idPSX): r.subscribers for r in reports.approx_distinct_subscribers(spark, sf001).collect()}
    parsed = normalize.parse_staging_times(tables.staging(spark, sf001)).where(F.col("start_ts").isNotNull())
    exact = {(r.day, r.idPSX): r.n for r in parsed.groupBy(day_key("created_at").alias("day"), "idPSX")
             .agg(F.count_distinct("idSubscriber").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, (key, approx[key], n)


def test_duration_quantiles_within_rank_window(spark, sf001):
    got = {r.idPSX: r for r in reports.approx_session_duration_quantiles(spark, sf001).collect()}
    closed = sessions.closed_sessions(spark, sf001).select("idPSX", "duration").collect()
    per_switch: dict[int, list[int]] = {}
    for r in closed:
        per_switch.setdefault(r.idPSX, []).append(r.duration)
    assert got.keys() == per_switch.keys()
    for psx, values in per_switch.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= getattr(got[psx], name) <= values[hi - 1], (psx, name)
