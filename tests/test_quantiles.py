"""Approximate quantiles and distinct counts against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tokenscope.jobs import analytics, inputs
from tokenscope.plans.activity import daily_active_users


def _rank_ok(values: list[int], q: float, got: int) -> bool:
    values = sorted(values)
    n = len(values)
    exact = next(v for v in values if sum(1 for x in values if x <= v) >= q * n)
    rank = sum(1 for x in values if x <= got)
    return got == exact or (q - 0.01) * n <= rank <= (q + 0.01) * n


def test_prompt_length_quantiles(spark, sf001):
    got = analytics.approx_prompt_length_quantiles(spark, sf001).first()
    values = [
        r[0]
        for r in inputs.events(spark, sf001)
        .where((F.col("event_name") == "user_prompt") & F.col("prompt_length").isNotNull())
        .select("prompt_length")
        .collect()
    ]
    assert got["prompts"] == len(values)
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        assert _rank_ok(values, q, got[col])


def test_approximate_distinct_users(spark, sf001):
    approx = {r["day"]: r["approx_users"] for r in analytics.approx_distinct_users_per_day(spark, sf001).collect()}
    exact = {r["day"]: r["active_users"] for r in daily_active_users(inputs.events(spark, sf001)).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        if n < 10:
            assert approx[day] == n
        else:
            assert math.isclose(approx[day], n, rel_tol=0.05)
