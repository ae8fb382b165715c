"""Property checks: the reading rules against a plain-Python statement of them, and laws that
relate queries to each other."""

from __future__ import annotations

import json
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import make_batches
from tokenscope.jobs import inputs
from tokenscope.operators.normalize import normalize_events
from tokenscope.plans import activity

_INT = re.compile(r"^\s*([+-]?[0-9]+)\s*$")
_DEC = re.compile(r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$")


def expected_long(value):
    """The integer reading rule, stated directly over decoded JSON values."""
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, int):
        return value if -(2**63) <= value < 2**63 else None
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value) or abs(value) >= 2**63:
            return None
        return int(value)
    if isinstance(value, str):
        m = _INT.match(value)
        if m:
            n = int(m.group(1))
            return n if -(2**63) <= n < 2**63 else None
    return None


def expected_double(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        v = float(value)
    elif isinstance(value, str) and _DEC.match(value):
        v = float(_DEC.match(value).group(1))
    else:
        return None
    return None if math.isnan(v) or math.isinf(v) else v


ws = st.sampled_from(["", " ", "  ", "\t"])
digits = st.integers(min_value=-(10**20), max_value=10**20).map(str)
texts = st.one_of(
    st.builds(lambda a, d, b: a + d + b, ws, digits, ws),
    st.builds(lambda d: "+" + d.lstrip("-"), digits),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(lambda f: f"{f}"),
    st.sampled_from(["", "n/a", "1_000", "1e3", "true", "false", "nan", "inf", "-0", "0x10", " 7 ", "1.", ".5"]),
)
values = st.one_of(
    texts,
    st.integers(min_value=-(10**20), max_value=10**20),
    st.floats(allow_nan=False, allow_infinity=False, min_value=-1e15, max_value=1e15),
    st.booleans(),
    st.none(),
)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(values, min_size=150, max_size=150))
def test_measures_follow_the_reading_rules(spark, cases):
    # Attribute values made up by the generator.
    events = [
        {"id": str(i), "timestamp": "1", "message": json.dumps({"attributes": {"input_tokens": v, "cost_usd": v}})}
        for i, v in enumerate(cases)
    ]
    got = {int(r["id"]): r for r in normalize_events(make_batches(spark, [{"logEvents": events}])).collect()}
    for i, v in enumerate(cases):
        assert got[i]["input_tokens"] == expected_long(v), v
        want = expected_double(v)
        if want is None:
            assert got[i]["cost_usd"] is None, v
        else:
            assert math.isclose(got[i]["cost_usd"], want, rel_tol=1e-12), v


def test_daily_and_hourly_counts_add_up(spark, sf001):
    events = inputs.events(spark, sf001)
    total = events.count()
    timed = events.where(F.col("ts").isNotNull()).count()
    assert activity.events_per_day(events).agg(F.sum("events")).first()[0] == timed
    assert activity.events_by_hour(events).agg(F.sum("events")).first()[0] == total
    tokens = events.agg(F.sum("total_tokens")).first()[0]
    assert activity.tokens_per_day(events).agg(F.sum("tokens")).first()[0] == tokens
    assert activity.global_metrics(events).first()["total_tokens"] == tokens


def test_results_do_not_depend_on_partitioning(spark, sf001):
    events = inputs.events(spark, sf001)
    before = sorted(tuple(r) for r in activity.daily_active_users(events).collect())
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(tuple(r) for r in activity.daily_active_users(events.repartition(5)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert before == after
