"""Busiest minutes and monthly bills against plain Python, on events made up for the tests."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from tokenscope.plans import billing

SCHEMA = ("id string, ts timestamp_ntz, event_name string, organization_id string, total_tokens long, user_email string, "
          "user_account_uuid string, user_practice string, cost_usd double")


def test_peaks_match_a_look_at_every_window(spark):
    pick, rows = random.Random(2), []
    for i in range(900):
        # Around midnight, where slices meet; many requests share a time.
        ts = datetime(2026, 3, 31, 23, 55) + timedelta(seconds=pick.randrange(0, 600), microseconds=pick.choice([0, 0, 1, 999_999]))
        rows.append((str(i), ts, "api_request", pick.choice(["a", "a", "b"]), pick.randrange(50), None, None, None, None))
    rows += [("z", datetime(1969, 12, 31, 23, 59, 59), "api_request", "old", 2**63 - 1, None, None, None, None),
             ("y", datetime(1970, 1, 1), "api_request", "old", 5, None, None, None, None),
             ("x", None, "api_request", "b", 9, None, None, None, None), ("w", rows[0][1], "api_error", "b", 9, None, None, None, None)]
    expected = set()
    for org in ("a", "b", "old"):
        own = [r for r in rows if r[3] == org and r[1] and r[2] == "api_request"]
        loads = []
        for r in own:
            inside = [x for x in own if r[1] - timedelta(seconds=60) < x[1] <= r[1]]
            loads.append((len(inside), min(sum(x[4] for x in inside), 2**63 - 1 if org != "old" else 2**70), r[1]))
        (n, _, at), (_, tokens, when) = (min(loads, key=lambda x, i=i: (-x[i], x[2])) for i in (0, 1))
        expected.add((org, n, at, min(tokens, 2**63 - 1), when))
    found = billing.peak_request_load(spark.createDataFrame(rows + rows[:300], SCHEMA)).collect()
    assert set(map(tuple, found)) == expected


def test_every_request_is_billed_once(spark):
    march, april = datetime(2026, 3, 31, 23, 59, 59), datetime(2026, 4, 1)
    rows = [("1", march, "api_request", None, 1, "a@x.example", "u1", "Own", 1.0), ("2", march, "api_request", None, 1, "A@x.example", "u1", "Own", 2.0),
            ("3", march, "api_request", None, 1, None, None, "", None), ("4", april, "api_request", None, 1, "b@x.example", "u2", None, None)]
    people = spark.createDataFrame([("a@x.example", "Z"), ("a@x.example", "Data"), ("a@x.example", ""), ("b@x.example", None)], "email string, practice string")
    found = billing.monthly_practice_bill(spark.createDataFrame(rows + rows[:2], SCHEMA), people).collect()
    assert {tuple(r)[:5] for r in found} == {(date(2026, 3, 1), "Data", 1, 1, 1.0), (date(2026, 3, 1), "Own", 1, 1, 2.0),
                                             (date(2026, 3, 1), None, 0, 1, 0.0), (date(2026, 4, 1), None, 1, 1, 0.0)}
    shares = {(r.month.month, r.practice): r.cost_share for r in found}
    assert shares[3, "Data"] == pytest.approx(1 / 3) and shares[3, None] == 0 and shares[4, None] is None
