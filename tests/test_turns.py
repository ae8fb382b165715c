"""Turns against plain Python, on sessions made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tokenscope.plans.turns import prompt_turns

SCHEMA = ("id string, session_id string, ts timestamp_ntz, event_name string, user_email string, prompt_length long, "
          "total_tokens long, cost_usd double")


def test_turns_match_a_walk_through_each_session(spark):
    pick, rows = random.Random(5), []
    for i in range(600):
        # Four days with few prompts: many hours have none and take over an earlier one; times repeat.
        ts = datetime(2026, 3, 30) + timedelta(minutes=pick.randrange(0, 5760, 5), microseconds=pick.choice([0, 0, 250_000]))
        name = pick.choice(["user_prompt", *["api_request"] * 5, *["tool_result"] * 4, "api_error", "other"])
        cost = pick.choice([None, 0.25, 1.5]) if name == "api_request" else None
        rows.append((f"e{i:03d}", pick.choice(["a", "b", "b", None]), pick.choice([ts] * 20 + [None]), name, f"u{i % 3}", i, i % 7, cost))
    expected = set()
    for session in ("a", "b"):
        turn = []
        for row in [*sorted((r for r in rows if r[1] == session and r[2]), key=lambda r: (r[2], r[0])), None]:
            if row is None or row[3] == "user_prompt":
                if turn:
                    first, names = turn[0], [r[3] for r in turn]
                    expected.add((first[0], session, first[4], first[2], first[5], *(names.count(n) for n in ("api_request", "api_error", "tool_result")),
                                  sum(r[6] for r in turn), sum(r[7] or 0.0 for r in turn), (turn[-1][2] - first[2]).total_seconds()))
                turn = [row]
            elif turn:
                turn.append(row)
    found = prompt_turns(spark.createDataFrame(rows + rows[:200], SCHEMA)).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert prompt_turns(spark.createDataFrame([], SCHEMA)).count() == 0
