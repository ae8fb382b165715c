"""What follows what within sessions, on events made up for the tests."""

from __future__ import annotations

from datetime import datetime

from tokenscope.plans.sequences import prompt_response_latency, tool_sequences

SCHEMA = "id string, session_id string, ts timestamp_ntz, event_name string, tool_name string, model string"


def at(second: float) -> datetime:
    return datetime(2026, 4, 1, 10, 0, int(second), round(second % 1 * 1_000_000))


def test_tools_in_a_row_without_redelivered_copies(spark):
    tools = [(str(i), "s1", at(i), "tool_result", name, None) for i, name in enumerate("ABABA")]
    tools += [tools[1], ("9", "s2", at(1), "tool_result", "A", None), ("8", None, at(1), "tool_result", "A", None)]
    found = tool_sequences(spark.createDataFrame(tools, SCHEMA)).collect()
    assert list(map(tuple, found)) == [("A", "B", "A", 2, 1), ("B", "A", "B", 1, 1)]


def test_seconds_from_prompt_to_next_request(spark):
    rows = [("1", "s", at(1), "user_prompt", None, None), ("2", "s", at(2), "user_prompt", None, None),
            ("3", "s", at(3.25), "api_request", None, " Large "), ("4", "s", at(9), "user_prompt", None, None),
            ("0", "t", at(5), "api_request", None, "small"), ("5", "t", at(5), "user_prompt", None, None)]
    found = sorted(map(tuple, prompt_response_latency(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert found == [("large", 2, 1.25, 2.25), ("small", 1, 0.0, 0.0)]
