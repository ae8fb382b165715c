"""Normalisation of log batches into the event table: the decoding and casting rules."""

from __future__ import annotations

import datetime
import json

import pytest

from tests.conftest import make_batches, one_event
from tokenscope.operators.normalize import normalize_events
from tokenscope.schemas import EVENT_COLUMNS


def _events(spark, batches):
    return normalize_events(make_batches(spark, batches))


def _one(spark, message, **kw):
    rows = _events(spark, [one_event(message, **kw)]).collect()
    assert len(rows) == 1
    return rows[0]


def _many(spark, messages: list, timestamps: list | None = None) -> dict:
    """Normalises one event per message in a single job; rows keyed by position."""
    timestamps = timestamps or ["1600000000000"] * len(messages)
    batch = {
        "logEvents": [{"id": str(i), "timestamp": t, "message": m} for i, (m, t) in enumerate(zip(messages, timestamps))],
        "year": 2020, "month": 1, "day": 1,
    }
    return {int(r["id"]): r for r in _events(spark, [batch]).collect()}


def test_request_event_keeps_its_columns(spark):
    # A model request made up for the test.
    message = {
        "body": "devassist.api_request",
        "attributes": {"user.email": "Zoë.Q@corp.example", "input_tokens": "410", "output_tokens": 77, "model": "large"},
        "resource": {"host.name": "build-07", "os.type": "linux"},
    }
    row = _one(spark, json.dumps(message), event_id="00421")
    assert (row["id"], row["body"], row["model"]) == ("00421", "devassist.api_request", "large")
    assert (row["user_email"], row["total_tokens"]) == ("Zoë.Q@corp.example", 487)
    assert (row["resource_host_name"], row["resource_os_type"]) == ("build-07", "linux")
    assert row["ts"] == datetime.datetime(2020, 9, 13, 12, 26, 40)
    assert row["event_date"] == datetime.date(2020, 9, 13)
    assert row["record_year"] == 2020 and row["record_logStream"] == "collector-a"


def test_columns_and_order(spark):
    df = _events(spark, [one_event("{}")])
    assert df.columns == EVENT_COLUMNS


INTEGER_CASES = [
    ('"123"', 123), ("5", 5), ('"not-an-int"', None), ("null", None), ('"1.9"', None), ("1.9", 1),
    ("-1.9", -1), ("true", 1), ("false", 0), ('" 12 "', 12), ('"1e3"', None), ("1e3", 1000),
    ('"1_000"', None), ('""', None), ('"n/a"', None), ("123456789012345678901234", None), ('"+7"', 7),
    ('"99999999999999999999"', None), ('"true"', None), ("0", 0), ('"0"', 0),
]


@pytest.fixture(scope="module")
def integer_rows(spark):
    rows = _many(spark, ['{"body": "b", "attributes": {"input_tokens": %s}}' % v for v, _ in INTEGER_CASES])
    return {v: rows[i] for i, (v, _) in enumerate(INTEGER_CASES)}


@pytest.mark.parametrize("value,expected", INTEGER_CASES)
def test_integer_measures(integer_rows, value, expected):
    row = integer_rows[value]
    assert row["input_tokens"] == expected
    assert row["total_tokens"] == (expected or 0)


COST_CASES = [
    ('"1.23"', 1.23), ("1.23", 1.23), ('"nan"', None), ("NaN", None), ('"inf"', None), ('"nope"', None),
    ("null", None), ('" 2.5 "', 2.5), ('"1e-3"', 0.001), ("true", None), ('"1_000"', None), ("7", 7.0),
]


@pytest.fixture(scope="module")
def cost_rows(spark):
    rows = _many(spark, ['{"body": "b", "attributes": {"cost_usd": %s}}' % v for v, _ in COST_CASES])
    return {v: rows[i] for i, (v, _) in enumerate(COST_CASES)}


@pytest.mark.parametrize("value,expected", COST_CASES)
def test_cost(cost_rows, value, expected):
    row = cost_rows[value]
    assert row["cost_usd"] == (pytest.approx(expected) if expected is not None else None)


PROMPT_CASES = [
    (None, 7), ('""', 7), ("0", 7), ("false", 7), ("null", 7), ('"0"', 0), ('"abc"', None), ('"12"', 12), ("3.9", 3),
    ("0.0", 7), ('"0.0"', None), ('"false"', None),
]


@pytest.fixture(scope="module")
def prompt_rows(spark):
    messages = []
    for primary, _ in PROMPT_CASES:
        attrs = '"prompt.length": "7"' + ("" if primary is None else ', "prompt_length": %s' % primary)
        messages.append('{"body": "b", "attributes": {%s}}' % attrs)
    rows = _many(spark, messages)
    return {p: rows[i] for i, (p, _) in enumerate(PROMPT_CASES)}


@pytest.mark.parametrize("primary,expected", PROMPT_CASES)
def test_prompt_length_falls_back_only_when_unset(prompt_rows, primary, expected):
    assert prompt_rows[primary]["prompt_length"] == expected


# Messages, some deliberately malformed, made up for the test.
BODY_CASES = [
    ("plain", "plain"), ("", ""), ("123", "123"), ("[1, 2]", "[1, 2]"), ('{"body": "trunc', '{"body": "trunc'),
    ("null", "null"), (None, "{}"), ("{}", "{}"), ('{"body": null}', "{}"), ('{"body": 5}', "5"),
    ('{"body": {"text": "x"}}', '{"text":"x"}'), ('{"body": "a"} tail', '{"body": "a"} tail'),
    ('{"body": "a"}  \n', "a"),
]


@pytest.fixture(scope="module")
def body_rows(spark):
    rows = _many(spark, [m for m, _ in BODY_CASES])
    return {m: rows[i] for i, (m, _) in enumerate(BODY_CASES)}


@pytest.mark.parametrize("message,body", BODY_CASES)
def test_message_bodies(body_rows, message, body):
    row = body_rows[message]
    assert row["body"] == body
    if body != "a":
        assert row["raw_attributes"] == {}


def test_member_of_wrong_type_gives_empty_map_and_keeps_the_rest(spark):
    row = _one(spark, '{"body": "b", "attributes": [1], "resource": {"host.name": "h"}}')
    assert row["body"] == "b"
    assert row["raw_attributes"] == {}
    assert row["raw_resource"] == {"host.name": "h"}


def test_repeated_key_keeps_last_value(spark):
    row = _one(spark, '{"body": "b", "attributes": {"k": "1", "k": "2", "input_tokens": "1", "input_tokens": "4"}}')
    assert row["raw_attributes"] == {"k": "2", "input_tokens": "4"}
    assert row["input_tokens"] == 4


def test_map_values_as_text(spark):
    row = _one(spark, '{"attributes": {"s": "x", "n": 5, "f": 1.5, "b": true, "z": null, "o": {"a": 1}}}')
    assert row["raw_attributes"] == {"s": "x", "n": "5", "f": "1.5", "b": "true", "z": None, "o": '{"a":1}'}


TIME_CASES = [
    ("x", None), (None, None), ("", None), ("1.7e12", None), ("100000000000000000", None),
    ("-1000", datetime.datetime(1969, 12, 31, 23, 59, 59)), ("0", datetime.datetime(1970, 1, 1)),
    ("9223372036854", datetime.datetime(2262, 4, 11, 23, 47, 16, 854000)), ("9223372036855", None),
]


@pytest.fixture(scope="module")
def time_rows(spark):
    rows = _many(spark, ["{}"] * len(TIME_CASES), [t for t, _ in TIME_CASES])
    return {t: rows[i] for i, (t, _) in enumerate(TIME_CASES)}


@pytest.mark.parametrize("timestamp,expected", TIME_CASES)
def test_event_time(time_rows, timestamp, expected):
    assert time_rows[timestamp]["ts"] == expected


def test_missing_empty_or_null_event_arrays_give_no_rows(spark):
    batches = [{"logEvents": None}, {"logEvents": []}, one_event("{}")]
    assert _events(spark, batches).count() == 1


def test_only_cache_tokens_gives_zero_total(spark):
    row = _one(spark, '{"attributes": {"cache_read_tokens": "10", "cache_creation_tokens": "3"}}')
    assert row["total_tokens"] == 0 and row["cache_read_tokens"] == 10


def test_text_kept_exactly(spark):
    row = _one(spark, '{"attributes": {"user.email": " A@B.com ", "model": "M\\t"}}')
    assert row["user_email"] == " A@B.com " and row["model"] == "M\t"


def test_result_does_not_depend_on_session_time_zone(spark):
    df = _events(spark, [one_event("{}")])
    before = df.collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert _events(spark, [one_event("{}")]).collect() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_ansi_off_gives_the_same_rows(spark):
    message = '{"attributes": {"input_tokens": "1.9", "output_tokens": " 4 ", "cost_usd": "x"}}'
    ansi_on = _events(spark, [one_event(message)]).collect()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert _events(spark, [one_event(message)]).collect() == ansi_on
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_only_a_single_object_is_an_object_message(spark):
    from tokenscope.operators.normalize import decode_messages

    # Messages made up for the test.
    cases = {
        '{"body":"a"} {"body":"b"}': False,
        '{"body":"a"}{"body":"b"}': False,
        '{"body":"a"}, {"body":"b"}': False,
        '{"body":"a"} x}': False,
        '{"body":"a } b", "attributes":{"k":"} {"}}': True,
        '{"attributes":{"k":[{"x":1}, {"x":2}]}, "resource":{}} ': True,
    }
    rows = spark.createDataFrame([(m,) for m in cases], "message string")
    got = {r["message"]: (r["_is_object"], r["body"]) for r in decode_messages(rows).collect()}
    assert {m: found for m, (found, _) in got.items()} == cases
    assert all(got[m][1] == m for m, single in cases.items() if not single)


def test_impossible_batch_dates_do_not_count(spark):
    from tokenscope.plans.activity import batch_date_mismatch_by_stream

    rows = spark.sql("""SELECT 's' AS record_logStream, timestamp_ntz'2026-03-02 10:00:00' AS ts, date'2026-03-02' AS event_date,
                        2026L AS record_year, explode(array(2L, 3L)) AS record_month, 30L AS record_day""")
    assert [tuple(r) for r in batch_date_mismatch_by_stream(rows).collect()] == [("s", 1, 1, 28)]
