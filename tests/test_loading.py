"""Loading into stored tables: replacement, appends, quarantine, dedupe and the rollup merge."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import make_batches, one_event
from tokenscope.jobs import inputs
from tokenscope.operators.normalize import normalize_events
from tokenscope.plans import ingest
from tokenscope.schemas import EVENT_COLUMNS


def _bag(df, cols):
    return sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())


def test_ingest_writes_events_and_directory(spark, sf0001, scratch):
    result = ingest.ingest(
        spark, inputs.table_path(sf0001, "log_batches"), inputs.table_path(sf0001, "employees"), scratch
    )
    stored = ingest.load_events(spark, scratch)
    raw = inputs.raw_events(spark, sf0001)
    assert result.events_written == raw.count() == stored.count()
    assert stored.columns[: len(EVENT_COLUMNS)] == EVENT_COLUMNS
    assert "attr_event_name" in stored.columns and "res_host_name" in stored.columns
    assert _bag(stored, ["id", "ts", "total_tokens"]) == _bag(raw, ["id", "ts", "total_tokens"])
    flat = stored.where(F.col("attr_user_email").isNotNull() | F.col("user_email").isNotNull())
    assert flat.where(~F.col("attr_user_email").eqNullSafe(F.col("user_email"))).count() == 0
    assert result.employees_written == inputs.employees(spark, sf0001).count()


def test_replacing_keeps_previous_table_on_unreadable_directory(spark, sf0001, scratch):
    assert ingest.load_employee_directory(spark, inputs.table_path(sf0001, "employees"), scratch) > 0
    before = ingest.load_employees(spark, scratch).count()
    assert ingest.load_employee_directory(spark, f"{scratch}/no-such-file.csv", scratch, fmt="csv") is None
    assert ingest.load_employees(spark, scratch).count() == before


def test_missing_table_reads_as_empty(spark, scratch):
    assert ingest.load_events(spark, scratch).count() == 0


def test_append_aligns_to_stored_schema(spark, scratch):
    first = make_batches(spark, [{"logEvents": [
        {"id": "1", "timestamp": "1000", "message": '{"attributes": {"a.b": "x", "user.email": "u"}}'}]}])
    events = normalize_events(first)
    ingest.write_events(ingest.with_flattened_maps(events, ["a.b", "user.email"], []), scratch)
    second = make_batches(spark, [{"logEvents": [
        {"id": "2", "timestamp": "2000", "message": '{"attributes": {"a.b": "y", "new.key": "z"}}'}]}])
    assert ingest.append_batches(spark, second, scratch) == 1
    table = ingest.load_events(spark, scratch)
    assert "attr_new_key" not in table.columns
    rows = {r["id"]: r for r in table.collect()}
    assert rows["2"]["attr_a_b"] == "y" and rows["2"]["raw_attributes"]["new.key"] == "z"
    assert rows["1"]["attr_a_b"] == "x"
    assert ingest.append_batches(spark, second, scratch) == 1
    assert ingest.load_events(spark, scratch).where(F.col("id") == "2").count() == 2


def test_flattened_key_clash_keeps_first_key(spark):
    batches = make_batches(spark, [{"logEvents": [
        {"id": "1", "timestamp": "1", "message": '{"attributes": {"a_b": "1", "a.b": "2"}}'},
        {"id": "2", "timestamp": "1", "message": '{"attributes": {"a.b": "3", "a_b": "4"}}'}]}])
    wide = ingest.with_flattened_maps(normalize_events(batches), ["a_b", "a.b"], [])
    got = {r["id"]: r["attr_a_b"] for r in wide.collect()}
    assert got == {"1": "1", "2": "3"}


def test_append_uses_keys_recorded_at_load(spark, scratch):
    first = make_batches(spark, [{"logEvents": [
        {"id": "1", "timestamp": "1000", "message": '{"attributes": {"a.b": "x", "a_b": "w"}}'}]}])
    keys = ["a.b", "a_b"]
    ingest.write_events(ingest.with_flattened_maps(normalize_events(first), keys, []), scratch,
                        attribute_keys=keys, resource_keys=[])
    second = make_batches(spark, [{"logEvents": [
        {"id": "2", "timestamp": "2000", "message": '{"attributes": {"a_b": "q", "a.b": "y"}}'}]}])
    ingest.append_batches(spark, second, scratch)
    got = {r["id"]: r["attr_a_b"] for r in ingest.load_events(spark, scratch).collect()}
    assert got == {"1": "x", "2": "q"}


def test_loading_no_events_gives_an_empty_table(spark, scratch):
    batches = make_batches(spark, [{"logEvents": []}, {"logEvents": None, "messageType": "CONTROL_MESSAGE"}])
    written, attrs, res = ingest.store_events(normalize_events(batches), scratch)
    assert written == 0 and attrs == [] and res == []
    table = ingest.load_events(spark, scratch)
    assert table.count() == 0 and table.columns == EVENT_COLUMNS


def test_compaction_keeps_rows_and_keys(spark, sf0001, scratch):
    ingest.ingest(spark, inputs.table_path(sf0001, "log_batches"), None, scratch)
    before = ingest.load_events(spark, scratch)
    ingest.append_batches(spark, inputs.log_batches(spark, sf0001), scratch)
    appended = ingest.load_events(spark, scratch)
    assert appended.count() == 2 * before.count()
    assert ingest.compact_events(spark, scratch) == appended.count()
    after = ingest.load_events(spark, scratch)
    assert after.columns == appended.columns
    assert _bag(after, ["id", "ts", "attr_event_name"]) == _bag(appended, ["id", "ts", "attr_event_name"])


def test_store_events_without_keeping_decoded_rows(spark, sf0001, scratch):
    events = inputs.raw_events(spark, sf0001)
    kept = ingest.store_events(events, f"{scratch}/a")
    twice = ingest.store_events(events, f"{scratch}/b", decode_once=False)
    assert kept == twice
    assert ingest.load_events(spark, f"{scratch}/a").columns == ingest.load_events(spark, f"{scratch}/b").columns


def test_new_delivery_is_seen_in_the_same_session(spark, scratch):
    for number in (1, 2):
        make_batches(spark, [one_event("{}", event_id=str(number))]).write.mode("append").parquet(f"{scratch}/log_batches.parquet")
        assert inputs.events(spark, scratch).count() == number


def test_huge_request_cost_is_summed_as_double(spark):
    from tokenscope.plans.activity import total_request_cost

    costs = spark.createDataFrame([("devassist.api_request", 1e21), ("devassist.api_request", 1.0)], "body string, cost_usd double")
    assert total_request_cost(costs).first()[0] == 1e21
