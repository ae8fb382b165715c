"""Exports and re-packing: JSON records, CSV round trip and the batch round trip."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tests.conftest import make_batches
from tokenscope.jobs import inputs
from tokenscope.operators.normalize import normalize_events
from tokenscope.plans.export import events_json_records, export_events_json, repack_log_batches
from tokenscope.sources.log_batches import read_log_batches


def test_json_records_are_ordered_complete_and_safe(spark, sf001, scratch):
    events = inputs.raw_events(spark, sf001)
    out = export_events_json(events, f"{scratch}/json")
    rows = out.orderBy("seq").collect()
    assert [r["seq"] for r in rows] == list(range(1, events.count() + 1))
    records = [json.loads(r["record"]) for r in rows]
    keys = [(r["ts"] is None, r["ts"] or "", r["id"]) for r in records]
    assert keys == sorted(keys)
    assert all(set(r) == set(events.columns) for r in records)
    first = records[0]
    assert "T" in first["ts"] and len(first["event_date"]) == 10
    lines = spark.read.text(f"{scratch}/json").collect()
    assert len(lines) == len(rows)
    written = spark.read.format("binaryFile").load(f"{scratch}/json").agg(F.sum("length")).first()[0]
    assert written < sum(len(r["record"]) for r in rows) / 4


def test_json_safe_values(spark):
    df = spark.createDataFrame(
        [(float("nan"), [float("inf"), 1.5], None)], "x double, xs array<double>, s string"
    ).withColumn("t", F.lit("2024-01-02 03:04:05").cast("timestamp_ntz"))
    from tokenscope.functions.jsonsafe import to_json_records

    rec = json.loads(to_json_records(df).first()["record"])
    assert rec == {"x": None, "xs": [None, 1.5], "s": None, "t": "2024-01-02T03:04:05"}


def test_repack_round_trip(spark, sf001, scratch):
    events = inputs.raw_events(spark, sf001)
    path = f"{scratch}/batches"
    summary = repack_log_batches(events, path, "000000000042", "/telemetry/packed")
    timed = events.where(F.col("ts").isNotNull())
    assert summary.agg(F.sum("event_count")).first()[0] == timed.count()
    assert summary.where(F.col("event_count") > 10).count() == 0
    per_hour = summary.groupBy("batch_hour").agg(F.count("*").alias("n"), F.max("batch_index").alias("m"))
    assert per_hour.where(F.col("n") != F.col("m") + 1).count() == 0
    written = read_log_batches(spark, path, fmt="json")
    assert written.where("owner <> '000000000042' OR logGroup <> '/telemetry/packed' OR logStream IS NULL OR owner IS NULL").count() == 0
    again = normalize_events(written)
    cols = ["id", "ts", "body", "raw_attributes", "raw_resource"]

    def bag(df):
        return sorted(
            (r["id"], r["ts"], r["body"], sorted(r["raw_attributes"].items()), sorted(r["raw_resource"].items()))
            for r in df.select(*cols).collect()
        )

    assert bag(again) == bag(timed)


def test_batches_written_as_json_lines_read_back(spark, scratch):
    batches = make_batches(spark, [{"logEvents": [{"id": "a", "timestamp": "1", "message": "{}"}]}])
    from tokenscope.sources.log_batches import write_log_batches

    write_log_batches(batches, f"{scratch}/b")
    assert read_log_batches(spark, f"{scratch}/b", fmt="json").count() == 1
    written = spark.read.format("binaryFile").load(f"{scratch}/b").select("path").collect()
    assert written and all(r["path"].endswith(".json.gz") for r in written)


def test_events_json_records_has_seq_and_record(spark):
    batches = make_batches(spark, [{"logEvents": [
        {"id": "b", "timestamp": "2000", "message": "{}"},
        {"id": "a", "timestamp": "2000", "message": "{}"},
        {"id": "c", "timestamp": "x", "message": "{}"},
    ]}])
    rows = events_json_records(normalize_events(batches)).orderBy("seq").collect()
    assert [json.loads(r["record"])["id"] for r in rows] == ["a", "b", "c"]


def test_reading_json_lines_deliveries(spark, scratch):
    import pytest

    # Delivery lines made up for the test: a normal one, a blank line, an inline message object,
    # and a truncated line.
    good = '{"owner": "o", "logGroup": "g", "logStream": "s", "logEvents": [{"id": "1", "timestamp": 1600000000000, "message": "{\\"body\\": \\"b\\"}"}]}'
    inline = '{"logStream": "s", "logEvents": [{"id": "2", "timestamp": "5", "message": {"body": "c", "attributes": {"input_tokens": 3}}}]}'
    broken = '{"logStream": "s", "logEvents": [{"id": "3"'
    path = f"{scratch}/raw"
    import os

    os.makedirs(path)
    with open(f"{path}/a.jsonl", "w", encoding="utf-8") as f:
        f.write(good + "\n\n" + inline + "\n")
    events = normalize_events(read_log_batches(spark, path, fmt="json"))
    rows = {r["id"]: r for r in events.collect()}
    assert rows["1"]["body"] == "b" and rows["1"]["ts"] is not None
    assert rows["2"]["body"] == "c" and rows["2"]["input_tokens"] == 3
    with open(f"{path}/b.jsonl", "w", encoding="utf-8") as f:
        f.write(broken + "\n")
    with pytest.raises(Exception):
        read_log_batches(spark, path, fmt="json").collect()
    lenient = read_log_batches(spark, path, fmt="json", strict=False)
    flagged = [r for r in lenient.select("logStream", "_corrupt_record").collect() if r["_corrupt_record"]]
    assert len(flagged) == 1
    assert normalize_events(lenient).count() == 2
