"""The command line, end to end on the smallest tables."""

from __future__ import annotations

import json

from tokenscope.cli import WAREHOUSE_QUERIES, main


def test_ingest_query_sql_train_and_score(spark, sf0001, scratch, capsys):
    warehouse = f"{scratch}/wh"
    assert main(["ingest", "--logs", f"{sf0001}/log_batches.parquet", "--employees", f"{sf0001}/employees.parquet",
                 "--employee-format", "parquet", "--warehouse", warehouse]) == 0
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["events_written"] > 0 and report["employees_written"] > 0
    assert main(["query", "tokens_per_day", "--warehouse", warehouse, "--out", f"{scratch}/q"]) == 0
    assert spark.read.parquet(f"{scratch}/q").count() > 0
    assert main(["sql", "SELECT count(*) AS n FROM events WHERE total_tokens >= :t", "--warehouse", warehouse,
                 "--args", '{"t": 0}', "--out", f"{scratch}/s"]) == 0
    assert spark.read.parquet(f"{scratch}/s").first()["n"] == report["events_written"]
    assert main(["train", "--live", f"{sf0001}/live_records.parquet", "--model", f"{scratch}/m"]) == 0
    assert main(["score", "--model", f"{scratch}/m", "--requests", f"{sf0001}/predict_requests.parquet",
                 "--out", f"{scratch}/p"]) == 0
    assert spark.read.parquet(f"{scratch}/p").count() == spark.read.parquet(f"{sf0001}/predict_requests.parquet").count()
    assert "tokens_by_level" in WAREHOUSE_QUERIES


def test_stream_ingest_from_a_landing_folder(spark, sf0001, scratch):
    from tokenscope.jobs import inputs
    from tokenscope.sources.log_batches import write_log_batches

    landing = f"{scratch}/landing"
    write_log_batches(inputs.log_batches(spark, sf0001), landing)
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    args = ["stream-ingest", "--logs", landing, "--table", table, "--checkpoint", ckpt, "--max-files-per-trigger", "1"]
    assert main(args) == 0
    assert main(args) == 0  # a rerun from the checkpoint adds nothing
    assert spark.read.parquet(table).count() == inputs.raw_events(spark, sf0001).count()
