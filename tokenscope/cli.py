"""Command line: load, query, train, score and stream, for use with ``spark-submit``.

    python -m tokenscope ingest --logs RAW --employees DIR.csv --warehouse WH [--log-format json]
    python -m tokenscope query tokens_per_day --warehouse WH [--out PATH] [--show 20]
    python -m tokenscope train --live LIVE --model MODEL [--kind forest|linear]
    python -m tokenscope score --model MODEL --requests REQ --out PATH
    python -m tokenscope stream-ingest --logs LANDING_DIR --table PATH --checkpoint CKPT [--continuous]
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tokenscope.plans import activity, models, people, sessions, topk

# Queries over the stored tables: name -> function of (events, employees).
WAREHOUSE_QUERIES: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "global_metrics": lambda e, _: activity.global_metrics(e),
    "overview": activity.overview,
    "time_span": lambda e, _: activity.time_span(e),
    "events_per_day": lambda e, _: activity.events_per_day(e),
    "tokens_per_day": lambda e, _: activity.tokens_per_day(e),
    "events_by_hour": lambda e, _: activity.events_by_hour(e),
    "peak_hours": lambda e, _: activity.peak_hours(e),
    "event_type_counts": lambda e, _: activity.event_type_counts(e),
    "total_request_cost": lambda e, _: activity.total_request_cost(e),
    "daily_active_users": lambda e, _: activity.daily_active_users(e),
    "weekly_active_users": lambda e, _: activity.weekly_active_users(e),
    "hourly_tokens_series": lambda e, _: activity.hourly_tokens_series(e),
    "token_spike_hours": lambda e, _: activity.token_spike_hours(e),
    "version_adoption_by_day": lambda e, _: activity.version_adoption_by_day(e),
    "platform_usage": lambda e, _: activity.platform_usage(e),
    "tokens_by_platform": lambda e, _: activity.tokens_by_platform(e),
    "error_rate_by_day": lambda e, _: activity.error_rate_by_day(e),
    "redelivered_events_by_stream": lambda e, _: activity.redelivered_events_by_stream(e),
    "batch_date_mismatch_by_stream": lambda e, _: activity.batch_date_mismatch_by_stream(e),
    "model_usage": lambda e, _: models.model_usage(e),
    "daily_cost_by_model": lambda e, _: models.daily_cost_by_model(e),
    "cache_efficiency_by_model": lambda e, _: models.cache_efficiency_by_model(e),
    "request_latency_by_model": lambda e, _: models.request_latency_by_model(e),
    "api_error_summary": lambda e, _: models.api_error_summary(e),
    "approx_latency_percentiles_by_model": lambda e, _: models.approx_latency_percentiles_by_model(e),
    "approx_prompt_length_quantiles": lambda e, _: models.approx_prompt_length_quantiles(e),
    "enrich_with_employees": people.enrich_with_employees,
    "tokens_by_level": people.tokens_by_level,
    "output_tokens_by_role": people.output_tokens_by_role,
    "tokens_by_practice": people.tokens_by_practice,
    "tokens_by_location": people.tokens_by_location,
    "model_share_by_practice": people.model_share_by_practice,
    "unmatched_event_users": people.unmatched_event_users,
    "duplicate_employee_emails": lambda _, p: people.duplicate_employee_emails(p),
    "recent_events": lambda e, _: topk.recent_events(e),
    "top_users_by_tokens": lambda e, _: topk.top_users_by_tokens(e),
    "top_users_by_events": lambda e, _: topk.top_users_by_events(e),
    "top_users_by_cost": lambda e, _: topk.top_users_by_cost(e),
    "session_summary": lambda e, _: sessions.session_summary(e),
    "session_length_quantiles": lambda e, _: sessions.session_length_quantiles(e),
    "tool_decision_summary": lambda e, _: sessions.tool_decision_summary(e),
    "tool_result_summary": lambda e, _: sessions.tool_result_summary(e),
    "user_daily_rollup": lambda e, _: sessions.user_daily_rollup(e),
}


def _spark() -> SparkSession:
    return SparkSession.builder.appName("tokenscope").getOrCreate()


def _emit(df: DataFrame, out: str | None, show: int) -> None:
    if out:
        df.write.mode("errorifexists").parquet(out)
    else:
        df.show(show, truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tokenscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest", help="load log batches and the employee directory")
    p.add_argument("--logs", required=True)
    p.add_argument("--log-format", default="parquet", choices=["parquet", "json"])
    p.add_argument("--employees")
    p.add_argument("--employee-format", default="csv", choices=["csv", "parquet"])
    p.add_argument("--warehouse", required=True)

    p = sub.add_parser("query", help="run a named query over the stored tables")
    p.add_argument("name", choices=sorted(WAREHOUSE_QUERIES))
    p.add_argument("--warehouse", required=True)
    p.add_argument("--out")
    p.add_argument("--show", type=int, default=20)

    p = sub.add_parser("sql", help="run one read-only SELECT over the stored tables")
    p.add_argument("statement")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--args", default="{}", help="JSON object of named parameters")
    p.add_argument("--out")
    p.add_argument("--show", type=int, default=20)

    p = sub.add_parser("train", help="train and save the token model on live records")
    p.add_argument("--live", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--kind", default="forest", choices=["forest", "linear"])

    p = sub.add_parser("score", help="score prediction requests with a saved token model")
    p.add_argument("--model", required=True)
    p.add_argument("--requests", required=True)
    p.add_argument("--out")
    p.add_argument("--show", type=int, default=20)

    p = sub.add_parser("stream-ingest", help="normalise log batches landing in a folder, continuously")
    p.add_argument("--logs", required=True)
    p.add_argument("--log-format", default="json", choices=["parquet", "json"])
    p.add_argument("--table", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--max-files-per-trigger", type=int, default=100)
    p.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")

    a = parser.parse_args(argv)
    spark = _spark()
    if a.command == "ingest":
        from tokenscope.plans.ingest import ingest

        result = ingest(spark, a.logs, a.employees, a.warehouse, a.log_format, a.employee_format)
        print(json.dumps({"events_written": result.events_written, "employees_written": result.employees_written}))
    elif a.command == "query":
        from tokenscope.plans.ingest import load_employees, load_events

        events, employees = load_events(spark, a.warehouse), load_employees(spark, a.warehouse)
        _emit(WAREHOUSE_QUERIES[a.name](events, employees), a.out, a.show)
    elif a.command == "sql":
        from tokenscope.plans.ingest import load_employees, load_events
        from tokenscope.plans.readonly_sql import run_select

        tables = {"events": load_events(spark, a.warehouse), "employees": load_employees(spark, a.warehouse)}
        _emit(run_select(spark, tables, a.statement, json.loads(a.args)), a.out, a.show)
    elif a.command == "train":
        from tokenscope.ml.token_model import fit_token_model, save_model
        from tokenscope.schemas import LIVE_RECORD

        save_model(fit_token_model(spark.read.schema(LIVE_RECORD).parquet(a.live), a.kind), a.model)
    elif a.command == "score":
        from tokenscope.ml.token_model import load_model, score_requests
        from tokenscope.schemas import PREDICT_REQUEST

        requests = spark.read.schema(PREDICT_REQUEST).parquet(a.requests)
        _emit(score_requests(load_model(a.model), requests), a.out, a.show)
    elif a.command == "stream-ingest":
        from tokenscope.schemas import LOG_BATCH
        from tokenscope.streaming.jobs import ingest_stream
        from tokenscope.streaming.sources import read_stream

        stream = read_stream(spark, a.logs, LOG_BATCH, a.log_format, max_files_per_trigger=a.max_files_per_trigger)
        query = ingest_stream(stream, a.table, a.checkpoint, available_now=not a.continuous)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
