"""Analytical jobs over a data folder: the event table is derived from its log batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokenscope.jobs import inputs
from tokenscope.plans import accounts, activity, billing, models, people, sequences, sessions, topk


def global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.global_metrics(inputs.events(spark, data_dir))


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.overview(inputs.events(spark, data_dir), inputs.employees(spark, data_dir))


def time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.time_span(inputs.events(spark, data_dir))


def events_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.events_per_day(inputs.events(spark, data_dir))


def tokens_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.tokens_per_day(inputs.events(spark, data_dir))


def events_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.events_by_hour(inputs.events(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.peak_hours(inputs.events(spark, data_dir))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.event_type_counts(inputs.events(spark, data_dir))


def total_request_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.total_request_cost(inputs.events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_active_users(inputs.events(spark, data_dir))


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.weekly_active_users(inputs.events(spark, data_dir))


def approx_distinct_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_distinct_users_per_day(inputs.events(spark, data_dir))


def hourly_tokens_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.hourly_tokens_series(inputs.events(spark, data_dir))


def token_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.token_spike_hours(inputs.events(spark, data_dir))


def version_adoption_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.version_adoption_by_day(inputs.events(spark, data_dir))


def platform_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.platform_usage(inputs.events(spark, data_dir))


def model_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.model_usage(inputs.events(spark, data_dir))


def daily_cost_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.daily_cost_by_model(inputs.events(spark, data_dir))


def cache_efficiency_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.cache_efficiency_by_model(inputs.events(spark, data_dir))


def request_latency_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.request_latency_by_model(inputs.events(spark, data_dir))


def api_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.api_error_summary(inputs.events(spark, data_dir))


def approx_latency_percentiles_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.approx_latency_percentiles_by_model(inputs.events(spark, data_dir))


def approx_prompt_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.approx_prompt_length_quantiles(inputs.events(spark, data_dir))


def enrich_with_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.enrich_with_employees(inputs.events(spark, data_dir), inputs.employees(spark, data_dir))


def tokens_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.tokens_by_level(inputs.events(spark, data_dir), inputs.employees(spark, data_dir))


def output_tokens_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.output_tokens_by_role(inputs.events(spark, data_dir), inputs.employees(spark, data_dir))


def tokens_by_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.tokens_by_practice(inputs.events(spark, data_dir), inputs.employees(spark, data_dir))


def tokens_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.tokens_by_location(inputs.events(spark, data_dir), inputs.employees(spark, data_dir))


def model_share_by_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.model_share_by_practice(inputs.events(spark, data_dir), inputs.employees(spark, data_dir))


def unmatched_event_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.unmatched_event_users(inputs.events(spark, data_dir), inputs.employees(spark, data_dir))


def duplicate_employee_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.duplicate_employee_emails(inputs.employees(spark, data_dir))


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return topk.recent_events(inputs.events(spark, data_dir))


def top_users_by_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return topk.top_users_by_tokens(inputs.events(spark, data_dir))


def top_users_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return topk.top_users_by_events(inputs.events(spark, data_dir))


def top_users_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return topk.top_users_by_cost(inputs.events(spark, data_dir))


def preview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return topk.preview_events(inputs.events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_summary(inputs.events(spark, data_dir))


def tool_decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.tool_decision_summary(inputs.events(spark, data_dir))


def tool_result_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.tool_result_summary(inputs.events(spark, data_dir))


def user_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.user_daily_rollup(inputs.events(spark, data_dir))


def run_readonly_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The worked example SELECT over both tables, with ``min_tokens`` bound to 1."""
    from tokenscope.plans.readonly_sql import PRACTICE_TOKENS_SELECT, run_select

    tables = {"events": inputs.events(spark, data_dir), "employees": inputs.employees(spark, data_dir)}
    return run_select(spark, tables, PRACTICE_TOKENS_SELECT, {"min_tokens": 1})


def live_token_rate_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from tokenscope.plans.live import live_token_rate_by_model as rate

    return rate(inputs.live_records(spark, data_dir))


def error_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.error_rate_by_day(inputs.events(spark, data_dir))


def redelivered_events_by_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.redelivered_events_by_stream(inputs.events(spark, data_dir))


def session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_length_quantiles(inputs.events(spark, data_dir))


def batch_date_mismatch_by_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.batch_date_mismatch_by_stream(inputs.events(spark, data_dir))


def tokens_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.tokens_by_platform(inputs.events(spark, data_dir))


def tool_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.tool_sequences(inputs.events(spark, data_dir))


def prompt_response_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.prompt_response_latency(inputs.events(spark, data_dir))


def peak_request_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.peak_request_load(inputs.events(spark, data_dir))


def monthly_practice_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.monthly_practice_bill(inputs.events(spark, data_dir), inputs.employees(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.user_retention(inputs.events(spark, data_dir))
