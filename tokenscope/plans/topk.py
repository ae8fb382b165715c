"""Bounded reports: newest events, heaviest users, raw previews.

Each is an aggregate (when grouped) followed by ``orderBy(...).limit(n)``, which Spark plans as a
per-task top-n and a final merge (``TakeOrderedAndProject``): no global sort of the table.
Every sort ends with a unique key, so results are deterministic. The row caps are the feature
of these reports; out-of-range limits are refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenscope.functions.coerce import bounded_sum


def _check_limit(limit: int, low: int, high: int | None) -> int:
    if not isinstance(limit, int) or isinstance(limit, bool):
        raise ValueError(f"limit must be an integer, got {limit!r}")
    if limit < low or (high is not None and limit > high):
        raise ValueError(f"limit must be between {low} and {high}, got {limit}")
    return limit


def recent_events(events: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` newest events (1-5000), null times last, ties by id."""
    _check_limit(limit, 1, 5000)
    return (
        events.select("id", "ts", "user_email", "event_name", "total_tokens")
        .orderBy(F.desc_nulls_last("ts"), F.asc_nulls_last("id"))
        .limit(limit)
    )


def top_users_by_tokens(events: DataFrame, limit: int = 50) -> DataFrame:
    """Users with the most tokens (1-1000 of them), with event counts; ties by email."""
    _check_limit(limit, 1, 1000)
    return (
        events.where(F.col("user_email").isNotNull())
        .groupBy("user_email")
        .agg(F.count(F.lit(1)).alias("events"), bounded_sum("total_tokens").cast("bigint").alias("tokens"))
        .orderBy(F.desc("tokens"), "user_email")
        .limit(limit)
    )


def top_users_by_events(events: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` most active users by event count; ties by email."""
    _check_limit(limit, 1, None)
    return (
        events.where(F.col("user_email").isNotNull())
        .groupBy("user_email")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.desc("events"), "user_email")
        .limit(limit)
    )


def top_users_by_cost(events: DataFrame, limit: int = 20, request_body: str = "devassist.api_request") -> DataFrame:
    """Users whose model requests cost the most, with request counts; nulls cost 0."""
    _check_limit(limit, 1, None)
    return (
        events.where((F.col("body") == request_body) & F.col("user_email").isNotNull())
        .groupBy("user_email")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.coalesce(F.sum("cost_usd"), F.lit(0.0)).cast("double").alias("cost_usd"),
        )
        .orderBy(F.desc("cost_usd"), "user_email")
        .limit(limit)
    )


def preview_events(events: DataFrame, limit: int = 100) -> DataFrame:
    """Up to ``limit`` (1-10000) event rows with all columns; which rows is unspecified."""
    _check_limit(limit, 1, 10000)
    return events.limit(limit)


RECENT_EVENTS_SQL = """
SELECT id, ts, user_email, event_name, total_tokens FROM events
ORDER BY ts DESC NULLS LAST, id ASC LIMIT 100
"""

TOP_USERS_BY_TOKENS_SQL = """
SELECT user_email, count(*) AS events, CAST(sum(total_tokens) AS BIGINT) AS tokens FROM events
WHERE user_email IS NOT NULL GROUP BY 1 ORDER BY 3 DESC, 1 LIMIT 50
"""

TOP_USERS_BY_EVENTS_SQL = """
SELECT user_email, count(*) AS events FROM events
WHERE user_email IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20
"""

TOP_USERS_BY_COST_SQL = """
SELECT user_email, count(*) AS requests, CAST(coalesce(sum(cost_usd), 0) AS DOUBLE) AS cost_usd FROM events
WHERE body = 'devassist.api_request' AND user_email IS NOT NULL GROUP BY 1 ORDER BY 3 DESC, 1 LIMIT 20
"""
