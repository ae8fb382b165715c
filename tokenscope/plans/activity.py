"""Activity over time: totals, daily and hourly series, active users, versions and platforms.

All grouping is partial-then-final hash aggregation; the only shuffles carry one row per group
per task, so a hot user or day costs nothing extra. Event time is the zone-less UTC ``ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenscope.functions.coerce import bounded_sum
from tokenscope.functions.timefmt import duration_label, hour_start


def global_metrics(events: DataFrame) -> DataFrame:
    """One row: events, exact distinct non-null ``user_email`` and summed ``total_tokens``."""
    return events.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_email").alias("users"),
        bounded_sum("total_tokens").cast("bigint").alias("total_tokens"),
    )


def overview(events: DataFrame, employees: DataFrame) -> DataFrame:
    """One row: event and employee row counts, output and total token sums (0 when none)."""
    ev = events.agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(bounded_sum("output_tokens"), F.lit(0)).cast("bigint").alias("output_tokens"),
        F.coalesce(bounded_sum("total_tokens"), F.lit(0)).cast("bigint").alias("total_tokens"),
    )
    emp = employees.agg(F.count(F.lit(1)).alias("employees"))
    # Both sides are single-row aggregates, so this product is one row.
    return ev.crossJoin(emp).select("events", "employees", "output_tokens", "total_tokens")


def time_span(events: DataFrame) -> DataFrame:
    """First and last event time, whole seconds between them and a calendar-style label."""
    bounds = events.agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"))
    return bounds.select(
        "start_ts",
        "end_ts",
        F.timestamp_diff("SECOND", F.col("start_ts"), F.col("end_ts")).cast("bigint").alias("elapsed_seconds"),
        duration_label(F.col("start_ts"), F.col("end_ts")).alias("duration"),
    )


def events_per_day(events: DataFrame) -> DataFrame:
    """Events per UTC date of ``ts``, ascending; null times dropped, empty days absent."""
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy("day")
    )


def tokens_per_day(events: DataFrame) -> DataFrame:
    """Summed ``total_tokens`` per UTC date; events without a time form a null day, sorted last."""
    return (
        events.groupBy(F.to_date("ts").alias("day"))
        .agg(bounded_sum("total_tokens").cast("bigint").alias("tokens"))
        .orderBy(F.asc_nulls_last("day"))
    )


def events_by_hour(events: DataFrame) -> DataFrame:
    """Events per hour of day (0-23) in hour order; events without a time form a null hour, last."""
    return (
        events.groupBy(F.hour("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.asc_nulls_last("hour"))
    )


def peak_hours(events: DataFrame) -> DataFrame:
    """``events_by_hour`` ranked busiest first, ties by hour with the null hour last."""
    return (
        events.groupBy(F.hour("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.desc("events"), F.asc_nulls_last("hour"))
    )


def event_type_counts(events: DataFrame) -> DataFrame:
    """Events per exact ``body`` text, most frequent first, ties by body."""
    return (
        events.groupBy("body")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.desc("events"), F.asc_nulls_last("body"))
    )


API_REQUEST_BODY = "devassist.api_request"


def total_request_cost(events: DataFrame, request_body: str = API_REQUEST_BODY) -> DataFrame:
    """Exact decimal sum of ``cost_usd`` over model requests, rounded half-up to cents.

    Costs are summed as decimals so the result does not depend on summation order; once a value
    or the total is too large for that type, they are summed as doubles.
    """
    cost = F.col("cost_usd").try_cast("decimal(38,18)")
    total = events.where(F.col("body") == request_body).agg(
        F.try_sum(cost).alias("exact"),
        F.sum("cost_usd").alias("rough"),
        F.coalesce(F.count("cost_usd") > F.count(cost), F.lit(False)).alias("too_large"),
    )
    exact = F.when(~F.col("too_large"), F.round("exact", 2).cast("double"))
    return total.select(F.coalesce(exact, F.round("rough", 2), F.lit(0.0)).alias("total_cost"))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC date: distinct non-null ``user_email`` and events, times required."""
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(F.to_date("ts").alias("day"))
        .agg(F.count_distinct("user_email").alias("active_users"), F.count(F.lit(1)).alias("events"))
        .orderBy("day")
    )


def approx_distinct_users_per_day(events: DataFrame, bits: int = 14) -> DataFrame:
    """Per UTC date: HyperLogLog estimate of distinct users (exact for small counts).

    Mergeable sketches keep the per-day state to a few kilobytes however many events a day has.
    """
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(F.to_date("ts").alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_email", bits)).alias("approx_users"))
        .orderBy("day")
    )


def weekly_active_users(events: DataFrame) -> DataFrame:
    """Per calendar week starting Monday: distinct users and events."""
    week_start = F.date_sub(F.next_day(F.to_date("ts"), "Mon"), 7)
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(week_start.alias("week_start"))
        .agg(F.count_distinct("user_email").alias("active_users"), F.count(F.lit(1)).alias("events"))
        .orderBy("week_start")
    )


def hourly_tokens_series(events: DataFrame) -> DataFrame:
    """Events and tokens for every clock hour (``ts`` truncated to the hour) that has events."""
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(hour_start(F.col("ts")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("events"), bounded_sum("total_tokens").cast("bigint").alias("tokens"))
        .orderBy("hour_start")
    )


def token_spike_hours(events: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Clock hours whose tokens exceed the hourly mean by more than ``sigmas`` population SDs.

    The statistics are a one-row aggregate over the hourly series, joined back by broadcast.
    """
    hourly = hourly_tokens_series(events).select("hour_start", "tokens")
    stats = hourly.agg(
        F.avg("tokens").cast("double").alias("mean_tokens"),
        F.stddev_pop("tokens").cast("double").alias("sd_tokens"),
    )
    return (
        hourly.crossJoin(F.broadcast(stats))
        .where((F.col("sd_tokens") > 0) & (F.col("tokens") > F.col("mean_tokens") + sigmas * F.col("sd_tokens")))
        .select("hour_start", "tokens", "mean_tokens", "sd_tokens")
        .orderBy("hour_start")
    )


def version_adoption_by_day(events: DataFrame) -> DataFrame:
    """Per UTC date and client version: distinct users and events."""
    return (
        events.where(F.col("ts").isNotNull() & F.col("service_version").isNotNull())
        .groupBy(F.to_date("ts").alias("day"), "service_version")
        .agg(F.count_distinct("user_email").alias("users"), F.count(F.lit(1)).alias("events"))
        .orderBy("day", "service_version")
    )


def platform_usage(events: DataFrame) -> DataFrame:
    """Per operating system and terminal (null groups kept): distinct users and events."""
    return (
        events.groupBy("resource_os_type", "terminal_type")
        .agg(F.count_distinct("user_email").alias("users"), F.count(F.lit(1)).alias("events"))
        .orderBy(F.desc("events"), F.asc_nulls_last("resource_os_type"), F.asc_nulls_last("terminal_type"))
    )


def tokens_by_platform(events: DataFrame) -> DataFrame:
    """Per operating system and terminal (null groups kept): events, tokens and cost (nulls as 0)."""
    return (
        events.groupBy("resource_os_type", "terminal_type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            bounded_sum("total_tokens").cast("bigint").alias("tokens"),
            F.coalesce(F.sum("cost_usd"), F.lit(0.0)).cast("double").alias("cost_usd"),
        )
        .orderBy(F.desc("tokens"), F.asc_nulls_last("resource_os_type"), F.asc_nulls_last("terminal_type"))
    )


def error_rate_by_day(events: DataFrame) -> DataFrame:
    """Per UTC day: model requests, model API errors and the errors' share of both."""
    calls = events.where(F.col("ts").isNotNull() & F.col("event_name").isin("api_request", "api_error"))
    counts = calls.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.when(F.col("event_name") == "api_request", 1)).alias("api_requests"),
        F.count(F.when(F.col("event_name") == "api_error", 1)).alias("api_errors"),
    )
    share = F.col("api_errors") / (F.col("api_requests") + F.col("api_errors"))
    return counts.withColumn("error_share", share).orderBy("day")


def redelivered_events_by_stream(events: DataFrame) -> DataFrame:
    """Per collector stream: events, distinct event ids and the extra copies delivered again.

    Distinct ids are counted per stream by a two-level aggregation (stream and id first), so a
    busy collector is spread over all tasks.
    """
    per_id = events.groupBy("record_logStream", "id").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_id.groupBy("record_logStream")
        .agg(
            F.sum("_copies").cast("bigint").alias("events"),
            F.count(F.lit(1)).alias("distinct_ids"),
            F.sum(F.col("_copies") - 1).cast("bigint").alias("extra_copies"),
        )
        .orderBy(F.desc("extra_copies"), F.asc_nulls_last("record_logStream"))
    )


def batch_date_mismatch_by_stream(events: DataFrame) -> DataFrame:
    """Per collector stream: events whose UTC date differs from their batch's stamped date.

    Only events with both a time and a batch date count; 30 February is no date. ``max_gap_days`` is the largest distance
    in days between an event's date and its batch date (0 when all agree).
    """
    parts = [F.col(f"record_{part}").cast("string") for part in ("year", "month", "day")]
    batch_date = F.concat(parts[0], F.lit("-"), parts[1], F.lit("-"), parts[2]).try_cast("date")
    dated = events.where(F.col("ts").isNotNull() & batch_date.isNotNull()).select("record_logStream", F.abs(F.datediff(F.col("event_date"), batch_date)).alias("_gap"))
    return (
        dated.groupBy("record_logStream")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("_gap") > 0, 1)).alias("mismatched"),
            F.max("_gap").cast("bigint").alias("max_gap_days"),
        )
        .orderBy(F.desc("mismatched"), F.asc_nulls_last("record_logStream"))
    )


# Reference SQL (DuckDB dialect) over a CTE named events; see normalized_events.sql.
GLOBAL_METRICS_SQL = """
SELECT count(*) AS events, count(DISTINCT user_email) AS users, CAST(sum(total_tokens) AS BIGINT) AS total_tokens
FROM events
"""

OVERVIEW_SQL = """
SELECT (SELECT count(*) FROM events) AS events,
       (SELECT count(*) FROM employees) AS employees,
       (SELECT CAST(coalesce(sum(output_tokens), 0) AS BIGINT) FROM events) AS output_tokens,
       (SELECT CAST(coalesce(sum(total_tokens), 0) AS BIGINT) FROM events) AS total_tokens
"""

EVENTS_PER_DAY_SQL = """
SELECT CAST(ts AS DATE) AS day, count(*) AS events FROM events WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TOKENS_PER_DAY_SQL = """
SELECT CAST(ts AS DATE) AS day, CAST(sum(total_tokens) AS BIGINT) AS tokens FROM events GROUP BY 1 ORDER BY 1 NULLS LAST
"""

EVENTS_BY_HOUR_SQL = """
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS events FROM events GROUP BY 1 ORDER BY 1 NULLS LAST
"""

PEAK_HOURS_SQL = """
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS events FROM events GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""

EVENT_TYPE_COUNTS_SQL = """
SELECT body, count(*) AS events FROM events GROUP BY 1 ORDER BY 2 DESC, 1
"""

TOTAL_REQUEST_COST_SQL = """
SELECT CAST(round(coalesce(sum(coalesce(CAST(cost_usd AS DECIMAL(38, 18)), 0)), 0), 2) AS DOUBLE) AS total_cost
FROM events WHERE body = 'devassist.api_request'
"""

TIME_SPAN_SQL = """
WITH bounds AS (
    SELECT min(ts) AS start_ts, max(ts) AS end_ts FROM events
), parts AS (
    SELECT start_ts, end_ts,
           CAST((epoch_us(end_ts) - epoch_us(start_ts)) // 1000000 AS BIGINT) AS elapsed_seconds,
           year(end_ts) - year(start_ts) AS y0,
           month(end_ts) - month(start_ts) AS m0,
           day(end_ts) - day(start_ts) AS d0,
           day(CAST(date_trunc('month', end_ts) AS DATE) - 1) AS prev_month_days
    FROM bounds
), borrowed AS (
    SELECT *,
           CASE WHEN d0 < 0 THEN m0 - 1 ELSE m0 END AS m1,
           CASE WHEN d0 < 0 THEN d0 + prev_month_days ELSE d0 END AS d1
    FROM parts
), calendar AS (
    SELECT *,
           CASE WHEN m1 < 0 THEN y0 - 1 ELSE y0 END AS y,
           CASE WHEN m1 < 0 THEN m1 + 12 ELSE m1 END AS m,
           d1 AS d,
           elapsed_seconds % 86400 AS s_day
    FROM borrowed
), labelled AS (
    SELECT *, concat_ws(' ',
        CASE WHEN y > 0 THEN y || 'y' END,
        CASE WHEN m > 0 THEN m || 'mo' END,
        CASE WHEN d > 0 THEN d || 'd' END,
        CASE WHEN s_day // 3600 > 0 THEN (s_day // 3600) || 'h' END,
        CASE WHEN s_day % 3600 // 60 > 0 THEN (s_day % 3600 // 60) || 'm' END,
        CASE WHEN s_day % 60 > 0 THEN (s_day % 60) || 's' END) AS parts_text
    FROM calendar
)
SELECT start_ts, end_ts, elapsed_seconds,
       CASE WHEN start_ts IS NULL THEN 'N/A' WHEN parts_text = '' THEN '0s' ELSE parts_text END AS duration
FROM labelled
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_email) AS active_users, count(*) AS events
FROM events WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""

WEEKLY_ACTIVE_USERS_SQL = """
SELECT CAST(date_trunc('week', CAST(ts AS DATE)) AS DATE) AS week_start,
       count(DISTINCT user_email) AS active_users, count(*) AS events
FROM events WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""

HOURLY_TOKENS_SERIES_SQL = """
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS events, CAST(sum(total_tokens) AS BIGINT) AS tokens
FROM events WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TOKEN_SPIKE_HOURS_SQL = """
WITH hourly AS (
    SELECT date_trunc('hour', ts) AS hour_start, CAST(sum(total_tokens) AS BIGINT) AS tokens
    FROM events WHERE ts IS NOT NULL GROUP BY 1
), stats AS (
    SELECT avg(tokens) AS mean_tokens, stddev_pop(tokens) AS sd_tokens FROM hourly
)
SELECT hour_start, tokens, mean_tokens, sd_tokens FROM hourly, stats
WHERE sd_tokens > 0 AND tokens > mean_tokens + 3 * sd_tokens ORDER BY 1
"""

VERSION_ADOPTION_BY_DAY_SQL = """
SELECT CAST(ts AS DATE) AS day, service_version, count(DISTINCT user_email) AS users, count(*) AS events
FROM events WHERE ts IS NOT NULL AND service_version IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

PLATFORM_USAGE_SQL = """
SELECT resource_os_type, terminal_type, count(DISTINCT user_email) AS users, count(*) AS events
FROM events GROUP BY 1, 2
"""

ERROR_RATE_BY_DAY_SQL = """
SELECT day, api_requests, api_errors, api_errors / (api_requests + api_errors) AS error_share FROM (
    SELECT CAST(ts AS DATE) AS day,
           count(*) FILTER (WHERE event_name = 'api_request') AS api_requests,
           count(*) FILTER (WHERE event_name = 'api_error') AS api_errors
    FROM events WHERE ts IS NOT NULL AND event_name IN ('api_request', 'api_error') GROUP BY 1
) ORDER BY 1
"""

REDELIVERED_EVENTS_BY_STREAM_SQL = """
SELECT record_logStream, count(*) AS events, count(DISTINCT id) AS distinct_ids,
       count(*) - count(DISTINCT id) AS extra_copies
FROM events GROUP BY 1
"""

BATCH_DATE_MISMATCH_BY_STREAM_SQL = """
SELECT record_logStream, count(*) AS events, count(*) FILTER (WHERE gap > 0) AS mismatched,
       CAST(max(gap) AS BIGINT) AS max_gap_days
FROM (
    SELECT record_logStream,
           abs(datediff('day', make_date(record_year, record_month, record_day), event_date)) AS gap
    FROM events
    WHERE ts IS NOT NULL AND record_year IS NOT NULL AND record_month IS NOT NULL AND record_day IS NOT NULL
) GROUP BY 1
"""

TOKENS_BY_PLATFORM_SQL = """
SELECT resource_os_type, terminal_type, count(*) AS events, CAST(sum(total_tokens) AS BIGINT) AS tokens,
       CAST(coalesce(sum(cost_usd), 0) AS DOUBLE) AS cost_usd
FROM events GROUP BY 1, 2
"""
