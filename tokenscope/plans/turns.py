"""Turns: what each user prompt set off in its session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenscope.functions.coerce import bounded_sum
from tokenscope.functions.timefmt import hour_start
from tokenscope.operators.quality import dedupe_events


def prompt_turns(events: DataFrame) -> DataFrame:
    """One row per prompt: the requests, errors, tools, tokens, cost and seconds up to the next prompt.

    A session's events are ordered by time, then id; those before its first prompt belong to no turn.
    Redelivered copies count once. Each hour of a session is ordered by its own task and takes over the
    last prompt of the hours before it, so a very long session is spread over many tasks.
    """
    columns = ["id", "session_id", "ts", "event_name", "user_email", "prompt_length", "total_tokens", "cost_usd"]
    rows = dedupe_events(events.select(columns)).where("session_id IS NOT NULL AND ts IS NOT NULL")
    sliced = rows.withColumn("slice", hour_start(F.col("ts")))
    prompt = F.when(F.col("event_name") == "user_prompt", F.struct("ts", "id"))
    in_order = Window.partitionBy("session_id", "slice").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = sliced.withColumn("own", F.last(prompt, ignorenulls=True).over(in_order))

    # One row per session and hour.
    earlier = Window.partitionBy("session_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    lasts = sliced.groupBy("session_id", "slice").agg(F.max(prompt).alias("last"))
    carried = lasts.select("session_id", "slice", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    turns = opened.join(carried, ["session_id", "slice"]).withColumn("prompt", F.coalesce("own", "carried"))

    def number(name: str):
        return F.count_if(F.col("event_name") == name)

    opening = F.when((F.col("event_name") == "user_prompt") & F.col("id").eqNullSafe(F.col("prompt.id")), F.struct("user_email", "prompt_length"))
    found = turns.where(F.col("prompt").isNotNull()).groupBy("session_id", "prompt").agg(
        F.max(opening).alias("opening"),
        number("api_request").alias("api_requests"),
        number("api_error").alias("api_errors"),
        number("tool_result").alias("tool_results"),
        bounded_sum("total_tokens").alias("total_tokens"),
        F.coalesce(F.sum("cost_usd"), F.lit(0.0)).alias("cost_usd"),
        F.max("ts").alias("ended_at"),
    )
    lasted = F.expr("timestampdiff(MICROSECOND, prompt.ts, ended_at)") / 1_000_000
    return found.select(
        F.col("prompt.id").alias("id"), "session_id", F.col("opening.user_email").alias("user_email"), F.col("prompt.ts").alias("started_at"),
        F.col("opening.prompt_length").alias("prompt_length"), "api_requests", "api_errors", "tool_results", "total_tokens", "cost_usd",
        lasted.alias("duration_seconds"))


# Reference SQL (DuckDB dialect) over the events table.
PROMPT_TURNS_SQL = """
WITH rows AS (
    SELECT * FROM (SELECT DISTINCT ON (id) * FROM events) WHERE session_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (event_name = 'user_prompt') OVER (PARTITION BY session_id ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS turn
    FROM rows
)
SELECT max(id) FILTER (event_name = 'user_prompt') AS id, session_id, max(user_email) FILTER (event_name = 'user_prompt') AS user_email,
       min(ts) AS started_at, max(prompt_length) FILTER (event_name = 'user_prompt') AS prompt_length,
       count(*) FILTER (event_name = 'api_request') AS api_requests, count(*) FILTER (event_name = 'api_error') AS api_errors,
       count(*) FILTER (event_name = 'tool_result') AS tool_results, CAST(sum(total_tokens) AS BIGINT) AS total_tokens,
       coalesce(sum(cost_usd), 0) AS cost_usd, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds
FROM numbered WHERE turn > 0 GROUP BY session_id, turn
"""
