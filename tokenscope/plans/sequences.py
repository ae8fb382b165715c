"""What follows what within sessions: tools used in a row, and the wait for a model request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenscope.functions.text import normalized_model
from tokenscope.operators.quality import dedupe_events


def tool_sequences(events: DataFrame) -> DataFrame:
    """How often three tools are used one after another, most frequent first.

    Tool results of a session are ordered by time, then id; sequences overlap. Redelivered copies
    count once.
    """
    used = events.where("event_name = 'tool_result' AND session_id IS NOT NULL AND ts IS NOT NULL AND tool_name IS NOT NULL")
    used = dedupe_events(used.select("id", "session_id", "ts", "tool_name"))
    order = Window.partitionBy("session_id").orderBy("ts", "id")
    triples = used.select(
        "session_id",
        F.col("tool_name").alias("first_tool"),
        F.lead("tool_name", 1).over(order).alias("second_tool"),
        F.lead("tool_name", 2).over(order).alias("third_tool"),
    ).where(F.col("third_tool").isNotNull())
    tools = ["first_tool", "second_tool", "third_tool"]
    per_session = triples.groupBy("session_id", *tools).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_session.groupBy(*tools)
        .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("sessions"))
        .orderBy(F.desc("occurrences"), *tools)
    )


def prompt_response_latency(events: DataFrame) -> DataFrame:
    """Per model: prompts, and the median and 90th percentile of seconds to the next model request.

    The response is the first request of the session not before the prompt. Prompts without one,
    and responses without a model name, are left out. Percentiles are approximate.
    """
    turns = events.where("event_name IN ('user_prompt', 'api_request') AND session_id IS NOT NULL AND ts IS NOT NULL")
    turns = dedupe_events(turns.select("id", "session_id", "ts", "event_name", "model"))
    # From the latest event back, the smallest request so far is the next one.
    later = Window.partitionBy("session_id").orderBy(F.desc("ts")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    request = F.when(F.col("event_name") == "api_request", F.struct("ts", "id", "model"))
    answered = turns.withColumn("response", F.min(request).over(later)).where("event_name = 'user_prompt'")
    waits = answered.select(
        normalized_model(F.col("response.model")).alias("model"),
        F.expr("CAST(CAST(response.ts - ts AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double").alias("seconds"),
    ).where(F.col("model").isNotNull())
    marks = F.percentile_approx("seconds", [0.5, 0.9], 10000)
    found = waits.groupBy("model").agg(F.count(F.lit(1)).alias("prompts"), marks.alias("marks"))
    return found.select("model", "prompts", F.col("marks")[0].alias("p50_seconds"), F.col("marks")[1].alias("p90_seconds"))
