"""Packing normalised events back into delivery batches (the inverse of normalisation).

Within each UTC hour of ``ts``, events are ordered by ``ts`` then ``id`` and cut into consecutive
batches of ``batch_size``. Positions come from ``rank_within_groups``, so a very busy hour is
spread over many tasks; a batch then holds at most ``batch_size`` events, so gathering one batch's
events into an array is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenscope.functions.timefmt import hour_start, ts_to_epoch_ms
from tokenscope.operators.ordinal import rank_within_groups


def pack_log_batches(
    events: DataFrame,
    owner: str,
    log_group: str,
    batch_size: int = 10,
    subscription_filters: list[str] | None = None,
) -> DataFrame:
    """Events with a time -> one row per batch: summary columns plus the raw delivery layout.

    Summary: ``batch_hour``, ``batch_index`` (0-based within the hour), ``event_count``,
    ``first_event_id`` and ``year``, ``month``, ``day`` of the first event. Layout columns:
    ``messageType``, ``owner``, ``logGroup``, ``logStream``, ``subscriptionFilters`` and
    ``logEvents`` (``id``, epoch-ms ``timestamp`` text, ``message`` JSON text). A batch has the log
    stream that delivered its first event.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    message = F.to_json(
        F.struct(
            F.col("body").alias("body"),
            F.col("raw_attributes").alias("attributes"),
            F.col("raw_resource").alias("resource"),
        ),
        {"ignoreNullFields": "false"},
    )
    slim = events.where(F.col("ts").isNotNull()).select(
        hour_start(F.col("ts")).alias("batch_hour"),
        "ts",
        "id",
        ts_to_epoch_ms(F.col("ts")).cast("string").alias("timestamp"),
        message.alias("message"),
        "record_logStream",
    )
    ranked = rank_within_groups(slim, ["batch_hour"], [F.col("ts").asc(), F.col("id").asc_nulls_last()])
    batched = ranked.withColumn("batch_index", F.floor(F.col("_rank") / batch_size).cast("bigint"))
    element = F.struct("ts", F.col("id").alias("id"), "timestamp", "message", "record_logStream")
    grouped = batched.groupBy("batch_hour", "batch_index").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.array_sort(F.collect_list(element)).alias("_events"),
        # Apart from the list, so that the summary columns alone never gather the messages.
        F.min(F.struct("ts", "id")).alias("_first"),
    )
    first_ts = F.col("_first.ts")
    filters = F.array(*[F.lit(s) for s in (subscription_filters or [])]).cast("array<string>")
    return grouped.select(
        "batch_hour",
        "batch_index",
        "event_count",
        F.col("_first.id").alias("first_event_id"),
        F.year(first_ts).cast("bigint").alias("year"),
        F.month(first_ts).cast("bigint").alias("month"),
        F.dayofmonth(first_ts).cast("bigint").alias("day"),
        F.lit("DATA_MESSAGE").alias("messageType"),
        F.lit(owner).alias("owner"),
        F.lit(log_group).alias("logGroup"),
        F.col("_events")[0]["record_logStream"].alias("logStream"),
        filters.alias("subscriptionFilters"),
        F.transform(
            "_events", lambda e: F.struct(e["id"].alias("id"), e["timestamp"].alias("timestamp"), e["message"].alias("message"))
        ).alias("logEvents"),
    )


BATCH_SUMMARY_COLUMNS = ["batch_hour", "batch_index", "event_count", "first_event_id", "year", "month", "day"]

# Reference SQL (DuckDB dialect; ``events`` is the CTE of normalized_events.sql).
BATCH_SUMMARY_SQL = """
WITH ranked AS (
    SELECT date_trunc('hour', ts) AS batch_hour, ts, id,
           row_number() OVER (PARTITION BY date_trunc('hour', ts) ORDER BY ts, id) - 1 AS position
    FROM events WHERE ts IS NOT NULL
), batches AS (
    SELECT batch_hour, CAST(position // 10 AS BIGINT) AS batch_index, count(*) AS event_count,
           (list(id ORDER BY ts, id))[1] AS first_event_id, min(ts) AS first_ts
    FROM ranked GROUP BY 1, 2
)
SELECT batch_hour, batch_index, event_count, first_event_id,
       CAST(year(first_ts) AS BIGINT) AS year, CAST(month(first_ts) AS BIGINT) AS month,
       CAST(day(first_ts) AS BIGINT) AS day
FROM batches
"""
