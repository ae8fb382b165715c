"""Exports: JSON-safe event records in event-time order, and re-packed delivery batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenscope.functions.jsonsafe import json_record
from tokenscope.operators.ordinal import rank_within_groups
from tokenscope.operators.repack import BATCH_SUMMARY_COLUMNS, pack_log_batches
from tokenscope.sources.log_batches import write_log_batches


def sort_by_event_time(events: DataFrame) -> DataFrame:
    """All events in a total order: ``ts`` ascending with null times last, then ``id``.

    A global sort: rows are range-partitioned on the sort key, so the work spreads over all tasks.
    """
    return events.orderBy(F.col("ts").asc_nulls_last(), F.col("id").asc_nulls_last())


def events_json_records(events: DataFrame) -> DataFrame:
    """``seq`` (1-based position by ``ts`` ascending, null last, then ``id``) and JSON ``record``.

    The records hold every column: nulls as null, non-finite numbers as null, ``ts`` as ISO text,
    ``event_date`` as ``YYYY-MM-DD`` and maps as objects. Rows stay range-partitioned in ``seq``
    order, so writing them partition by partition writes the file in order.
    """
    ranked = rank_within_groups(events, [], [F.col("ts").asc_nulls_last(), F.col("id").asc_nulls_last()])
    record = json_record(ranked, [c for c in events.columns])
    return ranked.select((F.col("_rank") + 1).alias("seq"), record.alias("record")).sortWithinPartitions("seq")


def export_events_json(events: DataFrame, path: str) -> DataFrame:
    """Writes the JSON records as gzipped UTF-8 JSON lines in ``seq`` order; returns (seq, record).

    Every record repeats the names of all columns, so the plain text takes many times the room.
    """
    records = events_json_records(events)
    records.select("record").write.mode("errorifexists").option("encoding", "UTF-8").option("compression", "gzip").text(path)
    return records


def repack_log_batches(events: DataFrame, path: str, owner: str, log_group: str, **layout) -> DataFrame:
    """Packs events into per-hour batches, writes them as log-batch JSON lines, returns summaries.

    The ordering work is checkpointed inside ``pack_log_batches``, so the write and the returned
    summary read the same positions without recomputing the sort.
    """
    batches = pack_log_batches(events, owner, log_group, **layout)
    write_log_batches(batches, path)
    return batches.select(*BATCH_SUMMARY_COLUMNS)
