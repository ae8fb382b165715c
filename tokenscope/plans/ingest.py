"""Loading telemetry into stored tables: the event table, the directory, quarantine, dedupe.

Layout of the event table: partitioned by ``event_date`` (the date of ``ts``; events without a
time land in the default partition), range-partitioned on (``event_date``, ``user_email``,
``ts``) before the write so that even a very busy day is written by many tasks and every file
covers a narrow, sorted slice of users and times. Filters on ``event_date`` prune folders; filters
on ``user_email`` or ``ts`` skip row groups by their min/max statistics.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenscope.operators.normalize import discover_map_keys, normalize_events, with_flattened_maps
from tokenscope.operators.quality import dedupe_whole_events, problem_events
from tokenscope.schemas import EVENT, EVENT_COLUMNS
from tokenscope.sources.employees import read_employees
from tokenscope.sources.log_batches import read_log_batches
from tokenscope.sources.warehouse import (
    append_aligned,
    cluster_rows,
    current_commit,
    load_table,
    read_version,
    replace_table,
    table_dir,
)

log = logging.getLogger(__name__)

EVENTS = "events"
EMPLOYEES = "employees"
QUARANTINE = "quarantine"
DEDUPED_EVENTS = "events_deduped"

EVENT_PARTITION = ["event_date"]
EVENT_SORT = ["user_email", "ts"]


@dataclass
class IngestResult:
    events_written: int
    employees_written: int | None
    attribute_keys: list[str] = field(default_factory=list)
    resource_keys: list[str] = field(default_factory=list)


def write_events(events: DataFrame, warehouse: str, name: str = EVENTS,
                 attribute_keys: list[str] | None = None, resource_keys: list[str] | None = None) -> int:
    """Replaces the stored event table with ``events``; returns the rows written.

    The attribute and resource keys behind the flattened columns are recorded with the commit,
    so later appends can fill those columns by exact key.
    """
    note = None
    if attribute_keys is not None or resource_keys is not None:
        note = json.dumps({"attribute_keys": list(attribute_keys or []), "resource_keys": list(resource_keys or [])})
    return replace_table(
        events, table_dir(warehouse, name), partition_by=EVENT_PARTITION, sort_within=EVENT_SORT, note=note
    )


def load_events(spark: SparkSession, warehouse: str, name: str = EVENTS, core_only: bool = False) -> DataFrame:
    """The stored event table with its core columns first (typed empty when never written)."""
    df = load_table(spark, table_dir(warehouse, name), EVENT)
    df = df.withColumn("event_date", F.col("event_date").cast("date"))
    extra = [] if core_only else sorted(c for c in df.columns if c not in EVENT_COLUMNS)
    return df.select(*EVENT_COLUMNS, *extra)


def cluster_events(events: DataFrame) -> DataFrame:
    """The event-table layout: grouped by ``event_date``, sorted by user and time in each file."""
    return cluster_rows(events, EVENT_PARTITION, EVENT_SORT)


def read_event_version(spark: SparkSession, version_path: str, core_only: bool = True) -> DataFrame:
    """One committed version folder of an event table, core columns first.

    Reading only the core columns passes their schema, so no Parquet footer is read to plan.
    """
    if core_only:
        return spark.read.schema(EVENT).parquet(version_path).select(*EVENT_COLUMNS)
    df = read_version(spark, version_path, EVENT).withColumn("event_date", F.col("event_date").cast("date"))
    extra = [] if core_only else sorted(c for c in df.columns if c not in EVENT_COLUMNS)
    return df.select(*EVENT_COLUMNS, *extra)


def load_employee_directory(spark: SparkSession, path: str, warehouse: str, fmt: str = "parquet") -> int | None:
    """Replaces the employee table with the directory at ``path``, values unchanged.

    Returns the rows written, or ``None`` when the directory is missing or unreadable, in which
    case the previous employee table stays current.
    """
    directory = read_employees(spark, path, fmt)
    if directory is None:
        log.warning("employee directory %s is missing or unreadable; keeping the previous table", path)
        return None
    try:
        return write_employees(directory, warehouse)
    except Exception:
        log.exception("employee directory %s could not be read; keeping the previous table", path)
        return None


def write_employees(employees: DataFrame, warehouse: str) -> int:
    """Replaces the employee table with ``employees`` (committed only once fully written)."""
    return replace_table(employees, table_dir(warehouse, EMPLOYEES))


def load_employees(spark: SparkSession, warehouse: str) -> DataFrame:
    from tokenscope.schemas import EMPLOYEE

    return load_table(spark, table_dir(warehouse, EMPLOYEES), EMPLOYEE)


def ingest(
    spark: SparkSession,
    log_path: str,
    employee_path: str | None,
    warehouse: str,
    log_format: str = "parquet",
    employee_format: str = "parquet",
    attribute_keys: list[str] | None = None,
    resource_keys: list[str] | None = None,
) -> IngestResult:
    """Loads log batches into the event table and the directory into the employee table.

    Adds one ``attr_<key>`` / ``res_<key>`` text column per attribute or resource key (dots as
    underscores). Keys are discovered with one extra aggregation pass unless given. The event
    table is replaced only once the new version is completely written.
    """
    events = normalize_events(read_log_batches(spark, log_path, log_format))
    written, attribute_keys, resource_keys = store_events(events, warehouse, attribute_keys, resource_keys)
    employees_written = None
    if employee_path is not None:
        employees_written = load_employee_directory(spark, employee_path, warehouse, employee_format)
    return IngestResult(written, employees_written, list(attribute_keys), list(resource_keys))


def store_events(
    events: DataFrame,
    warehouse: str,
    attribute_keys: list[str] | None = None,
    resource_keys: list[str] | None = None,
    decode_once: bool = True,
) -> tuple[int, list[str], list[str]]:
    """Writes ``events`` with flattened ``attr_*`` / ``res_*`` columns as the event table.

    Keys not given are discovered from the events first. With ``decode_once`` the decoded events
    are kept (memory, spilling to executor disks) between discovery and the write; without it
    they are decoded twice, trading CPU for local disk. Passing known keys avoids both.
    Returns rows written and the keys.
    """
    discovering = attribute_keys is None or resource_keys is None
    keep = decode_once and discovering
    if keep:
        # Key discovery and the write both need the decoded events; keep them (spilling to disk
        # when large) so each message is decoded once. Lost blocks are recomputed from lineage.
        events = events.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if discovering:
            found = discover_map_keys(events, ["raw_attributes", "raw_resource"])
            attribute_keys = found["raw_attributes"] if attribute_keys is None else attribute_keys
            resource_keys = found["raw_resource"] if resource_keys is None else resource_keys
        wide = with_flattened_maps(events, attribute_keys, resource_keys)
        written = write_events(wide, warehouse, attribute_keys=attribute_keys, resource_keys=resource_keys)
    finally:
        if keep:
            events.unpersist()
    return written, list(attribute_keys), list(resource_keys)


def flattened_keys(table_columns: list[str]) -> tuple[list[str], list[str]]:
    """The attribute and resource keys (underscored form) behind a table's flattened columns."""
    attrs = [c[len("attr_"):] for c in table_columns if c.startswith("attr_")]
    res = [c[len("res_"):] for c in table_columns if c.startswith("res_")]
    return attrs, res


def append_batches(spark: SparkSession, batches: DataFrame, warehouse: str) -> int:
    """Appends newly delivered batches to the current event table, in place; returns rows added.

    New rows are aligned to the stored schema by name: flattened columns the table already has
    are filled from the new events' maps, missing columns are null, and keys first seen now stay
    only in ``raw_attributes`` / ``raw_resource``. The table's schema never changes.
    """
    table = table_dir(warehouse, EVENTS)
    current = current_commit(spark, table)
    if current is None:
        raise FileNotFoundError(f"no event table to append to under {warehouse}")
    stored = spark.read.parquet(current.path)
    recorded = _recorded_keys(current.note)
    if recorded is not None:
        attrs, res = recorded
        new_events = with_flattened_maps(normalize_events(batches), attrs, res)
    else:
        attrs, res = flattened_keys(stored.columns)
        new_events = with_flattened_maps(normalize_events(batches), attrs, res, exact=False)
    return append_aligned(new_events, stored, current.path, partition_by=EVENT_PARTITION)


def _recorded_keys(note: str | None) -> tuple[list[str], list[str]] | None:
    try:
        keys = json.loads(note or "")
        return list(keys["attribute_keys"]), list(keys["resource_keys"])
    except (ValueError, KeyError, TypeError):
        return None


def compact_events(spark: SparkSession, warehouse: str, name: str = EVENTS) -> int:
    """Rewrites the current event table with the standard layout as a new committed version.

    Appends and streams leave many small files; compaction groups each day's rows into few,
    sorted files again. The recorded flattening keys carry over. Returns the rows written.
    """
    table = table_dir(warehouse, name)
    current = current_commit(spark, table)
    if current is None:
        raise FileNotFoundError(f"no event table to compact under {warehouse}")
    stored = read_event_version(spark, current.path, core_only=False)
    keys = _recorded_keys(current.note)
    attrs, res = keys if keys is not None else (None, None)
    return write_events(stored, warehouse, name, attribute_keys=attrs, resource_keys=res)


def quarantine(spark: SparkSession, batches: DataFrame, warehouse: str) -> int:
    """Writes the problem rows of ``batches`` to the quarantine table; returns how many."""
    return replace_table(problem_events(batches), table_dir(warehouse, QUARANTINE))


def write_deduplicated(events: DataFrame, warehouse: str) -> int:
    """Writes the event table with one copy per id as its own table; returns rows written."""
    return write_events(dedupe_whole_events(events), warehouse, DEDUPED_EVENTS)
