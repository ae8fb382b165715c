"""Keeping the per-user daily rollup current by merging delivery increments.

Each increment's events are aggregated to (``user_email``, ``day``) totals and merged into the
stored rollup: keys already present are updated by adding the increment's totals (late events
land on their own day's existing row), new keys are inserted. The merge writes a new version of
the rollup table and commits it with the increment's id, so an increment that was already
committed is skipped when applied again, and a merge interrupted before its commit leaves the
previous version current.

Only aggregated rows (one per user and day) are shuffled, never raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenscope.plans.sessions import ROLLUP_KEY, ROLLUP_MEASURES, user_daily_rollup
from tokenscope.sources.warehouse import current_commit, read_commits, replace_table

_NOTE_PREFIX = "increment:"


def applied_increments(spark: SparkSession, table: str) -> set[str]:
    commits = read_commits(spark, table)
    if commits is None:
        return set()
    notes = commits.where(F.col("note").startswith(_NOTE_PREFIX)).select("note").distinct().collect()
    return {r["note"][len(_NOTE_PREFIX):] for r in notes}


def merge_increment(spark: SparkSession, increment_events: DataFrame, table: str, increment_id: str) -> bool:
    """Merges one increment of events into the rollup at ``table``; False if already applied."""
    if increment_id in applied_increments(spark, table):
        return False
    delta = user_daily_rollup(increment_events)
    current = current_commit(spark, table)
    if current is None:
        merged = delta
    else:
        existing = spark.read.parquet(current.path).select(*ROLLUP_KEY, *ROLLUP_MEASURES)
        joined = existing.alias("o").join(delta.alias("n"), ROLLUP_KEY, "full_outer")
        sums = []
        for m in ROLLUP_MEASURES:
            zero = F.lit(0.0) if m == "cost_usd" else F.lit(0)
            total = F.coalesce(F.col(f"o.{m}"), zero) + F.coalesce(F.col(f"n.{m}"), zero)
            sums.append(total.cast("double" if m == "cost_usd" else "bigint").alias(m))
        merged = joined.select(*ROLLUP_KEY, *sums)
    replace_table(merged, table, note=_NOTE_PREFIX + increment_id)
    return True


def load_rollup(spark: SparkSession, table: str) -> DataFrame:
    current = current_commit(spark, table)
    if current is None:
        raise FileNotFoundError(f"no rollup at {table}")
    return spark.read.parquet(current.path).select(*ROLLUP_KEY, *ROLLUP_MEASURES)
