"""Positions of rows in a total order, computed without a single-task window.

``row_number()`` over a whole table, or over one huge group, runs in one task. Here the rows are
range-partitioned by (group, order) so even one hot group spreads over many tasks; each task
counts its rows per group, a tiny table of those counts gives every (task, group) its starting
offset, and a row's position is that offset plus its index inside the task.

The sorted data is checkpointed (reliably, to the checkpoint directory) first, so both passes
and any task retried after a lost executor see exactly the same partitions and order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenscope.operators.enrich import fits_broadcast
from tokenscope.session import checkpoint_root


def rank_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    rank_col: str = "_rank",
    checkpoint: bool = True,
) -> DataFrame:
    """Adds ``rank_col``: the 0-based position of each row within its group, in ``order``.

    ``order`` should end in a unique key for a deterministic result; rows tied on every order
    column get distinct, consecutive positions in an unspecified order.
    """
    keys = [F.col(c).asc_nulls_last() for c in group_cols] + order
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    if checkpoint:
        checkpoint_root(df.sparkSession)
        sorted_df = sorted_df.checkpoint(eager=True)
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = tagged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first_mid")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", *group_cols, "_first_mid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    if fits_broadcast(offsets):
        # At most one row per (task, group) pair: keeps the sorted side in place.
        offsets = F.broadcast(offsets)
    cond = tagged["_pid"] == offsets["_pid"]
    for c in group_cols:
        cond = cond & tagged[c].eqNullSafe(offsets[c])
    joined = tagged.join(offsets, cond, "inner")
    position = offsets["_offset"] + tagged["_mid"] - offsets["_first_mid"]
    return joined.select(tagged["*"], position.alias(rank_col)).drop("_pid", "_mid")
