"""A Merkle manifest: one root digest for a table, and for every row the proof that it belongs to it.

Rows are the leaves of one hash tree per group; the groups' roots are the leaves of a last tree.
Nodes lie in order in blocks of a thousand. Inside a block, every level is a pair of lag and lead
steps of fixed length: they bring each node its siblings, and the first node of each run of siblings
takes the parent's digest. The tops of the blocks are the nodes of the next pass, so no task holds
more than a block, however large a group is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenscope.llm.tables import stored

FANOUT = 2
#: Rows of a block at most: 10 levels of 2 children.
BLOCK_ROWS = 1024
#: The columns that a document's leaf covers, in order.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its UTF-8 length in front, so that no two rows read alike."""
    texts = [value.cast("string") for value in values]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed), 256)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` in their group, from 0, and the group's ``size``.

    Range-sorted tasks number their rows; a table with one row per task and group adds what lies before.
    """
    keys = ["group", *order]
    rows = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows.withColumn("slice", F.shiftright("row", 33)), "merkle-sorted")
    slices = rows.groupBy("group", "slice").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    group = Window.partitionBy("group")
    earlier = F.sum("rows").over(group.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select("group", "slice", "first", F.coalesce(earlier, F.lit(0)).alias("before"), F.sum("rows").over(group).alias("size"))
    placed = rows.join(slices, ["group", "slice"])
    return placed.withColumn("place", F.col("row") - F.col("first") + F.col("before")).drop("row", "slice", "first", "before")


def _climbed(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``nodes`` with their ``path`` inside the block and, on a block's first row, the digest on ``top``."""
    place, size = F.col("place"), F.col("size")
    block = Window.partitionBy("group", "block").orderBy("place")
    rows = nodes.withColumn("block", F.floor(place / fanout**levels)).withColumn("top", F.col("digest"))
    for level in range(levels):
        step = fanout**level
        slot, child = F.floor(place / step) % fanout, place % step == 0
        earlier = [F.when(slot >= i, F.lag("top", i * step).over(block)) for i in range(fanout - 1, 0, -1)]
        later = [F.when(slot + i < fanout, F.lead("top", i * step).over(block)) for i in range(1, fanout)]
        siblings = [F.concat(*(F.coalesce(c, F.lit("")) for c in side)) for side in (earlier, later)]
        rows = rows.withColumn("run", F.when(child & (size > step), F.struct(siblings[0].alias("before"), siblings[1].alias("after"))))
        parent = F.when(F.col("run").isNull(), F.col("top")).otherwise(F.sha2(F.concat("top", "run.after"), 256))
        rows = rows.withColumn("top", F.when(slot == 0, F.when(child, parent))).withColumnRenamed("run", f"run{level}")
    rows = rows.withColumn("path", F.when(F.col("top").isNotNull(), F.array().cast(_PATH)))
    for level in reversed(range(levels)):
        step = fanout**level
        slot, run = F.floor(place / step) % fanout, F.col(f"run{level}")
        above = reduce(lambda c, i: c.when(slot == i, F.lag("path", i * step).over(block)), range(1, fanout), F.when(slot == 0, F.col("path")))
        own = F.when(run.isNull(), F.array().cast(_PATH)).otherwise(F.array(run))
        rows = rows.withColumn("path", F.when(place % step == 0, F.concat(own, above))).drop(run)
    return rows


def tree(nodes: DataFrame, order: list[str], fanout: int = FANOUT) -> DataFrame:
    """Hash trees over ``nodes`` (group, digest, any others), one per group, leaves in ``order``.

    Adds ``peak``, the group's root digest, and ``path``: from the leaf up, the sibling digests before
    and after the node, joined. While a group has several nodes, every ``fanout`` consecutive ones, or
    fewer at the end, become the digest of their digests; a group's only leaf is its root. ``group``
    must not be null. Rows equal in ``order`` take any order among themselves.
    """
    levels = 1
    while fanout ** (levels + 1) <= BLOCK_ROWS:
        levels += 1
    leaves, passes = _placed(nodes, order), []
    size = leaves.agg(F.max("size")).first()[0] or 0
    while True:
        passes.append(stored(_climbed(leaves, fanout, levels), "merkle-blocks"))
        tops = passes[-1].where(F.col("top").isNotNull())
        if size <= fanout**levels:
            break
        size = -(-size // fanout**levels)
        leaves = tops.select("group", F.col("block").alias("place"), F.col("top").alias("digest"),
                             F.ceil(F.col("size") / fanout**levels).alias("size"))
    above = tops.select("group", "block", F.col("top").alias("peak"), F.array().cast(_PATH).alias("rest"))
    for blocks in reversed(passes):
        joined = blocks.drop("top").join(above, ["group", "block"]).withColumn("path", F.concat("path", "rest")).drop("rest", "block")
        above = joined.select("group", F.col("place").alias("block"), "peak", F.col("path").alias("rest"))
    return joined.drop("place", "size")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def document_manifest(docs: DataFrame, received: dict[str, str] | None = None, fanout: int = FANOUT) -> DataFrame:
    """(doc_id, leaf, subroot, root, path, proof_sha256, folded_root, verified) per row of ``docs``.

    Leaves cover the columns of ``COLUMNS`` and form one tree per ``lang``, ascending by doc_id; the
    trees' roots, null first, then by lang, form the tree of ``root``. ``received`` names, for some of
    these columns, the column that holds the value as it arrived elsewhere: ``folded_root`` is computed
    from those values and ``verified`` tells whether they lead to the root. Null ids come first, rows
    with one id in the order of their digests. Repeated rows are leaves of their own. An empty table
    gives an empty result.
    """
    leaf = leaf_digest(*(F.col(c) for c in COLUMNS))
    arrived = {c: F.col((received or {}).get(c, c)) for c in COLUMNS}
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(arrived[c]) for c in COLUMNS))
    # Null groups sort before all others, also as text.
    group = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = stored(docs.select(
        F.col("doc_id"), group.alias("group"), leaf.alias("digest"), F.when(~same, leaf_digest(*arrived.values())).alias("arrived")), "merkle-leaves")
    lower = tree(leaves, ["doc_id", "digest"], fanout)
    lower = lower.withColumnRenamed("peak", "subroot").withColumnRenamed("path", "lower")
    subroots = lower.groupBy("group").agg(F.first("subroot").alias("digest"))
    upper = tree(subroots.select(F.lit("").alias("group"), F.col("group").alias("name"), "digest"), ["name"], fanout)
    rows = lower.join(upper.select(F.col("name").alias("group"), F.col("peak").alias("root"), F.col("path").alias("upper")), "group")
    rows = rows.withColumn("path", F.concat("lower", "upper")).withColumn("folded_root", folded(F.coalesce("arrived", "digest"), F.col("path")))
    proof = F.array_join(F.transform("path", lambda run: F.concat(run["before"], run["after"])), "")
    return rows.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", F.sha2(proof, 256).alias("proof_sha256"),
                       "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
