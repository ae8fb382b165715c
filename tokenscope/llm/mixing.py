"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order. A document finishes at the words of its
queue up to and including it, divided by the queue's target, so that all sources reach their
targets at the same virtual time. The mixture is the queue of all documents by finish time, cut
where the total budget is spent. A source may be queued twice, when its target exceeds its size.

Running sums over a hot source, or over everything, would run in one task. They are taken within
slices of about 4,000 documents, after a small table of slice totals has given each its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenscope.llm.tables import read_table, stored

WEIGHTS = (5, 2, 1)
#: The mixture's words as a share of all words, and how often a document may be taken.
BUDGET = 1.5
REPEATS = 2
SLICE_ROWS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in code-point order, null last, weigh 5, 2, 1, repeating. A target stops at twice its
    source's size and the excess goes to the others by weight, until none is above: below one water
    level all sources take by weight, and those that fill up earlier take all they can.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    weighed = sizes.select("source", "source_size", (F.col("source_size") * REPEATS).cast("double").alias("most"),
                           F.get(weights, (F.row_number().over(order) - 1) % len(WEIGHTS)).cast("double").alias("weight"))
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * BUDGET
    level = (budget - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    levelled = weighed.withColumn("place", F.row_number().over(fill)).withColumn("level", level)
    levelled = levelled.withColumn("open", F.col("most") > F.col("level") * F.col("weight"))
    # The first source that does not fill up sets the level for all after it.
    final = F.min(F.when(F.col("open"), F.struct("place", "level"))).over(everything)["level"]
    target = F.least(F.col("most"), F.coalesce(F.col("weight") * final, F.col("most")))
    return levelled.select("source", "source_size", target.alias("target"))


def _slice(order: Column, slices: int) -> Column:
    """The slice of a 64-bit hash; slices follow the order of the hashes."""
    return F.floor((order.cast("double") / 2.0**64 + 0.5) * slices)


def mixture_plan(docs: DataFrame, seed: int = 0) -> DataFrame:
    """(doc_id, size, source_size, target, taken, copies, finish) per row of ``docs``.

    ``size`` counts the words of the text (null: 0) and ``taken`` those that the mixture takes,
    with repeats. ``finish`` is the virtual time of the first copy. Documents without words cost
    nothing and are taken once. The order is a hash of doc_id and seed, so reruns agree; repeated
    rows are queued one after another.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    rows = stored(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("turn")), "sizes")
    slices = rows.count() // SLICE_ROWS + 1
    rows = rows.withColumn("slice", _slice(F.col("turn"), slices))

    totals = rows.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    sources = source_targets(totals.groupBy("source").agg(F.sum("words").alias("source_size")))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("source", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    starts = starts.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")

    queue = Window.partitionBy("source", "slice").orderBy("turn", "size", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    queued = rows.withColumn("within", F.sum("size").over(queue)).withColumnRenamed("source", "own").withColumnRenamed("slice", "part")
    queued = queued.join(starts, F.col("own").eqNullSafe(F.col("source")) & (F.col("part") == F.col("slice")))
    finish = F.when(F.col("size") > 0, (F.col("start") + F.col("within")) / F.col("target")).otherwise(0.0)
    queued = stored(queued.select("doc_id", "size", "source_size", "target", finish.alias("finish")), "queues")

    # Where the total budget is spent: first the slice of virtual time, then the document in it.
    times = F.transform(F.sequence(F.lit(0), F.lit(REPEATS - 1)),
                        lambda again: F.col("finish") + again * F.col("source_size") / F.col("target"))
    turns = queued.where("size > 0").select("size", F.explode(times).alias("time"))
    turns = turns.withColumn("slice", F.floor(F.col("time") * slices))
    spent = turns.groupBy("slice").agg(F.sum("size").alias("words")).withColumn(
        "upto", F.sum("words").over(Window.orderBy("slice")))
    budget = queued.agg((F.sum("size") * BUDGET).alias("budget"))
    crossed = spent.crossJoin(F.broadcast(budget)).where("upto > budget").agg(F.min(F.struct("slice", "upto", "words", "budget")).alias("c"))
    last = turns.crossJoin(F.broadcast(crossed)).where("slice = c.slice").withColumn(
        "total", F.col("c.upto") - F.col("c.words") + F.sum("size").over(Window.orderBy("time")))
    cut = last.agg(F.max(F.when(F.col("total") <= F.col("c.budget"), F.col("time"))).alias("fits"), F.min("c.slice").alias("slice"))
    cut = cut.select(F.coalesce("fits", F.col("slice") / F.lit(float(slices)), F.lit(float("inf"))).alias("cut"))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.size(F.filter(times, lambda time: time <= F.col("cut"))))
    mixed = queued.crossJoin(F.broadcast(cut)).withColumn("copies", copies)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "finish")


def mixture(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the plan takes it.

    Needs unique doc_ids; rows with a null doc_id are numbered and take part like all others.
    """
    # The numbers depend on how the rows are read, so they are stored with them.
    unnamed = stored(docs.where("doc_id is null").withColumn("_row", F.monotonically_increasing_id()), "without-id")
    rows = docs.where("doc_id is not null").withColumn("_row", F.lit(None).cast("long")).unionByName(unnamed)
    plan = mixture_plan(rows.withColumn("doc_id", F.struct("doc_id", "_row")), seed).where("copies > 0")
    plan = plan.select(F.col("doc_id.doc_id").alias("_id"), F.col("doc_id._row").alias("_number"), "copies")
    taken = rows.join(plan, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("_row").eqNullSafe(F.col("_number")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mixture of all documents takes from each."""
    return mixture_plan(read_table(spark, data_dir, "documents"))
