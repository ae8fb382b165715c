"""SimHash fingerprints, and all pairs of fingerprints within a Hamming radius.

Terms are pairs of neighbouring words, weighted by how often they occur: the hash of each votes on
the 64 bits of the fingerprint. Near fingerprints are found through permuted tables: with two more
blocks than bits that may differ, two blocks must agree, so each pair of blocks is the key of one
table. Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenscope.llm.tables import read_table

BITS = 64
RADIUS = 3
#: The lowest bit of each half of a long: two votes are counted in one sum.
_HALVES = 0x0000000100000001


def _terms(text: Column) -> Column:
    """Pairs of neighbouring lower-case words, the first with the start of the text."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda word: word != "")
    return F.zip_with(F.concat(F.array(F.lit("")), words), words, lambda a, b: F.xxhash64(a, b))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """(keys, fingerprint as long) per distinct key of ``texts``.

    A null text counts as empty; a text without words has the fingerprint 0. A bit is set when more
    than half of the term occurrences vote for it, so equal texts have equal fingerprints.
    """
    terms = texts.select(*keys, F.explode_outer(_terms(F.coalesce(text, F.lit("")))).alias("h"))
    votes = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(_HALVES))).alias(f"v{i}") for i in range(BITS // 2)]
    counted = terms.groupBy(*keys).agg(F.count("h").alias("n"), *votes)
    bits = []
    for i in range(BITS // 2):
        low = F.col(f"v{i}").bitwiseAND(F.lit(0xFFFFFFFF))
        high = F.shiftrightunsigned(f"v{i}", 32)
        bits.append(F.when(low * 2 > F.col("n"), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
        bits.append(F.when(high * 2 > F.col("n"), F.shiftleft(F.lit(1).cast("long"), i + 32)).otherwise(F.lit(0).cast("long")))
    return counted.select(*keys, sum(bits[1:], bits[0]).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints; null when either is."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def near_pairs(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs (a, b, distance), a < b, of distinct fingerprints that differ in 1 to ``radius`` bits."""
    blocks = radius + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << end) - 1) ^ ((1 << start) - 1) for start, end in zip(edges, edges[1:], strict=False)]
    tables = []
    for number, (i, j) in enumerate(combinations(range(blocks), 2)):
        mask = masks[i] | masks[j]
        signed = mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask
        tables.append(F.struct(F.lit(number).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("key")))
    keyed = prints.select("fingerprint").where("fingerprint is not null").distinct()
    keyed = keyed.select("fingerprint", F.explode(F.array(*tables)).alias("k")).select("fingerprint", "k.*")
    other = keyed.withColumnRenamed("fingerprint", "b")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = keyed.withColumnRenamed("fingerprint", "a").join(other, ["table", "key"]).where(F.col("a") < F.col("b"))
    return pairs.where(distance <= radius).select("a", "b", distance.alias("distance")).distinct()


def with_next(ids: DataFrame) -> DataFrame:
    """(doc_id, n_chars, next_id) from unique (doc_id, n_chars); after the last id comes the first.

    Ids are looked at in ranges of a few thousand, and a small table joins the ends of the ranges.
    """
    low, high, rows = ids.agg(F.min("doc_id"), F.max("doc_id"), F.count("doc_id")).first()
    width = max(1, (high - low) // (rows // 2048 + 1)) if rows else 1
    ranged = ids.withColumn("range", F.floor((F.col("doc_id") - F.lit(low or 0)) / width))
    firsts = ranged.groupBy("range").agg(F.min("doc_id").alias("first_id"))
    order = Window.orderBy("range")
    following = firsts.select("range", F.coalesce(F.lead("first_id").over(order), F.lit(low)).alias("after"))
    inside = ranged.withColumn("inside", F.lead("doc_id").over(Window.partitionBy("range").orderBy("doc_id")))
    return inside.join(following, "range").select("doc_id", "n_chars", F.coalesce("inside", "after").alias("next_id"))


def edited_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_chars, next_id, edited) for unique doc_ids.

    ``edited`` is the text with its last quarter replaced by as much of the next document's start.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sized = texts.select("doc_id", F.length("text").cast("long").alias("n_chars"))
    steps = with_next(sized)
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    wanted = steps.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for_id"), quarter.alias("quarter"), "next_id", "n_chars")
    given = texts.join(wanted, "doc_id").select(
        F.col("for_id").alias("doc_id"), "next_id", "n_chars", "quarter", F.expr("left(text, quarter)").alias("tail"))
    both = texts.join(given, "doc_id")
    edited = F.concat(F.expr("left(text, int(n_chars) - quarter)"), F.col("tail"))
    return both.select("doc_id", "text", "n_chars", "next_id", edited.alias("edited"))


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside those of its edited text and of the next document.

    Also counts the other distinct fingerprints within the radius. Rows with a null doc_id are left
    out, and of rows with one doc_id any one is taken.
    """
    from tokenscope.llm.tables import stored

    edits = edited_documents(docs)
    rows = edits.select("doc_id", "n_chars", "next_id", F.sha2("edited", 256).alias("edited_sha256"),
                        F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), "text"),
                                          F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))).alias("t"))
    keys = ["doc_id", "n_chars", "next_id", "edited_sha256", "is_edited"]
    prints = fingerprints(rows.select(*keys[:4], "t.*"), keys)
    paired = prints.groupBy(*keys[:4]).agg(
        F.max(F.when(~F.col("is_edited"), F.col("fingerprint"))).alias("own"),
        F.max(F.when(F.col("is_edited"), F.col("fingerprint"))).alias("edited"))
    paired = stored(paired, "fingerprints")
    following = paired.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next"))
    pairs = near_pairs(paired.select(F.col("own").alias("fingerprint")))
    links = pairs.select(F.explode(F.array("a", "b")).alias("own")).groupBy("own").agg(F.count(F.lit(1)).alias("near_prints"))
    joined = paired.join(following, "next_id").join(links, "own", "left")
    text = lambda column: F.lpad(F.lower(F.hex(column)), 16, "0")
    return joined.select(
        "doc_id", "n_chars", "edited_sha256", text("own").alias("fingerprint"), text("edited").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
        F.coalesce("near_prints", F.lit(0)).alias("near_prints"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint report of every document."""
    return fingerprint_report(read_table(spark, data_dir, "documents"))
