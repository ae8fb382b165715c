"""Secrets in text: known shapes, and runs of characters that look random.

The random-looking part slides a window over each long run of key characters and follows the
Shannon entropy of the window by the counts that change at its two ends. Everything is built from
Spark SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenscope.llm.tables import read_table

#: Kind, pattern, group that must be long enough, its least length, and a cheap test that every
#: text with such a match passes. The look-behinds keep tests from trying a run at every position.
SHAPES = (
    ("assign",
     r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12,
     r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}"""),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18, r"AKIA[A-Z0-9]{14}"),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16, r"(?<![0-9a-f])[0-9a-f]{16}"),
)
#: Candidate runs for the entropy scan; the possessive form never tries a run twice.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
#: Character classes, the alphabet counted for each, and the entropy in bits from which a window
#: of 20 characters looks random.
CLASSES = (
    (r"^[0-9a-fA-F]+$", "0123456789abcdefABCDEF", 3.0),
    (r"^[A-Za-z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", 3.7),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 3.9),
)
#: Runs that look random and are no secrets: without a digit, only digits and signs, UUIDs,
#: dates with times, and documented example keys.
ALLOWED = (
    r"^[^0-9]*$",
    r"^[0-9+/_=-]*$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T_-][0-9TZ_+-]*$",
    r"EXAMPLE",
)

_SPAN = "struct<kind:string,rank:int,start:int,end:int,value:string>"


def _located(text: Column, pattern: str, kind: str, rank: int, group: int) -> Column:
    """All matches of a pattern as spans in code points; ``value`` is the text of ``group``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    between = F.split(text, pattern, -1)
    parts = F.arrays_zip(between.alias("gap"), found.alias("found"), value.alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        span = F.struct(F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), start.alias("start"),
                        end.alias("end"), part["value"].alias("value")).cast(_SPAN)
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    # The text after the last match has no match of its own.
    matched = F.filter(parts, lambda part: part["found"].isNotNull())
    return F.aggregate(matched, start, add, lambda state: state["spans"])


def _none() -> Column:
    return F.array().cast(f"array<{_SPAN}>")


def _at_least(length: int, spans: Column) -> Column:
    return F.filter(spans, lambda span: F.length(span["value"]) >= length)


def shaped_spans(text: Column) -> Column:
    """Spans of the known shapes, leftmost and not overlapping within each kind."""
    kinds = []
    for rank, (kind, pattern, group, least, test) in enumerate(SHAPES):
        kinds.append(F.when(text.rlike(test), _at_least(least, _located(text, pattern, kind, rank, group))).otherwise(_none()))
    return F.concat(*kinds)


def _looks_random(run: Column, alphabet: str, bits: float) -> Column:
    """Whether any window of the run has at least ``bits`` bits of entropy per character."""
    # Entropy is log2(n) - sum(c * log2(c)) / n over the counts c of a window of n characters.
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    most = WINDOW * (math.log2(WINDOW) - bits)

    def step(state: Column, at: Column) -> Column:
        enters = F.instr(F.lit(alphabet), F.substring(run, at, F.lit(1)))
        leaves = F.when(at > WINDOW, F.instr(F.lit(alphabet), F.substring(run, at - WINDOW, F.lit(1)))).otherwise(0)
        counts = state["counts"]
        up, down = F.get(counts, enters - 1), F.get(counts, leaves - 1)
        change = (F.get(weight, up + 1) - F.get(weight, up)
                  + F.when(leaves > 0, F.get(weight, down - 1) - F.get(weight, down)).otherwise(0.0))
        same = enters == leaves
        total = state["total"] + F.when(same, 0.0).otherwise(change)
        moved = F.transform(counts, lambda c, k: c + (k == enters - 1).cast("int") - (k == leaves - 1).cast("int"))
        return F.struct(
            F.when(same, counts).otherwise(moved).alias("counts"),
            total.alias("total"),
            (state["random"] | ((at >= WINDOW) & (total <= most + 1e-9))).alias("random"),
        )

    start = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(False).alias("random"))
    return F.aggregate(F.sequence(F.lit(1), F.length(run)), start, step, lambda state: state["random"])


def random_spans(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Spans of long runs with a random-looking window, but for those on the allow-list."""

    def suspicious(span: Column) -> Column:
        run = span["value"]
        known = F.lit(False)
        for pattern in allowed:
            known = known | run.rlike(pattern)
        found = F.lit(False)
        for shape, alphabet, bits in reversed(CLASSES):
            found = F.when(run.rlike(shape), _looks_random(run, alphabet, bits)).otherwise(found)
        return F.when(known, False).otherwise(found)

    located = _located(text, CANDIDATE, "entropy", len(SHAPES), 0)
    return F.when(text.rlike(CANDIDATE), F.filter(located, suspicious)).otherwise(_none())


def with_secret_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text, base, added) per row of ``docs``; null texts become empty.

    ``base`` holds the spans of known shapes; ``added`` the random-looking runs that overlap none.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = rows.withColumn("base", shaped_spans(F.col("text"))).withColumn("random", random_spans(F.col("text")))

    def alone(span: Column) -> Column:
        return ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))

    return found.select("doc_id", "text", "base", F.filter("random", alone).alias("added"))


def _listed(spans: Column) -> Column:
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) per row of ``docs``.

    Spans read kind:start:end in code points, by start and kind. A text without any has counts of
    0, an empty list, and the digest of an empty text. Repeated rows come back repeated.
    """
    found = with_secret_spans(docs)
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind, *_ in SHAPES]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.concat("base", "added")).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found span of the text replaced by ``mask``; n_chars follows the text.

    Overlapping spans become one mask. Rows and other columns stay as they are.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = F.array_sort(F.transform(F.concat(shaped_spans(text), random_spans(text)),
                                     lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        piece = F.when(span["start"] < state["at"], "").otherwise(F.concat(gap, F.lit(mask)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.concat(state["done"], F.array(piece)).alias("done"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("done"))
    masked = F.aggregate("_spans", start, cut, lambda s: F.concat(F.array_join(s["done"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    changed = docs.withColumn("_spans", spans).withColumn("text", F.when(F.size("_spans") > 0, masked).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.size("_spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return changed.select(docs.columns)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document."""
    return secret_spans(read_table(spark, data_dir, "documents"))
