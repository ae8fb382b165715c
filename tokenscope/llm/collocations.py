"""Phrases whose words stand together more often than apart, mined by growing frequent groups of words.

The word occurrences of all texts are kept as a sorted relation: each text's words in order, with a
zero where a piece ends. As the relation is sorted by piece and position, joining it to itself at
adjacent positions is one merge along the order and needs no shuffle. Each length is counted by
group; the occurrences of rare groups go before the next length is joined. That semi-join asks a
bitmap of fixed size, which every task can hold; what it lets through by mistake is rare again in
the next count, so the counts stay exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenscope.llm.tables import read_table, stored

LONGEST = 4
LEAST = 30
TOP = 2000
#: A phrase goes when a longer one has so many percent of its occurrences.
COVERED = 80
#: Size of the bitmap of frequent groups: 2^27 bits are 16 MB.
FILTER_BITS = 27
#: Bytes of text that are cut into words at once, and occurrences that are joined and counted at once.
_PART_BYTES, _COUNTED = 2 << 20, 2 << 20
_STEP, _WORD, _SPACE, _BREAK = np.uint64(0x9E3779B97F4A7C15), 0, 1, 2


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (wraps around by design); never 0, which marks the end of a piece."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    x[x == 0] = 1
    return x


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = _SPACE
_KIND[[*b".,;:!?", *range(10, 14)]] = _BREAK
_BYTE = _mixed(np.arange(1, 257, dtype=np.uint64) * _STEP)


class _Cut:
    """The words of some texts: their codes in order, where they stand, and where pieces begin."""

    def __init__(self, texts: list[str | None], langs: list[str]):
        encoded = [(text or "").encode() for text in texts]
        self.data = _LOWER[np.frombuffer(b"\n".join([b"", *encoded, b""]), np.uint8)]
        kind = _KIND[self.data]
        edges = np.flatnonzero(np.diff(kind == _WORD)) + 1
        self.start, self.end = edges[::2], edges[1::2]
        text_ends = np.cumsum([len(text) + 1 for text in encoded])
        self.upto = np.searchsorted(self.start, text_ends)
        self.sizes = np.diff(self.upto, prepend=0)
        breaks = np.cumsum(kind == _BREAK, dtype=np.int32)[self.start]
        self.first = np.diff(breaks, prepend=-1) > 0
        if len(self.start):
            inside = np.flatnonzero(kind == _WORD)
            lengths = self.end - self.start
            powers = np.cumprod(np.full(int(lengths.max()), _STEP))
            offsets = np.cumsum(lengths) - lengths
            values = _BYTE[self.data[inside]] * powers[np.arange(len(inside)) - np.repeat(offsets, lengths)]
            seeds = np.array([xxhash.xxh3_64_intdigest(lang) for lang in langs], np.uint64)
            self.codes = _mixed(np.add.reduceat(values, offsets) ^ np.repeat(seeds, self.sizes))
        else:
            self.codes = np.empty(0, np.uint64)


def _sliced(batch: pa.RecordBatch, sizes: np.ndarray, limit: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of up to ``limit`` by the rows' sizes, of one row at least."""
    upto, start = np.cumsum(sizes), 0
    while start < len(upto):
        stop = max(start + 1, int(np.searchsorted(upto, (upto[start - 1] if start else 0) + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str | None], list[str]]]:
    """Texts and their languages, a few megabytes at a time."""
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        for part in _sliced(batch, sizes.astype(np.int64), _PART_BYTES):
            yield part.column("text").to_pylist(), part.column("lang").to_pylist()


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts, langs in _parts(batches):
        cut = _Cut(texts, langs)
        codes, first, n = np.unique(cut.codes, return_index=True, return_counts=True)
        data, owner = cut.data.tobytes(), np.searchsorted(cut.upto, first, "right")
        words = [data[a:b].decode() for a, b in zip(cut.start[first].tolist(), cut.end[first].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(codes.view(np.int64)), pa.array([langs[i] for i in owner], pa.string()), pa.array(words, pa.string()), pa.array(n)],
            ["code", "lang", "phrase", "n"])


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """One sorted list of codes per text. Of zeros in a row the last one stays, none at the end."""
    keep = values != 0
    keep[:-1] |= keep[1:]
    ends = np.append(0, np.cumsum(keep))[np.append(0, ends)]
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[keep].view(np.int64)))], ["codes"])


def _flat(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The codes of some of a relation's texts one after another, and where each text ends."""
    for batch in batches:
        for part in _sliced(batch, batch.column("codes").value_lengths().to_numpy().astype(np.int64), _COUNTED):
            lists = part.column("codes")
            offsets = lists.offsets.to_numpy()
            yield lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), offsets[1:] - offsets[0]


def _joined(codes: np.ndarray) -> np.ndarray:
    """The groups one longer: each joined with the one at the next position of the same piece, else 0."""
    following = np.append(codes[1:], np.uint64(0))[:len(codes)]
    return np.where((codes != 0) & (following != 0), _mixed(codes * _STEP + following), np.uint64(0))


def _group_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each group one longer than those of the relation, with the two groups it joins."""
    for codes, _ in _flat(batches):
        # Every text's list begins with a zero, so nothing joins across texts.
        longer = _joined(codes)
        places = np.flatnonzero(longer)
        _, first, n = np.unique(longer[places], return_index=True, return_counts=True)
        at = places[first]
        yield pa.RecordBatch.from_arrays([pa.array(codes[at].view(np.int64)), pa.array(codes[at + 1].view(np.int64)), pa.array(n)], ["head", "tail", "n"])


def code_bitmap(groups: DataFrame) -> np.ndarray:
    """One bit per possible value of a code's last 27 bits, set for the codes of ``groups``."""
    bit = F.col("code").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    # At most 2^21 rows, however many groups there are.
    cells = groups.groupBy(F.shiftright(bit, 6).alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, cast(code & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    bits[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy().view(np.uint64)
    return bits


def in_bitmap(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which codes have their bit set; true for all codes the bitmap was made from."""
    cell = codes & np.uint64(len(bits) * 64 - 1)
    return (bits[cell >> np.uint64(6)] >> (codes & np.uint64(63)) & np.uint64(1)) == 1


def _frequent(groups: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A function for tasks that puts a zero in place of the codes that are not in ``groups``."""
    shared = groups.sparkSession.sparkContext.broadcast(code_bitmap(groups))

    def only(codes: np.ndarray) -> np.ndarray:
        return np.where(in_bitmap(codes, shared.value), codes, np.uint64(0))

    return only


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """(code, lang, phrase, words, f) of all phrases of up to ``longest`` words that occur ``least`` times,
    and (lang, n), the word occurrences of each language.

    Letters A to Z are read as a to z; phrases end at ``. , ; : ! ?`` and line breaks; occurrences may
    overlap. A null lang is ``und``; null texts have no words. Phrases are told apart by 64-bit codes.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = texts.mapInArrow(_word_counts, "code long, lang string, phrase string, n long")
    words = stored(words.groupBy("code", "lang", "phrase").agg(F.sum("n").alias("f")), "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    groups = [words.where(F.col("f") >= least).withColumn("last", F.col("phrase"))]
    only = _frequent(groups[0])

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, langs in _parts(batches):
            cut = _Cut(part, langs)
            places = np.arange(len(cut.codes)) + np.cumsum(cut.first)
            values = np.zeros(len(cut.codes) + int(cut.first.sum()), np.uint64)
            values[places] = only(cut.codes)
            yield _lists(values, np.append(0, places + 1)[cut.upto])

    relation = stored(texts.mapInArrow(occurrences, "codes array<long>"), "occurrences-1")
    for length in range(2, longest + 1):
        counts = relation.mapInArrow(_group_counts, "head long, tail long, n long").groupBy("head", "tail").agg(F.sum("n").alias("f"))
        counts = stored(counts.where(F.col("f") >= least), f"groups-{length}")
        shorter = groups[-1]
        head, tail = shorter.select(F.col("code").alias("head"), "lang", "phrase"), shorter.select(F.col("code").alias("tail"), "last")
        named = counts.join(head, "head").join(tail, "tail").select(
            _code("head", "tail"), "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "f", "last")
        groups.append(stored(named, f"phrases-{length}"))
        if length < longest:
            relation = stored(relation.mapInArrow(_extended(_frequent(groups[-1])), "codes array<long>"), f"occurrences-{length}")
    every = [g.select("code", "lang", "phrase", F.lit(i).alias("words"), "f") for i, g in enumerate(groups, 1)]
    return reduce(DataFrame.unionAll, every), totals


def _extended(only: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The relation of the groups one longer, frequent ones only."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, ends in _flat(batches):
            yield _lists(only(_joined(codes)), ends)

    return extend


def _code(head: str, tail: str):
    """The code of two joined groups, as tasks compute it."""
    @F.arrow_udf("long")
    def code(heads: pa.Array, tails: pa.Array) -> pa.Array:
        a, b = (x.to_numpy(zero_copy_only=False).view(np.uint64) for x in (heads, tails))
        return pa.array(_mixed(a * _STEP + b).view(np.int64))

    return code(head, tail).alias("code")


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of two to four words of each language.

    A phrase of ``a`` occurrences is cut where it holds together least: between a first part that
    occurs ``l`` times and a rest that occurs ``r`` times, its score is 2,000,000 a / (l + r), rounded
    down. Phrases that stand inside a longer one in at least 80% of their occurrences are left out.
    Order: score, then a, both descending, then the phrase. Other columns of ``docs`` don't matter; an
    empty table gives an empty result.
    """
    phrases, totals = frequent_phrases(docs, LONGEST, least)
    phrases = stored(phrases.select("lang", "phrase", "words", "f"), "phrases")
    split = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(split, start, size), " ")
    longer = phrases.where("words > 2")
    starts = lambda size: F.sequence(F.lit(1), F.col("words") - size + 1)
    inside = [longer.where(F.col("words") > size).withColumn("start", F.explode(starts(size))).select(
        "lang", part(F.col("start"), size).alias("phrase"), "f") for size in range(2, LONGEST)]
    covers = reduce(DataFrame.unionAll, inside).groupBy("lang", "phrase").agg(F.max("f").alias("cover"))
    wide = lambda column: F.col(column).cast("decimal(20,0)")
    kept = phrases.where("words > 1").join(covers, ["lang", "phrase"], "left")
    kept = kept.where(F.col("cover").isNull() | (wide("cover") * 100 < wide("f") * COVERED))
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("f").alias("a"), "k", part(F.lit(1), F.col("k")).alias("first"),
                       part(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    for name, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(count)), ["lang", name])
    cuts = cuts.withColumn("score", F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
