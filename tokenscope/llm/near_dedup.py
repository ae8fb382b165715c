"""Near-duplicate groups by DartMinHash signatures of weighted word shingles.

Every distinct shingle is an element whose weight is how often it occurs. Pseudo-random darts land
on (element, weight, rank); a document catches the darts that hit the region below its own weights,
and keeps the earliest one for each signature coordinate. Two documents agree on a coordinate with
the probability of their weighted Jaccard similarity. Bands of coordinates bring likely pairs
together, and the exact similarity of the texts decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenscope.llm.components import connected_components
from tokenscope.llm.tables import read_table, stored
from tokenscope.operators.enrich import fits_broadcast

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COORDINATES = 256
#: Bands of four coordinates each: of pairs at the similarity that counts, 1 in 90 billion shares none.
BANDS = 48
BAND_ROWS = 4
#: Bits kept of each coordinate to estimate similarities.
COORDINATE_BITS = 3
#: A text is compared with a hub when their signatures suggest this similarity: nine standard
#: deviations below the one that counts.
ESTIMATE = 0.55
#: Texts of one part of a large bucket; a task compares two parts.
PART_TEXTS = 2048

_STEP = np.uint64(0x9E3779B97F4A7C15)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (wraps around by design)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers from 0 up to, not including, 1."""
    return (x >> np.uint64(11)) * 2.0**-53


def shingles(texts: list[str], words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word shingles of up to 65,536 lower-cased texts: text's position, hash and count.

    A text shorter than one shingle counts as a single one; a text without words has none.
    """
    tokens = [text.lower().split() for text in texts]
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    digest = xxhash.xxh3_64_intdigest
    hashes = np.array([digest(word) for words_of in tokens for word in words_of], np.uint64)
    if not len(hashes):
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), lengths)
    rolled = hashes.copy()
    for i in range(1, words):
        # A polynomial of the words; what runs over the end of a text is left out below.
        rolled *= _FACTOR
        rolled[:-i] += hashes[i:]
    ends = np.cumsum(lengths)
    whole = np.ones(len(hashes), bool)
    for i in range(1, words):
        whole[ends[lengths >= i] - i] = False
    for text in np.flatnonzero((lengths > 0) & (lengths < words)):
        start = ends[text] - lengths[text]
        whole[start] = True
        rolled[start] = xxhash.xxh3_64_intdigest(" ".join(tokens[text]))
    # The text's position in front of 48 bits of the shingle, so that one plain sort groups both.
    keys = np.sort((owner[whole] << np.uint64(48)) | (_mixed(rolled[whole]) >> np.uint64(16)))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    distinct = keys[starts]
    counts = np.diff(np.append(starts, len(keys)))
    return (distinct >> np.uint64(48)).astype(np.int64), distinct & np.uint64(2**48 - 1), counts


def dart_signatures(
    owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, coordinates: int = COORDINATES
) -> np.ndarray:
    """One row per weighted set 0, 1, ..: its earliest dart of each coordinate.

    ``owner`` names the set of each element; every set needs an element of positive weight. Each
    unit layer of an element's weight has its own stream of darts, whose ranks are a Poisson
    process, so all sets see the same darts and each reads only as far as it needs.
    """
    sets = int(owner.max()) + 1 if len(owner) else 0
    totals = np.bincount(owner, weights, sets)
    layers = np.ceil(weights).astype(np.int64)
    index = np.repeat(np.arange(len(elements)), layers)
    layer = np.arange(len(index)) - np.repeat(np.cumsum(layers) - layers, layers)
    all_cells = _mixed(elements[index] + layer.astype(np.uint64) * _STEP)
    all_room, all_owner = weights[index] - layer, owner[index]
    rate = coordinates * (np.log(coordinates) + 2)
    signature = np.zeros(sets * coordinates, np.uint64)
    filled = np.zeros(sets * coordinates, bool)
    todo, reach = np.ones(sets, bool), 1.0
    while todo.any():
        use = todo[all_owner]
        cells, room, own = all_cells[use], all_room[use], all_owner[use]
        limit, reached = reach / totals[own], np.zeros(len(cells))
        thrown, batch, found = 0, 1, []
        while len(cells):
            numbers = np.arange(thrown + 1, thrown + batch + 1, dtype=np.uint64) * _STEP
            darts = _mixed(cells[:, None] + numbers)
            rank = reached[:, None] - np.cumsum(np.log1p(-_uniform(darts)), axis=1) / rate
            row, column = np.nonzero(rank <= limit[:, None])
            hit = darts[row, column]
            under = _uniform(_mixed(hit + _STEP)) < room[row]
            found.append((hit[under], rank[row, column][under], own[row][under]))
            more = rank[:, -1] <= limit
            cells, room, own, limit, reached = cells[more], room[more], own[more], limit[more], rank[more, -1]
            thrown, batch = thrown + batch, batch * 2
        darts, rank, own = (np.concatenate(x) for x in zip(*found, strict=True))
        latest_first = np.argsort(-rank)
        darts = darts[latest_first]
        place = own[latest_first] * coordinates + (_mixed(darts ^ _STEP) % np.uint64(coordinates)).astype(np.int64)
        signature[place] = darts
        filled[place] = True
        todo = ~filled.reshape(sets, coordinates).all(axis=1)
        reach += 0.5
    return signature.reshape(sets, coordinates)


def _lists(rows: np.ndarray, present: np.ndarray) -> pa.ListArray:
    """One list per document: the next row of ``rows`` where it is ``present``, else an empty list."""
    ends = np.concatenate([[0], np.cumsum(present)]) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.reshape(-1), pa.int64()))


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about half a million bytes of text each, 1 to 50,000 rows."""
    size = np.cumsum(pa.compute.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(size):
        stop = max(start + 1, int(np.searchsorted(size, (size[start - 1] if start else 0) + 500_000, "right")))
        stop = min(stop, start + 50_000)
        yield batch.slice(start, stop - start)
        start = stop


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in _parts(whole)):
        owner, elements, counts = shingles(batch.column("text").to_pylist())
        with_words, owner = np.unique(owner, return_inverse=True)
        signature = dart_signatures(owner, elements, counts.astype(float))
        packed = np.hstack([
            np.packbits((signature >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
            for bit in range(COORDINATE_BITS)])
        band = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signature), 1))
        for i in range(BAND_ROWS):
            band = _mixed(band + signature[:, i:BANDS * BAND_ROWS:BAND_ROWS] + _STEP)
        present = np.zeros(batch.num_rows, np.int64)
        present[with_words] = 1
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("copy"), _lists(packed, present),
             _lists(band.view(np.int64), present)], ["doc_id", "copy", "signature", "bands"])


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, copy, signature, bands) per row of ``docs``; ``copy`` is the digest of the exact text.

    ``signature`` packs three bits per coordinate into longs, all first bits first. Texts without words have no bands.
    """
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    digested = narrow.withColumn("copy", F.unhex(F.md5("text")))
    return digested.mapInArrow(_signed, "doc_id long, copy binary, signature array<long>, bands array<long>")


def _estimate(a: str, b: str) -> Column:
    """Similarity that two packed signatures suggest: one in eight unlike coordinates has equal bits."""
    longs = COORDINATES // 64
    differing = []
    for i in range(longs):
        unlike = [F.col(a)[k].bitwiseXOR(F.col(b)[k]) for k in range(i, longs * COORDINATE_BITS, longs)]
        differing.append(F.bit_count(reduce(Column.bitwiseOR, unlike)))
    return 1 - sum(differing[1:], differing[0]) / (COORDINATES * (1 - 0.5**COORDINATE_BITS))


@lru_cache(maxsize=8192)
def _counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    return shingles([text])[1:]


def weighted_jaccard(a: str, b: str) -> float:
    """Shared over joint shingle occurrences of two texts; 1 for equal texts, 0 without words."""
    if a == b:
        return 1.0
    (x, n), (y, m) = _counted(a), _counted(b)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = int(np.minimum(n[i], m[j]).sum())
    joint = int(n.sum() + m.sum()) - shared
    return shared / joint if joint else 0.0


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    try:
        for batch in batches:
            pairs = zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist(), strict=True)
            keep = pa.array([weighted_jaccard(a, b) >= SIMILARITY for a, b in pairs], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)
    finally:
        # Workers outlive their task; the remembered texts must not.
        _counted.cache_clear()


def _texts(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """(copy, text) of the distinct texts named by ``copies`` (copy); only these leave their place."""
    copies = stored(copies.distinct(), "copies")
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("copy", F.unhex(F.md5("text")))
    wanted = texts.join(F.broadcast(copies) if fits_broadcast(copies) else copies, "copy", "left_semi")
    return wanted.groupBy("copy").agg(F.any_value("text").alias("text"))


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    pairs = stored(pairs, "near-pairs")
    texts = stored(_texts(docs, pairs.select(F.explode(F.array("a", "b")).alias("copy"))), "near-texts")
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("copy").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(_compared, "a binary, b binary")


def _hub_links(members: DataFrame, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compares each member of a bucket with one of them only, so the work grows with the members.

    This hub is the member that shares buckets with most others. Returns the links found, (a, b), and
    the members (key, copy) without the hubs, which have now met all others of their bucket.
    """
    hubs = members.groupBy("key").agg(F.max(F.struct("weight", "copy", "signature")).alias("hub"))
    met = members.join(hubs, "key").where("copy <> hub.copy").withColumn("hub_signature", F.col("hub.signature"))
    near = met.where(_estimate("signature", "hub_signature") >= ESTIMATE)
    pairs = near.select(F.col("copy").alias("a"), F.col("hub.copy").alias("b")).distinct()
    return stored(_verified(pairs, docs), "near-links"), met.select("key", "copy")


def _open_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(key, copy, component, part, other): the members of buckets that still hold several groups.

    A bucket of more than PART_TEXTS members is dealt into parts, and every two parts meet on their own.
    """
    placed = members.join(groups, "copy", "left").withColumn("component", F.coalesce("component", "copy"))
    several = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"))
    several = several.where("low <> high").select("key", F.ceil(F.col("n") / PART_TEXTS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("copy"), F.col("parts")).cast("int")
    dealt = placed.join(several, "key").withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.select("key", "copy", "component", F.least("own", "with").alias("part"), F.greatest("own", "with").alias("other"))


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One value for every shingle occurrence of a text, the same in all texts that have as many."""
    for batch in (part for whole in batches for part in _parts(whole)):
        owner, found, counts = shingles(batch.column("text").to_pylist())
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        values = _mixed(np.repeat(found, counts) + nth.astype(np.uint64) * _STEP)
        ends = np.append(0, np.cumsum(np.bincount(owner, counts, batch.num_rows).astype(np.int64)))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("copy"), lists], ["copy", "elements"])


def bucket_links(bucket: pa.Table) -> pa.Table:
    """Links (a, b) that join all groups of a bucket (copy, component, elements) with a similar pair between them."""
    copies, lists = bucket.column("copy").combine_chunks(), bucket.column("elements").combine_chunks()
    group = bucket.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
    # Small groups first: the members of the largest one then need no comparison of their own.
    order = np.lexsort((group, np.bincount(group)[group]))
    copies, lists, group = copies.take(pa.array(order)), lists.take(pa.array(order)), group[order]
    sizes = lists.value_lengths().to_numpy()
    ends = np.append(0, np.cumsum(sizes))
    values, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    has, a, b = np.zeros(len(values), np.int32), [], []
    for i in range(len(group) - 1):
        if (group[i + 1:] == group[i]).all():
            continue
        own = codes[ends[i]:ends[i + 1]]
        has[own] = 1
        shared = np.add.reduceat(has[codes[ends[i + 1]:]], ends[i + 1:-1] - ends[i + 1])
        has[own] = 0
        for j in np.flatnonzero(shared / (sizes[i] + sizes[i + 1:] - shared) >= SIMILARITY) + i + 1:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                a.append(i)
                b.append(j)
    return pa.table({"a": copies.take(pa.array(a, pa.int64())), "b": copies.take(pa.array(b, pa.int64()))})


def _groups(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """(copy, component) over those of the distinct ``texts`` (copy, signature, bands) that have a near copy.

    A pass through the hubs of the band buckets joins most of a large group. Where a bucket still
    holds several groups, all texts of different groups are compared.
    """
    members = texts.select("copy", F.explode("bands").alias("key"))
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowd = stored(members.join(sizes, "key"), "band-members")
    weight = crowd.groupBy("copy").agg(F.sum("n").alias("weight"))
    # Signatures are far wider than keys: only texts that share a bucket bring theirs.
    signed = weight.join(texts.select("copy", "signature"), "copy")
    links, rest = _hub_links(crowd.select("key", "copy").join(signed, "copy"), docs)
    groups = stored(connected_components(links).withColumnRenamed("node", "copy"), "near-groups")
    left = stored(_open_members(rest, groups), "open-members")
    elements = _texts(docs, left.select("copy")).mapInArrow(_elements, "copy binary, elements array<long>")
    more = left.join(elements, "copy").groupBy("key", "part", "other").applyInArrow(bucket_links, "a binary, b binary")
    known = groups.select(F.col("copy").alias("a"), F.col("component").alias("b"))
    return stored(connected_components(known.unionAll(more)).withColumnRenamed("node", "copy"), "near-groups")


def _classes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(doc_id, copy) per row of ``docs``, and the class of each distinct text: (copy, class_id, class_copy).

    A class is named by the smallest doc_id in it, and by the smallest digest among texts with that id.
    """
    signed = stored(signatures(docs), "signatures")
    texts = signed.groupBy("copy").agg(F.any_value(F.struct("signature", "bands")).alias("r"), F.min("doc_id").alias("doc_id"))
    named = texts.select("copy", "doc_id").join(_groups(texts.select("copy", "r.signature", "r.bands"), docs), "copy", "left").withColumn("component", F.coalesce("component", "copy"))
    first = named.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "copy")).alias("first"))
    classes = named.join(first, "component").select("copy", F.col("first.doc_id").alias("class_id"), F.col("first.copy").alias("class_copy"))
    return signed.select("doc_id", "copy"), classes


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id) per row of ``docs`` (doc_id, text, any others).

    Documents with equal texts, or linked by a weighted Jaccard similarity of at least 0.8 over
    five-word shingles, directly or through others, share a class, named by its smallest doc_id.
    A null text counts as empty, and empty texts equal each other. Rows with a null doc_id belong
    to classes as well. Repeated rows come back repeated; an empty table gives an empty result.
    """
    rows, classes = _classes(docs)
    return rows.join(classes, "copy").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each class one row stays, that with the smallest doc_id.

    A row without an id stays only where no document of its class has one. Where different texts
    share a doc_id, each class keeps its own.
    """
    _, classes = _classes(docs)
    chosen = classes.where(F.col("copy") == F.col("class_copy")).select("class_id", "copy")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("doc_id").cast("long").alias("id"),
                       F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest"))
    kept = rows.join(chosen, (F.col("digest") == F.col("copy")) & F.col("id").eqNullSafe(F.col("class_id")), "left_semi")
    return kept.dropDuplicates(["digest"]).select("row.*")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
