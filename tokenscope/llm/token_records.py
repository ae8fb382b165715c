"""Token ids as binary record files with an offset index, for training jobs that read in any order.

Each file holds the records of one range of doc_ids: the length of the data (8 bytes), its masked
CRC-32C, the data, and the data's masked CRC-32C, as TFRecord readers expect. The data is the id
width in bytes (2 or 4), a flag for a known doc_id, the doc_id, and the token ids; all numbers are
little-endian. The index, a Parquet table, says where each record lies.
"""

from __future__ import annotations

import os
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenscope.llm.tables import read_table
from tokenscope.session import scratch_dir

END_ID = 1
#: Bytes of text whose records go to one file.
FILE_BYTES = 128 << 20
#: Neighbouring records are read together up to this size.
READ_BYTES = 4 << 20
#: Tokenised words that a task remembers at a time, and letters of the texts that it encodes at once.
_REMEMBERED, _TOGETHER = 500_000, 1_000_000
#: Documents whose records are made and written at once.
_ROWS = 1_000
#: Words are encoded so many at a time, as one text with this letter between them.
_JOINED, _BETWEEN = 100, "\x01"
_HEAD = "<B?q"
_CRC_BLOCK = 64
INDEX = "slice int, file string, offset long, bytes long, tokens long, start long"


@lru_cache(maxsize=1)
def _crc_tables() -> np.ndarray:
    """CRC-32C of one byte that 0 to 7 zero bytes follow."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(0x82F63B78), np.uint32(0))
    tables = [table]
    for _ in range(7):
        tables.append(table[tables[-1] & 255] ^ (tables[-1] >> 8))
    return np.array(tables)


@lru_cache(maxsize=40)
def _skip(doublings: int) -> np.ndarray:
    """What a CRC becomes over 64 zero bytes, doubled so often, for each value of each of its bytes."""
    if doublings:
        half = _skip(doublings - 1)
        return _skipped(half, half)
    crc = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(_CRC_BLOCK):
        crc = _crc_tables()[0][crc & 255] ^ (crc >> 8)
    return crc


def _skipped(skip: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return skip[0][crc & 255] ^ skip[1][crc >> 8 & 255] ^ skip[2][crc >> 16 & 255] ^ skip[3][crc >> 24]


def masked_crcs(records: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of each record of at least four bytes.

    Records are cut into blocks whose CRCs are computed side by side, moved to the record's end and joined.
    """
    sizes = np.fromiter(map(len, records), np.int64, len(records))
    blocks = -(-sizes // _CRC_BLOCK)
    ends = np.cumsum(blocks)
    # Zeros in front of a record don't change a CRC that starts from zero.
    data = np.frombuffer(b"".join(x for r, n in zip(records, (blocks * _CRC_BLOCK - sizes).tolist(), strict=True)
                                  for x in (bytes(n), r)), np.uint8).copy()
    starts = ends * _CRC_BLOCK - sizes
    for i in range(4):
        data[starts + i] ^= 255
    words, tables = data.view("<u8").reshape(-1, _CRC_BLOCK // 8), _crc_tables()
    crc = np.zeros(len(words), np.uint32)
    for column in words.T:
        mixed = column ^ crc
        crc = tables[7][mixed & np.uint64(255)]
        for i in range(1, 8):
            crc ^= tables[7 - i][mixed >> np.uint64(8 * i) & np.uint64(255)]
    after = np.repeat(ends, blocks) - np.arange(len(words)) - 1
    for doublings in range(int(after.max(initial=0)).bit_length()):
        far = np.flatnonzero(after >> doublings & 1)
        crc[far] = _skipped(_skip(doublings), crc[far])
    whole = ~np.bitwise_xor.reduceat(crc, ends - blocks) if len(records) else crc
    return ((whole >> 15) | (whole << 17)) + np.uint32(0xA282EAD8)


class _Words:
    """Token ids of texts, space by space: no token reaches over a space, and most words come again."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # a text that spells a special token stays text
        self.width, self.kind = (2, "H") if self.tokenizer.get_vocab_size() <= 1 << 16 else (4, "I")
        self.known: dict[str, bytes] = {}
        self.between = self._ids([_BETWEEN])[0]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array(self.kind, found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        """Encodes words many at a time, which takes less time and memory than each by itself."""
        alone = words
        if len(self.between) == self.width:
            alone, plain = [word for word in words if _BETWEEN in word], [word for word in words if _BETWEEN not in word]
            for group in (plain[i:i + _JOINED] for i in range(0, len(plain), _JOINED)):
                (data,) = self._ids([f" {_BETWEEN} ".join(group)])
                borders = np.flatnonzero(np.frombuffer(data, self.kind) == np.frombuffer(self.between, self.kind)) * self.width
                if len(borders) != len(group) - 1:
                    alone += group
                    continue
                starts, ends = [0, *(borders + self.width).tolist()], [*borders.tolist(), len(data)]
                self.known.update((word, data[a:b]) for word, a, b in zip(group, starts, ends, strict=True))
        self.known.update(zip(alone, self._ids(alone), strict=True))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        start = 0
        while start < len(texts):
            stop, letters = start + 1, len(texts[start])
            while stop < len(texts) and letters < _TOGETHER:
                letters += len(texts[stop])
                stop += 1
            lists = [text.split(" ") for text in texts[start:stop]]
            used = set().union(*lists)
            new = list(used - self.known.keys())
            if len(self.known) + len(new) > _REMEMBERED:
                self.known = {word: self.known[word] for word in used & self.known.keys()}
            self.learn(new)
            yield from (b"".join(map(self.known.__getitem__, words)) for words in lists)
            start = stop


@lru_cache(maxsize=1)
def _words(tokenizer: str) -> _Words:
    return _Words(tokenizer)


def framed(records: list[bytes]) -> list[bytes]:
    """Each record with its length and the masked checksums of both."""
    lengths = [struct.pack("<Q", len(record)) for record in records]
    crcs = [struct.pack("<I", crc) for crc in masked_crcs(lengths + records).tolist()]
    return [b"".join(parts) for parts in zip(lengths, crcs, records, crcs[len(records):], strict=False)]


def write_records(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> DataFrame:
    """Writes the token ids of ``docs`` (doc_id, text, any others) below ``path``; returns the index.

    ``tokenizer`` is the content of a tokenizer file that treats white space as a border, as word-level
    BPE does. Each document's ids end with ``end_id``; null and empty texts have that id only. Files
    and records ascend by doc_id, null first; rows with one id are ordered by a hash of their text.
    The index has a row per record: slice (the file's number), file, offset and bytes of the frame,
    tokens, and start, the number of ids in all records before it. Only files of tasks that ended are in
    the index; what a lost task leaves is never read. An empty table gives an empty index.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    slices = max(size // FILE_BYTES + 1, 4 * rows.sparkSession.sparkContext.defaultParallelism)
    order = ["doc_id", F.xxhash64("text")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, number = _words(tokenizer), TaskContext.get().partitionId()
        store, folder = fs.FileSystem.from_uri(f"{path}/records")
        name, out, offset, start = f"{number:06d}-{uuid.uuid4().hex[:12]}.tfrecord", None, 0, 0
        last = np.array([end_id], f"<u{words.width}").tobytes()
        for batch in (whole.slice(i, _ROWS) for whole in batches for i in range(0, whole.num_rows, _ROWS)):
            if out is None:
                store.create_dir(folder, recursive=True)
                out = store.open_output_stream(f"{folder}/{name}")
            ids = [data + last for data in words.encode(batch.column("text").to_pylist())]
            heads = [struct.pack(_HEAD, words.width, i is not None, i or 0) for i in batch.column("doc_id").to_pylist()]
            records = framed([head + data for head, data in zip(heads, ids, strict=True)])
            out.write(b"".join(records))
            sizes, tokens = (np.fromiter(map(len, x), np.int64, len(x)) for x in (records, ids))
            tokens //= words.width
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * len(ids), pa.int32()), pa.array([name] * len(ids)), pa.array(offset + np.cumsum(sizes) - sizes),
                 pa.array(sizes), pa.array(tokens), pa.array(start + np.cumsum(tokens) - tokens)],
                ["slice", "file", "offset", "bytes", "tokens", "start"])
            offset, start = offset + int(sizes.sum()), start + int(tokens.sum())
        if out is not None:
            out.close()
        # Workers outlive their task; later steps on the same executor need the memory.
        words.known = {}
        pa.default_memory_pool().release_unused()

    ordered = rows.repartitionByRange(slices, *order).sortWithinPartitions(*order)
    ordered.mapInArrow(write, INDEX).write.parquet(f"{path}/index")
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The index of the record files below ``path`` by ``start``, with whole paths and a part per file."""
    index = spark.read.schema(INDEX).parquet(f"{path}/index")
    # One row per file.
    sums = index.groupBy("slice").agg(F.sum("tokens").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    sums = sums.select("slice", F.coalesce(earlier, F.lit(0)).alias("before"))
    rows = index.join(sums, "slice").select(
        "slice", F.concat(F.lit(f"{path}/records/"), "file").alias("file"), "offset", "bytes", "tokens", (F.col("start") + F.col("before")).alias("start"))
    # The index is small, what it points to is not: as many tasks read as wrote.
    return rows.repartitionByRange(max(1, sums.count()), "start").sortWithinPartitions("start")


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[str, int, list[int]]]:
    """Neighbouring records of one file: its path, where they begin, and their sizes."""
    current: tuple[str, int, list[int]] | None = None
    total = 0
    for file, offset, size in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "bytes")), strict=True):
        if current and current[0] == file and current[1] + total == offset and total + size <= READ_BYTES:
            current[2].append(size)
            total += size
        else:
            if current:
                yield current
            current, total = (file, offset, [size]), size
    if current:
        yield current


def _opened(records: list[bytes]) -> list[bytes]:
    """The data of framed records; a record whose lengths or checksums don't fit is an error."""
    data = [record[12:-4] for record in records]
    if framed(data) != records:
        raise ValueError("a record doesn't match its length or checksums")
    return data


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name, source = None, None
    for batch in batches:
        starts, at = batch.column("start"), 0
        for file, offset, sizes in _runs(batch):
            if file != name:
                store, place = fs.FileSystem.from_uri(file)
                name, source = file, store.open_input_file(place)
            block, ends = source.read_at(sum(sizes), offset), np.cumsum(sizes).tolist()
            data = _opened([block[end - size:end] for end, size in zip(ends, sizes, strict=True)])
            heads = [struct.unpack_from(_HEAD, record) for record in data]
            ids = [np.frombuffer(record, f"<u{width}", offset=struct.calcsize(_HEAD)).astype("<u4").tobytes()
                   for record, (width, _, _) in zip(data, heads, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i if known else None for _, known, i in heads], pa.int64()), starts.slice(at, len(sizes)), pa.array(ids, pa.binary())],
                ["doc_id", "start", "ids"])
            at += len(sizes)


def read_records(index: DataFrame) -> DataFrame:
    """(doc_id, start, ids) for each row of ``index``, in its order, read from the record files.

    ``ids`` are little-endian unsigned 32-bit integers. Any part or order of an index will do: sorted by
    a random number, it gives a shuffled reading.
    """
    return index.select("file", "offset", "bytes", "start").mapInArrow(_read, "doc_id long, start long, ids binary")


def token_records(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as token records and sums up what the files hold.

    The tokenizer is the word-level one of ``tokenizer_dir``, by default the environment variable TOKENIZER_DIR.
    """
    with open(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        tokenizer = file.read()
    index = write_records(read_table(spark, data_dir, "documents"), tokenizer, scratch_dir(spark, "token-records"))
    return read_records(index).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
