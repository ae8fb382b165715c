"""Byte-level BPE encoding and decoding through a SentencePiece model made from a rank file.

Each byte becomes one letter, so a byte vocabulary is an ordinary BPE vocabulary of letters, and
merging by the highest score, the negative rank, is merging by the lowest rank. The split pattern
is applied first and each piece is encoded by itself.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenscope.llm.tables import read_table

#: How the rank files split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Letters that stand for the 256 bytes, none of them white space.
_LETTERS = {byte: chr(0x100 + byte) for byte in range(256)}
#: Encoded pieces that a worker remembers at a time, and letters of the texts that it encodes at once.
_REMEMBERED, _TOGETHER = 300_000, 1_000_000
#: Texts that are encoded and decoded before they go back to Spark.
_ROWS = 500


def _field(number: int, value: bytes | int | float | str) -> bytes:
    """One protocol-buffer field of fewer than 16: a varint, a float, or a text or message."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    data = b"" if isinstance(value, int) else value.encode() if isinstance(value, str) else value
    varint, rest = b"", value if isinstance(value, int) else len(data)
    while rest > 127:
        varint, rest = varint + bytes([rest & 127 | 128]), rest >> 7
    return bytes([number << 3 | (0 if isinstance(value, int) else 2)]) + varint + bytes([rest]) + data


def serialised_model(ranks: dict[bytes, int]) -> bytes:
    """A SentencePiece BPE model whose piece number is the position of the token by rank."""
    pieces = [
        _field(1, _field(1, token.decode("latin-1").translate(_LETTERS)) + _field(2, -float(rank)) + _field(3, 1))
        for token, rank in sorted(ranks.items(), key=lambda item: item[1])
    ]
    unknown = _field(1, _field(1, "<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(2, _field(3, 2) + _field(4, len(ranks) + 1))
    # Identity normalisation: no added, removed or replaced spaces.
    normaliser = _field(3, _field(1, "identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join(pieces) + unknown + trainer + normaliser


class _Coder:
    """What one worker needs to encode: the model, the token ids, and recent pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialised_model(ranks))
        self.ids = np.array(sorted(ranks.values()), np.int32)
        self.ranks, self.split, self.known = ranks, regex.compile(PATTERN).findall, {}

    def learn(self, used: set[str]) -> None:
        new = used.difference(self.known)
        if len(self.known) + len(new) > _REMEMBERED:
            # What the texts use now is what they use most.
            self.known = {piece: self.known[piece] for piece in used & self.known.keys()}
        merged = {}
        for piece in new:
            data = piece.encode()
            if data in self.ranks:
                self.known[piece] = struct.pack("=i", self.ranks[data])
            else:
                merged[piece] = data.decode("latin-1").translate(_LETTERS)
        found = self.model.encode(list(merged.values()), out_type=int, num_threads=1)
        data, start = self.ids[np.fromiter(chain.from_iterable(found), np.int64)].tobytes(), 0
        for piece, places in zip(merged, found, strict=True):
            end = start + 4 * len(places)
            self.known[piece] = data[start:end]
            start = end

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        start = 0
        while start < len(texts):
            stop, letters = start + 1, len(texts[start])
            while stop < len(texts) and letters < _TOGETHER:
                letters += len(texts[stop])
                stop += 1
            lists = [self.split(text) for text in texts[start:stop]]
            self.learn(set().union(*lists))
            yield from (np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32) for pieces in lists)
            start = stop


@lru_cache(maxsize=2)
def _coder(vocabulary: bytes) -> _Coder:
    return _Coder(_parsed(vocabulary))


def _parsed(vocabulary: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in vocabulary.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=2)
def _tokens(vocabulary: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in _parsed(vocabulary).items()}


def _encode(texts: pa.Array, vocabulary: bytes) -> pa.Array:
    ids = list(_coder(vocabulary).encode([text or "" for text in texts.to_pylist()]))
    ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))


def _decode(lists: pa.Array, vocabulary: bytes) -> pa.Array:
    tokens = _tokens(vocabulary)
    ends = lists.offsets.to_numpy()
    known, values = lists.is_valid().to_pylist(), lists.values.to_numpy(zero_copy_only=False)
    return pa.array([
        b"".join(map(tokens.__getitem__, values[start:end].tolist())) if valid else None
        for start, end, valid in zip(ends, ends[1:], known, strict=False)
    ], pa.binary())


def encoded(text: Column, vocabulary: bytes) -> Column:
    """Token ids of each text; ``vocabulary`` is the content of a rank file. Null counts as empty."""
    return F.arrow_udf(lambda texts: _encode(texts, vocabulary), "array<int>")(text)


def decoded(ids: Column, vocabulary: bytes) -> Column:
    """The bytes behind token ids; null for null. Encoding and decoding gives the UTF-8 text back."""
    return F.arrow_udf(lambda lists: _decode(lists, vocabulary), "binary")(ids)


def encoded_and_decoded(text: Column, vocabulary: bytes) -> Column:
    """Token ids of each text, and the bytes decoded from them: a struct (ids, decoded).

    One Python worker does both, so a task needs the memory of one.
    """

    @F.arrow_udf("ids array<int>, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _both(batches, vocabulary)

    return both(text)


def _both(batches: Iterator[pa.Array], vocabulary: bytes) -> Iterator[pa.Array]:
    try:
        for texts in (batch.slice(i, _ROWS) for batch in batches for i in range(0, len(batch), _ROWS)):
            ids = _encode(texts, vocabulary)
            yield pa.StructArray.from_arrays([ids, _decode(ids, vocabulary)], ["ids", "decoded"])
    finally:
        # Workers outlive their task; later steps on the same executor need the memory.
        _coder(vocabulary).known = {}
        pa.default_memory_pool().release_unused()


def read_vocabulary(path: str) -> bytes:
    """The content of a rank file on the driver's machine (about a megabyte; tasks get a copy)."""
    with open(path, "rb") as file:
        return file.read()


def token_digests(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) per row of ``docs`` (doc_id, text, any others).

    The digests are of the decimal ids joined by commas, and of the bytes decoded from them.
    """
    both = docs.select("doc_id", encoded_and_decoded(F.col("text"), vocabulary).alias("both")).select("doc_id", "both.*")
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_ids(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``docs`` with the token ids of the text and the text decoded from them, as training reads it."""
    both = encoded_and_decoded(F.col("text"), vocabulary)
    return docs.withColumns({"token_ids": both["ids"], "decoded_text": both["decoded"].cast("string")})


def byte_bpe(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, by the multilingual rank file of ``tokenizer_dir``.

    The folder defaults to the environment variable TOKENIZER_DIR.
    """
    import os

    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, data_dir, "documents"), read_vocabulary(f"{folder}/byte_bpe_multi_50k.tiktoken"))
