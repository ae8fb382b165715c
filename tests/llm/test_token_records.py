"""Token records: checksums, the tokenizer's own ids, and reading back in any order. Texts are made up."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tokenscope.llm import token_records

TEXTS = [None, "", "  ", "It's 12 o'clock,\tdon't\nwait... ÉCOLE é", "one", "<|endoftext|> is text", "x" * 3000, "́a \x1cb　c ß😀", "again and " * 5000]


def crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def test_checksums_match_a_bitwise_version():
    pick = random.Random(1)
    records = [b"123456789"] + [pick.randbytes(n) for n in (4, 5, 63, 64, 65, 127, 128, 1000, 5000)]
    assert crc32c(records[0]) == 0xE3069283
    masks = [((c >> 15 | c << 17) + 0xA282EAD8) & 0xFFFFFFFF for c in map(crc32c, records)]
    assert token_records.masked_crcs(records).tolist() == masks


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_records_hold_the_ids_of_whole_texts(spark, tokenizer, tmp_path):
    rows = [(i * 7 % 101, text, "clash") for i, text in enumerate(TEXTS * 3)] + [(None, "no id", "x"), (5, "twice", "x"), (5, "twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string")
    index = token_records.write_records(docs, tokenizer, str(tmp_path / "out"))
    whole = Tokenizer.from_str(tokenizer)
    whole.encode_special_tokens = True
    expected = sorted((-1 if i is None else i, tuple([*whole.encode(text or "", add_special_tokens=False).ids, 1])) for i, text, _ in rows)
    found = token_records.read_records(index).orderBy("start").collect()
    ids = [tuple(np.frombuffer(r.ids, "<u4").tolist()) for r in found]
    assert sorted((-1 if r.doc_id is None else r.doc_id, x) for r, x in zip(found, ids, strict=True)) == expected
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in found), key=lambda i: -1 if i is None else i)
    assert [r.start for r in found] == np.append(0, np.cumsum([len(x) for x in ids])[:-1]).tolist()
    shuffled = token_records.read_records(index.orderBy(F.rand(3))).collect()
    assert sorted(r.start for r in shuffled) == [r.start for r in found] != [r.start for r in shuffled]


def test_words_encoded_together_have_their_own_ids(tokenizer):
    words = token_records._Words(tokenizer)
    own = ["it's", "ÉCOLE,", "", "a\x01b", "\x01", "\ttab\n", "<|endoftext|>", "\u0301a", "12", "'s", "ß😀"] + [f"made{i}up" for i in range(250)]
    words.learn(own)
    assert words.known == dict(zip(own, words._ids(own), strict=True))


def test_workers_forget_the_words_of_ended_tasks(spark, tokenizer, tmp_path):
    docs = spark.range(4000).selectExpr("id doc_id", "concat('word', id, ' and more') text")
    token_records.write_records(docs, tokenizer, str(tmp_path / "out"))

    def remembered(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(token_records._words(tokenizer).known)] * batch.num_rows)], ["n"])

    assert {r.n for r in spark.range(0, 40, 1, 8).mapInArrow(remembered, "n long").collect()} == {0}


def test_a_changed_record_is_an_error(spark, tokenizer, tmp_path):
    index = token_records.write_records(spark.createDataFrame([(1, "some words")], "doc_id long, text string"), tokenizer, str(tmp_path / "out"))
    (file,) = (tmp_path / "out" / "records").glob("*.tfrecord")
    data = bytearray(file.read_bytes())
    data[-6] ^= 1
    file.write_bytes(data)
    with pytest.raises(Exception, match="doesn't match its length or checksums"):
        token_records.read_records(index).collect()


def test_empty_table_and_report(spark, tokenizer, tmp_path, data_root):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_records.read_records(token_records.write_records(docs, tokenizer, str(tmp_path / "out"))).count() == 0
    rows = token_records.token_records(spark, f"{data_root}/sf0.001").orderBy("start").collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    whole, start = Tokenizer.from_str(tokenizer), 0
    for row, doc_id in zip(rows, sorted(texts), strict=True):
        ids = np.array([*whole.encode(texts[doc_id], add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert tuple(row) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens
