"""From raw documents to token ids: the stages of the training-text pipeline, in order.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; what one keeps is written as
Parquet and is the next one's input. All but the last keep the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tokenscope.llm import byte_bpe, mixing, near_dedup, quality, secret_scan
from tokenscope.llm.tables import read_table, stored


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of exact and near copies."""
    return near_dedup.drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Masks the secrets in the texts; every document stays."""
    return secret_scan.mask_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes each document as often as the sources' target weights ask: up to twice, or not at all."""
    return mixing.mixture(docs)


def tokenised(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the token ids of each text, and the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.token_ids(docs, byte_bpe.read_vocabulary(path))


STAGES = [
    ("quality", good_quality),
    ("near_dedup", one_of_each),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("tokens", tokenised),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
