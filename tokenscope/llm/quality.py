"""Document quality by regularised quadratic discriminant analysis of text statistics.

Each class is a normal distribution over transformed statistics. Its covariance is shrunk towards
a diagonal, so that rare classes stay well conditioned, and the Cholesky factor is kept, so that a
score costs one small triangular product per class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenscope.llm.tables import read_table, stored

SHRINKAGE = 0.1
#: Documents with at least this score count as good.
GOOD = 0.3
STATISTICS = 9


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a text: words, letters, symbols and repetition. Null counts as empty."""
    text = text or ""
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    upper, lower = counts[65:91].sum(), counts[97:123].sum() + counts[0xC3:0xF5].sum()
    digits, space, stops = counts[48:58].sum(), counts[9:14].sum() + counts[32], counts[[33, 44, 46, 63]].sum()
    size = max(1, len(text))
    symbols = max(0, size - upper - lower - digits - space - stops)
    words, lines = text.split(), text.split("\n")
    n = len(words)
    pairs = len(set(zip(words, words[1:], strict=False)))

    def odds(part: float, whole: float, usual: float) -> float:
        # Short texts stay near what is usual in prose.
        return float(np.log((part + 20 * usual) / (max(whole - part, 0) + 20 * (1 - usual))))

    return [
        float(np.log((size - space + 50) / (n + 10))),
        odds(upper, upper + lower, 0.03),
        odds(symbols, size, 0.01),
        odds(stops, n, 0.15),
        odds(len(set(words)), n, 0.9),
        odds(pairs, max(0, n - 1), 0.98),
        odds(len(set(lines)), len(lines), 0.98),
        odds(sum(map(str.isupper, words)), n, 0.02),
        odds(sum(not w[-1].isalnum() for w in words), n, 0.15),
    ]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_statistics(text: pa.Array) -> pa.Array:
    # One text at a time: a batch of long ones is large.
    return pa.array([statistics(t.as_py()) for t in text], pa.list_(pa.float64()))


@dataclass(frozen=True)
class Discriminant:
    """Per class (0: bad, 1: good): mean, inverse Cholesky factor of the covariance, log weight."""

    means: np.ndarray
    whitenings: np.ndarray
    logs: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of ``x``."""
        density = [
            log - 0.5 * (((x - mean) @ whitening.T) ** 2).sum(axis=1)
            for mean, whitening, log in zip(self.means, self.whitenings, self.logs, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))

    def score(self, values: Column) -> Column:
        """The same for a column of ``text_statistics``."""

        @F.arrow_udf("double")
        def scored(values: pa.Array) -> pa.Array:
            return pa.array(self.scores(values.flatten().to_numpy().reshape(len(values), STATISTICS)))

        return scored(values)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((2, STATISTICS + 1, STATISTICS + 1))
    for batch in batches:
        x = np.column_stack([np.ones(batch.num_rows), np.array(batch.column("x").to_pylist(), float).reshape(-1, STATISTICS)])
        label = batch.column("label").to_numpy()
        for c in (0, 1):
            sums[c] += x[label == c].T @ x[label == c]
    yield pa.RecordBatch.from_arrays([pa.array(range(sums.size), pa.int32()), pa.array(sums.reshape(-1))], ["cell", "value"])


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fits on all rows of ``labelled`` (x: ``text_statistics``, label: 0 or 1).

    Rows of the table are summed where they lie; only the sums of products reach the driver. A
    class without rows takes the distribution of the other; without any rows all scores are 0.5.
    """
    cells = labelled.where("label in (0, 1)").mapInArrow(_moments, "cell int, value double").groupBy("cell").agg(F.sum("value"))
    sums = np.zeros(2 * (STATISTICS + 1) ** 2)
    for cell, value in cells.collect():
        sums[cell] = value
    sums = sums.reshape(2, STATISTICS + 1, STATISTICS + 1)
    counts, means, whitenings, logs = sums[:, 0, 0].copy(), [], [], []
    for c in (0, 1):
        own = sums[c] if counts[c] else sums.sum(axis=0)
        n = max(own[0, 0], 1.0)
        mean = own[0, 1:] / n
        covariance = own[1:, 1:] / n - np.outer(mean, mean)
        diagonal = np.diag(np.diag(covariance)) + 0.01 * np.eye(STATISTICS)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal + 1e-6 * np.eye(STATISTICS))
        means.append(mean)
        whitenings.append(np.linalg.inv(factor))
        logs.append(np.log((counts[c] + 1) / (counts.sum() + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(whitenings), np.array(logs))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids whose labels are never learned."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def _learned(measured: DataFrame, labels: DataFrame) -> Discriminant:
    known = labels.select("doc_id", F.col("quality").alias("label")).where(~held_out(F.col("doc_id")))
    return fit(measured.join(known, "doc_id").select("x", "label"))


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) per row of ``docs`` (doc_id, text, any others).

    A null or empty text is scored like any other, by its statistics. Rows with a null doc_id are
    scored, but never learned from. Labels other than 0 and 1 are ignored.
    """
    measured = stored(docs.select("doc_id", text_statistics("text").alias("x")), "text-statistics")
    score = _learned(measured, labels).score(F.col("x"))
    return (measured.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score as good, unchanged."""
    known = labels.select("doc_id", "quality")
    model = _learned(docs.select("doc_id", text_statistics("text").alias("x")), known)
    return docs.where(model.score(text_statistics("text")) >= GOOD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    return scored_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
