"""Quality classifier: regularised quadratic discriminant on statistics of whole texts.

A document is described by a few statistics, transformed so that each class is
roughly normal. Each class has its own mean and covariance; the covariance is
shrunk towards the one of both classes together and towards its own diagonal. The
score compares the two log densities, each a Mahalanobis distance by a Cholesky
factor that is inverted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog.llm import corpus
from seclog.llm.hashing import mix, word_hashes, word_spans

#: A document is accepted from this score on.
ACCEPT = 0.7
#: Weight of the common covariance, and of the diagonal, in each class covariance.
COMMON, DIAGONAL = 0.2, 0.1
#: Least variance of a statistic, so that one that never varies cannot decide alone.
FLOOR = 1e-2

STATISTICS = ("length", "symbols", "capitals", "digits", "punctuation", "variety", "pair_variety",
              "echoes", "word_length", "short_words")

_CLASS = np.zeros(256, np.uint8)
for _codes, _kind in ((b"#*$%&|<>!^~=@_\\", 1), (bytes(range(65, 91)), 2), (b"0123456789", 3), (b".,;:?", 4)):
    _CLASS[list(_codes)] = _kind


def statistics(data: bytes) -> list[float]:
    """The transformed statistics of one text; all zero if it has no words."""
    starts, ends = word_spans(data)
    n = len(starts)
    if not n:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(_CLASS[np.frombuffer(data, np.uint8)], minlength=5)
    words, sizes = word_hashes(data), ends - starts
    pairs = words[:-1] * np.uint64(31) + words[1:]
    root = lambda part, whole: float(np.sqrt(part / max(whole, 1)))
    # Texts repeat more words the longer they are, so variety is taken over stretches of equal length.
    stretch = np.arange(n) // 200
    kinds = len(np.unique(mix(words + stretch.astype(np.uint64))))
    return [float(np.log1p(n)), root(counts[1], n), root(counts[2], n), root(counts[3], n),
            root(counts[4], n), root(n - kinds, n), root(n - 1 - len(np.unique(pairs)), n - 1),
            root(np.count_nonzero(words[1:] == words[:-1]), n - 1),
            float(np.log(sizes.mean())), root(np.count_nonzero(sizes <= 2), n)]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.array([statistics(x) for x in corpus.byte_rows(batch.column(1))]).reshape(-1, len(STATISTICS))
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in rows.T)],
                                         names=["doc_id", *STATISTICS])


def describe(docs: DataFrame) -> DataFrame:
    """The statistics of every document, one double column each."""
    return corpus.texts(docs).mapInArrow(_describe, ", ".join(["doc_id long", *(f"{s} double" for s in STATISTICS)]))


def fit(described: DataFrame, labels: DataFrame) -> list[tuple[float, np.ndarray, np.ndarray, float]]:
    """Log prior, mean, inverse Cholesky factor and log determinant of classes 0 and 1.

    ``labels`` has ``doc_id`` and ``label``; other labels than 0 and 1 are ignored.
    Spark sums up all labelled rows; only the sums of the two classes are collected.
    An empty list is returned if a class has no rows.
    """
    d = len(STATISTICS)
    products = [F.sum(F.col(a) * F.col(b)).alias(f"{i}_{j}")
                for i, a in enumerate(STATISTICS) for j, b in enumerate(STATISTICS) if i <= j]
    rows = (described.join(labels.where("label in (0, 1)").select("doc_id", "label"), "doc_id")
            .groupBy("label").agg(F.count("*").alias("n"), *(F.sum(s).alias(s) for s in STATISTICS), *products)
            .orderBy("label").collect())
    if len(rows) < 2:
        return []
    moments = []
    for r in rows:
        mean = np.array([r[s] for s in STATISTICS]) / r.n
        second = np.array([[r[f"{min(i, j)}_{max(i, j)}"] for j in range(d)] for i in range(d)]) / r.n
        moments.append((r.n, mean, second - np.outer(mean, mean)))
    total = sum(n for n, _, _ in moments)
    common = sum(n * cov for n, _, cov in moments) / total
    out = []
    for n, mean, cov in moments:
        cov = (1 - COMMON) * cov + COMMON * common
        cov = (1 - DIAGONAL) * cov + DIAGONAL * np.diag(np.diag(cov)) + FLOOR * np.eye(d)
        factor = np.linalg.cholesky(cov)
        out.append((float(np.log(n / total)), mean, np.linalg.inv(factor), 2 * float(np.log(np.diag(factor)).sum())))
    return out


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(i + 1).to_numpy() for i in range(len(STATISTICS))])
            if model:
                low, high = (prior - 0.5 * (logdet + np.square((x - mean) @ inverse.T).sum(axis=1))
                             for prior, mean, inverse, logdet in model)
                score = 1 / (1 + np.exp(np.clip(low - high, -500, 500)))
            else:
                score = np.ones(len(x))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["doc_id", "score"])
    return run


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the estimated chance that a document is good (label 1).

    A NULL or empty text is scored as a text without words. If the labels do not
    hold both classes there is nothing to tell apart and every score is 1.
    Repeated rows are scored as often as they occur.
    """
    described = corpus.stored(describe(docs), "statistics")
    return described.mapInArrow(_score(fit(described, labels)), "doc_id long, score double")


def remainder(n: int):
    """Fixed share that a document falls in: crc32 of its id as text, modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def corpus_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt without the quarter held out for measuring."""
    labels = corpus.read(spark, root, "labels").where(remainder(4) != 2).select("doc_id", F.col("quality").alias("label"))
    return quality_scores(corpus.read(spark, root, "documents"), labels).select(
        "doc_id", (remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
