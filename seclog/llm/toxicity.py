"""Toxicity classifier on bags of subwords.

A word is the mean of the embeddings of its character n-grams, and a linear
softmax turns it into the chance that its document is toxic. Embeddings and
softmax are trained together in numpy. A misspelt or inflected word that was
never seen shares most n-grams, and so its vector, with those that were. A few
words make a text toxic, however long it is, so a document is judged by its
most toxic word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog.llm import corpus
from seclog.llm.quality import remainder

#: A document is rejected from this score on.
REJECT = 0.5
#: Lengths of the n-grams, in bytes, with one mark at each end of a word.
GRAMS = (3, 4, 5, 6)
BUCKET_BITS, DIMENSIONS = 17, 4
#: Labelled documents of each class that the model is trained on, at most.
SAMPLE = 4_000
STEPS, RATE, DECAY = 50, 0.05, 1e-6
#: Documents at the common rate of toxic ones that each word is taken to occur in besides.
PRIOR = 3.0

_FOLD = np.full(256, 32, np.uint8)
for _codes in (range(48, 58), range(97, 123), range(128, 256)):
    _FOLD[list(_codes)] = list(_codes)
_FOLD[65:91] = range(97, 123)
_HASH, _SPREAD = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes with marks around them, and where each word's marks stand."""
    text = np.full(len(data) + 2, 32, np.uint8)
    text[1:-1] = _FOLD[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero((text[1:] == 32) != (text[:-1] == 32))
    return text, edges[::2], edges[1::2] + 1


def _buckets(text: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each n-gram length, the bucket of the n-gram from each offset on."""
    code = text.astype(np.uint32) + np.uint32(1)
    key = code
    for n in range(2, max(GRAMS) + 1):
        if len(key) < 2:
            return
        key = key[:-1] * _HASH + code[n - 1:]
        if n in GRAMS:
            mixed = (key ^ key >> np.uint32(15)) * _SPREAD
            yield n, mixed >> np.uint32(32 - BUCKET_BITS)


def word_logits(data: bytes, table: np.ndarray) -> np.ndarray:
    """Mean table value over the n-grams of each word."""
    text, starts, ends = _words(data)
    total, count = np.zeros(len(starts)), np.zeros(len(starts))
    for n, bucket in _buckets(text):
        sums = np.concatenate(([0.0], np.cumsum(table[bucket], dtype=np.float64)))
        stop = np.maximum(ends + 1 - n, starts)
        total += sums[np.minimum(stop, len(bucket))] - sums[np.minimum(starts, len(bucket))]
        count += stop - starts
    return total / np.maximum(count, 1)


def train_words(words: list[str], toxic: np.ndarray, clean: np.ndarray) -> tuple[np.ndarray, float]:
    """Train on how many toxic and clean documents hold each word.

    Returns the logit that each bucket adds, and the bias.
    """
    text, starts, ends = _words(" ".join(words).encode())
    size = ends - starts
    owner = np.repeat(np.arange(len(starts)), size)
    grams, owners = [], []
    for n, bucket in _buckets(text):
        at = np.flatnonzero(np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) <= np.repeat(size, size) - n)
        offset = (np.arange(len(owner)) - np.repeat(np.cumsum(size) - size - starts, size))[at]
        grams.append(bucket[offset].astype(np.int32))
        owners.append(owner[at].astype(np.int32))
    grams, owners = np.concatenate(grams), np.concatenate(owners)
    each = np.maximum(np.bincount(owners, minlength=len(starts)), 1)
    seen = toxic + clean
    # A word of one toxic document says little; one that only toxic documents hold says much.
    share = (toxic + PRIOR * toxic.sum() / seen.sum()) / (seen + PRIOR)
    weight = seen / seen.mean()
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2)
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (vectors, softmax, bias)]
    for step in range(1, STEPS + 1):
        across = softmax[:, 1] - softmax[:, 0]
        logits = np.bincount(owners, (vectors @ across)[grams], len(each)) / each + bias[1] - bias[0]
        error = weight * (1 / (1 + np.exp(-logits)) - share)
        pull = np.bincount(grams, (error / each)[owners], len(vectors)).astype(np.float32)
        toward = pull @ vectors
        slopes = (pull[:, None] * across + DECAY * len(each) * vectors, np.column_stack([-toward, toward]),
                  np.array([-error.sum(), error.sum()]))
        for x, slope, (mean, square) in zip((vectors, softmax, bias), slopes, state):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            x -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0])


def _top_logit(table: np.ndarray, bias: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = [word_logits(x, table).max(initial=-20.0) + bias for x in corpus.byte_rows(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tops, pa.float64())], names=["doc_id", "top"])
    return run


def _split_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct folded words of each document with its label."""
    for batch in batches:
        for data, label in zip(corpus.byte_rows(batch.column(1)), batch.column(2).to_pylist()):
            words = list(set(_words(data)[0].tobytes().decode("utf-8", "replace").split(" ")) - {""})
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([label] * len(words), pa.int32())],
                                             names=["word", "label"])


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the estimated chance that a document is toxic (label 1).

    Trains on up to ``SAMPLE`` labelled documents of each class, drawn by a hash of
    ``doc_id``, and scores all whole texts. Texts without words (NULL, empty) score
    near 0. If the labels do not hold both classes every score is 0. Repeated rows
    are scored as often as they occur.
    """
    source = corpus.texts(docs)
    known = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    drawn = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for k in (0, 1)]
    sample = corpus.stored(source.join(F.broadcast(drawn[0].unionAll(drawn[1])), "doc_id"), "toxicity-sample")
    words = (sample.mapInArrow(_split_words, "word string, label int").groupBy("word")
             .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
             .where("toxic + clean > 1")).toArrow()
    toxic, clean = (words.column(k).to_numpy().astype(float) for k in (1, 2))
    if not toxic.sum() or not clean.sum():
        return source.select("doc_id", F.lit(0.0).alias("score"))
    table, bias = train_words(words.column(0).to_pylist(), toxic, clean)
    table = table.astype(np.float32)
    top = source.mapInArrow(_top_logit(table, bias), "doc_id long, top double")
    judged = (sample.mapInArrow(_top_logit(table, bias), "doc_id long, top double")
              .join(F.broadcast(drawn[0].unionAll(drawn[1])), "doc_id").select("top", "label").toArrow())
    cut, slope = threshold(judged.column(0).to_numpy(), judged.column(1).to_numpy())
    return top.select("doc_id", (1 / (1 + F.exp(-slope * (F.col("top") - cut)))).alias("score"))


def threshold(tops: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The top logit that parts the classes best, in the middle of the gap, and a slope."""
    order = np.argsort(tops)
    tops, labels = tops[order], labels[order]
    toxic = max(labels.sum(), 1)
    clean = max(len(labels) - toxic, 1)
    # A clean document lost counts more than a toxic one missed.
    cost = np.concatenate(([0], np.cumsum(labels))) / toxic + 5 * np.concatenate(([clean], clean - np.cumsum(1 - labels))) / clean
    best = np.flatnonzero(cost == cost.min())
    at = int(best[len(best) // 2])
    low, high = tops[max(at - 1, 0)], tops[min(at, len(tops) - 1)]
    return float(low + high) / 2, 2.0


def corpus_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt without the fifth held out for measuring."""
    labels = corpus.read(spark, root, "labels").where(remainder(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    return toxicity_scores(corpus.read(spark, root, "documents"), labels).select(
        "doc_id", (remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= REJECT).cast("int").alias("predicted"))
