"""Hard negatives for contrastive training: close vectors of another label.

Scores are exact whole-number inner products. For a block of candidates, each
dimension is packed into one wide integer: every candidate's component, made positive
by a common bias, has a field of its own there (Kronecker substitution). Multiplying
the wide integer by an anchor's component multiplies all fields at once, and the sum
over the dimensions holds the score of every candidate of the block.

An anchor's positives must be known before negatives can be chosen by their scores, so
blocks are searched twice. Both times each block meets all anchors, in bounded parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seclog.llm import corpus

POSITIVES, NEGATIVES = 5, 5
#: Least score of a negative, in percent of the positive's.
PERCENT = 80
#: A component x counts as floor(SCALE * x).
SCALE = 256
#: Candidates in a block, and anchors that are compared with it in one step.
BLOCK, ANCHORS = 8192, 2048
#: Squared length that no vector may pass, so that every score fits in a long.
LONGEST = 9e18


class PackedBlock:
    """Candidate vectors (rows), packed by dimension; gives their inner products with an anchor."""

    def __init__(self, vectors: np.ndarray, largest: int):
        """``largest`` is the largest size of any anchor's component."""
        self.rows, width = vectors.shape
        self.bias = max(0, -int(vectors.min(initial=0)))
        bits = (width * largest * (int(vectors.max(initial=0)) + self.bias)).bit_length() + 1
        self.bytes = next(size for size in (4, 8, 16, 32) if 8 * size >= bits)
        self.field = "<u4" if self.bytes == 4 else "<u8"
        fields = np.zeros((width, self.rows, max(1, self.bytes // 8)), self.field)
        fields[:, :, 0] = (vectors + self.bias).T
        self.packed = [int.from_bytes(row.tobytes(), "little") for row in fields]
        # Half of a field's range is added to each sum, as a negative sum would borrow from the next field.
        self.half = 1 << (8 * self.bytes - 1)
        self.halves = int.from_bytes(self.half.to_bytes(self.bytes, "little") * self.rows, "little")

    def scores(self, anchor: np.ndarray) -> np.ndarray:
        parts = anchor.tolist()
        total = sum(map(mul, parts, self.packed), self.halves)
        fields = np.frombuffer(total.to_bytes(self.rows * self.bytes, "little"), self.field)
        # The lowest 64 bits are enough, since scores fit in them.
        found = fields.reshape(self.rows, -1)[:, 0].astype(np.uint64)
        return (found - np.uint64((self.half + self.bias * sum(parts)) % 2**64)).view(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, chosen: np.ndarray, k: int) -> np.ndarray:
    """Rows of the ``k`` highest scores among those chosen, ties to smaller ids."""
    at = np.flatnonzero(chosen)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
    return at[np.lexsort((ids[at], ~scores[at]))[:k]]


def nearest_alike(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray, k: int) -> Iterator[tuple]:
    """``anchor, positive, score`` of the best other vectors of the anchor's label."""
    for at in _best(ids, scores, (labels == anchor["label"]) & (ids != anchor["vec_id"]), k):
        yield anchor["vec_id"], ids[at], scores[at]


def nearest_unlike(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray, k: int,
                   percent: int) -> Iterator[tuple]:
    """``anchor, positive, score, negative, score`` of the best vectors of other labels for each positive."""
    unlike = labels != anchor["label"]
    for positive in anchor["positives"]:
        top = positive["score"]
        least = -(-percent * top // 100)
        if least <= top:
            for at in _best(ids, scores, unlike & (scores <= top) & (scores >= least), k):
                yield anchor["vec_id"], positive["positive_id"], top, ids[at], scores[at]


def _search(columns: list[str], choose: Callable[..., Iterator[tuple]], *settings: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, ids, labels, vectors in zip(*(batch.column(i) for i in range(4))):
                anchors = asked.as_py()
                ids, labels = ids.values.to_numpy(), labels.values.to_numpy()
                vectors = vectors.values.flatten().to_numpy().reshape(len(ids), -1)
                queries = np.array([a["v"] for a in anchors], np.int64)
                block = PackedBlock(vectors, int(np.abs(queries).max(initial=0)))
                found = [row for anchor, query in zip(anchors, queries)
                         for row in choose(anchor, ids, labels, block.scores(query), *settings)]
                values = np.array(found, np.int64).reshape(-1, len(columns))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in values.T], names=columns)
    return run


def whole_vectors(vectors: DataFrame, *more: Column) -> DataFrame:
    """``vec_id``, ``label`` and the whole-number vector ``v`` of all rows that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    parts = F.transform("embedding", lambda x: F.floor(F.lit(SCALE) * x.cast("double")).cast("long"))
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return (vectors.where("vec_id is not null and label is not null and size(embedding) > 0")
            .where(F.coalesce(finite, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    parts.alias("v"), *more).where(squares < LONGEST))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   percent: int = PERCENT) -> DataFrame:
    """For each anchor and each of its nearest vectors of the same label: the nearest of other labels
    that score no higher than that positive, and at least ``percent`` of its score.

    ``vectors`` has ``vec_id``, ``label`` (a whole number) and ``embedding``; ``is_anchor``
    picks the anchors. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``; ties go to the smaller
    ``vec_id``. A positive without such negatives gives no row. Rows with a NULL
    ``vec_id`` or ``label``, and vectors that are NULL, empty, hold NULL or non-finite
    components or are longer than ``LONGEST`` allows, take no part. Vectors of different
    length are not compared. A repeated row is one vector; of different rows with one
    ``vec_id``, the smallest by label and components counts.
    """
    rows = whole_vectors(vectors, is_anchor.alias("asks"))
    usable = corpus.stored(rows.groupBy("vec_id").agg(F.min(F.struct("label", "v", "asks")).alias("row"))
                           .select("vec_id", "row.*", F.size("row.v").alias("width")), "labelled-vectors")
    total, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks, parts = -(-total // BLOCK) or 1, -(-asking // ANCHORS) or 1
    held = (usable.groupBy("width", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
            .agg(*(F.collect_list(c).alias(c) for c in ("vec_id", "label", "v"))))

    def compare(anchors: DataFrame, columns: list[str], choose: Callable[..., Iterator[tuple]], *settings: int) -> DataFrame:
        names = [c for c in anchors.columns if c != "width"]
        asked = (anchors.groupBy("width", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts)).alias("part"))
                 .agg(F.collect_list(F.struct(*names)).alias("anchors"))
                 .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
        # Blocks of vectors look small to the planner, which would gather all of them to broadcast them.
        return (asked.join(held.hint("merge"), ["width", "block"]).select("anchors", "vec_id", "label", "v")
                .mapInArrow(_search(columns, choose, *settings), ", ".join(f"{c} long" for c in columns)))

    anchors = usable.where("asks").select("vec_id", "label", "v", "width")
    near = compare(anchors, ["vec_id", "positive_id", "score"], nearest_alike, positives)
    place = F.row_number().over(Window.partitionBy("vec_id").orderBy(F.desc("score"), "positive_id"))
    near = (near.withColumn("place", place).where(F.col("place") <= positives)
            .groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "score")).alias("positives")))
    found = compare(anchors.join(corpus.stored(near, "positives").hint("merge"), "vec_id"),
                    ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"],
                    nearest_unlike, negatives, percent)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; the label of every seventh is moved on by one."""
    vectors = corpus.read(spark, root, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
