"""Exact nearest vectors by inner product, with Fagin's threshold algorithm.

Vectors are dealt into blocks of bounded size. Within a block every dimension has a
list sorted by value. A few queries at a time read all lists from their better ends in
step, score each vector they meet with one matrix product, and stop once no unseen
vector can beat the k-th best of any of them.
Query blocks are sent to every block of vectors, and the block results merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seclog.llm import corpus

K = 5
#: A component x counts as floor(SCALE * x), so scores are whole numbers.
SCALE = 256
BLOCK, QUERY_BLOCK = 8192, 2048
#: Entries read from each list before the bound is first tested; their number then doubles.
STRIDE = 16
#: Queries that read the lists together.
TOGETHER = 32


def search(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, order: np.ndarray,
           k: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The k best (ids, scores) of a block for one query or for each row of ``queries``, query after query.

    ``order`` sorts each column of ``vectors``; ``own`` has the queries' own ids, which are left out.
    The queries read the lists together, and a vector that one of them meets is scored for all.
    """
    queries, own, n = np.atleast_2d(queries), np.atleast_1d(own), len(vectors)
    falling, rising = (queries > 0).any(0), (queries < 0).any(0)
    unseen = np.ones(n, bool)
    # One more than k, as a query may meet itself.
    best = np.empty((len(queries), 0), vectors.dtype)
    found, depth = [], 0
    while unseen.any():
        stop = min(n, depth + max(STRIDE, depth)) if queries.any() else n
        fresh = np.full(n, stop == n)
        fresh[order[n - stop:n - depth, falling]] = True
        fresh[order[depth:stop, rising]] = True
        fresh = np.flatnonzero(fresh & unseen)
        unseen[fresh] = False
        scores = queries @ vectors[fresh].T
        best = np.hstack([best, scores])
        if best.shape[1] > k:
            best = np.partition(best, -k - 1)[:, -k - 1:]
        row, at = np.nonzero(scores >= best.min(1, keepdims=True))
        found.append((row, ids[fresh[at]], scores[row, at]))
        low, high = np.take_along_axis(vectors, order[[stop - 1, n - stop]], 0)
        bound = np.where(queries > 0, queries * high, queries * low).sum(1)
        if best.shape[1] > k and (best.min(1) > bound).all():
            break
        depth = stop
    row, near, scores = map(np.concatenate, zip(*found))
    ranked = np.lexsort((near, -scores, row))
    ranked = ranked[near[ranked] != own[row[ranked]]]
    place = np.arange(len(ranked)) - np.searchsorted(row[ranked], row[ranked])
    ranked = ranked[place < k]
    return near[ranked], scores[ranked]


def _matrix(column: pa.Array, row: int) -> np.ndarray:
    lists = column[row].values
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _search_blocks(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, ids = (batch.column(c)[row].values.to_numpy() for c in (0, 2))
                queries, vectors = (_matrix(batch.column(c), row) for c in (1, 3))
                # Doubles multiply faster and are exact below 2**53.
                if vectors.shape[1] * float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) < 2**53:
                    queries, vectors = queries.astype(float), vectors.astype(float)
                order = np.argsort(vectors, axis=0, kind="stable")
                found = [search(queries[i:i + TOGETHER], vectors, ids, order, k, query_ids[i:i + TOGETHER])
                         for i in range(0, len(queries), TOGETHER)]
                near, scores = map(np.concatenate, zip(*found))
                others = len(ids) - np.isin(query_ids, ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, np.minimum(k, others))), pa.array(near), pa.array(scores.astype(np.int64))],
                    names=["query_id", "vec_id", "score"])
    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """The ``k`` highest inner products of each query vector with all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``, and fewer rows come back if there are fewer vectors. Rows
    without ``vec_id``, and vectors that are NULL, empty or hold NULL or non-finite
    components, take no part. Vectors of different length are not compared. A
    repeated row is one vector.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = corpus.stored(
        vectors.where("vec_id is not null and size(embedding) > 0").where(F.coalesce(finite, F.lit(False)))
        .select("vec_id", F.size("embedding").alias("width"),
                F.transform("embedding", lambda x: F.floor(F.lit(SCALE) * x.cast("double")).cast("long")).alias("v"),
                is_query.alias("asks")).dropDuplicates(["vec_id"]), "vectors")
    total, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = -(-total // BLOCK) or 1, -(-asking // QUERY_BLOCK) or 1
    lists = lambda prefix: [F.collect_list("vec_id").alias(f"{prefix}_ids"), F.collect_list("v").alias(f"{prefix}_v")]
    held = usable.groupBy("width", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")).agg(*lists("held"))
    asked = (usable.where("asks").groupBy("width", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks)).alias("part"))
             .agg(*lists("query")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    # Blocks of vectors look small to the planner, which would gather all of them to broadcast them.
    found = (asked.join(held.hint("merge"), ["width", "block"]).select("query_ids", "query_v", "held_ids", "held_v")
             .mapInArrow(_search_blocks(k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return top_k(corpus.read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
