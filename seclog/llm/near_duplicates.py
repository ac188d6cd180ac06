"""Near-duplicate documents by one-permutation MinHash.

Each document's word shingles are hashed once and dealt into bins by their top
bits; the smallest hash of each bin is the signature, and an empty bin borrows
from a fixed random order of the others (optimal densification). Bands of the
signature name buckets. In a bucket every document is compared with one centre
only, so the candidate pairs form stars, and their number grows with the documents and not
with the square of a group.

Most buckets hold a single group after that. In the others, documents outside the largest
group are compared with all that are not in their own group, so the result does not
depend on the centres. This is done on bitmaps of the shingles, in cells of bounded size. A
bitmap shows how many shingles two documents can share at most, so only pairs that may be
near copies are left, and only their texts are read. All links are confirmed on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog.llm import corpus
from seclog.llm.components import connected_components
from seclog.llm.hashing import mix, shingle_set

#: Words in a shingle and least similarity (percent) where the caller names none.
WORDS, PERCENT = 5, 80
BINS, ROWS = 128, 4
#: Bits of a document's bitmap of shingles.
BITS = 2048
#: Documents of a bucket that are compared with as many others in one cell.
BLOCK = 1024

#: Columns of a link: its documents and the groups they were in.
LINK = ["a", "b", "group_a", "group_b"]

_EDGES = np.arange(1, BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)
_BORROW = np.argsort(np.random.default_rng(11).random((BINS, BINS)), axis=1)
_BAND = np.arange(BINS // ROWS, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Bucket ids of a sorted, non-empty shingle set, one for each band."""
    at = np.concatenate(([0], np.searchsorted(shingles, _EDGES), [len(shingles)]))
    filled = at[:-1] < at[1:]
    lowest = shingles[np.minimum(at[:-1], len(shingles) - 1)]
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _BORROW[empty]
        lowest[empty] = lowest[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    rows = mix(lowest).reshape(-1, ROWS)
    key = _BAND + np.uint64(1)
    for k in range(ROWS):
        key = mix(key * np.uint64(31) + rows[:, k])
    return key


def _sketch(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(x, words) for x in corpus.byte_rows(batch.column(1))]
            ids = np.array([(len(s), s.sum(), np.bitwise_xor.reduce(mix(s))) for s in sets],
                           np.uint64).reshape(-1, 3).view(np.int64)
            bands = [signature(s).view(np.int64) if len(s) else np.empty(0, np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(ids[:, k]) for k in range(3)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *bands]))),
                 pa.array([bitmap(s) for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "bits"])
    return run


def bitmap(shingles: np.ndarray) -> bytes:
    """One bit for each value that the top bits of a shingle's hash can take."""
    bits = np.zeros(BITS, bool)
    bits[shingles >> np.uint64(65 - BITS.bit_length())] = True
    return np.packbits(bits).tobytes()


def _bitmaps(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, BITS // 64)


def may_be_near(size: np.ndarray, bits: np.ndarray, other_size: np.ndarray, other_bits: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets can be similar enough: each bit that only one has is a shingle that the other lacks."""
    only = np.bitwise_count(bits & ~other_bits).sum(axis=-1, dtype=np.int64)
    other_only = np.bitwise_count(other_bits & ~bits).sum(axis=-1, dtype=np.int64)
    both = np.minimum(size - only, other_size - other_only)
    return 100 * both >= percent * (size + other_size - both)


def _possible(percent: int):
    """Candidate pairs that their bitmaps don't rule out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = may_be_near(batch.column("size_a").to_numpy(), _bitmaps(batch.column("bits_a")),
                               batch.column("size_b").to_numpy(), _bitmaps(batch.column("bits_b")), percent)
            yield batch.select(LINK).filter(pa.array(near))
    return run


def _confirm(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, centre = None, None
        for batch in batches:
            a, linked = batch.column("a").to_pylist(), []
            for i, (x, other) in enumerate(zip(a, corpus.byte_rows(batch.column("text_b")))):
                if x != last:
                    last, centre = x, shingle_set(batch.column("text_a")[i].as_py().encode(), words)
                leaf = shingle_set(other, words)
                both = len(np.intersect1d(centre, leaf, assume_unique=True))
                if both and 100 * both >= percent * (len(centre) + len(leaf) - both):
                    linked.append(i)
            yield batch.select(LINK).take(pa.array(linked, pa.int64()))
    return run


def _padded(column: pa.ChunkedArray, filler: int) -> np.ndarray:
    """Lists as rows of a matrix."""
    sizes = pc.list_value_length(column).to_numpy()
    out = np.full((len(sizes), sizes.max(initial=0)), filler)
    out[np.arange(out.shape[1]) < sizes[:, None]] = pc.list_flatten(column).to_numpy()
    return out


def _compare(percent: int):
    """Possible links of one cell: of its asking documents with the held ones of other groups.

    Documents that share several buckets are compared in the first of them.
    """
    def run(cell: pa.Table) -> pa.Table:
        bucket = cell.column("bucket")[0].as_py()
        earlier = _padded(cell.column("earlier"), bucket)
        node, label, size = (cell.column(c).to_numpy() for c in ("node", "label", "size"))
        asks, outside = (cell.column(c).to_numpy() for c in ("asks", "outside"))
        bits = _bitmaps(cell.column("bits"))
        held, pairs = np.flatnonzero(~asks), []
        for i in np.flatnonzero(asks):
            # Two documents outside the largest group both ask; the smaller one is answered.
            others = held[(label[held] != label[i]) & (~outside[held] | (node[held] > node[i]))]
            others = others[may_be_near(size[i], bits[i], size[others], bits[others], percent)]
            mine = earlier[i][earlier[i] != bucket]
            others = others[~(earlier[others][:, :, None] == mine).any(axis=(1, 2))]
            pairs.append(np.stack([np.full(len(others), i), others]))
        a, b = np.concatenate([np.empty((2, 0), np.int64), *pairs], axis=1)
        return pa.table([node[a], node[b], label[a], label[b]], names=LINK)
    return run


def _remaining_pairs(grouped: DataFrame, percent: int) -> DataFrame:
    """Possible links between different groups that share a bucket of more than two.

    ``grouped`` has ``node``, ``label``, ``size``, ``bits`` and ``buckets``.
    """
    members = grouped.select("node", "label", F.explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    mixed = (sizes.groupBy("bucket").agg(F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias("largest"))
             .where((F.col("n") > 2) & (F.col("largest.n") < F.col("n")))
             .select("bucket", F.col("largest.label").alias("main"), F.ceil(F.col("n") / BLOCK).alias("held_blocks"),
                     F.ceil((F.col("n") - F.col("largest.n")) / BLOCK).alias("asking_blocks")))
    outside = F.col("label") != F.col("main")
    places = (members.join(mixed, "bucket").groupBy("node")
              .agg(F.collect_list(F.struct("bucket", outside.alias("outside"), "held_blocks", "asking_blocks")).alias("places")))
    placed = (places.join(grouped.select("node", "label", "size", "bits"), "node")
              .select("node", "label", "size", "bits", F.col("places.bucket").alias("shared"), F.inline("places"))
              .withColumn("earlier", F.filter("shared", lambda other: other < F.col("bucket"))))
    block = lambda turn, blocks: F.pmod(F.xxhash64("node", F.lit(turn)), blocks)
    each = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    columns = ["node", "label", "size", "bits", "outside", "bucket", "earlier"]
    held = placed.select(*columns, F.lit(False).alias("asks"), block(0, "held_blocks").alias("held"), each("asking_blocks").alias("asking"))
    asking = placed.where("outside").select(*columns, F.lit(True).alias("asks"), each("held_blocks").alias("held"), block(1, "asking_blocks").alias("asking"))
    return (held.unionByName(asking).groupBy("bucket", "held", "asking")
            .applyInArrow(_compare(percent), "a long, b long, group_a long, group_b long"))


def _links(pairs: DataFrame, source: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the given pairs that are near copies."""
    pairs = corpus.stored(pairs, "possible-pairs")
    named = corpus.stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "documents-in-pairs")
    texts = corpus.stored(source.join(named, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts-in-pairs")
    return corpus.stored(
        pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .select(*LINK, "text_a", "text_b").mapInArrow(_confirm(words, percent), pairs.select(*LINK).schema), "links")


def _star_pairs(grouped: DataFrame, percent: int) -> DataFrame:
    """Each member of a bucket with the bucket's centre, unless their bitmaps rule them out."""
    members = grouped.select("node", "size", F.explode("buckets").alias("bucket"))
    # One draw for all buckets, so that buckets with the same members name the same pairs.
    centres = members.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("node"), "node", "size")).alias("centre"))
    pairs = (members.join(centres, "bucket").select(F.col("centre.node").alias("a"), F.col("node").alias("b"), "size", F.col("centre.size").alias("size_a"))
             .where((F.col("a") != F.col("b")) & (100 * F.least("size", "size_a") >= percent * F.greatest("size", "size_a")))
             .select("a", "b").distinct())
    end = lambda name: grouped.select(F.col("node").alias(name), F.col("node").alias(f"group_{name}"),
                                      F.col("size").alias(f"size_{name}"), F.col("bits").alias(f"bits_{name}"))
    return pairs.join(end("a"), "a").join(end("b"), "b").mapInArrow(_possible(percent), "a long, b long, group_a long, group_b long")


def _joined(grouped: DataFrame, links: DataFrame) -> DataFrame:
    """Groups after the linked ones have become one."""
    merged = connected_components(links.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")).distinct())
    return corpus.stored(
        grouped.join(merged.select(F.col("id").alias("label"), F.col("label").alias("joined")), "label", "left")
        .withColumn("label", F.coalesce("joined", "label")).select(grouped.columns), "groups")


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The group of near copies that each document belongs to.

    Two documents are linked if their sets of ``words``-word shingles (words are
    separated by ASCII white space, A-Z in lower case) have a Jaccard similarity
    of ``percent`` or more. Returns ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest ``doc_id`` that can be reached over links. A text with fewer
    words has one shingle; a NULL or empty text, or one without words, has none
    and is linked with nothing. Repeated rows come out as often as they came in.
    """
    source = corpus.texts(docs)
    sketches = corpus.stored(source.mapInArrow(
        _sketch(words), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, bits binary"), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    # Documents with equal sets are one node, named by the smallest id.
    nodes = corpus.stored(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node")), "nodes")
    single = (sketches.join(nodes.select(F.col("node").alias("doc_id"), *same), ["doc_id", *same])
              .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), "bits", "bands"))
    placed = single.select("node", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    buckets = placed.join(shared, "bucket").groupBy("node").agg(F.collect_list("bucket").alias("buckets"))
    grouped = corpus.stored(single.drop("bands").join(buckets, "node").withColumn("label", F.col("node")), "groups")
    grouped = _joined(grouped, _links(_star_pairs(grouped, percent), source, words, percent))
    grouped = _joined(grouped, _links(_remaining_pairs(grouped, percent), source, words, percent))
    groups = nodes.join(grouped.select("node", "label"), "node", "left").select(
        *same, F.coalesce("label", "node").alias("component_id"))
    return sketches.drop("bands", "bits").join(groups, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def corpus_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-identical documents, judged on word pairs; the first of each is kept."""
    return near_duplicates(corpus.read(spark, root, "documents"), words=2).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
