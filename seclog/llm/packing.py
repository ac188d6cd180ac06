"""Packing of documents into training sequences of equal length and similar cost.

The cost of a document in a sequence is estimated as a linear part (all layers but
attention) and a quadratic one (attention within the document). Documents are
taken from the longest to the shortest, and each goes to the sequence of lowest
cost that has room for it. What fits nowhere whole is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog.llm import corpus, tokens

LENGTH = 2048
END_ID = 1
#: Cost of one token, and of one pair of tokens that attend to each other.
TOKEN_COST, PAIR_COST = 1.0, 1.0 / 1024
#: Sequences filled at a time; all but the last of a block end up full.
BLOCK = 512

_PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
           "sequence_id long, offset long")


def assign(sizes: np.ndarray, length: int = LENGTH) -> list[tuple[int, int, int, int, int]]:
    """Place documents of given sizes: (document, start, length, sequence, offset) per piece.

    Uses as few sequences as the total allows, so less than one sequence of
    padding is left in a block.
    """
    pieces, full = [], 0
    rest = sizes % length
    for doc in np.flatnonzero(sizes >= length).tolist():
        for start in range(0, int(sizes[doc] - rest[doc]), length):
            pieces.append((doc, start, length, full, 0))
            full += 1
    count = -(-int(rest.sum()) // length)
    room = np.full(count, length)
    cost = np.zeros(count)
    for doc in np.argsort(-rest, kind="stable").tolist():
        left, start = int(rest[doc]), int(sizes[doc] - rest[doc])
        while left:
            fits = np.where(room >= left, cost, np.inf)
            at = int(fits.argmin())
            if fits[at] == np.inf:
                at = int(room.argmax())
            part = min(left, int(room[at]))
            pieces.append((doc, start, part, full + at, length - int(room[at])))
            room[at] -= part
            cost[at] += TOKEN_COST * part + PAIR_COST * part * part
            start, left = start + part, left - part
    return pieces


def _pack(vocabulary: str, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(vocabulary)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        docs: list[tuple[int, bytes]] = []
        waiting = 0

        def flush() -> pa.RecordBatch:
            nonlocal sequence, waiting
            sizes = np.array([len(ids) // 4 for _, ids in docs])
            pieces = assign(sizes, length)
            doc, start, size, at, offset = np.array(pieces, np.int64).T
            out = pa.RecordBatch.from_arrays(
                [pa.array(np.array([i for i, _ in docs], np.int64)[doc]), pa.array(start), pa.array(size),
                 pa.array([docs[d][1][4 * s:4 * (s + n)] for d, s, n, _, _ in pieces], pa.binary()),
                 pa.array(sizes[doc]), pa.array(at + sequence), pa.array(offset)],
                names=[c.split()[0] for c in _PIECES.split(", ")])
            sequence += int(at.max()) + 1
            docs.clear()
            waiting = 0
            return out

        for batch in batches:
            ids = batch.column(0).to_pylist()
            for begin, texts in tokens.slices(batch.column(1)):
                for doc_id, row in zip(ids[begin:], encoder.encode(texts)):
                    docs.append((doc_id, row + end))
                    waiting += len(row) // 4 + 1
                    if waiting >= BLOCK * length:
                        yield flush()
        if docs:
            yield flush()
    return run


def pack(docs: DataFrame, length: int = LENGTH, vocabulary: str | None = None,
         end_id: int = END_ID) -> DataFrame:
    """Token pieces of all documents with their places in sequences of ``length`` ids.

    Each input partition is packed on its own, a block of sequences at a time, so
    nothing is shuffled. Returns for each piece ``doc_id``, ``start`` and
    ``length`` within the document's ids, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. A document's
    ids end with ``end_id``, the only id of a NULL or empty text. Repeated rows are
    packed as often as they occur; an empty table gives no piece.
    """
    return corpus.texts(docs).mapInArrow(_pack(tokens.vocabulary(vocabulary), length, end_id), _PIECES)


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of the corpus lies in the packed training sequences."""
    return pack(corpus.read(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
