"""Removal of byte strings that occur earlier in the corpus.

A window of ``length`` bytes is a repeat if the same bytes start earlier: in a
document with a smaller ``doc_id``, or before it in the same document. The
windows are found as a suffix array is built by bucket-pointer refinement:
windows start out in buckets named by one short gram they all contain, and a
bucket is refined by sorting its members on the identifiers of grams at later
offsets. Neighbouring windows travel together as a run with two identifiers:

* ``core``: the bytes that all windows of the run share. Runs whose cores differ
  have no window in common.
* ``whole``: all bytes that the run covers. Runs in which these agree are equal
  window by window, so all but the first are repeats.

Runs that share a core but differ as a whole are cut into shorter runs and
sorted again, down to single windows. The first runs are those that belong to
one sampled gram (the smallest gram hash of each window, which depends on the
window's bytes alone), so the corpus is shuffled as about one row for thirty
bytes, and only the edges of repeated passages are refined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog.llm import corpus
from seclog.llm.hashing import gram_hashes, mix

LENGTH = 100
#: Windows in a run after each refinement.
STEPS = (8, 1)
_CHUNK = 1 << 20

_RUNS = "core long, whole long, doc_id long, place long"
_MARKS = "doc_id long, place long, repeated boolean"


def _pack(anchor: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One number for a run: its gram's offset, then how far its windows lie before it."""
    return anchor << 24 | (anchor - first) << 12 | (last - first)


def _unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    anchor = place >> 24
    first = anchor - (place >> 12 & 0xFFF)
    return anchor, first, first + (place & 0xFFF)


def _sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    done = 1
    while done < width:
        shift = min(done, width - done)
        x = pick(x[:len(x) - shift], x[shift:])
        done += shift
    return x


def _windows(grams: np.ndarray, at: np.ndarray, size: int, length: int) -> np.ndarray:
    """Identifiers of the windows at some offsets, from those of the grams inside."""
    return mix(mix(grams[at] + np.uint64(1)) + mix(grams[at + size] + np.uint64(2))
               + mix(grams[at + length - size] + np.uint64(3)))


def _batch(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    names = [c.split()[0] for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names=names)


def _gram_size(length: int) -> int:
    return -(-length // 3)


def _first_runs(data: np.ndarray, offsets: np.ndarray, length: int
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of all documents in ``data``: core, whole, document index and place."""
    size = _gram_size(length)
    width = length - size + 1
    grams = gram_hashes(data, size)
    lowest = _sliding(grams, width, np.minimum)
    # Windows that would cross a document's end take no part.
    for end in offsets[1:-1]:
        lowest[max(0, end - length + 1):end] = 0
    padded = np.zeros(len(grams) + width - 1, np.uint64)
    padded[width - 1:width - 1 + len(lowest)] = lowest
    anchor = np.flatnonzero((_sliding(padded, width, np.maximum) == grams) & (grams != 0))
    doc = np.searchsorted(offsets, anchor, "right") - 1
    first = np.maximum(anchor - width + 1, offsets[doc])
    last = np.minimum(anchor, offsets[doc + 1] - length)
    level = grams[anchor]
    lower = level[:-1] < level[1:]
    first[1:] = np.where(lower, np.maximum(first[1:], anchor[:-1] + 1), first[1:])
    higher = level[1:] < level[:-1]
    last[:-1] = np.where(higher, np.minimum(last[:-1], anchor[1:] - width), last[:-1])
    real = first <= last
    anchor, doc, first, last, level = (x[real] for x in (anchor, doc, first, last, level))
    place = _pack(anchor - offsets[doc], first - offsets[doc], last - offsets[doc])
    whole = mix(_windows(grams, first, size, length) * np.uint64(3)
                + _windows(grams, last, size, length)
                + (place & 0xFFFFFF).astype(np.uint64))
    return level, whole, doc, place


def _spread_copies(core: np.ndarray, whole: np.ndarray, ids: np.ndarray, place: np.ndarray
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Settle runs that have an earlier copy among these rows.

    A passage that a third of all documents hold would fill one bucket. Its later
    copies need no bucket: they are repeats already. They are told by a negative
    place and go to buckets of their own.
    """
    key = core * np.uint64(3) + whole
    order = np.lexsort((place, ids, key))
    new = np.ones(len(order), bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    lead = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    copies = order[~new & ((ids[order] != ids[lead]) | (place[order] != place[lead]))]
    core, place = core.copy(), place.copy()
    core[copies] = mix(ids[copies].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                       + place[copies].astype(np.uint64))
    place[copies] = ~place[copies]
    return core, whole, ids, place


def _runs_of_texts(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            data, offsets = corpus.binary(batch.column(1))
            start = 0
            while start < len(ids):
                end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + _CHUNK)))
                end = min(end, len(ids))
                bounds = (offsets[start:end + 1] - offsets[start]).astype(np.int64)
                if bounds[-1] >= length:
                    core, whole, doc, place = _first_runs(
                        data[offsets[start]:offsets[end]], bounds, length)
                    yield _batch(_RUNS, *_spread_copies(core, whole, ids[start:end][doc], place))
                start = end
    return run


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark repeats, and runs to refine, in rows sorted by core, whole, doc_id and place."""
    head, sent = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [c.to_numpy() for c in batch.columns]
        if head is not None:
            rows = [np.concatenate(([h], c)) for h, c in zip(head, rows)]
        core, whole, doc, place = rows
        new = np.ones(len(core), bool)
        new[1:] = (core[1:] != core[:-1]) | (whole[1:] != whole[:-1])
        firsts = np.flatnonzero(new)
        lead = firsts[np.cumsum(new) - 1]
        again = (~new & ((doc != doc[lead]) | (place != place[lead]))) | (place < 0)
        rival = np.zeros(len(firsts), bool)
        shared = core[firsts[1:]] == core[firsts[:-1]]
        rival[1:] |= shared
        rival[:-1] |= shared
        known = sent and head is not None
        last_sent = bool(rival[-1]) or (known and len(firsts) == 1)
        if known:
            rival[0] = False
        out = np.concatenate((np.flatnonzero(again), firsts[rival]))
        head, sent = [c[firsts[-1]] for c in rows], last_sent
        if len(out):
            yield _batch(_MARKS, doc[out], np.where(place[out] < 0, ~place[out], place[out]),
                         np.arange(len(out)) < np.count_nonzero(again))


def _marks(runs: DataFrame, name: str) -> DataFrame:
    ordered = (runs.repartition("core")
               .sortWithinPartitions("core", "whole", "doc_id", "place"))
    return corpus.stored(ordered.mapInArrow(_settle, _MARKS), name)


def _cut_contexts(length: int):
    """Bytes around each run that is to be refined: (doc_id, place, context)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places, context = [], [], []
            for doc_id, text, runs in zip(batch.column(0).to_pylist(), corpus.byte_rows(batch.column(1)),
                                          batch.column(2)):
                place = runs.values.to_numpy()
                _, first, last = _unpack(place)
                context += [text[a:b] for a, b in zip(first.tolist(), (last + length).tolist())]
                places.append(place)
                ids.append(np.full(len(place), doc_id))
            if context:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(ids)), pa.array(np.concatenate(places)),
                     pa.array(context, pa.binary())], names=["doc_id", "place", "context"])
    return run


def _shorter_runs(length: int, step: int):
    """Cut runs, given with their bytes, into runs of ``step`` windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, place, inner = (batch.column(i).to_numpy() for i in range(3))
            data, offsets = corpus.binary(batch.column(3))
            anchor, begin, _ = _unpack(place)
            _, first, last = _unpack(inner)
            origin = offsets[:-1] - begin
            low, high = (anchor - last) // step, (anchor - first) // step
            count = high - low + 1
            row = np.repeat(np.arange(len(ids)), count)
            part = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + low[row]
            near = np.maximum(part * step, (anchor - last)[row])
            far = np.minimum(part * step + step - 1, (anchor - first)[row])
            at, size = anchor[row], _gram_size(length)
            grams = gram_hashes(data, size)
            cores = gram_hashes(data, length - step + 1)
            where = origin[row] + at
            new = _pack(at, at - far, at - near)
            whole = mix(_windows(grams, where - far, size, length) * np.uint64(3)
                        + _windows(grams, where - near, size, length)
                        + (new & 0xFFFFFF).astype(np.uint64))
            core = mix(cores[where - part * step] + part.astype(np.uint64))
            yield _batch(_RUNS, core, whole, ids[row], new)
    return run


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Runs of repeated windows: (doc_id, place), several to a document."""
    source = corpus.texts(docs)
    marks = _marks(source.mapInArrow(_runs_of_texts(length), _RUNS), "repeat-runs")
    found = [marks]
    open_runs = marks.where("not repeated").groupBy("doc_id").agg(F.collect_list("place").alias("runs"))
    contexts = corpus.stored(
        source.join(open_runs, "doc_id").mapInArrow(
            _cut_contexts(length), "doc_id long, place long, context binary"), "repeat-contexts")
    runs = contexts.select("doc_id", "place", F.col("place").alias("inner"), "context")
    for step in STEPS:
        marks = _marks(runs.mapInArrow(_shorter_runs(length, step), _RUNS), f"repeat-runs-{step}")
        found.append(marks)
        runs = (marks.where("not repeated")
                .select("doc_id", F.shiftright("place", 24).alias("anchor"), F.col("place").alias("inner"))
                .join(contexts.withColumn("anchor", F.shiftright("place", 24)), ["doc_id", "anchor"])
                .select("doc_id", "place", "inner", "context"))
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out.where("repeated").select("doc_id", "place")


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(corpus.byte_rows(batch.column(1)), batch.column(2)):
                if not runs.is_valid:
                    rows.append((len(text), 0, 0, text))
                    continue
                _, first, last = _unpack(runs.values.to_numpy())
                depth = np.zeros(len(text) + 1, np.int64)
                inside = last + length <= len(text)
                np.add.at(depth, first[inside], 1)
                np.add.at(depth, last[inside] + length, -1)
                gone = np.cumsum(depth)[:-1] > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((len(text), len(text) - len(kept), spans, kept))
            sizes, removed, spans, kept = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document's bytes without those inside a window that starts earlier too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the remaining bytes, which may end inside a character).
    All windows are judged on the input. A NULL or empty text gives zeros and
    no bytes; texts shorter than ``length`` are kept. Rows that repeat a
    ``doc_id`` count as the same document and are not repeats of each other.
    An empty table gives an empty result.
    """
    runs = repeated_windows(docs, length).groupBy("doc_id").agg(F.collect_list("place").alias("runs"))
    return corpus.texts(docs).join(runs, "doc_id", "left").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def corpus_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes seen earlier are cut."""
    return remove_repeats(corpus.read(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
