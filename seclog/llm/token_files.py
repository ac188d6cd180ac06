"""Binary token files for training: one id array per shard and an index of its documents.

``<shard>.ids`` holds the ids of all documents of the shard end to end, as
little-endian unsigned integers of 2 bytes (4 if the vocabulary needs them), and
can be memory-mapped. ``<shard>.idx`` holds two Elias-Fano sequences: the
document boundaries and the ascending document ids. ``shards`` is a small Parquet
table that names the files of the complete shards in document order; a file that
a lost or repeated task left behind is named nowhere.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seclog.llm import corpus, elias_fano, tokens
from seclog.session import run_dir

END_ID = 2
_SHARDS = "shard long, file string, id_bytes int, n_docs long, n_tokens long"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
        fs.LocalFileSystem(), folder)


def _write_shard(folder: str, vocabulary: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(vocabulary)
        store, path = _open(folder)
        name = uuid.uuid4().hex
        ids, sizes, out, width = [], [], None, 2 if max(end_id + 1, encoder.size) <= 2**16 else 4
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for start, texts in tokens.slices(batch.column(1)):
                if out is None:
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(f"{path}/{name}.ids")
                rows = [row + end for row in encoder.encode(texts)]
                sizes.append(np.fromiter(map(len, rows), np.int64, len(rows)) // 4)
                ids.append(batch.column(0).slice(start, len(rows)).to_numpy())
                out.write(np.frombuffer(b"".join(rows), "<u4").astype(f"<u{width}").tobytes())
        if out is None:
            return
        out.close()
        ids, ends = np.concatenate(ids), np.cumsum(np.concatenate(sizes))
        parts = [elias_fano.encode(ends), elias_fano.encode(ids)]
        with store.open_output_stream(f"{path}/{name}.idx") as index:
            index.write(struct.pack("<q", len(parts[0])) + b"".join(parts))
        yield pa.RecordBatch.from_arrays(
            [pa.array([x]) for x in (TaskContext.get().partitionId(), name)]
            + [pa.array([width], pa.int32()), pa.array([len(ids)]), pa.array([int(ends[-1])])],
            names=["shard", "file", "id_bytes", "n_docs", "n_tokens"])
    return run


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None,
                      end_id: int = END_ID) -> None:
    """Encode whole texts and write them in ascending ``doc_id`` order.

    ``folder`` is on storage that all executors share. Each document's ids end
    with ``end_id``, the only id of a NULL or empty text. Rows that repeat a
    ``doc_id`` are written one after the other; an empty table gives no shard.
    ``vocabulary`` is a file of the ``tokenizers`` library.
    """
    ordered = corpus.texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(_write_shard(folder, tokens.vocabulary(vocabulary), end_id), _SHARDS)
     .write.parquet(f"{folder}/shards"))


def _read_shard(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_stream(f"{path}/{row['file']}.idx") as f:
                    data = f.read()
                cut = 8 + struct.unpack_from("<q", data)[0]
                ends, ids = (elias_fano.Sequence(x).decode() for x in (data[8:cut], data[cut:]))
                starts = np.concatenate(([0], ends[:-1]))
                with store.open_input_stream(f"{path}/{row['file']}.ids") as f:
                    for i in range(0, len(ids), 1000):
                        a, b = int(starts[i]), int(ends[min(i + 1000, len(ids)) - 1])
                        block = np.frombuffer(f.read((b - a) * row["id_bytes"]), f"<u{row['id_bytes']}")
                        offsets = np.append(starts[i:i + 1000], b) - a
                        values = pa.BinaryArray.from_buffers(
                            pa.binary(), len(offsets) - 1,
                            [None, pa.py_buffer((offsets * 4).astype(np.int32).tobytes()),
                             pa.py_buffer(block.astype("<u4").tobytes())])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids[i:i + 1000]), pa.array(starts[i:i + 1000] + row["start"]), values],
                            names=["doc_id", "start", "ids"])
    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, whatever the files use.
    """
    shards = spark.read.schema(_SHARDS).parquet(f"{folder}/shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    listed = shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return (listed.repartition(max(1, shards.count()))
            .mapInArrow(_read_shard(folder), "doc_id long, start long, ids binary"))


def corpus_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files and list each document as read back from them."""
    folder = f"{run_dir(spark, 'token-files')}/tokens"
    write_token_files(corpus.read(spark, root, "documents"), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
