"""Web archives: pages as WARC records in ``.warc.zst`` files, one Zstandard frame a record.

All files share one dictionary, built from a sample of the records that are to be
archived. It stands in a skippable frame at the head of each file, so a file can be
read by itself, and a single record by its offset. Pages with the same payload are
stored once: one is a ``response``, the others are ``revisit`` records that refer to it.

``files`` is a small Parquet table of the complete archives. A file that a lost or
repeated task left behind is named nowhere.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog.llm import corpus
from seclog.session import run_dir

#: Frame type of a leading dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 112_640
#: Records that the dictionary is built from, and the longest payload (bytes) among them.
SAMPLE, SAMPLE_BYTES = 1000, 65_536
#: Records returned at a time when archives are read.
ROWS = 500

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")
_URL_CHARACTERS = "!#$%&'()*+,/:;=?@[]~"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _id(page_id: int, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def _uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URL_CHARACTERS)


def record(page_id: int, url: str | None, payload: bytes, date: str, origin: int | None = None,
           origin_url: str | None = None) -> bytes:
    """One page as a WARC record: a response, or a revisit of page ``origin``."""
    digest = _digest(payload)
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    fields = [("WARC-Type", "response" if origin is None else "revisit"),
              ("WARC-Record-ID", _id(page_id, digest)), ("WARC-Date", date), ("WARC-Target-URI", _uri(url)),
              ("WARC-Page-ID", page_id), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response")]
    block = http + payload
    if origin is not None:
        block = http
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", _id(origin, digest)),
                   ("WARC-Refers-To-Target-URI", _uri(origin_url)), ("WARC-Refers-To-Page-ID", origin)]
    head = "".join(f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", len(block))])
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """``page_id, url, html, origin, origin_url`` of each row, the page as bytes."""
    columns = [batch.column(0), batch.column(1), corpus.byte_rows(batch.column(2)), *batch.columns[3:]]
    yield from zip(*(c if isinstance(c, list) else c.to_pylist() for c in columns))


def _train(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = [record(page_id, url, html, date) for batch in batches for page_id, url, html in _rows(batch)]
        if records:
            # Few records are repeated, as a dictionary is built from many samples only.
            records *= -(-SAMPLE // len(records))
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
            yield pa.RecordBatch.from_arrays([pa.array([trained])], names=["dictionary"])
    return run


def train_dictionary(pages: DataFrame, date: str) -> bytes | None:
    """A dictionary for the records of ``pages``; None if there are none of moderate length.

    It is built from ``SAMPLE`` records, chosen by a hash of the page id from the whole table.
    """
    share = F.pmod(F.xxhash64("page_id"), F.lit(max(1, pages.count()))) < 2 * SAMPLE
    sample = (pages.where(share & (F.octet_length("html") <= SAMPLE_BYTES))
              .orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE).select("page_id", "url", "html"))
    found = sample.mapInArrow(_train(date), "dictionary binary").first()
    return found and bytes(found[0])


def repeated_payloads(pages: DataFrame, least: int = 0) -> DataFrame:
    """Pages whose payload another page of larger id has too: ``page_id``, ``digest``, and the
    ``origin`` with the largest id and its ``origin_url``. Payloads under ``least`` bytes stay apart."""
    seen = corpus.stored(pages.where(F.octet_length("html") >= least)
                         .select("page_id", "url", F.unhex(F.sha1("html")).alias("digest")), "page-digests")
    groups = seen.groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("last"), F.count("*").alias("pages"))
    groups = corpus.stored(groups.where("pages > 1"), "repeated-pages")
    return (corpus.lookup(seen.select("page_id", "digest"), groups, "digest", "pages").where("page_id < last.page_id")
            .select("page_id", "digest", F.col("last.page_id").alias("origin"), F.col("last.url").alias("origin_url"))
            .distinct())


def _write_archive(folder: str, dictionary: bytes | None, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, written, name = None, 0, f"{uuid.uuid4().hex}.warc.zst"
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(dict_data=shared)
        for batch in batches:
            for page_id, url, html, origin, origin_url in _rows(batch):
                if out is None:
                    store, path = corpus.open_folder(folder)
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                out.write(compressor.compress(record(page_id, url, html, date, origin, origin_url)))
                written += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([written])], names=["file", "records"])
    return run


def write_archives(pages: DataFrame, folder: str, least: int = 0, date: dt.datetime | None = None) -> None:
    """Write one WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    ``folder`` is on storage that all executors share. ``date`` is when the pages were
    fetched, by default now. Of pages with equal payloads of at least ``least`` bytes,
    the one of largest ``page_id`` is the response. A NULL ``html`` is an empty payload, a
    NULL or empty ``url`` becomes ``about:blank``, and a row without ``page_id`` is left
    out. A repeated row is written each time, under the same record id. An empty table
    gives no archive. Other columns are ignored.
    """
    when = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = corpus.full_path(pages.sparkSession, folder)
    rows = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    revisits = corpus.stored(repeated_payloads(rows, least), "revisits")
    (rows.withColumn("digest", F.unhex(F.sha1("html"))).join(revisits, ["page_id", "digest"], "left")
     .select("page_id", "url", "html", "origin", "origin_url")
     .mapInArrow(_write_archive(folder, train_dictionary(rows, when), when), "file string, records long")
     .write.parquet(f"{folder}/files"))


def parse(archive) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an open ``.warc.zst`` file."""
    kind, size = struct.unpack("<II", archive.read(8))
    shared = None
    if kind == DICTIONARY_FRAME:
        shared = zstandard.ZstdCompressionDict(archive.read(size))
    else:
        archive.seek(0)
    frames = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(archive, read_across_frames=True)
    stream = io.BufferedReader(frames, 1 << 18)
    while stream.readline():
        fields = {}
        while (line := stream.readline()) != b"\r\n":
            name, value = line.decode().rstrip("\r\n").split(": ", 1)
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))
        stream.read(4)


def page(fields: dict[str, str], block: bytes) -> tuple:
    """A record as a row of :func:`read_archives`; a damaged payload raises an error."""
    http, payload = block.split(b"\r\n\r\n", 1)
    size = int(http.rsplit(b"Content-Length: ", 1)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    origin = fields.get("WARC-Refers-To-Page-ID")
    if origin is None and (len(payload) != size or _digest(payload) != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return (int(fields["WARC-Page-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"],
            origin and int(origin), size, digest, payload if origin is None else None)


def _read_archive(folder: str):
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = corpus.open_folder(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            with store.open_input_file(f"{path}/{name}") as archive:
                rows = []
                for fields, block in parse(archive):
                    rows.append(page(fields, block))
                    if len(rows) == ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
    return run


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The pages of archives written by :func:`write_archives`, a row for each record.

    ``payload`` is NULL for revisits; size and digest are those of the full payload.
    """
    folder = corpus.full_path(spark, folder)
    files = spark.read.schema("file string, records long").parquet(f"{folder}/files")
    return files.repartition(max(1, files.count())).mapInArrow(_read_archive(folder), _RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the ``pages`` table and list its records as read back from the archives."""
    folder = f"{run_dir(spark, 'web-archives')}/archives"
    write_archives(corpus.read(spark, root, "pages"), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
