import hashlib
import random

import pytest

from seclog.llm.repeats import corpus_without_repeats, remove_repeats

SCHEMA = "doc_id long, text string, runs string"


def remembered(rows: list[tuple[int, str | None]], length: int = 100
               ) -> dict[int, tuple[int, int, int, str]]:
    """The same result by remembering every window."""
    seen: set[bytes] = set()
    out = {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc_id] = (len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest())
    return out


def cut(docs, length=100):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
            for r in remove_repeats(docs, length).collect()}


def test_whole_tables_match_remembered_windows(spark, small, odd):
    for root in (small, odd):
        rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
        got = {r[0]: tuple(r)[1:] for r in corpus_without_repeats(spark, root).collect()}
        assert got == remembered(rows)


@pytest.mark.parametrize("length", [30, 100])
def test_made_up_edge_cases(spark, length):
    """Texts invented for the test: copies, edits, runs of one byte, short and missing texts."""
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passage, line = word(400), word(length + 5)
    rows = [(1, passage), (2, passage), (3, word(50) + passage[:length] + word(50)),
            (4, passage[:150] + "#" + passage[150:]), (5, "a" * 700), (6, "ab" * 300), (7, "a" * length),
            (8, None), (9, ""), (10, passage[:length - 1]), (11, word(30) + passage + word(30) + passage),
            (-3, passage[200:]), *((i, word(60) + line + word(60)) for i in range(20, 90))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(5)
    assert cut(docs, length) == remembered(rows, length)


def test_repeated_rows_and_missing_ids(spark):
    rng = random.Random(1)
    text = "".join(rng.choice("abcdefgh ") for _ in range(300))
    docs = spark.createDataFrame([(1, text, None), (1, text, None), (None, text, None)], SCHEMA)
    assert [tuple(r)[:4] for r in remove_repeats(docs).collect()] == [(1, 300, 0, 0)] * 2
    assert remove_repeats(docs.limit(0)).count() == 0
