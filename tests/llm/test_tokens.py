import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seclog.llm import elias_fano, packing, token_files, tokens

# Texts made up for the test: odd white space, control characters and scripts.
TEXTS = ["Hello world, it's fine.", "", None, " lead", "two  spaces", "line\nbreak \n x\n", "tab\tin\r\nside", "\0zero",
         "don't <|endoftext|> stop", "größer ß 中文 字", "a b  c", "x\x1cy \x1cz", "...!? 12 345", "\n", " ",
         "word " * 9000, "a\n\nb", "end "]


@pytest.fixture(scope="module")
def reference():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    t.encode_special_tokens = True
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(100 - i, t, "x", 3) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (-5, "negative", None, None), (None, "unnamed", None, None)],
                                 "doc_id long, text string, ids string, start int").repartition(4)


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoder_equals_whole_text_encoding(reference, spark, small):
    texts = [t or "" for t in TEXTS] + [r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    got = tokens.encoder(tokens.vocabulary()).encode(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [reference(t) for t in texts]


@given(st.lists(st.text(alphabet="ab' \n\t.1 \x1c中", max_size=12), min_size=1))
@settings(max_examples=200, deadline=None)
def test_encoder_on_generated_texts(texts):
    plain = tokens.encoder(tokens.vocabulary())
    assert plain.encode(texts) == plain._encode(texts)


@given(st.lists(st.integers(-2**63, 2**63 - 1), max_size=700).map(sorted))
@settings(max_examples=60, deadline=None)
def test_elias_fano_round_trip(values):
    coded = elias_fano.Sequence(elias_fano.encode(np.array(values, np.int64)))
    assert coded.decode().tolist() == values
    assert all(coded.select(i) == values[i] for i in range(0, len(values), 37))


def test_elias_fano_is_small():
    values = np.arange(0, 10**7, 1000)
    assert len(elias_fano.encode(values)) < len(values) * 12.5 / 8 + 100


def test_token_files_round_trip(spark, docs, reference, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "t"))
    got = sorted(map(tuple, token_files.read_token_files(spark, str(tmp_path / "t")).collect()))
    texts = sorted((r.doc_id, r.text) for r in docs.collect() if r.doc_id is not None)
    start = 0
    for (doc_id, at, ids), (want_id, text) in zip(got, texts, strict=True):
        want = [*reference(text), token_files.END_ID]
        assert (doc_id, at, np.frombuffer(ids, "<u4").tolist()) == (want_id, start, want)
        start += len(want)
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def check_packing(pieces, texts, reference, length):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append((p.start, p.length, p.ids_crc32, p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    assert by_doc.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids, at = [*reference(text), packing.END_ID], 0
        for start, size, checksum, total in sorted(by_doc[doc_id]):
            assert (start, total, checksum) == (at, len(ids), crc(ids[at:at + size]))
            at += size
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at and size > 0
            at += size
        assert at <= length
    return len(by_sequence)


def test_every_token_is_packed_once(spark, small, reference):
    pieces = packing.packed_corpus(spark, small).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    n = check_packing(pieces, texts, reference, packing.LENGTH)
    assert n == -(-sum(p.length for p in pieces) // packing.LENGTH)


def test_packing_odd_rows(spark, docs, reference):
    from pyspark.sql import functions as F
    pieces = packing.pack(docs, 64).withColumn("ids_crc32", F.crc32("ids")).collect()
    check_packing(pieces, {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}, reference, 64)
    assert packing.pack(docs.limit(0)).count() == 0


def test_costs_are_balanced():
    sizes = np.random.default_rng(3).integers(20, 1500, 400)
    cost = defaultdict(float)
    for _, _, size, sequence, _ in packing.assign(sizes):
        cost[sequence] += packing.TOKEN_COST * size + packing.PAIR_COST * size**2
    whole = sorted(cost.values())
    assert whole[-1] < 1.6 * whole[len(whole) // 2]
