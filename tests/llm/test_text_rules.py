import hashlib
import json
import os
import re
from collections import Counter

import numpy as np
import pytest

from seclog.llm import host_rules, token_counts, tokens, top_k, word_pieces

WORD = r"[^\x20\x09-\x0D]+"
# Texts made up for the test.
TEXTS = [None, "", " \n ", "one two three four five six seven eight nine ten", "a b c d e " * 3 + "f",
         "a\na\n\n \na \nb", "x " * 40, "#*$ %&| <> é中\x0b字", "\n".join(["same line here"] * 5), "A" * 5000 + " b",
         "w1 w2 w3 w4 w5 w6 w1 w2 w3 w4 w5 w6 w2 w3 w4 w5 w6 w7"]


def counts(text):
    words = re.findall(WORD, text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_text_counts(spark, odd):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    got = {r.doc_id: tuple(r)[1:7] for r in host_rules.corpus_rules(spark, odd).collect()}
    assert got == {i: counts(t) for i, t in rows}
    docs = spark.createDataFrame([(i, t, None, "w") for i, t in enumerate(TEXTS)] + [(None, "x", "s", "w")],
                                 "doc_id long, text string, source string, w string")
    got = {r.doc_id: (tuple(r)[1:7], r.kept) for r in host_rules.apply_rules(docs).collect()}
    assert got == {i: (counts(t), not counts(t)[-1]) for i, t in enumerate(TEXTS)}
    assert host_rules.apply_rules(docs.limit(0)).count() == 0


def test_bad_host_is_rejected_and_small_host_is_not(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = ([(good, "fine")] * 200 + [("junk", "bad")] * 90 + [(good, "bad")] * 10 + [("junk", "tiny"), (good, "tiny")]
            + [(good, f"h{i}") for i in range(40)])
    docs = spark.createDataFrame([(i, t, h) for i, (t, h) in enumerate(rows)], "doc_id long, text string, source string")
    kept = Counter((h, k) for (_, h), k in zip(rows, [r.kept for r in host_rules.apply_rules(docs).orderBy("doc_id").collect()]))
    assert kept["fine", True] == 200 and kept["bad", True] == 0 and kept["tiny", True] == 1


def test_chance_among_many_tiny_hosts_rejects_none(spark):
    """Hosts of three documents that all fail at 30 % differ by chance alone, so 2 failures of 3 prove nothing."""
    failures = [0] * 343 + [1] * 441 + [2] * 189 + [3] * 27
    counts = spark.createDataFrame(
        [(f"h{i}", k < n, 0, 20) for i, n in enumerate(failures) for k in range(3)],
        "host string, base_failed boolean, n_symbols long, n_words long")
    rates = {r.host: r.rate for r in host_rules.host_rates(counts).collect()}
    assert len(rates) == 1000 and max(rates.values()) < host_rules.MAX_HOST_RATE


def test_prior_weight_recovers_the_spread_of_hosts():
    rng = np.random.default_rng(5)
    n = rng.integers(2, 40, 200_000)
    x = rng.binomial(n, rng.beta(3, 7, len(n)))
    assert abs(host_rules.prior_weight((x / n).mean(), (x / n * (x - 1) / (n - 1)).mean()) - 10) < 0.5
    assert host_rules.prior_weight(0.3, 0.09) == host_rules.prior_weight(0.0, 0.0) == host_rules.MAX_WEIGHT


def test_top_k_equals_all_products(spark, odd):
    from pyspark.sql import functions as F
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    # Vectors made up for the test: ties, zeros, missing parts and other lengths.
    rows += [(9000 + i, [0.5 * (i % 3), -0.25, 1.0]) for i in range(20)] + [
        (9100, [0.0, 0.0, 0.0]), (9101, None), (9102, [None, 1.0, 2.0]), (9103, [float("nan"), 1.0, 2.0]),
        (9104, [float("inf"), 1.0, 2.0]), (9105, []), (9150, [0.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    usable = {i: np.floor(np.array(v, float) * 256).astype(int) for i, v in rows
              if v and all(x is not None and np.isfinite(x) for x in v)}
    want = []
    for i, q in usable.items():
        if i % 50 == 0:
            scored = sorted((-int(v @ q), j) for j, v in usable.items() if j != i and len(v) == len(q))[:5]
            want += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scored)]
    got = top_k.top_k(table, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert top_k.top_k(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_top_k_gathers_no_vectors(spark, small):
    found = top_k.nearest_vectors(spark, small)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_search_of_skewed_values():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(5000, 3)) ** 5
    order = np.argsort(vectors, axis=0)
    ids, scores = top_k.search(np.array([1.0, 2.0, 0.0]), vectors, np.arange(5000), order, 5, -1)
    assert scores.tolist() == sorted((vectors @ [1.0, 2.0, 0.0]).tolist(), reverse=True)[:5]


def test_queries_that_search_together_find_what_each_finds_alone():
    rng = np.random.default_rng(2)
    vectors, ids = rng.integers(-3, 4, (300, 4)), rng.permutation(300)
    queries, own = np.vstack([vectors[:20], np.zeros((1, 4), int)]), np.append(ids[:20], -1)
    near, scores = top_k.search(queries, vectors, ids, np.argsort(vectors, axis=0), 5, own)
    want = [x for q, i in zip(queries, own) for x in sorted((-int(v @ q), j) for v, j in zip(vectors, ids) if j != i)[:5]]
    assert list(zip(-scores, near)) == want


def test_top_k_of_repeated_and_unnamed_rows(spark, monkeypatch):
    from pyspark.sql import functions as F
    monkeypatch.setattr(top_k, "BLOCK", 10)
    rows = [(i, [float(i % 7), 1.0]) for i in range(40)]
    table = spark.createDataFrame(rows + rows[:20] + [(None, [9.0, 9.0])], "vec_id long, embedding array<float>")
    want = []
    for i, v in rows[::10]:
        scored = sorted((-65536 * int(v[0] * x + y), j) for j, (x, y) in rows if j != i)[:5]
        want += [(i, rank, j, -s) for rank, (s, j) in enumerate(scored, 1)]
    assert sorted(map(tuple, top_k.top_k(table, F.col("vec_id") % 10 == 0).collect())) == want


def test_longest_match_counts(spark, small):
    text = tokens.vocabulary()
    letters = token_counts.byte_letters()
    vocabulary = {bytes(letters[c] for c in p) for p in json.loads(text)["model"]["vocab"] if all(c in letters for c in p)}
    longest = max(map(len, vocabulary))

    def greedy(word):
        at = n = 0
        while at < len(word):
            at += next(k for k in range(min(longest, len(word) - at), 0, -1) if word[at:at + k] in vocabulary)
            n += 1
        return n

    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    rows += [(1000 + i, t) for i, t in enumerate(TEXTS)]
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: (len((t or "").encode().split()), sum(greedy(b" " + w) for w in (t or "").encode().split()))
                   for i, t in rows}


@pytest.fixture(scope="module")
def pieces(spark):
    return word_pieces.read_pieces(spark).cache()


def test_pieces_round_trip(spark, small, pieces):
    whole = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert {r.doc_id: r.decoded for r in word_pieces.corpus_word_pieces(spark, small).collect()} == whole
    texts = [*TEXTS, "two  spaces ", "▁ mark", "emoji \U0001f600"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = {r.id: bytes([r.byte]) if r.piece is None else r.piece.encode() for r in pieces.collect()}
    rows = word_pieces.decode_documents(word_pieces.encode_documents(docs, pieces), pieces).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert b"".join(table[i] for i in r.ids).decode()[1:] == r.decoded == (texts[r.doc_id] or "")
    assert word_pieces.encode_documents(docs.limit(0), pieces).count() == 0


def test_cut_is_the_most_probable(spark, pieces):
    score = {r.piece: r.score for r in pieces.collect() if r.piece is not None}
    # Made up for the test: a long address and a long run of Chinese text, both without a space.
    long = [" https://example.org/" + "archive/internationalisation-of-strings/" * 5, " " + "中国的人在一个大学里学习新的语言" * 12]
    words = [" internationalisation", " the", " straßenbahn", " zzzxqy", *long]

    def best(word):
        top = [0.0] + [float("-inf")] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - 16), end):
                unknown = len(word[start:end].encode()) * word_pieces.BYTE_SCORE if end == start + 1 else float("-inf")
                top[end] = max(top[end], top[start] + score.get(word[start:end], unknown))
        return top[-1]

    table = {r.id: word_pieces.BYTE_SCORE if r.piece is None else r.score for r in pieces.collect()}
    names = {hashlib.sha256(w.encode()).hexdigest() if len(w) > word_pieces.STRETCH else w: w for w in words}
    rows = word_pieces.encode_words(spark.createDataFrame([(w, 1) for w in words], "word string, occurrences long"), pieces).collect()
    assert {r.key for r in rows} == set(names)
    for r in rows:
        assert sum(table[i] for i in r.ids) == pytest.approx(best(names[r.key]))


def test_repeated_rows_keep_their_own_text(spark, pieces):
    rows = [(1, "one two"), (1, "one two"), (1, "three"), (2, None), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = word_pieces.decode_documents(word_pieces.encode_documents(docs, pieces), pieces).collect()
    assert sorted((r.doc_id, r.decoded) for r in got) == sorted((i, t or "") for i, t in rows)


def test_words_are_encoded_where_their_text_lies(spark, pieces, monkeypatch):
    """No text or word leaves its task, and common, rare and forgotten words get the same ids."""
    # Made up for the test.
    docs = spark.createDataFrame([(i, f"the same words and zzxq{i} once " + "long" * (i % 3 * 20)) for i in range(40)], "doc_id long, text string")
    encoded = word_pieces.encode_documents(docs, pieces)
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()
    mixed = {r.doc_id: r.ids for r in encoded.collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    words = spark.createDataFrame([(i, at, " " + w) for i, t in texts.items() for at, w in enumerate(t.split(" "))], "doc_id long, at int, word string")
    alone = {}
    for r in sorted(word_pieces.encode_words(words, pieces).collect(), key=lambda r: (r.doc_id, r.at)):
        alone.setdefault(r.doc_id, []).extend(r.ids)
    assert len(mixed) == 40 and mixed == alone
    monkeypatch.setattr(word_pieces, "REMEMBERED", 4)
    forgetful = word_pieces.word_ids(word_pieces.vocabulary(pieces))
    assert mixed == {i: np.frombuffer(forgetful.encode(" " + t), "<i4").tolist() for i, t in texts.items()}
    assert len(forgetful) < 15
