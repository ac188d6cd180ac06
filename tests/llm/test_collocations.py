import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from seclog.llm import collocations, corpus


def expected(rows, least=30, covered=80, top=2000):
    """Counts every phrase by itself."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    phrases = {p: n for p, n in counts.items() if n >= least and len(p) > 2}
    dropped = {(p[0], *p[i:i + k]) for p, n in phrases.items() for k in range(2, len(p) - 1) for i in range(1, len(p) - k + 1)
               if 100 * n >= covered * counts[(p[0], *p[i:i + k])]}
    ranked = {}
    for p, a in phrases.items():
        if p not in dropped:
            cuts = [(counts[p[:k + 1]], counts[(p[0], *p[k + 1:])]) for k in range(1, len(p) - 1)]
            score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            ranked.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), l, r))
    return sorted((lang, i, p.decode(), -a, l, r, totals[lang], -s) for lang, found in ranked.items()
                  for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1))


# Texts made up for the test.
ROWS = ([("en", "New York is big. In new york, the new york times; a a a a a a")] * 12 + [(None, "Über\tden Wolken! über den Wolken")] * 20
        + [("en", f"w{i % 7} w{i % 3} the the w{i % 5}\nthe x\x0cÄ b") for i in range(150)] + [("en", None), ("", "a b " * 30), ("fr", ""), ("fr", " .\t!")])


@pytest.mark.parametrize("numbered, hot", [(1 << 20, 1024), (1 << 20, 2), (4, 2), (1, 1)])
def test_equals_plain_counts(spark, monkeypatch, numbered, hot):
    monkeypatch.setattr(collocations, "NUMBERED", numbered)
    monkeypatch.setattr(collocations, "HOT", hot)
    docs = spark.createDataFrame([(*r, "x", 1) for r in ROWS], "lang string, text string, words string, key int")
    assert sorted(map(tuple, collocations.collocations(docs, least=12).collect())) == expected(ROWS, 12)
    assert sorted(map(tuple, collocations.collocations(docs, 5, 50, 3).collect())) == expected(ROWS, 5, 50, 3)


def test_tables(spark, odd):
    docs = corpus.read(spark, odd, "documents")
    got = collocations.corpus_collocations(spark, odd)
    assert sorted(map(tuple, got.collect())) == expected([(r.lang, r.text) for r in docs.collect()])
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_words_are_counted_in_little_memory():
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 64, "text": ["a few short words of text " * 5000] * 64})
    tracemalloc.start()
    for _ in collocations._count_words(iter([batch])):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
