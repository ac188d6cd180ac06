import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from seclog.llm.hashing import shingle_set
from seclog.llm.near_duplicates import (_links, _remaining_pairs, bitmap, corpus_near_duplicates, near_duplicates,
                                        signature)

SCHEMA = "doc_id long, text string, bands string, node int"


def linked_by_pairs(rows, words, percent=80):
    """Every pair that shares a shingle is compared on its full sets."""
    sets, having, parent = {}, defaultdict(list), {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = min(words, len(found)) or 1
        sets[doc_id] = {tuple(found[i:i + k]) for i in range(len(found) - k + 1)} if found else set()
        parent[doc_id] = doc_id

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for doc_id in sorted(sets):
        both = Counter(other for s in sets[doc_id] for other in having[s])
        for other, n in both.items():
            if 100 * n >= percent * (len(sets[doc_id]) + len(sets[other]) - n):
                a, b = sorted((top(doc_id), top(other)))
                parent[b] = a
        for s in sets[doc_id]:
            having[s].append(doc_id)
    return {i: (len(sets[i]), top(i)) for i in sets}


def groups(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_whole_table_matches_all_pairs(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    got = corpus_near_duplicates(spark, odd)
    assert groups(got) == linked_by_pairs(rows, 2)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.collect())


@pytest.mark.parametrize("words", [2, 5])
def test_made_up_copies(spark, words):
    """Texts invented for the test: chains of small edits, short, empty and missing texts."""
    rng = random.Random(2)
    base = [rng.choice("abcdefghij") + str(rng.randrange(90)) for _ in range(120)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "one two"), (6, "one two three")]
    for i in range(40):
        base[rng.randrange(120)] = f"new{i}"
        rows.append((100 - i, " ".join(base)))
    rows += [(200 + i, "  ".join(base).upper() if i % 2 else "\t".join(base)) for i in range(30)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows] + [(None, "one", "x", 1)], SCHEMA).repartition(6)
    assert groups(near_duplicates(docs, words)) == linked_by_pairs(rows, words)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(7, "a b c", None, None)] * 3 + [(8, "A b c", None, None)], SCHEMA)
    assert sorted(map(tuple, near_duplicates(docs).collect())) == [(7, 1, 7)] * 3 + [(8, 1, 7)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_copies_that_only_resemble_their_original_stay_one_group(spark):
    """Each copy changes other words, so copies are linked through the original alone."""
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words)]
    for copy in range(80):
        changed = {(copy * 7 + 13 * k) % 300 for k in range(16)}
        texts.append(" ".join(f"x{copy}" if i in changed else w for i, w in enumerate(words)))
    docs = spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "doc_id long, text string")
    pairs = [set(zip(t.split(), t.split()[1:])) for t in texts]
    near = lambda a, b: 100 * len(a & b) >= 80 * len(a | b)
    assert all(near(pairs[0], p) for p in pairs[1:]) and not near(pairs[1], pairs[2])
    assert {r.component_id for r in near_duplicates(docs, words=2).collect()} == {1}


def test_few_links_in_large_buckets_are_all_found(spark):
    """Made-up pages of one template: each slot has one of two wordings, so few pages are near each other."""
    rng = random.Random(4)
    rows = [(i, " ".join(f"v{k}" if k % 4 == 1 and rng.random() < 0.5 else f"w{k}" for k in range(120))) for i in range(300)]
    sets = [shingle_set(t.encode(), 2) for _, t in rows]
    buckets = [signature(s).view("int64").tolist() for s in sets]
    members, sets = Counter(b for x in buckets for b in x), [set(s.tolist()) for s in sets]
    want = {(i, j) for j in range(300) for i in range(j) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
            and any(members[b] > 2 for b in set(buckets[i]) & set(buckets[j]))}
    apart = spark.createDataFrame([(i, i, len(s), bytearray(bitmap(shingle_set(t.encode(), 2))), b) for (i, t), s, b in zip(rows, sets, buckets)],
                                  "node long, label long, size long, bits binary, buckets array<long>")
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = _links(_remaining_pairs(apart, 80), texts, 2, 80).collect()
    assert want and {tuple(sorted((r.a, r.b))) for r in found} == want


def test_large_family_below_the_limit(spark):
    """Thousands of made-up copies of one text, most of them less than 80 % alike; links are rare."""
    rng = np.random.default_rng(6)
    size, copies = 150, 2500
    changed = rng.random((copies, size)) < 0.06
    texts = [" ".join(f"c{i}x{k}" if c else f"w{k}" for k, c in enumerate(row)) for i, row in enumerate(changed)]
    shared = (~changed[:, 1:] & ~changed[:, :-1]).astype(np.float32)
    both = shared @ shared.T
    near = 100 * both >= 80 * (2 * (size - 1) - both)
    np.fill_diagonal(near, True)
    assert 0.001 < near.mean() < 0.5
    label = np.arange(copies)
    while True:
        lower = np.where(near, label, copies).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, words=2).collect()} == dict(enumerate(label.tolist()))
