import numpy as np
import pytest
from pyspark.sql import functions as F

from seclog.llm import corpus, hard_negatives


@pytest.mark.parametrize("size", [1, 300, 2**20, 2**30])
def test_packed_products_equal_plain_ones(size):
    rng = np.random.default_rng(size)
    vectors, anchors = rng.integers(-size, size + 1, (50, 7)), rng.integers(-size, size + 1, (9, 7))
    block = hard_negatives.PackedBlock(vectors, int(np.abs(anchors).max()))
    for anchor in anchors:
        assert block.scores(anchor).tolist() == (vectors @ anchor).tolist()


def expected(rows, every):
    """All comparisons, one by one."""
    rows = {i: (label, np.floor(np.array(v, float) * 256).astype(int)) for i, label, v in rows
            if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for a, (label, q) in rows.items():
        if a % every:
            continue
        scored = sorted((-int(v @ q), i, other) for i, (other, v) in rows.items() if i != a and len(v) == len(q))
        for ps, p, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(i, -s) for s, i, other in scored if other != label and 80 * -ps <= 100 * -s <= 100 * -ps]
            out += [(a, p, rank, i, -ps, s) for rank, (i, s) in enumerate(fits[:5], 1)]
    return sorted(out)


def test_equals_all_comparisons(spark, odd, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 3)
    rows = [(r.vec_id, r.label if r.vec_id % 7 or r.label is None else (r.label + 1) % 10, r.embedding)
            for r in corpus.read(spark, odd, "embeddings").collect()]
    got = hard_negatives.embedding_negatives(spark, odd)
    assert sorted(map(tuple, got.collect())) == expected(rows, 100)
    # Vectors made up for the test: ties, zeros, missing parts, other lengths, repeated rows.
    rows = [(i, i % 3, [0.5 * (i % 4), -0.25 * (i % 5), 1.0]) for i in range(60)] + [
        (100, 1, [0.0, 0.0, 0.0]), (110, 1, None), (120, None, [1.0, 1.0, 1.0]), (130, 2, [None, 1.0, 2.0]),
        (140, 2, [float("nan"), 1.0, 2.0]), (150, 2, [float("-inf"), 1.0, 2.0]), (160, 2, []), (None, 1, [1.0, 1.0, 1.0]),
        (170, 5, [-1.0, -1.0, -1.0]), (180, 5, [-2.0, 2.0]), (190, 5, [1.0, 2.0]), (195, 4, [1.0, 1.5]), (200, 9, [1e3, 0.1, 0.0])]
    table = spark.createDataFrame(rows + rows[:20], "vec_id long, label int, embedding array<double>")
    table = table.withColumn("v", F.lit("x")).withColumn("score", F.lit("x"))
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows, 10)
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table.where("vec_id = 190"), F.lit(True)).count() == 0


def test_gathers_no_vectors(spark, small):
    found = hard_negatives.embedding_negatives(spark, small)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
