import os

from seclog.llm import quality, toxicity

LABELS = "doc_id long, label int"


def accuracy(spark, root, result, truth):
    both = result.where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").collect()
    assert all(0 <= r.score <= 1 for r in both)
    hit = lambda y: [r.predicted == y for r in both if r[truth] == y]
    return [sum(hit(y)) / len(hit(y)) for y in (0, 1)]


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert min(accuracy(spark, root, quality.corpus_quality(spark, root), "quality")) > 0.95
    assert min(accuracy(spark, root, toxicity.corpus_toxicity(spark, root), "toxic")) > 0.85


def test_odd_rows_and_labels(spark):
    """Texts and labels invented for the test."""
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", 2.0), (2, "", 2.0), (3, "word " * 30000, None), (None, "x", None),
                                  (4, "#", 0.0)], "doc_id long, text string, score double").repartition(3)
    some = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, None), (4, 7), (99, 1)], LABELS)
    for scores in (quality.quality_scores, toxicity.toxicity_scores):
        for labels in (some, some.where("label = 1"), some.limit(0)):
            got = scores(docs, labels).collect()
            assert sorted(r.doc_id for r in got) == [1, 2, 2, 3, 4] and all(0 <= r.score <= 1 for r in got)
        assert scores(docs.limit(0), some).count() == 0
