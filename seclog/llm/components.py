"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog.llm import corpus


def connected_components(links: DataFrame) -> DataFrame:
    """Map every ``id`` named in ``links`` (``a``, ``b``) to the smallest id it is linked to.

    Labels spread to neighbours, and each label then follows its own label, so
    long chains take a logarithmic number of rounds. All tables stay distributed.
    """
    edges = corpus.stored(
        links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))),
        "component-links")
    labels = corpus.stored(edges.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("label")),
                           "component-labels")
    while True:
        near = (edges.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near")))
        closer = labels.join(near, "id").select("id", "label", F.least("label", "near").alias("near"))
        jump = labels.select(F.col("id").alias("near"), F.col("label").alias("far"))
        moved = corpus.stored(
            closer.join(jump, "near").select("id", F.least("near", "far").alias("label"),
                                             (F.least("near", "far") < F.col("label")).alias("moved")),
            "component-labels")
        labels = moved.select("id", "label")
        if moved.where("moved").isEmpty():
            return labels
