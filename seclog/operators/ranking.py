"""Top-k rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_sources(attacks: DataFrame, n: int = 10, col: str = "src_ip") -> DataFrame:
    """The ``n`` source addresses with the most records, ties broken by address.

    Counting is a partial/final hash aggregate; the ranking is a top-k
    (``TakeOrderedAndProject``) that keeps only ``n`` rows per partition, so
    just ``n`` rows reach the final ordering.
    """
    counts = (attacks.filter(F.col(col).isNotNull())
              .groupBy(col).agg(F.count(F.lit(1)).alias("attacks")))
    order = [F.col("attacks").desc(), F.col(col).asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), col, "attacks")
