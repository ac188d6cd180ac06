"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    A larger side is left to
    Spark's own choice (a sort-merge join, with AQE splitting skewed
    partitions), so nothing unbounded is ever copied to every executor.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
