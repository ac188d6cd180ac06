"""Approximate aggregates with bounded memory."""

from __future__ import annotations

import math

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import utc_date
from .reports import event_time_of


def distinct_sources_by_type_day(attacks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL source addresses per (attack type, UTC day).

    HyperLogLog++ keeps a fixed-size sketch per group and merges sketches
    across partitions, so a hot group costs no more memory than a cold one.
    ``rsd`` is the relative standard deviation of the estimate.
    """
    day = utc_date(event_time_of(attacks, "attack_time"))
    return (attacks.select("attack_type", day.alias("day"), "src_ip")
            .filter(F.col("day").isNotNull())
            .groupBy("attack_type", "day")
            .agg(F.approx_count_distinct("src_ip", rsd).alias("sources_est")))


_SUMMARY_SCHEMA = T.StructType([
    T.StructField("key", T.StringType(), True),
    T.StructField("cnt", T.LongType(), False),
])


def _misra_gries(col: str, counters: int):
    """Per-partition Misra-Gries summary with at most ``counters`` counters.

    Each Arrow batch is counted with vectorised ``value_counts`` and merged
    into the running summary; when the summary grows past ``counters`` keys,
    the (counters+1)-th largest count is subtracted from all and non-positive
    keys are dropped. Every kept count undercounts its key by at most
    n / (counters + 1), where n is the partition's row count. One extra row
    with a NULL key carries n.
    """
    def run(batches):
        summary = pd.Series(dtype="int64")
        n = 0
        for pdf in batches:
            keys = pdf[col].dropna()
            n += len(keys)
            if keys.empty:
                continue
            summary = summary.add(keys.value_counts(), fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"key": summary.index.astype(object), "cnt": summary.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"key": [None], "cnt": [n]})], ignore_index=True)
    return run


def _merge_summaries(counters: int):
    """Merge Misra-Gries summaries (``key``, ``cnt`` rows; NULL key = row count).

    Counts are summed per key and pruned back to ``counters`` keys by
    subtracting the (counters+1)-th largest count; merged summaries keep the
    same error bound as one summary over all their rows.
    """
    def run(batches):
        parts = [pdf for pdf in batches]
        if not parts:
            return
        pdf = pd.concat(parts, ignore_index=True)
        total = int(pdf.loc[pdf["key"].isna(), "cnt"].sum())
        summary = pdf.dropna(subset=["key"]).groupby("key")["cnt"].sum()
        if len(summary) > counters:
            cut = summary.nlargest(counters + 1).iloc[-1]
            summary = summary[summary > cut] - cut
        out = pd.DataFrame({"key": summary.index.astype(object), "cnt": summary.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"key": [None], "cnt": [total]})], ignore_index=True)
    return run


# Partition summaries merged together before the final per-key sum.
MERGE_FANOUT = 1000


def heavy_hitters(df: DataFrame, col: str, support: float = 0.01,
                  error: float = 0.001) -> DataFrame:
    """Keys holding at least ``support`` of the non-NULL rows, in one pass with
    bounded memory.

    Each partition keeps a Misra-Gries summary of ``ceil(1/error)`` counters;
    summaries are first merged in buckets of ``MERGE_FANOUT``; the remaining summaries are summed per key, so the
    shuffle carries at most that many rows per partition or bucket. Estimates undercount by less than ``error`` of all rows, so
    reporting keys whose estimate reaches ``support - error`` finds every key
    at or above ``support`` and none below ``support - 2 * error``.
    """
    counters = math.ceil(1.0 / error)
    summaries = df.select(col).mapInPandas(_misra_gries(col, counters), _SUMMARY_SCHEMA)
    # At most MERGE_FANOUT summaries meet in each bucket, so the final sum sees
    # ``counters`` rows per bucket, not per partition.
    buckets = math.ceil(df.rdd.getNumPartitions() / MERGE_FANOUT) or 1
    summaries = (summaries.withColumn("_b", F.spark_partition_id() % buckets)
                 .repartition(buckets, "_b").drop("_b")
                 .mapInPandas(_merge_summaries(counters), _SUMMARY_SCHEMA))
    summaries = (summaries.groupBy("key").agg(F.sum("cnt").alias("est_count"))
                 .persist(StorageLevel.MEMORY_AND_DISK))
    total = summaries.filter(F.col("key").isNull()).agg(F.sum("est_count")).scalar()
    return (summaries.filter(F.col("key").isNotNull()
                             & (F.col("est_count") >= F.lit(support - error) * total))
            .select(F.col("key").alias(col), F.col("est_count").cast("bigint").alias("est_count")))
