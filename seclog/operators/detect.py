"""Signature detection over web requests."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.signatures import (BATCH_ORDER, FAMILIES, NOTHING, STREAM_ORDER, classify,
                                    classify_flags, family_match)
from ..functions.times import parse_event_time


def signature_flags(web: DataFrame, col: str = "requestpage", rules=None) -> DataFrame:
    """One boolean column per family, true when the text matches it."""
    families = list(rules or FAMILIES)
    return web.select(F.col(col),
                      *[family_match(col, fam, rules).alias(fam) for fam in families])


def label_requests(web: DataFrame, order: list[str], col: str = "requestpage",
                   rules=None) -> DataFrame:
    """``(requestpage, attack_type)`` for every request; 'Nothing' when no family matches."""
    return web.select(F.col(col), classify(col, order, rules).alias("attack_type"))


def classify_stream_order(web: DataFrame, col: str = "requestpage", rules=None) -> DataFrame:
    """Label with the streaming precedence (xss first, command execution last)."""
    return label_requests(web, STREAM_ORDER, col, rules)


def classify_batch_order(web: DataFrame, col: str = "requestpage", rules=None) -> DataFrame:
    """Label with the batch report precedence (SQL injection first, xss last)."""
    return label_requests(web, BATCH_ORDER, col, rules)


def order_disagreements(web: DataFrame, col: str = "requestpage", rules=None) -> DataFrame:
    """Count requests per (stream label, batch label) pair where the two differ.

    One scan and one partial/final aggregation on at most 64 label pairs; the
    equal pairs are dropped after aggregating, so each request is classified
    once: the seven family flags are computed in one projection and both
    precedences read them.
    """
    families = [f for f, lits in (rules or FAMILIES).items() if lits]
    flags = web.select(*[family_match(col, f, rules).alias(f"_f_{f}") for f in families])
    cols = {f: F.col(f"_f_{f}") for f in families}
    labelled = flags.select(classify_flags(cols, STREAM_ORDER).alias("stream_label"),
                            classify_flags(cols, BATCH_ORDER).alias("batch_label"))
    differs = F.col("stream_label") != F.col("batch_label")
    return (labelled.groupBy("stream_label", "batch_label")
            .agg(F.count(F.lit(1)).alias("requests"), F.max(differs).alias("_keep"))
            .filter(F.col("_keep")).drop("_keep"))


def family_overlap(web: DataFrame, col: str = "requestpage", rules=None) -> DataFrame:
    """Requests matching both families, for every pair ``family_a <= family_b``.

    Each family is tested once per row; all pair counts come out of a single
    global aggregate (28 ``count_if`` columns), then are unpivoted to rows, so
    every pair appears, zeros included, with no join.
    """
    families = sorted(rules or FAMILIES)
    flags = web.select(*[family_match(col, f, rules).alias(f) for f in families])
    pairs = list(combinations_with_replacement(families, 2))
    aggs = [F.count_if(F.col(a) & F.col(b)).alias(f"{a}|{b}") for a, b in pairs]
    wide = flags.agg(*aggs)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("family_a"), F.lit(b).alias("family_b"),
                 F.col(f"`{a}|{b}`").alias("requests")) for a, b in pairs])).alias("p"))
    return stacked.select("p.family_a", "p.family_b", "p.requests")


def attacks_by_source(web: DataFrame, rules=None) -> DataFrame:
    """Detected web attacks per (source address, family), with first/last time seen.

    Unlabelled requests are grouped too and their groups dropped after the
    partial/final aggregation, so each request is classified once; a scanner
    holding a tenth of all rows is combined map-side before the shuffle.
    """
    events = web.select("srcip",
                        classify("requestpage", STREAM_ORDER, rules).alias("attack_type"),
                        parse_event_time("collecttime").alias("t"))
    return (events.groupBy("srcip", "attack_type")
            .agg(F.count(F.lit(1)).alias("attacks"), F.min("t").alias("first_seen"),
                 F.max("t").alias("last_seen"),
                 F.max(F.col("attack_type") != NOTHING).alias("_keep"))
            .filter(F.col("_keep")).drop("_keep"))
