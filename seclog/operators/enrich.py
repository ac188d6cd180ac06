"""IDS alert enrichment with the attack-type taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..schemas import IDS_FIELDS
from .joins import bounded_broadcast

IDS_COLUMNS = [n for n, _ in IDS_FIELDS]
ENRICHED_COLUMNS = IDS_COLUMNS + ["id", "catdesc", "subdesc"]


def _taxonomy_side(taxonomy: DataFrame) -> DataFrame:
    return taxonomy.select(F.col("category").alias("_t_category"),
                           F.col("subcategory").alias("_t_subcategory"),
                           "id", "catdesc", "subdesc", F.lit(True).alias("_matched"))


def enrich_ids(alerts: DataFrame, taxonomy: DataFrame,
               unmatched: Observation | str | None = None, broadcast: bool = True) -> DataFrame:
    """Left outer join of alerts to the taxonomy on (category, subcategory).

    Keys compare as exact text and NULL never matches. A key listed twice in
    the taxonomy yields two rows; an unmatched alert keeps one row with NULL
    taxonomy columns. The taxonomy is a small dimension and is broadcast
    after its size is checked, so the alert side is never shuffled and a hot
    alert key cannot skew the join. When ``unmatched`` is given, the number of
    unmatched alerts is recorded on it as ``unmatched`` while the join runs,
    without a second pass.
    """
    tax = _taxonomy_side(taxonomy)
    if broadcast:
        tax = bounded_broadcast(tax)
    joined = alerts.join(
        tax,
        (alerts["category"] == tax["_t_category"]) & (alerts["subCategory"] == tax["_t_subcategory"]),
        "left")
    if unmatched is not None:
        joined = joined.observe(unmatched, F.count_if(F.col("_matched").isNull()).alias("unmatched"))
    return joined.select(*ENRICHED_COLUMNS)


def unmatched_alerts(alerts: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Alert keys the taxonomy cannot resolve, with how many alerts carry each."""
    keys = bounded_broadcast(taxonomy.select(F.col("category").alias("_t_category"),
                                             F.col("subcategory").alias("_t_subcategory")))
    missing = alerts.join(
        keys,
        (alerts["category"] == keys["_t_category"]) & (alerts["subCategory"] == keys["_t_subcategory"]),
        "left_anti")
    return (missing.groupBy("category", "subCategory")
            .agg(F.count(F.lit(1)).alias("alerts")))


def duplicate_keys(taxonomy: DataFrame) -> DataFrame:
    """Taxonomy keys listed more than once, with the number of distinct descriptions."""
    return (taxonomy.groupBy("category", "subcategory")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.count_distinct("subdesc").alias("subdescs"))
            .filter(F.col("listings") > 1))


def unmatched_by_day(alerts: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per UTC day of the alert time: all alerts and those the taxonomy cannot
    resolve. Alerts without a valid time form one NULL-day row.

    The taxonomy keys are broadcast (size checked) and marked, so one
    left join plus one aggregation answers both counts.
    """
    from ..functions.times import parse_event_time, utc_date
    keys = bounded_broadcast(taxonomy.select(F.col("category").alias("_t_category"),
                                             F.col("subcategory").alias("_t_subcategory"))
                             .distinct().withColumn("_matched", F.lit(True)))
    joined = alerts.join(
        keys,
        (alerts["category"] == keys["_t_category"]) & (alerts["subCategory"] == keys["_t_subcategory"]),
        "left")
    return (joined.groupBy(utc_date(parse_event_time("attack_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_if(F.col("_matched").isNull()).alias("unmatched")))
