"""Names and readers for the input tables.

Each table is one Parquet dataset under a root folder. Readers only declare the
scan; column pruning and filter pushdown come from Catalyst when callers select
and filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WEB_REQUESTS = "web_requests"
LOGIN_EVENTS = "login_events"
IDS_ALERTS = "ids_alerts"
LABELLED_ALERTS = "labelled_alerts"
IDS_TAXONOMY = "ids_taxonomy"
ATTACK_LIST = "attack_list"
HOUR_METRICS = "hour_metrics"
DAY_METRICS = "day_metrics"
FEED_MESSAGES = "feed_messages"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))
