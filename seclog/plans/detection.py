"""Web-attack detection jobs over the web request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import sqlfuncs
from ..functions.signatures import BATCH_ORDER, FAMILIES, STREAM_ORDER, classify_sql, family_sql
from ..functions.times import duck_time
from ..operators import detect, records
from ..tables import WEB_REQUESTS, read_table


def _web(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WEB_REQUESTS)


def signature_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every web request with one boolean per signature family."""
    return detect.signature_flags(_web(spark, root))


def web_labels_stream_order(spark: SparkSession, root: str) -> DataFrame:
    """Every web request labelled with the streaming precedence."""
    return detect.classify_stream_order(_web(spark, root))


def web_labels_batch_order(spark: SparkSession, root: str) -> DataFrame:
    """Every web request labelled with the batch report precedence."""
    return detect.classify_batch_order(_web(spark, root))


def classifier_order_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose streaming and batch labels differ, per label pair."""
    return detect.order_disagreements(_web(spark, root))


def signature_family_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Requests matching two families at once, for all 28 family pairs."""
    return detect.family_overlap(_web(spark, root))


def web_attacks_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Detected web attacks per source address and family."""
    return detect.attacks_by_source(_web(spark, root))


def web_attack_records(spark: SparkSession, root: str) -> DataFrame:
    """Streaming-labelled web attacks as attack records."""
    return records.web_attack_records(_web(spark, root))


def web_attack_extract(spark: SparkSession, root: str) -> DataFrame:
    """Batch-labelled web attacks with destination country, for the reports."""
    return records.web_attack_extract(_web(spark, root))


def sql_attack_function(spark: SparkSession, root: str) -> DataFrame:
    """``SELECT requestpage, attack(requestpage)`` through the session SQL function."""
    sqlfuncs.register_classifier(spark)
    _web(spark, root).createOrReplaceTempView("seclog_web_requests")
    return spark.sql("SELECT requestpage, attack(requestpage) AS attack_type "
                     "FROM seclog_web_requests")


def sql_family_filters(spark: SparkSession, root: str) -> DataFrame:
    """Each request tested by the seven per-family SQL functions."""
    sqlfuncs.register_family_filters(spark)
    _web(spark, root).createOrReplaceTempView("seclog_web_requests")
    cols = ", ".join(f"{fn}(requestpage) AS {fn}" for fn in sqlfuncs.FAMILY_FILTERS)
    return spark.sql(f"SELECT requestpage, {cols} FROM seclog_web_requests")


# ---- reference SQL (DuckDB) ---------------------------------------------

_STREAM_LABEL = classify_sql("requestpage", STREAM_ORDER, "duckdb")
_BATCH_LABEL = classify_sql("requestpage", BATCH_ORDER, "duckdb")

SIGNATURE_FLAGS_SQL = (
    "SELECT requestpage, "
    + ", ".join(f"{family_sql('requestpage', f, 'duckdb')} AS {f}" for f in FAMILIES)
    + " FROM web_requests")

WEB_LABELS_STREAM_ORDER_SQL = f"SELECT requestpage, {_STREAM_LABEL} AS attack_type FROM web_requests"
WEB_LABELS_BATCH_ORDER_SQL = f"SELECT requestpage, {_BATCH_LABEL} AS attack_type FROM web_requests"

CLASSIFIER_ORDER_DISAGREEMENTS_SQL = f"""
SELECT stream_label, batch_label, count(*)::BIGINT AS requests
FROM (SELECT {_STREAM_LABEL} AS stream_label, {_BATCH_LABEL} AS batch_label FROM web_requests)
WHERE stream_label <> batch_label
GROUP BY stream_label, batch_label"""

_FLAG_SELECT = ", ".join(f"{family_sql('requestpage', f, 'duckdb')} AS {f}" for f in FAMILIES)
SIGNATURE_FAMILY_OVERLAP_SQL = f"""
WITH flags AS (SELECT {_FLAG_SELECT} FROM web_requests),
fams AS (SELECT unnest({sorted(FAMILIES)!r}) AS f)
SELECT a.f AS family_a, b.f AS family_b,
  (SELECT count(*) FROM flags WHERE
     (CASE a.f {' '.join(f"WHEN '{f}' THEN {f}" for f in FAMILIES)} END) AND
     (CASE b.f {' '.join(f"WHEN '{f}' THEN {f}" for f in FAMILIES)} END))::BIGINT AS requests
FROM fams a JOIN fams b ON a.f <= b.f"""

WEB_ATTACKS_BY_SOURCE_SQL = f"""
SELECT srcip, attack_type, count(*)::BIGINT AS attacks, min(t) AS first_seen, max(t) AS last_seen
FROM (SELECT srcip, {_STREAM_LABEL} AS attack_type, {duck_time('collecttime')} AS t FROM web_requests)
WHERE attack_type <> 'Nothing'
GROUP BY srcip, attack_type"""

WEB_ATTACK_RECORDS_SQL = f"""
SELECT '0' AS id, {duck_time('collecttime')} AS attack_time, '0' AS dst_ip, srcip AS src_ip,
  label AS attack_type, srccountrycode AS src_country_code, srccountry AS src_country,
  srccity AS src_city, '0' AS dst_country_code, '0' AS dst_country, '0' AS dst_city,
  srclatitude AS src_latitude, srclongitude AS src_longitude, 0.0::DOUBLE AS dst_latitude,
  0.0::DOUBLE AS dst_longitude, {duck_time('collecttime')} AS end_time, '0' AS asset_id,
  '0' AS asset_name, warnlevel AS alert_level, year, month, day, hour
FROM (SELECT *, {_STREAM_LABEL} AS label FROM web_requests) WHERE label <> 'Nothing'"""

WEB_ATTACK_EXTRACT_SQL = f"""
SELECT label AS attack_type, collecttime, destcountrycode AS country_code, destcountry AS country_name
FROM (SELECT *, {_BATCH_LABEL} AS label FROM web_requests) WHERE label <> 'Nothing'"""

SQL_ATTACK_FUNCTION_SQL = WEB_LABELS_STREAM_ORDER_SQL

SQL_FAMILY_FILTERS_SQL = (
    "SELECT requestpage, "
    + ", ".join(f"CASE WHEN {family_sql('requestpage', fam, 'duckdb')} THEN '{fam}' "
                f"ELSE 'Nothing' END AS {fn}" for fn, fam in sqlfuncs.FAMILY_FILTERS.items())
    + " FROM web_requests")
