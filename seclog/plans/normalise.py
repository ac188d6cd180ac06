"""Feed normalisation jobs: IDS enrichment, brute-force detection, attack records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from ..functions.times import duck_time
from ..operators import bruteforce, enrich, records
from ..tables import (ATTACK_LIST, IDS_ALERTS, IDS_TAXONOMY, LABELLED_ALERTS, LOGIN_EVENTS,
                      WEB_REQUESTS, read_table)


def enrich_ids_alerts(spark: SparkSession, root: str,
                      unmatched: Observation | str = "unmatched_ids_alerts") -> DataFrame:
    """IDS alerts with taxonomy id and descriptions; unmatched alerts kept.

    Each run reports the number of unmatched alerts as ``unmatched``: to query
    listeners and the event log under the name given, or to an ``Observation``.
    """
    return enrich.enrich_ids(read_table(spark, root, IDS_ALERTS),
                             read_table(spark, root, IDS_TAXONOMY), unmatched)


def ids_attack_records(spark: SparkSession, root: str) -> DataFrame:
    """Enriched IDS alerts as attack records typed by subcategory description."""
    return records.ids_attack_records(enrich_ids_alerts(spark, root))


def labelled_attack_records(spark: SparkSession, root: str) -> DataFrame:
    """Virus, CVE and attachment alerts as attack records."""
    return records.feed_attack_records(read_table(spark, root, LABELLED_ALERTS))


def login_brute_force_records(spark: SparkSession, root: str) -> DataFrame:
    """Brute-force records over the whole login table taken as one batch."""
    return bruteforce.brute_force_records(read_table(spark, root, LOGIN_EVENTS))


def all_attack_records(spark: SparkSession, root: str) -> DataFrame:
    """Bag union of the four normalised feeds."""
    return records.merge_feeds(
        records.web_attack_records(read_table(spark, root, WEB_REQUESTS)),
        login_brute_force_records(spark, root),
        ids_attack_records(spark, root),
        labelled_attack_records(spark, root))


def serving_records(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse attack rows shaped for the serving table."""
    return records.serving_records(read_table(spark, root, ATTACK_LIST))


def serving_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Brute-force records for the serving table, coordinates as float, NULL as 0.0."""
    recs = records.serving_records(login_brute_force_records(spark, root))
    return records.fill_coordinates(recs)


def unmatched_ids_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert keys the taxonomy cannot resolve, with alert counts."""
    return enrich.unmatched_alerts(read_table(spark, root, IDS_ALERTS),
                                   read_table(spark, root, IDS_TAXONOMY))


def taxonomy_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Taxonomy keys listed more than once."""
    return enrich.duplicate_keys(read_table(spark, root, IDS_TAXONOMY))


def brute_force_by_target(spark: SparkSession, root: str) -> DataFrame:
    """Offline brute-force detections per targeted host."""
    recs = bruteforce.brute_force_offline(read_table(spark, root, LOGIN_EVENTS))
    return bruteforce.brute_force_by_target(recs)


def ids_unmatched_by_day(spark: SparkSession, root: str) -> DataFrame:
    """IDS alerts per day, and how many of them the taxonomy cannot resolve."""
    return enrich.unmatched_by_day(read_table(spark, root, IDS_ALERTS),
                                   read_table(spark, root, IDS_TAXONOMY))


def brute_force_near_misses(spark: SparkSession, root: str) -> DataFrame:
    """Login bursts within one minute that the exact-time brute-force rule misses."""
    return bruteforce.near_misses(read_table(spark, root, LOGIN_EVENTS))


# ---- reference SQL (DuckDB) ---------------------------------------------

_IDS_COLS = ", ".join(f"a.{c}" for c in enrich.IDS_COLUMNS)
ENRICH_IDS_ALERTS_SQL = f"""
SELECT {_IDS_COLS}, t.id, t.catdesc, t.subdesc
FROM ids_alerts a LEFT JOIN ids_taxonomy t
  ON a.category = t.category AND a.subCategory = t.subcategory"""


def _alert_record_sql(src: str, attack_type: str) -> str:
    return f"""
SELECT '0' AS id, {duck_time('attack_time')} AS attack_time, dst_ip, src_ip,
  {attack_type} AS attack_type, src_country_code, src_country, src_city, dst_country_code,
  dst_country, dst_city, src_latitude, src_longitude, dst_latitude, dst_longitude,
  {duck_time('end_time')} AS end_time, '0' AS asset_id, asset_name, '0' AS alert_level,
  year, month, day, hour
FROM ({src})"""


IDS_ATTACK_RECORDS_SQL = _alert_record_sql(ENRICH_IDS_ALERTS_SQL, "subdesc")
LABELLED_ATTACK_RECORDS_SQL = _alert_record_sql("SELECT * FROM labelled_alerts", "attack_type")

_OFFLINE_KEYS = ", ".join(bruteforce.OFFLINE_KEYS)
_STREAM_KEYS = ", ".join(bruteforce.STREAM_KEYS)


def _login_record_sql(keys: str, parts: bool) -> str:
    tail = ", year, month, day, hour" if parts else ""
    return f"""
SELECT '0' AS id, {duck_time('collecttime')} AS attack_time, destip AS dst_ip, srcip AS src_ip,
  'brute_force' AS attack_type, srccountrycode AS src_country_code, srccountry AS src_country,
  srccity AS src_city, destcountrycode AS dst_country_code, destcountry AS dst_country,
  destcity AS dst_city, srclatitude AS src_latitude, srclongitude AS src_longitude,
  destlatitude AS dst_latitude, destlongitude AS dst_longitude,
  {duck_time('collecttime')} AS end_time, '0' AS asset_id, 'name' AS asset_name,
  '0' AS alert_level{tail}
FROM (SELECT {keys} FROM login_events GROUP BY ALL HAVING count(*) > 2)"""


LOGIN_BRUTE_FORCE_RECORDS_SQL = _login_record_sql(_STREAM_KEYS, True)
OFFLINE_BRUTE_FORCE_SQL = _login_record_sql(_OFFLINE_KEYS, False)

SERVING_RECORDS_SQL = """
SELECT '0' AS id, attack_time, dst_ip, src_ip, attack_type, src_country_code, src_country,
  src_city, dst_country_code, dst_country, dst_city, src_latitude, src_longitude, dst_latitude,
  dst_longitude, end_time, asset_id, asset_name, alert_level
FROM attack_list"""

_FLOAT = "coalesce({c}, 0.0)::FLOAT AS {c}"
SERVING_COORDINATES_SQL = f"""
SELECT '0' AS id, attack_time, dst_ip, src_ip, attack_type, src_country_code, src_country,
  src_city, dst_country_code, dst_country, dst_city,
  {', '.join(_FLOAT.format(c=c) for c in ('src_latitude', 'src_longitude', 'dst_latitude', 'dst_longitude'))},
  end_time, asset_id, asset_name, alert_level
FROM ({LOGIN_BRUTE_FORCE_RECORDS_SQL})"""

UNMATCHED_IDS_ALERTS_SQL = """
SELECT a.category, a.subCategory, count(*)::BIGINT AS alerts
FROM ids_alerts a
WHERE NOT EXISTS (SELECT 1 FROM ids_taxonomy t
                  WHERE t.category = a.category AND t.subcategory = a.subCategory)
GROUP BY a.category, a.subCategory"""

TAXONOMY_DUPLICATE_KEYS_SQL = """
SELECT category, subcategory, count(*)::BIGINT AS listings,
  count(DISTINCT subdesc)::BIGINT AS subdescs
FROM ids_taxonomy GROUP BY category, subcategory HAVING count(*) > 1"""

BRUTE_FORCE_BY_TARGET_SQL = f"""
SELECT dst_ip, count(*)::BIGINT AS records, count(DISTINCT src_ip)::BIGINT AS sources
FROM ({OFFLINE_BRUTE_FORCE_SQL}) GROUP BY dst_ip"""


def _all_records_sql() -> str:
    from .detection import WEB_ATTACK_RECORDS_SQL
    return " UNION ALL ".join(f"({q})" for q in (
        WEB_ATTACK_RECORDS_SQL, LOGIN_BRUTE_FORCE_RECORDS_SQL, IDS_ATTACK_RECORDS_SQL,
        LABELLED_ATTACK_RECORDS_SQL))


ALL_ATTACK_RECORDS_SQL = _all_records_sql()

_ATTEMPT_KEYS = ", ".join(bruteforce.ATTEMPT_KEYS)
BRUTE_FORCE_NEAR_MISSES_SQL = f"""
WITH s AS (
  SELECT {_ATTEMPT_KEYS}, epoch({duck_time('collecttime')})::BIGINT AS second, collecttime,
         count(*) AS n
  FROM login_events WHERE {duck_time('collecttime')} IS NOT NULL
  GROUP BY ALL),
m AS (
  SELECT {_ATTEMPT_KEYS}, date_trunc('minute', make_timestamp(second * 1000000)) AS minute,
         {{'attempts': sum(n) OVER w, 'seconds': count(*) OVER w}} AS burst, max(n) OVER w AS peak
  FROM s WINDOW w AS (PARTITION BY {_ATTEMPT_KEYS} ORDER BY second
                      RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING)),
b AS (
  SELECT {_ATTEMPT_KEYS}, minute, max(burst) AS burst FROM m
  WHERE burst.attempts > 2 AND peak <= 2 GROUP BY ALL)
SELECT srcip AS src_ip, destip AS dst_ip, loginresult, minute, burst.attempts::BIGINT AS attempts,
       burst.seconds::BIGINT AS distinct_seconds
FROM b"""

IDS_UNMATCHED_BY_DAY_SQL = f"""
SELECT {duck_time('attack_time')}::DATE AS day, count(*)::BIGINT AS alerts,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ids_taxonomy t
                   WHERE t.category = a.category AND t.subcategory = a.subCategory))::BIGINT AS unmatched
FROM ids_alerts a GROUP BY 1"""
