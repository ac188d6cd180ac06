"""Report jobs over the warehouse attack table and batch-detected web attacks.

Jobs with an ``as_of`` parameter count trailing horizons ending at that time.
When it is not given, the report time is the latest valid event time found in
the job's source tables, computed as a scalar subquery over just their time
columns (so the classifier is not run twice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.signatures import BATCH_ORDER, classify_sql
from ..functions.times import duck_time, parse_event_time
from ..operators import periods, ranking, records, reports, sketches
from ..tables import (ATTACK_LIST, IDS_ALERTS, LABELLED_ALERTS, LOGIN_EVENTS, WEB_REQUESTS,
                      read_table)


def _attacks(spark, root) -> DataFrame:
    return read_table(spark, root, ATTACK_LIST)


def _web(spark, root) -> DataFrame:
    return read_table(spark, root, WEB_REQUESTS)


def _times(df: DataFrame, col: str) -> DataFrame:
    return df.select(parse_event_time(col).alias("t"))


def default_as_of(spark: SparkSession, root: str, attacks: bool = True, web: bool = True) -> str | None:
    """Latest valid event time of the attack table and/or the web requests,
    evaluated once (a scan of the time columns only) into UTC text."""
    parts = []
    if attacks:
        parts.append(_times(_attacks(spark, root), "attack_time"))
    if web:
        parts.append(_times(_web(spark, root), "collecttime"))
    return reports.resolve_as_of(spark, reports.latest_event_time(*parts))


def _events(spark, root) -> DataFrame:
    """Events for the aggregating reports: unlabelled web requests are flagged
    and dropped after aggregation, so each request is classified once."""
    return reports.report_events(_attacks(spark, root), web=reports.web_events(_web(spark, root)))


def report_events(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse attacks plus batch-detected web attacks, one row per event."""
    return reports.report_events(_attacks(spark, root),
                                 records.web_attack_extract(_web(spark, root)))


def horizon_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Events per (type, destination country) over six trailing horizons."""
    a = as_of if as_of is not None else default_as_of(spark, root)
    return reports.horizon_counts(_events(spark, root), a)


def web_attack_horizons(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Web attacks per family over the last 5 minutes, hour, day, week, month and ever."""
    a = as_of if as_of is not None else default_as_of(spark, root, attacks=False)
    return reports.type_horizons(reports.web_events(_web(spark, root)), a)


def geo_distribution(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Events per destination country over the last day, week and 30 days."""
    a = as_of if as_of is not None else default_as_of(spark, root)
    return reports.geo_distribution(_events(spark, root), a)


def attack_type_stats(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Warehouse attacks per type over six trailing horizons."""
    a = as_of if as_of is not None else default_as_of(spark, root, web=False)
    return reports.type_stats(reports.report_events(_attacks(spark, root)), a)


def daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Events per calendar day over all history (daily statistics table)."""
    return reports.daily_report(_events(spark, root))


def hourly_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Events per hour over the last 24 hours (hourly statistics table)."""
    a = as_of if as_of is not None else default_as_of(spark, root)
    # Requests outside the report's hours are dropped before they are classified.
    cutoff = reports.as_of_column(a) - F.expr("INTERVAL 24 HOURS")
    web = _web(spark, root).filter(parse_event_time("collecttime") > cutoff)
    return reports.hourly_report(
        reports.report_events(_attacks(spark, root), web=reports.web_events(web)), a)


def geo_week_over_week(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Events per destination country in the last seven days against the seven before."""
    a = reports.as_of_column(as_of if as_of is not None else default_as_of(spark, root))
    since = a - F.expr("INTERVAL 14 DAYS")
    web = _web(spark, root).filter(parse_event_time("collecttime") > since)
    return reports.geo_weeks(
        reports.report_events(_attacks(spark, root), web=reports.web_events(web)), a)


def daily_attacks_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Events per (day, attack type)."""
    return reports.daily_by_type(_events(spark, root))


def attacks_by_source_country_day(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse attacks per (day, source country code)."""
    return reports.by_source_country_day(_attacks(spark, root))


def hourly_attack_counts(spark: SparkSession, root: str) -> DataFrame:
    """Attack records per producer hour."""
    return periods.hourly_counts(_attacks(spark, root))


def daily_attack_counts(spark: SparkSession, root: str) -> DataFrame:
    """Attack records per producer day."""
    return periods.daily_counts(_attacks(spark, root))


def periods_from_parts(spark: SparkSession, root: str) -> DataFrame:
    """Hour and day values built from each attack's producer time fields."""
    return periods.periods_from_parts(_attacks(spark, root))


def periods_from_time(spark: SparkSession, root: str) -> DataFrame:
    """Parsed time, day and hour label of each attack's event-time text."""
    return periods.periods_from_time(_attacks(spark, root))


def time_part_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, rows whose producer time fields disagree with their event time."""
    return periods.part_mismatches({
        "web_requests": (_web(spark, root), "collecttime"),
        "login_events": (read_table(spark, root, LOGIN_EVENTS), "collecttime"),
        "ids_alerts": (read_table(spark, root, IDS_ALERTS), "attack_time"),
        "labelled_alerts": (read_table(spark, root, LABELLED_ALERTS), "attack_time"),
        "attack_list": (_attacks(spark, root), "attack_time"),
    })


def top_attacking_sources(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten source addresses with the most warehouse attack records."""
    return ranking.top_sources(_attacks(spark, root), n)


def approx_distinct_sources_by_type_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct source addresses per (attack type, day)."""
    return sketches.distinct_sources_by_type_day(_attacks(spark, root))


def approx_heavy_hitter_sources(spark: SparkSession, root: str) -> DataFrame:
    """Source addresses sending at least 1% of web requests, by a bounded-memory sketch."""
    return sketches.heavy_hitters(_web(spark, root), "srcip")


# ---- reference SQL (DuckDB) ---------------------------------------------

_BATCH_LABEL = classify_sql("requestpage", BATCH_ORDER, "duckdb")
EVENTS_SQL = f"""
SELECT attack_type, {duck_time('attack_time')} AS event_time, dst_country_code AS country_code,
  dst_country AS country_name FROM attack_list
UNION ALL
SELECT label, {duck_time('collecttime')}, destcountrycode, destcountry
FROM (SELECT *, {_BATCH_LABEL} AS label FROM web_requests) WHERE label <> 'Nothing'"""
REPORT_EVENTS_SQL = EVENTS_SQL

_AS_OF_BOTH = (f"(SELECT max(t) FROM (SELECT {duck_time('attack_time')} AS t FROM attack_list "
               f"UNION ALL SELECT {duck_time('collecttime')} FROM web_requests))")
_AS_OF_WEB = f"(SELECT max({duck_time('collecttime')}) FROM web_requests)"
_AS_OF_ATTACKS = f"(SELECT max({duck_time('attack_time')}) FROM attack_list)"


def _horizons_sql(a: str) -> str:
    spans = ["5 MINUTE", "1 HOUR", "24 HOUR", "7 DAY", "30 DAY"]
    names = ["current_count", "last_hour_count", "last_24hour_count", "last_7days_count",
             "last_month_count"]
    return ", ".join(f"count(*) FILTER (WHERE event_time > {a} - INTERVAL {s})::BIGINT AS {n}"
                     for s, n in zip(spans, names)) + ", count(event_time)::BIGINT AS history_count"


HORIZON_COUNTS_SQL = f"""
SELECT attack_type, country_code, country_name, {_horizons_sql(_AS_OF_BOTH)}
FROM ({EVENTS_SQL}) GROUP BY attack_type, country_code, country_name"""

WEB_ATTACK_HORIZONS_SQL = f"""
SELECT label AS attack_type, {_horizons_sql(_AS_OF_WEB)}
FROM (SELECT {_BATCH_LABEL} AS label, {duck_time('collecttime')} AS event_time FROM web_requests)
WHERE label <> 'Nothing' GROUP BY label"""

GEO_DISTRIBUTION_SQL = f"""
SELECT epoch({_AS_OF_BOTH})::BIGINT::VARCHAR AS id, country_code, country_name,
  count(*) FILTER (WHERE event_time > {_AS_OF_BOTH} - INTERVAL 24 HOUR)::BIGINT AS "24hours_count",
  count(*) FILTER (WHERE event_time > {_AS_OF_BOTH} - INTERVAL 7 DAY)::BIGINT AS "7days_count",
  count(*) FILTER (WHERE event_time > {_AS_OF_BOTH} - INTERVAL 30 DAY)::BIGINT AS "30day_count"
FROM ({EVENTS_SQL}) GROUP BY country_code, country_name"""

ATTACK_TYPE_STATS_SQL = f"""
SELECT epoch({_AS_OF_ATTACKS})::BIGINT::VARCHAR AS id, attack_type, {_horizons_sql(_AS_OF_ATTACKS)},
  '0' AS cp1, '0' AS cp2, '0' AS cp3
FROM (SELECT attack_type, {duck_time('attack_time')} AS event_time FROM attack_list)
GROUP BY attack_type"""

_ZERO_METRICS = ("0::BIGINT AS vulnerability_count, 0::BIGINT AS weak_password, "
                 "0::BIGINT AS none_compliance, {n} AS mal_operation, {n} AS attack, "
                 "0::BIGINT AS abnormal_volume, 0::BIGINT AS ddos_volume, "
                 "0::BIGINT AS business_volume, 0::BIGINT AS log_count, 0::BIGINT AS stringel_count")

DAILY_REPORT_SQL = f"""
SELECT time_day, {_ZERO_METRICS.format(n='n')}
FROM (SELECT event_time::DATE AS time_day, count(event_time)::BIGINT AS n
      FROM ({EVENTS_SQL}) GROUP BY 1)"""

HOURLY_REPORT_SQL = f"""
SELECT time_hour, {_ZERO_METRICS.format(n='n')}
FROM (SELECT strftime(event_time, '%Y-%m-%d %H:00') AS time_hour, count(*)::BIGINT AS n
      FROM ({EVENTS_SQL}) WHERE event_time > {_AS_OF_BOTH} - INTERVAL 24 HOUR GROUP BY 1)"""

GEO_WEEK_OVER_WEEK_SQL = f"""
SELECT country_code, country_name, last_7days_count, previous_7days_count,
  last_7days_count - previous_7days_count AS change
FROM (SELECT country_code, country_name,
        count(*) FILTER (WHERE event_time > {_AS_OF_BOTH} - INTERVAL 7 DAY)::BIGINT AS last_7days_count,
        count(*) FILTER (WHERE event_time <= {_AS_OF_BOTH} - INTERVAL 7 DAY)::BIGINT AS previous_7days_count
      FROM ({EVENTS_SQL})
      WHERE event_time > {_AS_OF_BOTH} - INTERVAL 14 DAY AND event_time <= {_AS_OF_BOTH}
      GROUP BY country_code, country_name)"""

DAILY_ATTACKS_BY_TYPE_SQL = f"""
SELECT event_time::DATE AS day, attack_type, count(*)::BIGINT AS attacks
FROM ({EVENTS_SQL}) WHERE event_time IS NOT NULL GROUP BY 1, 2"""

ATTACKS_BY_SOURCE_COUNTRY_DAY_SQL = f"""
SELECT {duck_time('attack_time')}::DATE AS day, src_country_code, count(*)::BIGINT AS attacks
FROM attack_list GROUP BY 1, 2"""

_HOUR = ("CASE WHEN hour BETWEEN 0 AND 23 THEN try_cast(printf('%04d-%02d-%02d %02d:00:00', "
         "year, month, day, hour) AS TIMESTAMP) END")
_DAY = "try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE)"

HOURLY_ATTACK_COUNTS_SQL = f"""
SELECT year, month, day, hour,
  CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day >= 1 THEN {_HOUR} END AS time_hour,
  count(*)::BIGINT AS hourcount
FROM attack_list GROUP BY year, month, day, hour"""

DAILY_ATTACK_COUNTS_SQL = f"""
SELECT year, month, day,
  CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day >= 1 THEN {_DAY} END AS time_day,
  count(*)::BIGINT AS count
FROM attack_list GROUP BY year, month, day"""

PERIODS_FROM_PARTS_SQL = f"""
SELECT year, month, day, hour,
  CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day >= 1 THEN {_HOUR} END AS time_hour,
  CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day >= 1 THEN {_DAY} END AS time_day
FROM attack_list"""

PERIODS_FROM_TIME_SQL = f"""
SELECT attack_time, t AS event_time, t::DATE AS event_day, strftime(t, '%Y-%m-%d %H:00') AS hour_label
FROM (SELECT attack_time, {duck_time('attack_time')} AS t FROM attack_list)"""


def _mismatch_sql(name: str, table: str, col: str) -> str:
    t = duck_time(col)
    nul = "(year IS NULL OR month IS NULL OR day IS NULL OR hour IS NULL)"
    return f"""
SELECT '{name}' AS source, count(*)::BIGINT AS rows, count(*) FILTER (WHERE {t} IS NULL)::BIGINT AS invalid_time,
  count(*) FILTER (WHERE {nul})::BIGINT AS null_parts,
  count(*) FILTER (WHERE {t} IS NOT NULL AND NOT {nul} AND (year(({t})) <> year
           OR month(({t})) <> month OR day(({t})) <> day OR hour(({t})) <> hour))::BIGINT AS mismatched
FROM {table}"""


TIME_PART_MISMATCHES_SQL = " UNION ALL ".join(_mismatch_sql(*a) for a in [
    ("web_requests", "web_requests", "collecttime"),
    ("login_events", "login_events", "collecttime"),
    ("ids_alerts", "ids_alerts", "attack_time"),
    ("labelled_alerts", "labelled_alerts", "attack_time"),
    ("attack_list", "attack_list", "attack_time")])

TOP_ATTACKING_SOURCES_SQL = """
SELECT row_number() OVER (ORDER BY attacks DESC, src_ip ASC)::INT AS rank, src_ip, attacks
FROM (SELECT src_ip, count(*)::BIGINT AS attacks FROM attack_list WHERE src_ip IS NOT NULL
      GROUP BY src_ip ORDER BY attacks DESC, src_ip ASC LIMIT 10)"""
