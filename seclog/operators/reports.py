"""Trailing-horizon, geography, type, daily and hourly attack reports.

All reports read one event list ``(attack_type, event_time, country_code,
country_name)``. Every horizon count of a report comes out of a single
conditional aggregate (one scan, one partial/final hash aggregation), rather
than one branch per horizon and source. Horizons are nested, with a strict
lower bound ``event_time > as_of - horizon`` and no upper bound, so
future-dated events count in every horizon.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.signatures import BATCH_ORDER, NOTHING, classify
from ..functions.times import parse_event_time, utc_date, utc_hour_label, utc_text
from ..schemas import METRICS

# Report column -> trailing horizon, narrowest first.
HORIZONS = [
    ("current_count", "5 minutes"),
    ("last_hour_count", "1 hour"),
    ("last_24hour_count", "24 hours"),
    ("last_7days_count", "7 days"),
    ("last_month_count", "30 days"),
]
GEO_HORIZONS = [("24hours_count", "24 hours"), ("7days_count", "7 days"),
                ("30day_count", "30 days")]
EVENT_COLUMNS = ["attack_type", "event_time", "country_code", "country_name"]
# Flag on web events that no signature family matched; see web_events().
UNLABELLED = "_unlabelled"


def _interval(text: str) -> Column:
    n, unit = text.split()
    return F.expr(f"INTERVAL {int(n)} {unit.rstrip('s').upper()}")


def as_of_column(as_of) -> Column:
    """Report time as a UTC timestamp column.

    Accepts a Column (e.g. a scalar subquery), ``yyyy-MM-dd HH:mm:ss`` text
    read as UTC, or a ``datetime`` (naive ones are taken as UTC).
    """
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, _dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
    if as_of is None:
        return F.lit(None).cast("timestamp")
    _dt.datetime.strptime(str(as_of), "%Y-%m-%d %H:%M:%S")  # raises ValueError for any other text
    return parse_event_time(F.lit(str(as_of)))


def event_time_of(df: DataFrame, col: str) -> Column:
    """Parse text times; keep columns that are already timestamps."""
    if isinstance(df.schema[col].dataType, StringType):
        return parse_event_time(col)
    return F.col(col).cast("timestamp")


def resolve_as_of(spark, as_of) -> str | None:
    """Evaluate a report time once (e.g. a scalar subquery) into UTC text, so
    every report of a run shares it and plans carry literal cut-offs."""
    return spark.range(1).select(utc_text(as_of_column(as_of))).first()[0]


def web_events(web: DataFrame, rules=None) -> DataFrame:
    """Every web request as a batch-order event, flagged when no family matched.

    Aggregating reports group on the flag and drop the flagged groups after
    aggregating, so the classifier runs once per request and unlabelled
    requests collapse into a few partial rows before the shuffle.
    """
    labelled = web.select(classify("requestpage", BATCH_ORDER, rules).alias("attack_type"),
                          "collecttime", F.col("destcountrycode").alias("country_code"),
                          F.col("destcountry").alias("country_name"))
    unlabelled = F.col("attack_type") == NOTHING
    # Only labelled requests need their time parsed.
    return labelled.select(
        "attack_type", F.when(~unlabelled, parse_event_time("collecttime")).alias("event_time"),
        "country_code", "country_name", unlabelled.alias(UNLABELLED))


def report_events(attacks: DataFrame | None, web_extract: DataFrame | None = None,
                  web: DataFrame | None = None) -> DataFrame:
    """Bag union of warehouse attacks and batch-detected web attacks as events.

    Pass either ``web_extract`` (already filtered to detected attacks) or
    ``web``, the flagged output of :func:`web_events`, which only the report
    aggregations below accept.
    """
    parts = []
    if attacks is not None:
        parts.append(attacks.select(
            F.col("attack_type").cast("string").alias("attack_type"),
            event_time_of(attacks, "attack_time").alias("event_time"),
            F.col("dst_country_code").alias("country_code"),
            F.col("dst_country").alias("country_name")))
    if web_extract is not None:
        parts.append(web_extract.select(
            "attack_type", event_time_of(web_extract, "collecttime").alias("event_time"),
            "country_code", "country_name"))
    if web is not None:
        parts = [p.withColumn(UNLABELLED, F.lit(False)) for p in parts] + [web]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _aggregate(events: DataFrame, keys: list, *aggs) -> DataFrame:
    """Group and aggregate; flagged (unlabelled) web events are dropped after
    the aggregation."""
    if UNLABELLED not in events.columns:
        return events.groupBy(*keys).agg(*aggs)
    # The filter reads an aggregate (the flag is constant within its group),
    # so the optimizer cannot push it below the aggregation and re-run the
    # classifier in a scan filter.
    return (events.groupBy(*keys, UNLABELLED).agg(*aggs, F.max(UNLABELLED).alias("_drop"))
            .filter(~F.col("_drop")).drop(UNLABELLED, "_drop"))


def latest_event_time(*times: DataFrame) -> Column:
    """Default report time: the latest valid event time in the given
    single-column DataFrames, as a scalar subquery evaluated once."""
    union = times[0]
    for t in times[1:]:
        union = union.unionByName(t)
    return union.agg(F.max(union.columns[0])).scalar()


def _horizon_aggs(as_of: Column, horizons) -> list[Column]:
    t = F.col("event_time")
    return [F.count_if(t > as_of - _interval(span)).alias(name) for name, span in horizons]


def horizon_counts(events: DataFrame, as_of) -> DataFrame:
    """Counts per (type, destination country code, name) over six trailing horizons.

    NULL is a group value; a group whose times are all NULL appears with zeros.
    """
    a = as_of_column(as_of)
    return _aggregate(events, ["attack_type", "country_code", "country_name"],
                      *_horizon_aggs(a, HORIZONS), F.count("event_time").alias("history_count"))


def _run_id(as_of: Column) -> Column:
    return F.unix_seconds(as_of).cast("string")


def geo_distribution(events: DataFrame, as_of) -> DataFrame:
    """Events per destination country over the last day, week and thirty days."""
    a = as_of_column(as_of)
    agg = _aggregate(events, ["country_code", "country_name"], *_horizon_aggs(a, GEO_HORIZONS))
    return agg.select(_run_id(a).alias("id"), "country_code", "country_name",
                      *[n for n, _ in GEO_HORIZONS])


def geo_from_horizons(horizons: DataFrame, as_of) -> DataFrame:
    """The geography report rolled up from :func:`horizon_counts` output."""
    a = as_of_column(as_of)
    agg = horizons.groupBy("country_code", "country_name").agg(
        F.sum("last_24hour_count").alias("24hours_count"),
        F.sum("last_7days_count").alias("7days_count"),
        F.sum("last_month_count").alias("30day_count"))
    return agg.select(_run_id(a).alias("id"), "country_code", "country_name",
                      "24hours_count", "7days_count", "30day_count")


def _type_columns(a: Column) -> list:
    return ([_run_id(a).alias("id"), "attack_type"] + [n for n, _ in HORIZONS]
            + ["history_count"] + [F.lit("0").alias(c) for c in ("cp1", "cp2", "cp3")])


def type_stats(events: DataFrame, as_of) -> DataFrame:
    """Events per attack type over the six horizons; ``id`` is the report time
    in epoch seconds."""
    a = as_of_column(as_of)
    agg = _aggregate(events, ["attack_type"], *_horizon_aggs(a, HORIZONS),
                     F.count("event_time").alias("history_count"))
    return agg.select(*_type_columns(a))


def type_horizons(events: DataFrame, as_of) -> DataFrame:
    """Events per attack type over the six horizons, without report columns."""
    a = as_of_column(as_of)
    return _aggregate(events, ["attack_type"], *_horizon_aggs(a, HORIZONS),
                      F.count("event_time").alias("history_count"))


def type_from_horizons(horizons: DataFrame, as_of) -> DataFrame:
    """The type report rolled up from :func:`horizon_counts` output."""
    a = as_of_column(as_of)
    cols = [n for n, _ in HORIZONS] + ["history_count"]
    agg = horizons.groupBy("attack_type").agg(*[F.sum(c).alias(c) for c in cols])
    return agg.select(*_type_columns(a))


def _metric_row(period: Column, count: Column) -> list[Column]:
    cols = [period]
    for m in METRICS:
        cols.append((count if m in ("mal_operation", "attack") else F.lit(0).cast("bigint")).alias(m))
    return cols


def daily_report(events: DataFrame) -> DataFrame:
    """Events per UTC calendar day over all history. Events without a time
    form one extra row with a NULL day and zero counts."""
    agg = _aggregate(events, [utc_date("event_time").alias("time_day")],
                     F.count("event_time").alias("_n"))
    return agg.select(*_metric_row(F.col("time_day"), F.col("_n")))


def hourly_report(events: DataFrame, as_of) -> DataFrame:
    """Events per hour over the last 24 hours, labelled ``yyyy-MM-dd HH:00``."""
    a = as_of_column(as_of)
    recent = events.filter(F.col("event_time") > a - _interval("24 hours"))
    agg = _aggregate(recent, [utc_hour_label("event_time").alias("time_hour")],
                     F.count(F.lit(1)).alias("_n"))
    return agg.select(*_metric_row(F.col("time_hour"), F.col("_n")))


def daily_by_type(events: DataFrame) -> DataFrame:
    """Events per (UTC day, attack type); events without a time are left out."""
    return _aggregate(events.filter(F.col("event_time").isNotNull()),
                      [utc_date("event_time").alias("day"), "attack_type"],
                      F.count(F.lit(1)).alias("attacks"))


def by_source_country_day(attacks: DataFrame) -> DataFrame:
    """Warehouse attacks per (UTC day, source country code); a NULL day is a value."""
    return (attacks.groupBy(utc_date(event_time_of(attacks, "attack_time")).alias("day"),
                            "src_country_code")
            .agg(F.count(F.lit(1)).alias("attacks")))


def geo_weeks(events: DataFrame, as_of) -> DataFrame:
    """Events per destination country in the seven days up to ``as_of`` and in the
    seven days before, with the change. Countries without either are left out."""
    t, end = F.col("event_time"), as_of_column(as_of)
    week, fortnight = end - _interval("7 days"), end - _interval("14 days")
    counts = _aggregate(events, ["country_code", "country_name"],
                        F.count_if((t > week) & (t <= end)).alias("last_7days_count"),
                        F.count_if((t > fortnight) & (t <= week)).alias("previous_7days_count"))
    return (counts.where("last_7days_count > 0 or previous_7days_count > 0")
            .withColumn("change", F.col("last_7days_count") - F.col("previous_7days_count")))
