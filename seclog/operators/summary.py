"""Event counts per hour, kept so that reports need not read all events again.

A summary has two tables that are always added to together: the events themselves, in a
folder for each day and ordered by time, and their number for each hour, attack type and
destination country. A trailing horizon adds up the counts of whole hours, and reads
single events only in the hour that its lower edge cuts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import utc_date
from ..sinks.batches import BatchTable
from .reports import EVENT_COLUMNS, HORIZONS

GROUP = ["attack_type", "country_code", "country_name"]
_TEXT = [T.StructField(c, T.StringType()) for c in GROUP]
EVENTS = T.StructType([*_TEXT, T.StructField("event_time", T.TimestampType()), T.StructField("event_day", T.DateType())])
#: ``hour`` counts hours since 1970 in UTC; NULL holds the events without a valid time.
HOURS = T.StructType([*_TEXT, T.StructField("hour", T.LongType()), T.StructField("events", T.LongType())])
SECONDS = {"minute": 60, "hour": 3600, "day": 86400}


def _hour() -> Column:
    return F.floor(F.unix_seconds("event_time") / 3600)


def _seconds(span: str) -> int:
    number, unit = span.split()
    return int(number) * SECONDS[unit.rstrip("s")]


class EventSummary:
    """The summary stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        published = f"{path}/published"
        self.events = BatchTable(spark, f"{path}/events", EVENTS, ["event_day"], published)
        self.hours = BatchTable(spark, f"{path}/hours", HOURS, published=published)

    def add(self, events: DataFrame, batch: str) -> None:
        """Add a batch of report events; one that was added before changes nothing."""
        if self.events.published(batch):
            return
        rows = events.select(*EVENT_COLUMNS, utc_date("event_time").alias("event_day")).hint("rebalance", "event_day")
        self.events.write(rows.sortWithinPartitions("event_day", "event_time"), batch)
        counts = self.events.stored_rows({batch}).groupBy(*GROUP, _hour().alias("hour")).agg(F.count("*").alias("events"))
        self.hours.write(counts.coalesce(1), batch)
        self.events.publish(batch)

    def horizon_counts(self, as_of: str | None) -> DataFrame:
        """Events per type and destination country over the trailing horizons that end at ``as_of`` (UTC text).

        The result is that of :func:`seclog.operators.reports.horizon_counts` over all events.
        """
        end = as_of and int(dt.datetime.fromisoformat(f"{as_of}+00:00").timestamp())
        edges = {name: end - _seconds(span) for name, span in HORIZONS} if as_of else {}
        whole = self.hours.read().select(*GROUP, F.when(F.col("hour").isNotNull(), F.col("events")).otherwise(0).alias("history_count"), *(
            F.when(F.col("hour") > edges[name] // 3600, F.col("events")).otherwise(0).alias(name) if edges else F.lit(0).alias(name)
            for name, _ in HORIZONS))
        parts = whole
        if edges:
            time = F.col("event_time")
            at = lambda seconds: F.timestamp_seconds(F.lit(seconds))
            cut = {name: (time > at(edge)) & (time < at(edge // 3600 * 3600 + 3600)) for name, edge in edges.items()}
            within = F.lit(False)
            for condition in cut.values():
                within |= condition
            days = {dt.datetime.fromtimestamp(edge, dt.timezone.utc).date() for edge in edges.values()}
            single = self.events.read().where(F.col("event_day").isin(*days)).where(within)
            parts = whole.unionByName(single.select(*GROUP, F.lit(0).alias("history_count"), *(
                F.when(cut[name], 1).otherwise(0).alias(name) for name, _ in HORIZONS)))
        return parts.groupBy(*GROUP).agg(*(F.sum(name).cast("long").alias(name) for name in [*(n for n, _ in HORIZONS), "history_count"]))


def daily_type_counts(events: DataFrame) -> DataFrame:
    """Events of each type and UTC day: all, and those of the day's last hour and last five minutes."""
    second = F.pmod(F.unix_seconds("event_time"), F.lit(86400))
    return (events.where("event_time is not null").groupBy("attack_type", utc_date("event_time").alias("day"))
            .agg(F.count_if(second >= 86400 - 300).alias("current_count"),
                 F.count_if(second >= 86400 - 3600).alias("last_hour_count"), F.count("*").alias("events")))


def type_history(daily: DataFrame) -> DataFrame:
    """The attack type report as of the last second of every day that has an event.

    ``daily`` is stored output of :func:`daily_type_counts`, which is enough: at that time the
    horizons of a day and more end at midnight, and the shorter ones lie within the day. Each type
    has a row for every such day from its first event on.
    """
    last = daily.agg(F.max("day")).scalar()
    nothing = (F.lit(0).cast("long").alias(c) for c in ("current_count", "last_hour_count", "events"))
    every_day = (daily.groupBy("attack_type").agg(F.min("day").alias("first"))
                 .select("attack_type", F.explode(F.sequence("first", last)).alias("day"), *nothing))
    filled = (daily.unionByName(every_day).groupBy("attack_type", "day")
              .agg(*(F.sum(c).alias(c) for c in ("current_count", "last_hour_count", "events"))))
    of_type = Window.partitionBy("attack_type").orderBy("day")
    total = lambda first: F.sum("events").over(of_type.rowsBetween(first, 0))
    reports = filled.select(
        "day", F.timestamp_seconds(F.unix_date("day").cast("long") * 86400 + 86399).alias("as_of"), "attack_type",
        "current_count", "last_hour_count", F.col("events").alias("last_24hour_count"), total(-6).alias("last_7days_count"),
        total(-29).alias("last_month_count"), total(Window.unboundedPreceding).alias("history_count"))
    return reports.join(daily.select("day").distinct(), "day", "left_semi")
