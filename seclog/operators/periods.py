"""Period values from producer time parts and from event-time text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import (day_from_parts, hour_from_parts, parse_event_time, utc_date,
                               utc_hour, utc_hour_label)
from ..schemas import TIME_PARTS


def periods_from_parts(df: DataFrame) -> DataFrame:
    """``time_hour`` and ``time_day`` built from the year, month, day and hour fields."""
    return df.select(*TIME_PARTS,
                     hour_from_parts(*TIME_PARTS).alias("time_hour"),
                     day_from_parts("year", "month", "day").alias("time_day"))


def periods_from_time(df: DataFrame, col: str = "attack_time") -> DataFrame:
    """Parsed event time, its UTC day and its ``yyyy-MM-dd HH:00`` hour label."""
    t = parse_event_time(col)
    return df.select(F.col(col), t.alias("event_time"), utc_date(t).alias("event_day"),
                     utc_hour_label(t).alias("hour_label"))


def hourly_counts(attacks: DataFrame) -> DataFrame:
    """Records per (year, month, day, hour) field values, with the hour they name."""
    return (attacks.groupBy(*TIME_PARTS).agg(F.count(F.lit(1)).alias("hourcount"))
            .select(*TIME_PARTS, hour_from_parts(*TIME_PARTS).alias("time_hour"), "hourcount"))


def daily_counts(attacks: DataFrame) -> DataFrame:
    """Records per (year, month, day) field values, whatever their hour."""
    parts = ["year", "month", "day"]
    return (attacks.groupBy(*parts).agg(F.count(F.lit(1)).alias("count"))
            .select(*parts, day_from_parts(*parts).alias("time_day"), "count"))


def daily_from_hourly(hourly: DataFrame) -> DataFrame:
    """Roll :func:`hourly_counts` up to days (the same result as :func:`daily_counts`)."""
    parts = ["year", "month", "day"]
    return (hourly.groupBy(*parts).agg(F.sum("hourcount").alias("count"))
            .select(*parts, day_from_parts(*parts).alias("time_day"), "count"))


def part_mismatches(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per source, rows whose producer time parts disagree with the event time.

    ``sources`` maps a source name to (table, time column). The sources are
    unioned into one narrow projection and counted in one aggregation.
    """
    def one(name: str, df: DataFrame, col: str) -> DataFrame:
        t = parse_event_time(col)
        d = utc_date(t)
        any_null = reduce(lambda a, b: a | b, [F.col(p).isNull() for p in TIME_PARTS])
        differs = ((F.year(d) != F.col("year")) | (F.month(d) != F.col("month"))
                   | (F.dayofmonth(d) != F.col("day")) | (utc_hour(t) != F.col("hour")))
        return df.select(F.lit(name).alias("source"),
                         t.isNull().alias("_bad"), any_null.alias("_null"),
                         (t.isNotNull() & ~any_null & differs).alias("_mis"))

    rows = reduce(lambda a, b: a.unionByName(b),
                  [one(n, df, c) for n, (df, c) in sources.items()])
    return rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_bad").alias("invalid_time"),
        F.count_if("_null").alias("null_parts"), F.count_if("_mis").alias("mismatched"))
