"""Reports from stored counts instead of all events, and unusual counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import anomalies, reports, summary
from ..schemas import METRICS
from ..session import run_dir
from .forecasting import hour_metrics
from .reporting import EVENTS_SQL, _horizons_sql, default_as_of, report_events


def summary_horizon_counts(spark: SparkSession, root: str, as_of=None, location: str | None = None) -> DataFrame:
    """Events per type and destination country over the trailing horizons, from an event summary.

    The events of the tables are added to the summary at ``location`` once; later reports read
    its hourly counts and the few hours that the horizons cut.
    """
    counts = summary.EventSummary(spark, location or run_dir(spark, "event-summary"))
    counts.add(report_events(spark, root), "history")
    return counts.horizon_counts(reports.resolve_as_of(spark, as_of if as_of is not None else default_as_of(spark, root)))


def report_history(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The attack type report as it stood at the end of every past day.

    The reports are kept in a warehouse table with a folder for each day, which refreshing
    the current report leaves alone.
    """
    location = location or run_dir(spark, "report-history")
    summary.daily_type_counts(report_events(spark, root)).write.mode("overwrite").parquet(f"{location}/type_counts")
    history = summary.type_history(spark.read.parquet(f"{location}/type_counts"))
    (history.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(f"{location}/type_reports"))
    return spark.read.schema(history.schema).parquet(f"{location}/type_reports").drop("day")


def unusual_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which a business system's counters were far from what is usual for that hour of the week."""
    return anomalies.unusual_hours(hour_metrics(spark, root))


UNUSUAL_HOURS_SQL = f"""
WITH v AS (UNPIVOT (SELECT business_sys, time_hour, {', '.join(METRICS)} FROM hour_metrics)
           ON {', '.join(METRICS)} INTO NAME metric VALUE value),
e AS (SELECT *, median(value) OVER w AS expected, count(*) OVER w AS n FROM v
      WINDOW w AS (PARTITION BY business_sys, metric, dayofweek(time_hour), hour(time_hour))),
d AS (SELECT *, median(abs(value - expected)) OVER (PARTITION BY business_sys, metric, dayofweek(time_hour), hour(time_hour)) AS deviation FROM e)
SELECT business_sys, metric, time_hour, value, expected, deviation FROM d
WHERE n >= 4 AND abs(value - expected) > 5 * greatest(deviation, 1)"""

REPORT_HISTORY_SQL = f"""
WITH e AS (SELECT * FROM ({EVENTS_SQL}) WHERE event_time IS NOT NULL),
d AS (SELECT DISTINCT date_trunc('day', event_time) + INTERVAL 1 DAY - INTERVAL 1 SECOND AS as_of FROM e)
SELECT as_of::TIMESTAMP AS as_of, attack_type, {_horizons_sql('as_of')}
FROM d JOIN e ON event_time <= as_of GROUP BY as_of, attack_type"""
