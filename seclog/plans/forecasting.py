"""Forecast jobs over the serving counter tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import ntz_to_utc
from ..operators import forecast
from ..schemas import METRICS
from ..session import run_dir
from ..sinks.serving import FileServingStore
from ..sources.files import scan_delimited, write_delimited
from ..tables import DAY_METRICS, HOUR_METRICS, read_table
from .warehouse import text_schema

KEYS = ["business_sys"]


def hour_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counters with ``time_hour`` as a UTC timestamp."""
    df = read_table(spark, root, HOUR_METRICS)
    return df.withColumn("time_hour", ntz_to_utc("time_hour"))


def day_metrics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DAY_METRICS)


def _one_metric(spark, root, metric: str) -> DataFrame:
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    return hour_metrics(spark, root).select(
        *KEYS, "time_hour", F.coalesce(F.col(metric), F.lit(0).cast("bigint")).alias("value"))


def growth_forecast(spark: SparkSession, root: str, metric: str = "attack") -> DataFrame:
    """Next-hour forecast of one metric for every business system."""
    return forecast.growth_forecast(_one_metric(spark, root, metric), KEYS, "time_hour")


def growth_forecast_compat(spark: SparkSession, root: str, metric: str = "attack") -> DataFrame:
    """As :func:`growth_forecast` with the original 32-bit rules and edge cases."""
    return forecast.growth_forecast(_one_metric(spark, root, metric), KEYS, "time_hour",
                                    compat=True)


def latest_two_points(spark: SparkSession, root: str) -> DataFrame:
    """The two latest hourly rows of every business system."""
    top = forecast.latest_points(hour_metrics(spark, root), KEYS, "time_hour", 2)
    return top.select(*KEYS, "time_hour", "pos", *METRICS)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Forecast error per business system and metric over the observed hours."""
    return forecast.backtest(hour_metrics(spark, root), KEYS, "time_hour")


def hourly_forecast(spark: SparkSession, root: str, serving=None) -> DataFrame:
    """Next-hour forecasts of all ten metrics, appended to the hourly prediction
    table of the serving store and read back from it."""
    serving = serving or FileServingStore(spark, run_dir(spark, "serving"))
    serving.append(forecast.metric_forecasts(hour_metrics(spark, root), KEYS, "time_hour"), "prediction_hourly_stat")
    return serving.read("prediction_hourly_stat")


def daily_forecast(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Next-day forecasts of all ten metrics, appended to the daily prediction
    table of the warehouse at ``location`` and read back from it."""
    path = f"{location or run_dir(spark, 'warehouse')}/prediction_dayly_stat"
    write_delimited(forecast.metric_forecasts(day_metrics(spark, root), KEYS, "time_day"), path, "append")
    return scan_delimited(spark, path, text_schema("prediction_dayly_stat"))


# ---- reference SQL (DuckDB) ---------------------------------------------

def _pairs_sql(table: str, time_col: str, metric_expr: str, extra_keys: str = "") -> str:
    keys = "business_sys" + extra_keys
    return f"""
WITH s AS (SELECT {keys}, {time_col} AS t, {metric_expr} AS v FROM {table}),
r AS (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY t DESC, v DESC) AS pos FROM s)
SELECT {keys}, max(t) FILTER (WHERE pos = 1) AS t, max(v) FILTER (WHERE pos = 1) AS c,
  max(v) FILTER (WHERE pos = 2) AS p
FROM r WHERE pos <= 2 GROUP BY ALL"""


_PREDICT = ("CASE WHEN p IS NOT NULL AND p <> 0 AND c <> 0 "
            "THEN trunc(c::DOUBLE * (1.0 + (c::DOUBLE - p) / p))::BIGINT ELSE c END")

GROWTH_FORECAST_SQL = f"""
SELECT business_sys, t AS time_hour, c AS real_count, {_PREDICT} AS predict_count
FROM ({_pairs_sql('hour_metrics', 'time_hour', 'coalesce(attack, 0)')})"""

GROWTH_FORECAST_COMPAT_SQL = f"""
SELECT business_sys,
  CASE WHEN p IS NOT NULL AND c = 0 THEN NULL ELSE t END AS time_hour,
  CASE WHEN p IS NOT NULL AND c = 0 THEN 0 ELSE c END AS real_count,
  CASE WHEN p IS NULL THEN c WHEN c = 0 THEN 0 WHEN p = 0 THEN 2147483647
       ELSE trunc(least(greatest(c::DOUBLE * (1.0 + (c::DOUBLE - p) / p), -2147483648.0),
                        2147483647.0))::BIGINT END AS predict_count
FROM ({_pairs_sql('hour_metrics', 'time_hour', 'coalesce(attack, 0)')})"""

_METRIC_LIST = ", ".join(METRICS)

LATEST_TWO_POINTS_SQL = f"""
SELECT business_sys, time_hour, pos::INT AS pos, {_METRIC_LIST}
FROM (SELECT *, row_number() OVER (PARTITION BY business_sys ORDER BY time_hour DESC) AS pos
      FROM hour_metrics) WHERE pos <= 2"""


def _unpivot(table: str) -> str:
    return (f"(SELECT * FROM {table} UNPIVOT INCLUDE NULLS "
            f"(raw_value FOR attack_type IN ({_METRIC_LIST})))")


def _metric_forecast_sql(table: str, time_col: str) -> str:
    pairs = _pairs_sql(_unpivot(table), time_col, "coalesce(raw_value, 0)", ", attack_type")
    return f"""
SELECT {_PREDICT} AS id, business_sys, t AS {time_col}, attack_type, c AS real_count,
  {_PREDICT} AS predict_count
FROM ({pairs})"""


HOURLY_FORECAST_SQL = _metric_forecast_sql("hour_metrics", "time_hour")
DAILY_FORECAST_SQL = _metric_forecast_sql("day_metrics", "time_day")

FORECAST_BACKTEST_SQL = f"""
WITH s AS (SELECT business_sys, attack_type AS metric, time_hour, coalesce(raw_value, 0) AS v
           FROM {_unpivot('hour_metrics')}),
l AS (SELECT *, lag(v, 1) OVER w AS c, lag(v, 2) OVER w AS p FROM s
      WINDOW w AS (PARTITION BY business_sys, metric ORDER BY time_hour, v)),
e AS (SELECT business_sys, metric, v AS actual,
        abs((CASE WHEN p <> 0 AND c <> 0 THEN trunc(c::DOUBLE * (1.0 + (c::DOUBLE - p) / p))::BIGINT
                  ELSE c END) - v) AS err
      FROM l WHERE p IS NOT NULL)
SELECT business_sys, metric, count(*)::BIGINT AS tests, avg(err)::DOUBLE AS mean_abs_error,
  avg(CASE WHEN actual <> 0 THEN err / actual END)::DOUBLE AS mean_abs_pct_error
FROM e GROUP BY business_sys, metric"""


def hourly_forecast_from_serving(spark: SparkSession, db, source: str = "hourly_stat",
                                 target: str = "prediction_hourly_stat",
                                 metrics: list[str] = METRICS) -> DataFrame:
    """Forecast from the serving database's hourly counters and append the
    forecasts to its prediction table (``db`` is a ``JdbcTarget``). Only the
    key, period and metric columns are fetched; the forecast runs in Spark."""
    from ..sources.jdbc import append_jdbc
    counters = spark.read.jdbc(db.url, source, properties=db.properties())
    out = forecast.metric_forecasts(counters.select(*KEYS, "time_hour", *metrics), KEYS,
                                    "time_hour", metrics)
    append_jdbc(out, db, target)
    return out


def daily_forecast_from_table(spark: SparkSession, source: str = "dayly_stat",
                              target: str = "prediction_dayly_stat",
                              metrics: list[str] = METRICS) -> DataFrame:
    """Forecast from a warehouse daily counter table and append the forecasts
    to the warehouse daily prediction table."""
    from ..sinks.tables import append_table
    from ..sources.files import scan_table
    counters = scan_table(spark, source, KEYS + ["time_day"] + metrics)
    out = forecast.metric_forecasts(counters, KEYS, "time_day", metrics)
    append_table(spark, out, target)
    return spark.table(target)
