"""Growth-rate forecasting over many series at once.

A series is one (business system, metric) time line. The forecast predicts the
next value from the last two points ``p`` and ``c`` by their growth rate:
``trunc(c * (1.0 + (c - p) / p))`` in double arithmetic. Points are ordered by
period, then by value; gaps between periods are ignored and a NULL value reads
as 0.

All series are handled by one window computation. ``row_number() <= 2`` lets
Spark insert a partial window group limit before the shuffle, so only two
rows per series and map task cross the network. A series holds at most one row
per period, which bounds each window partition by the number of periods
rather than by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import METRICS

INT_MAX = 2147483647
INT_MIN = -2147483648


def metric_series(df: DataFrame, keys: list[str], time_col: str,
                  metrics: list[str] = METRICS) -> DataFrame:
    """Unpivot metric columns into ``(keys..., time, attack_type, value)`` rows,
    NULL values reading as 0."""
    long = df.unpivot(keys + [time_col], metrics, "attack_type", "value")
    return long.withColumn("value", F.coalesce(F.col("value").cast("bigint"), F.lit(0).cast("bigint")))


def latest_points(df: DataFrame, keys: list[str], time_col: str, n: int = 2,
                  value_col: str | None = None) -> DataFrame:
    """The ``n`` latest rows of each series, with ``pos`` 1 for the latest."""
    order = [F.col(time_col).desc()]
    if value_col:
        order.append(F.col(value_col).desc())
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("pos", F.row_number().over(w))
            .filter(F.col("pos") <= n))


def growth_rate_prediction(p: Column, c: Column) -> Column:
    """``trunc(c * (1.0 + (c - p) / p))`` in doubles, as a 64-bit integer."""
    pd_, cd = p.cast("double"), c.cast("double")
    return (cd * (F.lit(1.0) + (cd - pd_) / pd_)).try_cast("bigint")


def predict(p: Column, c: Column) -> Column:
    """Forecast from the previous and last values; keeps ``c`` when either is 0
    or there is no previous point."""
    return F.when(p.isNotNull() & (p != 0) & (c != 0), growth_rate_prediction(p, c)).otherwise(c)


def growth_forecast(series: DataFrame, keys: list[str], time_col: str, value_col: str = "value",
                    compat: bool = False) -> DataFrame:
    """One forecast per series: ``(keys..., time_col, real_count, predict_count)``.

    ``time_col`` is the last observed period and ``real_count`` its value.
    With ``compat=True`` the original 32-bit rules apply: a last value of 0
    gives ``(NULL, 0, 0)``, a previous value of 0 predicts 2147483647, and
    predictions are clamped to the 32-bit range. A single point predicts
    itself in both modes; an empty series gives no row.
    """
    top = latest_points(series, keys, time_col, 2, value_col)
    w = Window.partitionBy(*keys).orderBy(F.col("pos"))
    pair = (top.withColumn("_p", F.lead(value_col).over(w))
            .filter(F.col("pos") == 1))
    c, p = F.col(value_col).cast("bigint"), F.col("_p").cast("bigint")
    if not compat:
        return pair.select(*keys, time_col, c.alias("real_count"),
                           predict(p, c).alias("predict_count"))
    cd, pd_ = c.cast("double"), p.cast("double")
    raw = cd * (F.lit(1.0) + (cd - pd_) / pd_)
    clamped = F.least(F.greatest(raw, F.lit(float(INT_MIN))), F.lit(float(INT_MAX))).cast("bigint")
    two = p.isNotNull()
    zero_last = two & (c == 0)
    pred = (F.when(~two, c).when(c == 0, F.lit(0).cast("bigint"))
            .when(p == 0, F.lit(INT_MAX).cast("bigint")).otherwise(clamped))
    return pair.select(*keys, F.when(zero_last, F.lit(None)).otherwise(F.col(time_col))
                       .alias(time_col),
                       F.when(zero_last, F.lit(0).cast("bigint")).otherwise(c).alias("real_count"),
                       pred.alias("predict_count"))


def metric_forecasts(df: DataFrame, keys: list[str], time_col: str,
                     metrics: list[str] = METRICS) -> DataFrame:
    """Forecast every metric column of a counter table:
    ``(id, keys..., time_col, attack_type, real_count, predict_count)`` where
    ``attack_type`` names the metric and ``id`` repeats the prediction."""
    series = metric_series(df, keys, time_col, metrics)
    out = growth_forecast(series, keys + ["attack_type"], time_col)
    return out.select(F.col("predict_count").alias("id"), *keys, time_col, "attack_type",
                      "real_count", "predict_count")


def backtest(df: DataFrame, keys: list[str], time_col: str,
             metrics: list[str] = METRICS) -> DataFrame:
    """How well the forecast would have predicted each observed value.

    Every point with at least two earlier points is a test, predicted from the
    two points just before it. Per series: number of tests, mean absolute
    error and mean absolute percentage error (over non-zero actuals).
    """
    series = metric_series(df, keys, time_col, metrics)
    part = keys + ["attack_type"]
    w = Window.partitionBy(*part).orderBy(F.col(time_col), F.col("value"))
    tests = (series.withColumn("_c", F.lag("value", 1).over(w))
             .withColumn("_p", F.lag("value", 2).over(w))
             .filter(F.col("_p").isNotNull()))
    err = F.abs(predict(F.col("_p"), F.col("_c")) - F.col("value"))
    scored = tests.select(*part, err.alias("_err"), F.col("value").alias("_actual"))
    return (scored.groupBy(*part)
            .agg(F.count(F.lit(1)).alias("tests"),
                 F.avg("_err").alias("mean_abs_error"),
                 F.avg(F.when(F.col("_actual") != 0, F.col("_err") / F.col("_actual")))
                 .alias("mean_abs_pct_error"))
            .withColumnRenamed("attack_type", "metric"))
