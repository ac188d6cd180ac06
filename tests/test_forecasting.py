import datetime as dt

import pytest
from pyspark.sql import functions as F

from seclog.operators import forecast
from seclog.plans import forecasting as plans
from tests.conftest import assert_same

CASES = [
    ("growth_forecast", plans.GROWTH_FORECAST_SQL),
    ("growth_forecast_compat", plans.GROWTH_FORECAST_COMPAT_SQL),
    ("latest_two_points", plans.LATEST_TWO_POINTS_SQL),
    ("forecast_backtest", plans.FORECAST_BACKTEST_SQL),
    ("hourly_forecast", plans.HOURLY_FORECAST_SQL),
    ("daily_forecast", plans.DAILY_FORECAST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, name, sql, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(plans, name)(spark, root), root, sql)


# (series values, default prediction, compat prediction, compat keeps the period)
VECTORS = [
    ([10, 20], 40, 40, True),
    ([99, 20, 10], 5, 5, True),
    ([3, 5], 8, 8, True),
    ([9, 15], 24, 24, True),
    ([7], 7, 7, True),
    ([0, 5], 5, 2147483647, True),
    ([5, 0], 0, 0, False),
    ([1, 100000], 10000000000, 2147483647, True),
    ([0], 0, 0, True),
]


@pytest.mark.parametrize("values,default,compat,kept", VECTORS)
def test_forecast_vectors(spark, values, default, compat, kept):
    rows = [("s", dt.datetime(2024, 5, 1, i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, t timestamp, value bigint")
    d = forecast.growth_forecast(df, ["k"], "t").collect()[0]
    c = forecast.growth_forecast(df, ["k"], "t", compat=True).collect()[0]
    last = dt.datetime(2024, 5, 1, len(values) - 1)
    assert (d.t, d.real_count, d.predict_count) == (last, values[-1], default)
    assert c.predict_count == compat
    assert (c.t == last) if kept else (c.t is None and c.real_count == 0)


def test_empty_series_gives_no_rows(spark):
    df = spark.createDataFrame([], "k string, t timestamp, value bigint")
    assert forecast.growth_forecast(df, ["k"], "t").count() == 0


def test_latest_points_uses_window_group_limit(spark, small):
    plan = plans.latest_two_points(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_daily_forecast_between_catalog_tables(spark, small):
    spark.read.parquet(f"{small}/day_metrics.parquet").write.mode("overwrite").saveAsTable("dayly_counters")
    spark.sql("DROP TABLE IF EXISTS dayly_predictions")
    spark.sql("CREATE TABLE dayly_predictions (id BIGINT, business_sys STRING, time_day DATE, "
              "attack_type STRING, real_count BIGINT, predict_count BIGINT) USING parquet")
    out = plans.daily_forecast_from_table(spark, "dayly_counters", "dayly_predictions")
    direct = plans.daily_forecast(spark, small)
    from tests.conftest import rows_of_spark
    assert rows_of_spark(out) == rows_of_spark(direct)
    plans.daily_forecast_from_table(spark, "dayly_counters", "dayly_predictions")
    assert spark.table("dayly_predictions").count() == 2 * direct.count()
