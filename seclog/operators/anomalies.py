"""Values far from what is usual for their hour of the week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import METRICS

#: Values in a group that is long enough to judge.
LEAST_VALUES = 4
#: A value is unusual beyond this many deviations from the median.
DEVIATIONS = 5


def unusual_hours(hourly: DataFrame, deviations: float = DEVIATIONS, least: int = LEAST_VALUES) -> DataFrame:
    """Counter values far above or below the usual one of the same weekday and hour (UTC).

    ``hourly`` has ``business_sys``, ``time_hour`` and the metric columns. What is usual is the
    median of a system's values of one metric in that hour of the week; the spread is the
    median distance from it, 1 at least. Groups with fewer than ``least`` values are not judged, and
    NULL is no value. Medians stay steady where a few outliers would pull a mean along.
    """
    values = (hourly.select("business_sys", "time_hour", *METRICS)
              .unpivot(["business_sys", "time_hour"], METRICS, "metric", "value").where("value is not null"))
    hour_of_week = F.pmod(F.floor(F.unix_seconds("time_hour") / 3600), F.lit(168))
    group = Window.partitionBy("business_sys", "metric", hour_of_week)
    distance = F.abs(F.col("value") - F.col("expected"))
    return (values.withColumn("expected", F.median("value").over(group)).withColumn("values", F.count("*").over(group))
            .withColumn("deviation", F.median(distance).over(group))
            .where((F.col("values") >= least) & (distance > deviations * F.greatest("deviation", F.lit(1.0))))
            .select("business_sys", "metric", "time_hour", "value", "expected", "deviation"))
