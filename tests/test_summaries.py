import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from seclog.operators import anomalies, reports
from seclog.operators.summary import EventSummary
from seclog.plans import reporting, summaries
from tests.conftest import assert_same, rows_of_spark


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(summaries.summary_horizon_counts(spark, root), root, reporting.HORIZON_COUNTS_SQL)
    assert_same(summaries.report_history(spark, root), root, summaries.REPORT_HISTORY_SQL)


def test_summary_equals_all_events_at_any_time(spark, odd, tmp_path):
    events = reporting.report_events(spark, odd).persist()
    summary = EventSummary(spark, str(tmp_path))
    summary.add(events.where("country_code = 'CN'"), "one")
    for _ in range(2):
        summary.add(events.where("country_code is distinct from 'CN'"), "two")
    pick = random.Random(5)
    times = [f"2024-05-{pick.randint(1, 31):02} {pick.randint(0, 23):02}:{pick.choice([0, 5, 59]):02}:{pick.choice([0, 59]):02}" for _ in range(6)]
    for as_of in [*times, "2024-05-20 00:00:00", None]:
        assert rows_of_spark(summary.horizon_counts(as_of)) == rows_of_spark(reports.horizon_counts(events, as_of))
    plan = summary.horizon_counts("2024-05-20 12:34:56")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [event_day" in plan


def test_empty_tables(spark, tmp_path):
    summary = EventSummary(spark, str(tmp_path))
    assert summary.horizon_counts(None).count() == 0 and summary.horizon_counts("2024-05-20 00:00:00").count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_unusual_hours_match_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(summaries.unusual_hours(spark, root), root, summaries.UNUSUAL_HOURS_SQL)


def test_planted_peak_is_found_and_short_series_are_not_judged(spark):
    from seclog.schemas import METRICS
    # Counters made up for the test: the same hour of six weeks, with one peak, and of three weeks.
    rows = [("a", dt.datetime(2024, 5, 1, 8) + dt.timedelta(weeks=w), 900 if w == 3 else 100 + w) for w in range(6)]
    rows += [("b", dt.datetime(2024, 5, 1, 8) + dt.timedelta(weeks=w), 10 ** w) for w in range(3)]
    hourly = spark.createDataFrame(rows, "business_sys string, time_hour timestamp, attack long")
    hourly = hourly.withColumns({m: F.lit(None).cast("long") for m in METRICS if m != "attack"})
    row, = anomalies.unusual_hours(hourly).collect()
    assert (row.business_sys, row.metric, row.value, row.expected, row.deviation) == ("a", "attack", 900, 103.0, 2.0)
