"""Properties that hold whatever the data: roll-ups agree and partitioning does not matter."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seclog.operators import bruteforce, periods, reports
from seclog.plans import reporting
from tests.conftest import rows_of_spark


def test_hourly_counts_sum_to_daily(spark, odd):
    hourly = reporting.hourly_attack_counts(spark, odd)
    daily = reporting.daily_attack_counts(spark, odd)
    assert rows_of_spark(periods.daily_from_hourly(hourly)) == rows_of_spark(daily)


def test_reports_do_not_depend_on_partitioning(spark, odd):
    events = reporting._events(spark, odd)
    as_of = "2024-05-31 00:00:00"
    base = rows_of_spark(reports.horizon_counts(events, as_of))
    for n in (1, 7):
        assert rows_of_spark(reports.horizon_counts(events.repartition(n), as_of)) == base


TIMES = st.sampled_from(["2024-05-01 10:00:00", "2024-5-1 10:0:0", "bad", None])
RESULTS = st.sampled_from(["4625", "529", None])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TIMES, RESULTS, st.sampled_from(["1.1.1.1", None])), max_size=30))
def test_brute_force_matches_brute_force_count(spark, rows):
    schema = ("collecttime string, loginresult string, srcip string")
    df = spark.createDataFrame(rows, schema)
    for c in bruteforce.STREAM_KEYS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("int" if c in ("year", "month", "day", "hour")
                                                   else "double" if "itude" in c else "string"))
    got = bruteforce.brute_force_records(df).count()
    from collections import Counter
    want = sum(1 for v in Counter(rows).values() if v > 2)
    assert got == want


def test_results_do_not_depend_on_session_zone(spark, odd):
    from seclog.plans import forecasting
    jobs = [reporting.horizon_counts, reporting.daily_report, reporting.hourly_report,
            reporting.periods_from_time, reporting.periods_from_parts,
            reporting.time_part_mismatches, forecasting.latest_two_points]
    utc = [rows_of_spark(job(spark, odd)) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [rows_of_spark(job(spark, odd)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
