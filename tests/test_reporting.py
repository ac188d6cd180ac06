import datetime as dt

import pytest

from seclog.operators import reports
from seclog.plans import reporting as plans
from tests.conftest import assert_same, rows_of_spark, rows_of_sql

CASES = [
    ("report_events", plans.REPORT_EVENTS_SQL),
    ("horizon_counts", plans.HORIZON_COUNTS_SQL),
    ("web_attack_horizons", plans.WEB_ATTACK_HORIZONS_SQL),
    ("geo_distribution", plans.GEO_DISTRIBUTION_SQL),
    ("attack_type_stats", plans.ATTACK_TYPE_STATS_SQL),
    ("daily_report", plans.DAILY_REPORT_SQL),
    ("hourly_report", plans.HOURLY_REPORT_SQL),
    ("daily_attacks_by_type", plans.DAILY_ATTACKS_BY_TYPE_SQL),
    ("attacks_by_source_country_day", plans.ATTACKS_BY_SOURCE_COUNTRY_DAY_SQL),
    ("hourly_attack_counts", plans.HOURLY_ATTACK_COUNTS_SQL),
    ("daily_attack_counts", plans.DAILY_ATTACK_COUNTS_SQL),
    ("periods_from_parts", plans.PERIODS_FROM_PARTS_SQL),
    ("periods_from_time", plans.PERIODS_FROM_TIME_SQL),
    ("time_part_mismatches", plans.TIME_PART_MISMATCHES_SQL),
    ("top_attacking_sources", plans.TOP_ATTACKING_SOURCES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, name, sql, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(plans, name)(spark, root), root, sql)


# Events below are made up for the test.
EVENTS = "attack_type string, event_time string, country_code string, country_name string"


def _events(spark, rows):
    df = spark.createDataFrame(rows, EVENTS)
    return df.select("attack_type", reports.parse_event_time("event_time").alias("event_time"),
                     "country_code", "country_name")


def test_horizon_boundaries(spark):
    as_of = "2024-05-31 12:00:00"
    rows = [
        ("a", "2024-05-31 11:55:00", "CN", "China"),   # exactly 5 minutes before: outside
        ("a", "2024-05-31 11:00:00", "CN", "China"),   # exactly 1 hour before
        ("a", "2024-05-30 12:00:00", "CN", "China"),   # exactly 24 hours before
        ("a", "2024-05-24 12:00:00", "CN", "China"),   # exactly 7 days before
        ("a", "2024-05-01 12:00:00", "CN", "China"),   # exactly 30 days before
        ("a", "2024-06-02 00:00:00", "CN", "China"),   # after as_of: counts everywhere
        ("a", None, "CN", "China"),                    # no time: counts nowhere
        ("a", "N/A", "CN", "China"),                   # junk time: counts nowhere
        ("b", None, None, None),                       # group with no valid time: zeros
    ]
    got = {(r.attack_type, r.country_code): r for r in
           reports.horizon_counts(_events(spark, rows), as_of).collect()}
    a = got[("a", "CN")]
    assert (a.current_count, a.last_hour_count, a.last_24hour_count, a.last_7days_count,
            a.last_month_count, a.history_count) == (1, 2, 3, 4, 5, 6)
    b = got[("b", None)]
    assert (b.current_count, b.history_count) == (0, 0)


def test_as_of_forms_agree(spark):
    rows = [("a", "2024-05-31 11:59:00", "CN", "China")]
    ev = _events(spark, rows)
    for as_of in ["2024-05-31 12:00:00", dt.datetime(2024, 5, 31, 12),
                  dt.datetime(2024, 5, 31, 14, tzinfo=dt.timezone(dt.timedelta(hours=2)))]:
        r = reports.type_stats(ev, as_of).collect()[0]
        assert r.current_count == 1 and r.id == "1717156800"


def test_daily_report_null_day_row(spark):
    ev = _events(spark, [("a", "2024-05-01 01:00:00", "x", "y"), ("a", "bad", "x", "y")])
    got = {r.time_day: (r.attack, r.mal_operation, r.log_count)
           for r in reports.daily_report(ev).collect()}
    assert got == {dt.date(2024, 5, 1): (1, 1, 0), None: (0, 0, 0)}


def test_hour_label_is_padded(spark):
    ev = _events(spark, [("a", "2024-5-7 9:05:01", "x", "y")])
    r = reports.hourly_report(ev, "2024-05-07 10:00:00").collect()
    assert [x.time_hour for x in r] == ["2024-05-07 09:00"]


def test_horizons_never_shrink(spark, small):
    for r in plans.horizon_counts(spark, small).collect():
        assert (r.current_count <= r.last_hour_count <= r.last_24hour_count
                <= r.last_7days_count <= r.last_month_count <= r.history_count)


def test_rollups_equal_direct(spark, small):
    """Geography and type reports rolled up from the horizon table equal the direct ones."""
    as_of = plans.default_as_of(spark, small)
    events = plans.report_events(spark, small)
    h = reports.horizon_counts(events, as_of)
    assert rows_of_spark(reports.geo_from_horizons(h, as_of)) == \
        rows_of_spark(reports.geo_distribution(events, as_of))
    assert rows_of_spark(reports.type_from_horizons(h, as_of)) == \
        rows_of_spark(reports.type_stats(events, as_of))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_distinct_within_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    exact = {(r[0], r[1]): r[2] for r in rows_of_sql(root, f"""
        SELECT attack_type, {plans.duck_time('attack_time')}::DATE AS day,
               count(DISTINCT src_ip) FROM attack_list
        WHERE {plans.duck_time('attack_time')} IS NOT NULL GROUP BY 1, 2""")}
    got = {(r.attack_type, r.day): r.sources_est
           for r in plans.approx_distinct_sources_by_type_day(spark, root).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(got[k] - v) <= 0.15 * v for k, v in exact.items())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_heavy_hitters_guarantees(spark, request, which):
    root = request.getfixturevalue(which)
    counts = dict(rows_of_sql(root, "SELECT srcip, count(*) FROM web_requests "
                                    "WHERE srcip IS NOT NULL GROUP BY 1"))
    n = sum(counts.values())
    got = {r.srcip: r.est_count for r in plans.approx_heavy_hitter_sources(spark, root).collect()}
    for ip, c in counts.items():
        if c >= 0.01 * n:
            assert ip in got
        if c < 0.005 * n:
            assert ip not in got
    for ip, est in got.items():
        assert abs(est - counts[ip]) <= 0.001 * n


def test_heavy_hitters_many_partitions(spark):
    """Summaries from many partitions still bound the error; a hot key holds a third."""
    from seclog.operators.sketches import heavy_hitters
    rows = [("hot",)] * 3000 + [(f"k{i % 4000}",) for i in range(6000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "srcip string").repartition(16)
    got = {r.srcip: r.est_count for r in heavy_hitters(df, "srcip", 0.01, 0.001).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 3000) <= 9


def test_heavy_hitters_with_a_merge_level(spark, monkeypatch):
    """With more partitions than the merge fan-out, summaries are merged in buckets first."""
    from seclog.operators import sketches
    monkeypatch.setattr(sketches, "MERGE_FANOUT", 4)
    rows = [("hot",)] * 3000 + [(f"k{i % 4000}",) for i in range(6000)] + [("warm",)] * 200
    df = spark.createDataFrame(rows, "srcip string").repartition(16)
    got = {r.srcip: r.est_count for r in sketches.heavy_hitters(df, "srcip", 0.01, 0.001).collect()}
    n = len(rows)
    assert "hot" in got and abs(got["hot"] - 3000) <= 0.001 * n
    assert "warm" in got and abs(got["warm"] - 200) <= 0.001 * n
    assert all(k in ("hot", "warm") for k in got)


def test_periods_use_the_calendar_year(spark):
    from seclog.operators import periods
    df = spark.createDataFrame([(2017, 12, 31, 5), (2024, 2, 30, 1), (2024, 2, 29, 24), (None, 1, 1, 1)],
                               "year int, month int, day int, hour int")
    got = [(r.time_hour, r.time_day) for r in periods.periods_from_parts(df).collect()]
    assert got == [(dt.datetime(2017, 12, 31, 5), dt.date(2017, 12, 31)), (None, None),
                   (None, dt.date(2024, 2, 29)), (None, None)]
