import datetime as dt
import os
import tempfile

import pytest

from seclog.plans import normalise, warehouse as plans
from seclog.sinks import serving
from seclog.sinks.serving import FileServingStore, counter_deltas
from seclog.sinks.tables import append_attacks
from tests.conftest import assert_same, rows_of_spark

CASES = [
    ("refresh_reports", plans.REFRESH_REPORTS_SQL),
    ("load_ids_taxonomy", plans.LOAD_IDS_TAXONOMY_SQL),
    ("backfill_attack_partitions", plans.BACKFILL_ATTACK_PARTITIONS_SQL),
    ("append_attack_partitions", plans.APPEND_ATTACK_PARTITIONS_SQL),
    ("scan_attack_hour", plans.SCAN_ATTACK_HOUR_SQL),
    ("report_text_round_trip", plans.REPORT_TEXT_ROUND_TRIP_SQL),
    ("export_attacks_to_serving", plans.EXPORT_ATTACKS_TO_SERVING_SQL),
    ("offline_login_brute_force", normalise.OFFLINE_BRUTE_FORCE_SQL),
    ("upsert_hourly_counters", plans.UPSERT_HOURLY_COUNTERS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, name, sql, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(plans, name)(spark, root), root, sql)


def test_refresh_twice_changes_nothing(spark, small):
    loc = tempfile.mkdtemp(prefix="refresh-")
    first = rows_of_spark(plans.refresh_reports(spark, small, database="r2", location=loc))
    tables = ["attack_geo_distribution", "hourly_stat", "dayly_stat", "middle_result"]
    before = {t: rows_of_spark(spark.table(f"r2.{t}").select("*")) for t in tables}
    second = rows_of_spark(plans.refresh_reports(spark, small, database="r2", location=loc))
    assert first == second
    for t in tables:
        assert rows_of_spark(spark.table(f"r2.{t}").select("*")) == before[t]
    assert spark.table("r2.web_middle_attack").count() == \
        plans.records.web_attack_extract(spark.read.parquet(f"{small}/web_requests.parquet")).count()


def test_hour_directories_unpadded_and_roots_deduplicated(spark, small):
    base = tempfile.mkdtemp(prefix="hours-")
    store = FileServingStore(spark, os.path.join(base, "serving"))
    a = os.path.join(base, "a")
    out = plans.offline_login_brute_force(spark, small, roots=[a, a + "/"],
                                          run_time=dt.datetime(2024, 5, 7, 9), serving=store)
    assert os.path.isdir(os.path.join(a, "2024", "5", "7", "9"))
    assert out.count() == store.read("attack_list").count()


def test_counter_replay_adds_nothing(spark):
    base = tempfile.mkdtemp(prefix="counters-")
    store = FileServingStore(spark, base)
    hourly = spark.createDataFrame([], "business_sys string, time_hour timestamp, "
                                   + ", ".join(f"{m} bigint" for m in plans.forecast.METRICS))
    daily = spark.createDataFrame([], "business_sys string, time_day date, "
                                  + ", ".join(f"{m} bigint" for m in plans.forecast.METRICS))
    store.init_counters(hourly, daily)
    parts = "year int, month int, day int, hour int"
    b1 = spark.createDataFrame([(2024, 5, 1, 10)] * 3 + [(2024, 5, 1, None)], parts)
    b2 = spark.createDataFrame([(2024, 5, 1, 10)] * 2, parts)
    store.apply_batch(*counter_deltas(b1), "sys", "b1")
    store.apply_batch(*counter_deltas(b2), "sys", "b2")
    store.apply_batch(*counter_deltas(b2), "sys", "b2")
    h, d = store.counters()
    assert [r.attack for r in h.collect()] == [5]
    assert [r.attack for r in d.collect()] == [6]


def test_hour_read_prunes_partitions(spark, small):
    path = os.path.join(tempfile.mkdtemp(prefix="pruned-"), "attack_list")
    plans.append_attack_partitions(spark, small, target=path)
    y, m, d, h = plans.latest_hour_parts(spark.read.parquet(f"{small}/attack_list.parquet"))
    df = plans.read_attack_hour(spark, path, y, m, d, h)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    want = plans.scan_attack_hour(spark, small).count()
    assert df.count() == want


def test_credentials_are_not_printed():
    from seclog.sources.jdbc import JdbcTarget
    # Made-up credentials for the test.
    t = JdbcTarget("jdbc:mysql://db/serving", user="svc", password="not-a-real-secret")
    assert "not-a-real-secret" not in repr(t) and "not-a-real-secret" not in t.url
    assert t.properties()["password"] == "not-a-real-secret"


def test_counters_read_earlier_stay_readable(spark):
    store = FileServingStore(spark, tempfile.mkdtemp(prefix="counters-"))
    store.ensure_counters()
    before, _ = store.counters()
    for i in range(4):
        b = spark.createDataFrame([(2024, 5, 1, i)], "year int, month int, day int, hour int")
        store.apply_batch(*counter_deltas(b), "sys", f"b{i}")
    store.ensure_counters()
    assert before.count() == 0 and store.counters()[0].count() == 4


def test_catalog_shows_every_writer_of_the_attack_table(spark, small):
    location = tempfile.mkdtemp(prefix="catalog-")
    plans.create_report_tables(spark, "shared_table", location)
    history = plans.records.typed_attacks(spark.read.parquet(f"{small}/attack_list.parquet"))
    for batch in [None, "stream-1", "stream-1"]:
        append_attacks(history, f"{location}/attack_list", batch)
    plans.show_attacks(spark, "shared_table", location)
    assert spark.table("shared_table.attack_list").count() == 2 * history.count()


def test_catalog_report_tables_keep_quotes_empty_text_and_null(spark):
    location = tempfile.mkdtemp(prefix="quotes-")
    plans.create_report_tables(spark, "quotes", location)
    names = [f"{n} {kind}" for n, kind in plans.MIDDLE_RESULT]
    rows = [('"a', "", None, 1, 2, 3, 4, 5, 6), ('b"', "\\", ' "c" ', None, 2, 3, 4, 5, 6)]
    df = spark.createDataFrame(rows, ", ".join(names))
    plans._overwrite_text(spark, df, "quotes", location, "middle_result")
    assert rows_of_spark(spark.table("quotes.middle_result")) == rows_of_spark(df)


def test_export_reports_to_serving_counts_every_table(spark, small):
    got = dict(rows_of_spark(plans.export_reports_to_serving(spark, small)))
    assert len(got) == 6 and all(got.values())


def test_mysql_statements():
    merge = serving.merge_statement("hourly_stat", "stage", "time_hour", "o'neil", "b\\1")
    assert merge == (
        "INSERT INTO hourly_stat (business_sys, time_hour, attack) SELECT 'o''neil', time_hour, delta FROM stage "
        "WHERE NOT EXISTS (SELECT 1 FROM applied_batches WHERE batch_id = 'b\\\\1') "
        "ON DUPLICATE KEY UPDATE attack = COALESCE(attack, 0) + VALUES(attack)")
    hourly, daily, ledger = serving.table_statements("hourly_stat", "dayly_stat")
    assert "PRIMARY KEY (business_sys, time_hour)" in hourly and "time_day DATE" in daily
    assert ledger.startswith("CREATE TABLE IF NOT EXISTS applied_batches")
