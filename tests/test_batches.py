"""The attack table and its batches: publishing, compaction and backfill."""

import datetime as dt
import os
from collections import Counter
from pathlib import Path

import pytest

from seclog.schemas import ATTACK_SCHEMA
from seclog.sinks import tables
from seclog.sinks.serving import FileServingStore
from seclog.streaming import continuous

# Attack rows made up for the test: hour parts may be NULL or impossible.
HOURS = [(2024, 5, 1, 9), (2024, 5, 1, 10), (2024, 5, 2, 25), (None, None, None, None), (2024, 5, 3, 0)]


def attacks(spark, tag, hours=HOURS):
    rows = [{"src_ip": tag, "attack_type": kind, "year": y, "month": m, "day": d, "hour": h}
            for y, m, d, h in hours for kind in ("xss", "", None, "数据", "xss")]
    return spark.createDataFrame([tuple(r.get(f) for f in ATTACK_SCHEMA.names) for r in rows], ATTACK_SCHEMA)


def rows(table):
    return Counter(map(tuple, table.read().select(*ATTACK_SCHEMA.names).collect()))


def files(table):
    return {r.key: r.files for r in tables.attack_files(table).collect()}


@pytest.fixture
def filled(spark, tmp_path):
    table = tables.attack_table(spark, str(tmp_path / "attacks"))
    for tag in "abc":
        tables.append_attacks(attacks(spark, tag), table.path, tag)
    return table


def test_compaction_keeps_rows_and_leaves_the_open_hour(spark, filled):
    before = rows(filled)
    assert set(files(filled).values()) == {3}
    tables.compact_attacks(filled)
    assert rows(filled) == before
    assert files(filled) == {"2024/5/1/9": 1, "2024/5/1/10": 1, "2024/5/2/25": 1, "-/-/-/-": 1, "2024/5/3/0": 3}
    stored = sorted(Path(filled.path).rglob("*.parquet"))
    tables.compact_attacks(filled)
    assert sorted(Path(filled.path).rglob("*.parquet")) == stored
    # Later appends to a merged hour, a replay of a merged batch, and a merge of all that was open.
    tables.append_attacks(attacks(spark, "d", HOURS[:1]), filled.path)
    tables.append_attacks(attacks(spark, "a"), filled.path, "a")
    tables.append_attacks(attacks(spark, "e", [(2024, 5, 4, 0)]), filled.path)
    want = before + Counter(map(tuple, attacks(spark, "d", HOURS[:1]).collect() + attacks(spark, "e", [(2024, 5, 4, 0)]).collect()))
    assert rows(filled) == want and files(filled)["2024/5/1/9"] == 2
    tables.compact_attacks(filled)
    assert rows(filled) == want and set(files(filled).values()) == {1}
    assert {Path(p).name for p in filled.unused()} >= {"batch=a", "batch=b", "batch=c"}


@pytest.mark.parametrize("step", ["write", "replace"])
def test_stopped_compaction_changes_nothing(spark, filled, monkeypatch, step):
    before = rows(filled)
    with monkeypatch.context() as patch:
        def stop(*args, **kwargs):
            raise InterruptedError
        patch.setattr(filled, step, stop)
        with pytest.raises(InterruptedError):
            tables.compact_attacks(filled)
    assert rows(filled) == before and set(files(filled).values()) == {3}
    tables.compact_attacks(filled)
    assert rows(filled) == before and files(filled)["2024/5/1/9"] == 1


def test_compaction_shuffles_rows_once(spark, filled, monkeypatch):
    plans, write = [], filled.write

    def keep_plan(rows, batch):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, batch)
    monkeypatch.setattr(filled, "write", keep_plan)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # the table counts as large
    try:
        tables.compact_attacks(filled)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1]


def test_two_jobs_cannot_replace_the_same_rows(spark, filled):
    changes = len(filled.replacements())
    tables.compact_attacks(filled)
    filled.write(attacks(spark, "x"), "late")
    with pytest.raises(Exception, match="already exists"):
        filled.replace("late", changes, gone={"a"})
    assert "late" not in filled.batches()


def test_backfill_replaces_whole_hours_only(spark, filled):
    kept = {p: os.stat(p).st_mtime_ns for p in Path(filled.path).rglob("*.parquet")}
    for _ in range(2):
        tables.replace_hours(filled, attacks(spark, "new", [HOURS[1], HOURS[3]]))
        got = Counter((r.src_ip, r.hour) for r in filled.read().collect())
        assert got == {**{(t, h): 5 for t in "abc" for h in (9, 25, 0)}, ("new", 10): 5, ("new", None): 5}
    assert all(os.stat(p).st_mtime_ns == t for p, t in kept.items())


def test_empty_table_can_be_read_and_compacted(spark, tmp_path):
    table = tables.attack_table(spark, str(tmp_path / "none"))
    tables.compact_attacks(table)
    assert tables.read_attacks(spark, table.path).count() == 0
    tables.append_attacks(attacks(spark, "a").limit(0), table.path)
    assert tables.read_attacks(spark, table.path).columns == ATTACK_SCHEMA.names


def test_streamed_records_join_the_history(spark, small, tmp_path):
    path = str(tmp_path / "attacks")
    tables.append_attacks(attacks(spark, "history"), path, "history")
    log = spark.readStream.schema(spark.read.parquet(f"{small}/feed_messages.parquet").schema).parquet(f"{small}/feed_messages.parque[t]")
    query = continuous.write_records(continuous.stateless_records(log), path, str(tmp_path / "checkpoint"), {"availableNow": True})
    query.awaitTermination()
    found = tables.read_attacks(spark, path)
    assert found.where("src_ip = 'history'").count() == 25 and found.count() > 25


def test_counters_are_folded(spark, tmp_path):
    store = FileServingStore(spark, str(tmp_path))
    store.ensure_counters()
    hour = lambda h: spark.createDataFrame([(dt.datetime(2024, 5, 1, h), 2)], "time_hour timestamp, delta long")
    day = spark.createDataFrame([(dt.date(2024, 5, 1), 2)], "time_day date, delta long")
    for i in range(7):
        store.apply_batch(hour(i % 2), day, "s", f"b{i}")
        store.fold_counters(most=3)
        assert len(store._changes.batches()) <= 3
    store.apply_batch(hour(0), day, "s", "b0")  # again, after it was folded
    hourly, daily = store.counters()
    assert sorted((r.time_hour.hour, r.attack) for r in hourly.collect()) == [(0, 8), (1, 6)]
    assert [r.attack for r in daily.collect()] == [14]


def test_counters_can_be_started_after_a_stop(spark, tmp_path, monkeypatch):
    store = FileServingStore(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(store._changes, "write", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.ensure_counters()
    store.ensure_counters()
    assert store.counters()[0].count() == 0


# A login message made up for the test, sent three times.
LOGIN = ('{"collecttime": "2024-05-01 10:00:00", "srcip": "1.1.1.1", "destip": "2.2.2.2", '
         '"year": 2024, "month": 5, "day": 1, "hour": 10}')
