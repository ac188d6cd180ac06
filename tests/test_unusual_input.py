"""Hand-made values that the supplied tables do not hold."""

import datetime as dt
import os

import pytest

from seclog.functions.signatures import BATCH_ORDER, FAMILIES, NOTHING, classify
from seclog.functions.times import parse_event_time
from seclog.operators import bruteforce, reports
from seclog.plans import warehouse
from seclog.schemas import LOGIN_FIELDS
from seclog.sinks.serving import FileServingStore
from seclog.sources import messages


def _messages(spark, values):
    return spark.createDataFrame([(i, "netstdsonline", dt.datetime(2024, 5, 1), v) for i, v in enumerate(values)],
                                 "msg_id bigint, topic string, ts timestamp, value string")


def test_only_one_json_object_decodes(spark):
    """Message values made up for the test."""
    bad = ['{"a":1}{"b":2}', '{"a":1} junk }', '{"a":1}],[{"b":2}', '{"a":1},"w":{"b":2}', '{"a":1}}']
    good = ['{"category":"1"}', ' {"category":"1", "x":{"y":[1]}}\n', "{}"]
    df = _messages(spark, bad + good)
    assert sorted(r.msg_id for r in messages.quarantine(df).collect()) == list(range(len(bad)))
    assert sorted(r.msg_id for r in messages.decode_ids(df).collect()) == list(range(len(bad), len(bad) + len(good)))


def test_null_field_is_not_an_absent_one(spark):
    df = _messages(spark, ['{"subCategory":null,"subcategory":"2","year":"7\\n"}', '{"subcategory":"2","year":"7"}'])
    assert [(r.subCategory, r.year) for r in messages.decode_ids(df).orderBy("msg_id").collect()] == [(None, None), ("2", 7)]


def test_nothing_may_follow_a_time(spark):
    df = spark.createDataFrame([("2024-05-01 10:00:00",), ("2024-05-01 10:00:00\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_event_time("t")).collect()] == [False, True]
    with pytest.raises(ValueError):
        reports.as_of_column("2024-05-31")


def test_every_literal_is_recognised(spark):
    rows = [(family, f"/x?q={text}") for family, literals in FAMILIES.items() for text in literals]
    df = spark.createDataFrame(rows, "family string, page string")
    assert df.where(classify("page", BATCH_ORDER) == NOTHING).count() == 0


def test_burst_across_a_minute(spark):
    schema = ", ".join(f"{n} {t.simpleString()}" for n, t in LOGIN_FIELDS)
    row = lambda t: tuple(t if n == "collecttime" else None for n, _ in LOGIN_FIELDS)
    df = spark.createDataFrame([row(f"2024-05-01 10:0{t}") for t in ("0:58", "0:59", "1:00", "3:00", "4:00", "5:00")], schema)
    assert [(r.attempts, r.distinct_seconds) for r in bruteforce.near_misses(df).collect()] == [(3, 3)]


def test_serving_table_keeps_rows_of_both_writers(spark, tmp_path):
    store = FileServingStore(spark, str(tmp_path))
    store.append(spark.range(5), "t")
    store.append_batch(spark.range(5, 8), "t", "one")
    store.append(spark.range(8, 9), "t")
    assert sorted(r.id for r in store.read("t").collect()) == list(range(9))


def test_hour_scan_keeps_the_given_parts(spark, small):
    rows = warehouse.scan_attack_hour(spark, small, 2024, 3).select("year", "month", "day", "hour").distinct().collect()
    assert len(rows) <= 1 and all((r.year, r.month) == (2024, 3) for r in rows)
