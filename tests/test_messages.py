import pytest

from seclog.plans import messages as plans
from seclog.sources import messages
from tests.conftest import assert_same

CASES = [
    ("read_feed_topics", plans.READ_FEED_TOPICS_SQL),
    ("decode_web_messages", plans.DECODE_WEB_MESSAGES_SQL),
    ("decode_login_messages", plans.DECODE_LOGIN_MESSAGES_SQL),
    ("decode_ids_messages", plans.DECODE_IDS_MESSAGES_SQL),
    ("decode_alert_messages", plans.DECODE_ALERT_MESSAGES_SQL),
    ("quarantine_malformed_messages", plans.QUARANTINE_MALFORMED_MESSAGES_SQL),
    ("redelivered_messages", plans.REDELIVERED_MESSAGES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, name, sql, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(plans, name)(spark, root), root, sql)


# Made-up messages for the test: numbers as text, a second field spelling,
# a truncated value, blank and NULL values, an unknown topic.
MESSAGES = [
    (1, "netstdsonline", '{"category": "3", "subcategory": "02", "year": "2024", "src_latitude": "1.5"}'),
    (2, "netstdsonline", '{"category": "3", "subCategory": "1", "year": 2024.5, "extra": "x"}'),
    (3, "netstdsonline", '{"category": "3", "subCat'),
    (4, "webmiddle", "   "),
    (5, "webmiddle", None),
    (6, "other", '{"a": 1}'),
    (7, "webmiddle", "[1, 2]"),
    (8, "webmiddle", '{"requestpage": "/x", "hour": " 7"}'),
]


def _df(spark):
    import datetime as dt
    return spark.createDataFrame([(m, t, dt.datetime(2024, 5, 1), v) for m, t, v in MESSAGES],
                                 "msg_id bigint, topic string, ts timestamp, value string")


def test_decode_rules(spark):
    ids = {r.msg_id: r for r in messages.decode_ids(_df(spark)).collect()}
    assert set(ids) == {1, 2}
    assert (ids[1].subCategory, ids[1].year, ids[1].src_latitude) == ("02", 2024, 1.5)
    assert (ids[2].subCategory, ids[2].year) == ("1", None)
    web = {r.msg_id: r for r in messages.decode_web(_df(spark)).collect()}
    assert set(web) == {8} and web[8].hour is None


def test_quarantine_reasons(spark):
    got = {r.msg_id: r.reason for r in messages.quarantine(_df(spark)).collect()}
    assert got == {3: "malformed", 4: "empty", 5: "null", 6: "topic", 7: "malformed"}
