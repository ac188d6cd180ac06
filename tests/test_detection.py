import pytest

from seclog.functions.signatures import BATCH_ORDER, STREAM_ORDER
from seclog.operators import detect
from seclog.plans import detection as plans
from tests.conftest import assert_same

CASES = [
    ("signature_flags", plans.SIGNATURE_FLAGS_SQL),
    ("web_labels_stream_order", plans.WEB_LABELS_STREAM_ORDER_SQL),
    ("web_labels_batch_order", plans.WEB_LABELS_BATCH_ORDER_SQL),
    ("classifier_order_disagreements", plans.CLASSIFIER_ORDER_DISAGREEMENTS_SQL),
    ("signature_family_overlap", plans.SIGNATURE_FAMILY_OVERLAP_SQL),
    ("web_attacks_by_source", plans.WEB_ATTACKS_BY_SOURCE_SQL),
    ("web_attack_records", plans.WEB_ATTACK_RECORDS_SQL),
    ("web_attack_extract", plans.WEB_ATTACK_EXTRACT_SQL),
    ("sql_attack_function", plans.SQL_ATTACK_FUNCTION_SQL),
    ("sql_family_filters", plans.SQL_FAMILY_FILTERS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, name, sql, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(plans, name)(spark, root), root, sql)


# Request texts made up for the test; each pairs with its (stream, batch) label.
VECTORS = [
    ("/run?c=|id", "command_exec", "command_exec"),
    ("/get?f=/etc/passwd", "file_inclusion", "file_inclusion"),
    ("/db/site.mdb", "path_scan", "path_scan"),
    ("/item?id=1 order by 3", "sql_injection", "sql_injection"),
    ("/q?x=)))))))))))", "fuzzing", "fuzzing"),
    ("/s?q=alert(7)", "xss", "xss"),
    ("/run?c=||cat /etc/passwd", "file_inclusion", "command_exec"),
    ('/s?q="><b>', "xss", "sql_injection"),
    ("/item?id=1 ORDER BY 3", "Nothing", "Nothing"),
    ("/blog/a--b", "sql_injection", "sql_injection"),
    ("/q?x=))))))))))", "Nothing", "Nothing"),
    ("/s?q=alert%287%29", "Nothing", "Nothing"),
    ("/s?q=alert%281%29", "xss", "xss"),
    ("/xmdb", "Nothing", "Nothing"),
    ("", "Nothing", "Nothing"),
    (None, "Nothing", "Nothing"),
    ("C:\\..\\..\\..\\..\\..\\..\\..\\..\\boot", "file_inclusion", "file_inclusion"),
]


def test_classifier_vectors(spark):
    df = spark.createDataFrame([(v[0],) for v in VECTORS], "requestpage string")
    stream = [r.attack_type for r in detect.label_requests(df, STREAM_ORDER).collect()]
    batch = [r.attack_type for r in detect.label_requests(df, BATCH_ORDER).collect()]
    assert stream == [v[1] for v in VECTORS]
    assert batch == [v[2] for v in VECTORS]


def test_flags_never_null(spark):
    df = spark.createDataFrame([(None,), ("",)], "requestpage string")
    for r in detect.signature_flags(df).collect():
        assert all(v is False for v in list(r)[1:])


def test_no_python_in_classifier_plan(spark, small):
    plan = plans.web_labels_stream_order(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_relabel_maps_keys_and_keeps_other_values(spark):
    from seclog.operators.records import relabel
    df = spark.createDataFrame([("xss",), ("brute_force",), ("Trojan.X",), (None,)], "attack_type string")
    got = [r.attack_type for r in relabel(df).collect()]
    assert got == ["Web层攻击-XSS跨站脚本攻击", "暴力破解", "Trojan.X", None]
