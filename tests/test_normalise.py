import pytest
from pyspark.sql import Observation

from seclog.operators import bruteforce, enrich
from seclog.plans import normalise as plans
from tests.conftest import assert_same

CASES = [
    ("enrich_ids_alerts", plans.ENRICH_IDS_ALERTS_SQL),
    ("ids_attack_records", plans.IDS_ATTACK_RECORDS_SQL),
    ("labelled_attack_records", plans.LABELLED_ATTACK_RECORDS_SQL),
    ("login_brute_force_records", plans.LOGIN_BRUTE_FORCE_RECORDS_SQL),
    ("all_attack_records", plans.ALL_ATTACK_RECORDS_SQL),
    ("serving_records", plans.SERVING_RECORDS_SQL),
    ("serving_coordinates", plans.SERVING_COORDINATES_SQL),
    ("unmatched_ids_alerts", plans.UNMATCHED_IDS_ALERTS_SQL),
    ("taxonomy_duplicate_keys", plans.TAXONOMY_DUPLICATE_KEYS_SQL),
    ("brute_force_by_target", plans.BRUTE_FORCE_BY_TARGET_SQL),
    ("brute_force_near_misses", plans.BRUTE_FORCE_NEAR_MISSES_SQL),
    ("ids_unmatched_by_day", plans.IDS_UNMATCHED_BY_DAY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, name, sql, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(plans, name)(spark, root), root, sql)


LOGIN = ("collecttime string, loginresult string, srcip string, destip string, collectequpip string, "
         "srccountrycode string, srccountry string, srccity string, destcountrycode string, "
         "destcountry string, destcity string, srclatitude double, srclongitude double, "
         "destlatitude double, destlongitude double, year int, month int, day int, hour int")


# Login rows made up for the test (addresses and places are invented).
def _login(t="2024-05-01 10:00:00", result="4625"):
    return (t, result, "1.1.1.1", "10.0.0.1", "10.250.0.9", "CN", "China", "X", "US", "USA", "Y",
            1.25, 2.5, None, 3.75, 2024, 5, 1, 10)


@pytest.mark.parametrize("copies,expected", [(2, 0), (3, 1), (10, 1)])
def test_repeats_needed(spark, copies, expected):
    df = spark.createDataFrame([_login()] * copies, LOGIN)
    assert bruteforce.brute_force_records(df).count() == expected


def test_one_second_apart_is_not_brute_force(spark):
    rows = [_login(f"2024-05-01 10:00:0{i}") for i in range(3)]
    assert bruteforce.brute_force_records(spark.createDataFrame(rows, LOGIN)).count() == 0


def test_groups_differing_in_result_give_equal_records(spark):
    rows = [_login(result="4625")] * 3 + [_login(result="529")] * 3
    out = bruteforce.brute_force_records(spark.createDataFrame(rows, LOGIN)).collect()
    assert len(out) == 2 and out[0] == out[1]


def test_unmatched_and_duplicate_taxonomy_keys(spark):
    alerts = spark.createDataFrame(
        [("1", "2"), ("9", "9"), (None, "2"), ("1", None)], "category string, subCategory string")
    tax = spark.createDataFrame(
        [("a", "1", "c", "2", "first"), ("b", "1", "c", "2", "second")],
        "id string, category string, catdesc string, subcategory string, subdesc string")
    obs = Observation("unmatched")
    joined = enrich.enrich_ids(
        alerts.selectExpr("*", *[f"CAST(NULL AS STRING) AS {c}" for c in enrich.IDS_COLUMNS
                                 if c not in ("category", "subCategory")]), tax, obs)
    rows = joined.collect()
    assert len(rows) == 5
    assert sorted(r.subdesc or "" for r in rows) == ["", "", "", "first", "second"]
    assert obs.get["unmatched"] == 3


def test_near_miss_vectors(spark):
    spread = [_login(f"2024-05-01 10:00:0{i}") for i in (1, 2, 2, 3)]   # 4 attempts, peak 2
    exact = [_login("2024-05-01 11:00:00")] * 3                          # caught by the exact rule
    out = bruteforce.near_misses(spark.createDataFrame(spread + exact, LOGIN)).collect()
    assert [(r.attempts, r.distinct_seconds) for r in out] == [(4, 3)]
