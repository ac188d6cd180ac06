import pytest
from pyspark.sql import functions as F

from seclog.functions.signatures import FAMILIES
from seclog.operators import discovery
from seclog.plans import discovery as jobs
from tests.conftest import assert_same


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(jobs.missing_signatures(spark, root), root, jobs.MISSING_SIGNATURES_SQL)
    assert_same(jobs.suggest_taxonomy_keys(spark, root), root, jobs.SUGGEST_TAXONOMY_KEYS_SQL)


def test_literals_of_a_missing_family_are_found(spark):
    """Made-up traffic: one source probes with two kinds of attack, and only one is covered by a signature."""
    known, removed = FAMILIES["sql_injection"][0], FAMILIES["path_scan"][0].strip("/?&=")
    rows = [(f"/shop?id={i % 3}", "1.1.1.1", f"2024-05-01 08:{i % 60:02}:00") for i in range(300)]
    rows += [(f"/a?q={known}", "6.6.6.6", f"2024-05-01 0{h}:00:00") for h in range(3)]
    rows += [(f"/x/{removed}?n={i}", "6.6.6.6", f"2024-05-01 01:{i:02}:00") for i in range(0, 10)]
    rows += [(f"/x/{removed}", "6.6.6.6", "2024-05-01 05:00:00"), (None, "6.6.6.6", "2024-05-01 01:00:00"), ("/", None, None)]
    web = spark.createDataFrame(rows, "requestpage string, srcip string, collecttime string")
    best = discovery.missing_signatures(discovery.suspect_requests(web, rules=FAMILIES | {"path_scan": []})).orderBy(F.desc("odds_ratio"), "part").collect()
    assert {r.part for r in best} == {"x", removed, "n"}
    assert all(r.suspect_requests == 10 for r in best) and {r.part: r.ordinary_requests for r in best}["x"] == 1


def test_padded_and_mistyped_codes_find_their_key(spark):
    # Codes made up for the test.
    taxonomy = spark.createDataFrame([("10", "3"), ("10", "44"), ("20", " 3"), (None, "1"), ("0", "0")], "category string, subcategory string")
    asked = {("010", "03"): (0, 1, "10", "3"), ("10", "4"): (1, 2, None, None), ("1", "44"): (1, 1, "10", "44"), ("99", "3"): (None, 0, None, None),
             ("10x", "44"): (1, 1, "10", "44"), ("30", "3"): (1, 2, None, None), (None, "3"): (None, 0, None, None), ("000", ""): (1, 1, "0", "0"), ("", ""): (None, 0, None, None)}
    unmatched = spark.createDataFrame([(*k, 1) for k in asked], "category string, subCategory string, alerts long")
    assert {(r[0], r[1]): tuple(r[3:]) for r in discovery.suggest_keys(unmatched, taxonomy).collect()} == asked
