import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seclog.operators import incidents
from seclog.operators.bruteforce import ATTEMPT_KEYS
from seclog.plans import investigation as plans, reporting
from seclog.schemas import LOGIN_SCHEMA
from tests.conftest import assert_same, rows_of_spark

CASES = [
    (plans.attack_incidents, plans.ATTACK_INCIDENTS_SQL),
    (plans.logins_after_brute_force, plans.LOGINS_AFTER_BRUTE_FORCE_SQL),
    (reporting.geo_week_over_week, reporting.GEO_WEEK_OVER_WEEK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def _logins(spark, rows):
    """Made-up attempts: (time, result, source, target)."""
    names = LOGIN_SCHEMA.fieldNames()
    full = [tuple(dict(zip(["collecttime", "loginresult", "srcip", "destip"], r)).get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, LOGIN_SCHEMA)


def _near_misses(seconds, threshold, window):
    """Bursts of one login by definition: join the windows that share an attempt."""
    spans = []
    for s in range(min(seconds) - window, max(seconds) + 1):
        inside = {i for i, t in enumerate(seconds) if s <= t < s + window}
        if len(inside) > threshold:
            for other in [x for x in spans if x & inside]:
                spans.remove(other)
                inside |= other
            spans.append(inside)
    quiet = [b for b in spans if max(sum(seconds[i] == seconds[j] for j in b) for i in b) <= 2]
    return len(quiet), sum(map(len, quiet))


def test_near_miss_sweep_matches_the_definition(spark):
    draw = random.Random(5)
    logins = defaultdict(list)
    for source in [None, "1.1.1.1", "2.2.2.2", "3.3.3.3"]:
        logins[source] = [draw.randrange(400) for _ in range(40 if source else 12)]
    rows = [(f"2024-05-01 10:{t // 60:02d}:{t % 60:02d}", "4625", source, "10.0.0.1")
            for source, times in logins.items() for t in times] + [("N/A", "4625", "1.1.1.1", "10.0.0.1")]
    thresholds, windows = [2, 3, 5], [10, 60]
    want = []
    for t in thresholds:
        for w in windows:
            found = [_near_misses(times, t, w) for times in logins.values()]
            want.append((t, w, sum(n for n, _ in found), sum(a for _, a in found)))
    assert any(row[2] for row in want)
    assert rows_of_spark(incidents.near_miss_sweep(_logins(spark, rows), thresholds, windows)) == want


def test_near_miss_sweep_of_no_logins_is_all_zeros(spark):
    assert set(ATTEMPT_KEYS) <= set(LOGIN_SCHEMA.fieldNames())
    got = rows_of_spark(incidents.near_miss_sweep(_logins(spark, []), [2, 3], [10]))
    assert got == [(2, 10, 0, 0), (3, 10, 0, 0)]


def test_near_miss_sweep_sorts_attempts_once(spark):
    swept = incidents.near_miss_sweep(_logins(spark, []), [2, 3, 4], [10, 60])
    plan = swept._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Sort \[.*\bsecond#\d+L ASC", plan)) == 1


def test_near_miss_sweep_keeps_nulls_apart(spark):
    # Made-up attempts: the same address once as source and once as target.
    rows = [(f"2024-05-01 10:00:0{i}", "4625", *(("1.1.1.1", None) if i % 2 else (None, "1.1.1.1"))) for i in range(4)]
    assert rows_of_spark(incidents.near_miss_sweep(_logins(spark, rows), [2], [10])) == [(2, 10, 0, 0)]


def test_success_in_the_second_of_the_attack_does_not_count(spark):
    attack = [("2024-05-01 10:00:00", None, "1.1.1.1", "10.0.0.1")] * 3
    same = [("2024-05-01 10:00:00", "success", "1.1.1.1", "10.0.0.1")]
    later = [("2024-05-01 10:00:01", "4624", "1.1.1.1", "10.0.0.1")] * 2
    assert not incidents.logins_after_brute_force(_logins(spark, attack + same)).collect()
    row, = incidents.logins_after_brute_force(_logins(spark, attack + same + later)).collect()
    assert (row.attacks, row.successes) == (1, 2)


# Made-up attacks: source, minute, type, target, feed.
ATTACKS = [("a", 1, "xss", "0", "web"), ("a", 2, "xss", "10.0.0.1", "ids"), ("a", 2, "xss", "10.0.0.1", "ids"),
           ("a", 3, None, None, "ids"), ("a", 65, None, "0", "web"),
           ("b", 25, "xss", "10.0.0.1", "web"), ("b", 35, "xss", "10.0.0.2", "web"), ("b", 62, None, "10.0.0.1", "ids"),
           ("b", 92, "scan", "0", "web"), (None, 1, "xss", "0", "web"), ("c", None, "xss", "0", "web")]


def _incidents(spark):
    rows = [(s, None if m is None else m * 60, *rest) for s, m, *rest in ATTACKS]
    attacks = spark.createDataFrame(rows, "src_ip string, s long, attack_type string, dst_ip string, feed string")
    attacks = attacks.withColumn("attack_time", F.timestamp_seconds("s"))
    return incidents.incidents(incidents.incident_slots(attacks, 1800), 1800)


def test_incidents_within_a_slot_and_across_slots(spark):
    minutes = [(F.unix_seconds(c) / 60).cast("int") for c in ("started", "ended")]
    got = _incidents(spark).select("src_ip", *minutes, "attacks", "attack_types", "targets", "feeds")
    assert rows_of_spark(got) == [("a", 1, 3, 4, 1, 1, 2), ("a", 65, 65, 1, 0, 0, 1),
                                  ("b", 25, 62, 3, 1, 2, 2), ("b", 92, 92, 1, 1, 0, 1)]


def test_incidents_within_a_slot_are_not_shuffled_after_the_join(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _incidents(spark)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    after_join = plan[plan.index("Union"):].split("SortMergeJoin")[0]
    assert "HashAggregate" in after_join and "Exchange" not in after_join


def test_gap_must_be_positive(spark):
    with pytest.raises(ValueError):
        incidents.incident_slots(spark.range(1), 0)
