"""Plan shapes: work stays in the JVM, the taxonomy is broadcast, sources are scanned once."""

import pytest

from seclog.operators import reports
from seclog.plans import detection, normalise, reporting


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    detection.web_attack_records, detection.classifier_order_disagreements,
    normalise.all_attack_records, reporting.horizon_counts, reporting.daily_report,
])
def test_no_python_evaluation(spark, small, job):
    plan = _plan(job(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_enrichment_is_a_broadcast_join(spark, small):
    plan = _plan(normalise.enrich_ids_alerts(spark, small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_horizons_scan_each_source_once(spark, small):
    df = reports.horizon_counts(reporting._events(spark, small), "2024-06-01 00:00:00")
    plan = _plan(df)
    assert plan.count("web_requests.parquet") == 1
    assert plan.count("attack_list.parquet") == 1


def test_projection_reaches_the_scan(spark, small):
    plan = _plan(reporting.top_attacking_sources(spark, small))
    assert "ReadSchema: struct<src_ip:string>" in plan


@pytest.mark.parametrize("job", [
    normalise.login_brute_force_records, normalise.brute_force_by_target,
    detection.web_attacks_by_source, reporting.top_attacking_sources,
])
def test_hot_keys_are_combined_before_the_shuffle(spark, small, job):
    """Each grouping shuffle is fed by a partial aggregate, so a key holding a
    large share of rows reaches its reducer as one row per map task."""
    plan = _plan(job(spark, small))
    assert "Exchange hashpartitioning" in plan
    first_exchange = plan.index("Exchange hashpartitioning")
    assert "HashAggregate" in plan[first_exchange:]
    assert "partial_" in plan


def test_heavy_hitters_run_python_once_per_partition(spark, small):
    """The per-partition summaries are computed once and cached; the total and
    the report both read the cached relation."""
    plan = _plan(reporting.approx_heavy_hitter_sources(spark, small))
    assert "MapInPandas" in plan and "BatchEvalPython" not in plan
    assert "InMemoryRelation" in plan
