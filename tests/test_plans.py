"""Plan properties of the report and determinism under repartitioned inputs."""

from __future__ import annotations

from cohortmap import jobs
from cohortmap.sources import load_sources


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_stays_in_the_jvm_and_avoids_pair_joins(spark, sf001):
    plan = physical_plan(jobs.child_population_report(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    assert "BroadcastHashJoin" in plan


def test_latest_records_are_cut_before_the_shuffle_and_filters_reach_the_scan(spark, sf001):
    df = jobs.latest_active_address(spark, sf001)
    df.collect()
    plan = physical_plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(is_active), EqualTo(is_active,1), IsNotNull(postal_code)" in formatted


def test_repartitioned_inputs_give_the_same_report(spark, sf001):
    src = load_sources(spark, sf001)
    shuffled = src.replace(**{n: src.table(n).repartition(7) for n in src.NAMES})
    a = sorted(map(tuple, jobs.build_report(src).collect()))
    b = sorted(map(tuple, jobs.build_report(shuffled).collect()))
    assert a == b
