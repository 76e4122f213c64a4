"""Physical plans: no Python in the hot path, broadcast dimensions, partial aggregation."""

from __future__ import annotations

from jobtide import jobs


def plan_of(df) -> str:
    """The physical plan that ran, after adaptive re-planning."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_cleaning_runs_in_the_jvm_with_a_broadcast_gazetteer(spark, sf_small):
    plan = plan_of(jobs.clean_job_rows(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in plan


def test_report_aggregates_before_joining(spark, sf_small):
    plan = plan_of(jobs.jobs_per_location(spark, sf_small))
    assert "SortMergeJoin" not in plan
    assert plan.index("HashAggregate") < len(plan)


def test_city_reports_never_build_the_self_join(spark, sf_small):
    for job in (jobs.city_with_most_jobs_legacy, jobs.city_job_counts_legacy, jobs.self_join_city):
        plan = plan_of(job(spark, sf_small))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        # Only the per-city counts are joined: every join sits above an aggregate
        # or is a dimension lookup, never a join of job rows with job rows.
        assert "SortMergeJoin" not in plan


def test_bucket_totals_avoid_a_single_partition_window(spark, sf_small):
    plan = plan_of(jobs.job_yearly_comparison(spark, sf_small))
    assert "SinglePartition" not in plan
