"""Physical plans: no row-at-a-time Python, filters reach the scans, lookups are broadcast."""

from __future__ import annotations

from cohortlab import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cohort_plan_shape(spark, medium_dir):
    b = jobs.study(spark, medium_dir, reuse=False)
    plan = _plan(b.cohort)
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan


def test_filters_reach_the_scan(spark, medium_dir):
    plan = _plan(jobs.eligible_tumors(spark, medium_dir))
    assert "PushedFilters: [In(icd10" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "icd10" in line][0]
    # Only the columns the job needs are read.
    assert "t_p" not in scan and "laterality" not in scan


def test_procedure_codes_filtered_before_shuffle(spark, medium_dir):
    plan = jobs.operation_flags(spark, medium_dir)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    exchange = next(i for i, ln in enumerate(lines) if "Exchange" in ln)
    assert any("Filter" in ln for ln in lines[exchange:])
    assert "partial_max" in plan


def test_one_row_results_enter_as_scalar_subqueries(spark, medium_dir):
    from cohortlab.plans import model as M

    b = jobs.study(spark, medium_dir, reuse=False)
    # Made-up strata: two districts, one of them with an unscored stratum.
    expected = spark.createDataFrame(
        [(1, 10, 4, 3.96), (1, 5, 1, None), (2, 20, 9, 8.05)],
        "district_id int, n long, treated long, expected double",
    )
    rates = M.observed_vs_expected(expected, M.pooled_rate(expected))
    for df in (b.trimmed, b.cohort, b.funnel(), rates):
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan
        assert "CartesianProduct" not in plan
    assert "Subquery" in _plan(b.trimmed)
    got = {r["kreis_id"]: (r["prob_st_obs"], r["mean_deutschland"]) for r in rates.collect()}
    assert got == {1: (0.33, 14 / 35), 2: (0.45, 14 / 35)}
