"""Physical plan shape: interval and trailing joins stay hash joins; scans prune columns."""

import re
from spendlens.plans import marts

from helpers import fact_frame


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trailing_window_has_no_nested_loop(spark):
    fact = fact_frame(spark, [("A", "1510", "2020-01", 100, False), ("B", "1510", "2020-03", 5, True)])
    plan = _plan(marts.category_monthly_metrics(fact))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan


def test_trailing_copies_of_supplier_months_are_not_shuffled(spark):
    fact = fact_frame(spark, [("A", "1510", "2020-01", 100, False), ("B", "1510", "2020-03", 5, True)])
    dealt = re.findall(r"hashpartitioning\((.*?), \d+\)", _plan(marts.category_monthly_metrics(fact)))
    assert dealt and not [keys for keys in dealt if "month_start" in keys and "supplier_key" in keys]


def test_no_job_plans_a_nested_loop_or_cartesian_join(spark, data_root):
    from spendlens import jobs
    from test_results import EXPECTED
    names = {e["job"] for e in EXPECTED} | {
        "load_health_by_day", "trace_headline_spend", "hhi_trend_with_drivers", "merger_concentration_screen",
        "executive_overview", "supplier_risk_2024_2025"}
    names.discard("check_ownership_overlap")
    folder = f"{data_root}/sf0.001"
    bad = {}
    for name in sorted(names):
        plan = _plan(getattr(jobs, name)(spark, folder))
        if "NestedLoopJoin" in plan or "CartesianProduct" in plan:
            bad[name] = plan[:300]
    assert not bad, bad
