"""Physical plans of the lazy operators: no Cartesian products, no Python evaluation,
no window over an unpartitioned input; scans read only the columns a report needs."""

from __future__ import annotations

import re

import pytest

from staffwise.operators import approx, audits, hierarchy, insights, reports, rules
from staffwise.plans.refresh import REPORTS
from staffwise.sources.tables import load_tables

OPERATORS = sorted(
    set(REPORTS)
    | {"dept_summary_per_employee", "dept_employee_ranking_per_employee", "decoded_reviews", "latest_review",
       "employee_performance", "promotion_eligibility", "approx_reviewed_employees_by_month",
       "check_unique_manager", "check_primary_keys", "check_foreign_keys", "check_rating_range"}
)
MODULES = (reports, rules, hierarchy, audits, approx, insights)

# Operators allowed one window without a partition key, and why.
SMALL_GLOBAL_WINDOWS = {"review_coverage_by_year": "running sum over the calendar of years, a few dozen rows"}


def _operator(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", OPERATORS)
def test_plan_shape(spark, sf0001, capsys, name):
    df = _operator(name)(load_tables(spark, sf0001))
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line) and name not in SMALL_GLOBAL_WINDOWS:
            assert not re.search(r"\], \[\], \[", line), line


def test_report_scan_reads_only_needed_columns(spark, sf0001, capsys):
    df = reports.salary_by_role(load_tables(spark, sf0001))
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<job_role:string,salary:int,attrition:boolean>" in plan
    assert "IsNotNull(attrition)" in plan and "EqualTo(attrition," in plan
