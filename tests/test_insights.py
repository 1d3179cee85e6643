"""Insight queries against their SQL statements run in DuckDB."""

from __future__ import annotations

import os

import pytest

from staffwise.operators import insights
from staffwise.sources.tables import load_tables
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name",
    ["attrition_by_hire_year", "manager_span", "promotion_backlog_by_dept", "review_coverage_by_year", "satisfaction_by_dept",
     "dept_turnover_by_year", "review_gap_by_employee", "rating_differences", "pay_gap_by_role"],
)
def test_insight_matches_sql(spark, name, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(insights, name)(load_tables(spark, base))
    assert_same(df, duck(base), getattr(insights, name.upper() + "_SQL"))


def test_salary_bands_rank_bounds(spark):
    t = load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    got = {r.education_level: r for r in insights.salary_band_by_education(t).collect()}
    rows = t.employee.where("attrition = false AND salary IS NOT NULL").join(t.education_level, "edu_id").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.education_level, []).append(r.salary)
    assert set(got) == set(groups)
    for level, vals in groups.items():
        vals.sort()
        n = len(vals)
        g = got[level]
        assert g.n_employees == n and g.q1_salary <= g.median_salary <= g.q3_salary
        for q, v in ((0.25, g.q1_salary), (0.5, g.median_salary), (0.75, g.q3_salary)):
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            slack = max(0.01 * n, 1)
            assert lo - slack <= q * n <= hi + 1 + slack
