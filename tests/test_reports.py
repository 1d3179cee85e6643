"""Reports against their SQL statement run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from staffwise.operators import reports
from staffwise.sources.tables import load_tables
from tests.oracle import assert_same, duck

REPORTS = [
    ("dept_payroll", "n_employees"),
    ("dept_salary_stats", None),
    ("top_two_salaries", "salary"),
    ("average_age", None),
    ("age_bands", None),
    ("dept_headcount", "n_employees"),
    ("hires_by_year", "n_employees"),
    ("reviews_by_month", "n_reviews"),
    ("environment_satisfaction_counts", "rating"),
    ("job_satisfaction_counts", "rating"),
    ("relationship_satisfaction_counts", "rating"),
    ("work_life_balance_counts", "rating"),
    ("self_rating_counts", "rating"),
    ("review_trends_by_year", None),
    ("decoded_reviews", None),
    ("active_employees", None),
    ("most_satisfied_role", "n_reviews"),
    ("least_satisfied_role", "n_reviews"),
    ("gender_by_dept", "n_employees"),
    ("older_than_average", None),
    ("travel_frequency", "n_employees"),
    ("headcount_by_role", "n_employees"),
    ("long_commuters", None),
    ("headcount_by_dept_state", None),
    ("salary_by_education", "avg_salary"),
    ("salary_by_role", "avg_salary"),
    ("overtime_by_role", "job_role"),
    ("rating_by_marital_status", None),
    ("rating_by_gender", None),
    ("rating_by_state", None),
    ("dept_manager_summary", None),
    ("dept_summary_per_employee", None),
    ("dept_employee_ranking", None),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,order_col", REPORTS)
def test_report_matches_sql(spark, name, order_col, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    t = load_tables(spark, base)
    df = getattr(reports, name)(t)
    sql = getattr(reports, name.upper() + "_SQL")
    assert_same(df, duck(base), sql, ordered_by=order_col)


def test_ranking_per_employee(spark, sf001):
    t = load_tables(spark, sf001)
    df = reports.dept_employee_ranking_per_employee(t)
    assert_same(df, duck(sf001), reports.DEPT_EMPLOYEE_RANKING_PER_EMPLOYEE_SQL)
