"""Reports, rules and audits of a company small enough to work out on paper.

The people are made up for the test. Bob's row is there twice, Cem has left, nobody knows
whether Eve has, and Dee lacks most details.
"""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from staffwise.operators import audits, hierarchy, reports, rules
from staffwise.sources.tables import SCHEMAS, HRTables

BOB = ("B", "Bob", "Ray", "Male", 50, "Rarely", 2, 10, "CA", 3, "Rep", "Single", 301, False, date(2020, 6, 1), False)
COMPANY = {
    "employee": [
        ("A", "Ann", "Lee", "Female", 30, "Rarely", 1, 40, "CA", 4, "Rep", "Married", 100, True, date(2020, 1, 5), False),
        BOB,
        BOB,
        ("C", "Cem", "Ito", "Male", 65, "Never", 3, 50, "NY", 5, "Dev", "Single", 500, True, date(2021, 1, 1), True),
        ("D", "Dee", None, "Female", None, None, 1, None, "NY", 7, "Dev", None, None, None, None, False),
        ("E", "Eve", "Fox", "Female", 41, "Never", 99, 36, "CA", 4, "Rep", "Single", 200, False, date(2021, 3, 1), None),
    ],
    "review": [
        ("R1", "A", date(2021, 1, 10), 5, 5, 3, 3, 3, 4),
        ("R2", "A", date(2022, 1, 10), 4, 5, 3, 3, 4, 4),
        ("R3", "B", date(2022, 2, 1), 1, 1, 2, 2, 5, 5),
        ("R4", "C", date(2021, 1, 15), 5, 5, 5, 5, 2, 9),
        ("R5", "B", date(2022, 2, 1), None, 1, 2, 2, None, 5),
        ("R6", "D", date(2022, 3, 1), 2, 2, 2, 2, 2, 2),
    ],
    "history": [("A", 3, 1, 1, 1), ("B", 5, 4, 4, 4), ("X", 9, 9, 9, 9)],
    "department": [(1, "Sales", "A"), (2, "Sales", "B"), (3, "Labs", "A"), (4, "Empty", None)],
    "education_level": [(i, f"Level {i}") for i in range(1, 6)],
    "rating_level": [(i, f"Rating {i}") for i in range(1, 6)],
    "satisfaction_level": [(i, f"Satisfaction {i}") for i in range(1, 6)],
}

NEEDS = "Needs Evaluation"
EXPECTED = {
    reports.dept_payroll: [("Sales", 4, 702), ("Labs", 1, 500)],
    reports.dept_salary_stats: [("Sales", 301, 100, 234), ("Labs", 500, 500, 500)],
    reports.top_two_salaries: [(500,), (301,)],
    reports.average_age: [(47,)],
    reports.age_bands: [(1, 3)],
    reports.dept_headcount: [("Sales", 4), ("Labs", 1)],
    reports.hires_by_year: [(2020, 3), (2021, 2)],
    reports.reviews_by_month: [(1, 3), (2, 2), (3, 1)],
    reports.most_satisfied_role: [("Rep", 2)],
    reports.least_satisfied_role: [("Rep", 4)],
    reports.gender_by_dept: [("Sales", "Female", 2), ("Sales", "Male", 2)],
    reports.older_than_average: [(2,)],
    reports.travel_frequency: [("Rarely", 3)],
    reports.long_commuters: [(1, 30)],
    reports.headcount_by_dept_state: [("Sales", "CA", 3), ("Sales", "NY", 1)],
    reports.salary_by_education: [("Level 4", 100), ("Level 3", 301)],
    reports.headcount_by_role: [("Rep", 3), ("Dev", 1)],
    reports.salary_by_role: [("Rep", 234), ("Dev", None)],
    reports.overtime_by_role: [("Rep", True, 1), ("Rep", False, 2), ("Dev", True, 1)],
    reports.rating_by_marital_status: [("Married", 3), ("Single", 5)],
    reports.rating_by_gender: [("Female", 3), ("Male", 5)],
    reports.rating_by_state: [("CA", 4), ("NY", 2)],
    reports.dept_manager_summary: [("A", "Sales", 3, 200, 100, 3), ("B", "Sales", 4, 1204, 301, 5)],
    reports.dept_employee_ranking: [("Bob Ray", "Sales", 1, 1), ("Ann Lee", "Sales", 2, 2), (None, "Sales", 3, 3)],
    reports.review_trends_by_year: [(2021, 2, 5, 5, 4, 4, 2, 6), (2022, 4, 2, 2, 2, 2, 3, 4)],
    rules.attrition_rate_by_dept: [(1, "Sales", 0.0), (2, "Sales", 0.0), (3, "Labs", 100.0)],
    rules.overtime_share: [(20.0, 40.0)],
    rules.employee_performance: [("A", "Excellent"), ("B", NEEDS), ("C", NEEDS), ("D", NEEDS), ("E", NEEDS)],
    rules.promotion_eligibility: [("A", True), ("B", False), ("C", False), ("D", False), ("E", False)],
    rules.best_employee_by_dept: [(1, "Ann Lee", "Sales"), (2, "Bob Ray", "Sales"), (3, "Cem Ito", "Labs")],
    rules.employee_profile: [
        ("A", "Ann Lee", "Sales", "Level 4", 2, date(2022, 1, 10), "Excellent", True),
        ("B", "Bob Ray", "Sales", "Level 3", 2, date(2022, 2, 1), NEEDS, False),
        ("C", "Cem Ito", "Labs", "Level 5", 1, date(2021, 1, 15), NEEDS, False),
        ("D", None, "Sales", None, 1, date(2022, 3, 1), NEEDS, False),
        ("E", "Eve Fox", None, "Level 4", 0, None, NEEDS, False),
    ],
    hierarchy.reporting_chain: [("A", 0, None), ("B", 0, None), ("C", 1, "A"), ("D", 1, "A"), ("E", 0, None)],
    audits.check_unique_manager: [("A", 2)],
    audits.check_primary_keys: [("employee", "B", 2)],
    audits.check_foreign_keys: [
        ("employee", "dept_id", "99", 1),
        ("employee", "edu_id", "7", 1),
        ("history", "emp_id", "X", 1),
        ("review", "self_rating", "9", 1),
    ],
    audits.check_rating_range: [("R4", "self_rating", 9)],
}


@pytest.fixture(scope="module")
def company(spark):
    return HRTables(spark, frames={name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in COMPANY.items()})


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_result_worked_out_by_hand(company, report):
    assert Counter(map(tuple, report(company).collect())) == Counter(EXPECTED[report])
