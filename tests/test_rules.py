"""Per-employee rules against their SQL statement run in DuckDB."""

from __future__ import annotations

import os

import pytest

from staffwise.operators import hierarchy, rules
from staffwise.sources.tables import load_tables
from tests.oracle import assert_same, duck

RULES = [
    (rules, "attrition_rate_by_dept"),
    (rules, "overtime_share"),
    (rules, "overtime_share_by_role"),
    (rules, "latest_review"),
    (rules, "employee_performance"),
    (rules, "promotion_eligibility"),
    (rules, "best_employee_by_dept"),
    (hierarchy, "reporting_chain"),
    (rules, "employee_profile"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", RULES)
def test_rule_matches_sql(spark, module, name, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(module, name)(load_tables(spark, base))
    assert_same(df, duck(base), getattr(module, name.upper() + "_SQL"))


def test_options_and_messages(spark, sf001):
    t = load_tables(spark, sf001)
    shares = rules.overtime_share(t, active_only=True, message=True).first()
    assert abs(shares.yes_pct + shares.no_pct - 100.0) < 1e-9
    assert shares.message.startswith("Overtime: ")
    one = rules.attrition_rate(t, dept_id=1).collect()
    full = {r.dept_id: r.attrition_pct for r in rules.attrition_rate(t).collect()}
    assert len(one) == 1 and one[0].attrition_pct == full[1]
    some = rules.promotion_eligibility(t, message=True).where("qualified").first()
    assert some.message == "Qualified for promotion"
    best_active = {r.dept_id for r in rules.best_employee(t, active_only=True).collect()}
    assert best_active <= {r.dept_id for r in rules.best_employee(t).collect()}
