"""Estimates and tests over the workforce against SQL or plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest

from staffwise.operators import audits, statistics
from staffwise.sources.tables import CAREER_EVENT_SCHEMA, DEPARTMENT_SCHEMA, EDUCATION_RECORD_SCHEMA, EMPLOYEE_SCHEMA, HRTables, load_tables
from tests.oracle import assert_same, duck

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def base(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@FOLDERS
def test_survival_and_label_variants_match_sql(spark, folder):
    t = load_tables(spark, base(folder))
    assert_same(statistics.attrition_survival(t), duck(base(folder)), statistics.ATTRITION_SURVIVAL_SQL)
    assert_same(audits.label_variants(t), duck(base(folder)), audits.LABEL_VARIANTS_SQL)


def test_survival_by_hand(spark):
    # Four stays of made-up people: left after 400 and 800 days, open for 800 and 366; one person left and came back.
    day = dt.date(2026, 12, 31)
    ago = lambda n: day - dt.timedelta(n)
    rows = [
        (1, "a", "hire", ago(900), 1), (2, "a", "leave", ago(500), 1), (3, "a", "hire", ago(366), 1), (3, "a", "hire", ago(366), 1),
        (4, "b", "hire", ago(2000), 1), (5, "b", "change", ago(1500), 2), (6, "b", "leave", ago(1200), 2), (7, "b", "leave", ago(1100), 2),
        (8, "c", "leave", ago(3000), 1), (9, "c", "change", ago(800), 1),
    ]
    events = spark.createDataFrame([(i, p, e, d, "r", k, None) for i, p, e, d, k in rows], CAREER_EVENT_SCHEMA)
    found = statistics.attrition_survival(HRTables(spark, None, {"career_event": events}))
    assert {tuple(r)[:3]: pytest.approx(r.still_employed) for r in found.collect()} == {(1, 1, 4): 1.0, (1, 2, 2): 2 / 3}


def test_label_variants_by_hand(spark):
    # Made-up labels: case and trailing spaces are ignored, leading spaces and accents are not.
    states = ["North", "north ", "north ", " North", "Nörth", "South", "", "  ", "NÖRTH"]
    people = spark.createDataFrame([tuple(s if f.name == "state" else None for f in EMPLOYEE_SCHEMA) for s in states], EMPLOYEE_SCHEMA)
    others = {"department": spark.createDataFrame([], DEPARTMENT_SCHEMA), "education_record": spark.createDataFrame([], EDUCATION_RECORD_SCHEMA)}
    found = audits.label_variants(HRTables(spark, None, {"employee": people, **others})).collect()
    assert {(r.label, r.n_rows, r.usual_label) for r in found} == {
        ("North", 1, "north "), ("north ", 2, "north "), ("Nörth", 1, "NÖRTH"), ("NÖRTH", 1, "NÖRTH"), ("", 1, ""), ("  ", 1, ""),
    }


@FOLDERS
def test_rating_differences_match_plain_ranks(spark, folder):
    t = load_tables(spark, base(folder))
    rated = t.employee.where("attrition = false").join(t.review, "emp_id").where("manager_rating IS NOT NULL").collect()
    for row in statistics.rating_difference_test(t).collect():
        values = [(r[row.attribute], r.manager_rating) for r in rated]
        values = [v for v in values if v[0] is not None and (row.attribute != "gender" or v[0] in ("Male", "Female"))]
        ratings = np.array([v for _, v in values])
        found, counts = np.unique(ratings, return_counts=True)
        mean_rank = dict(zip(found.tolist(), (np.cumsum(counts) - (counts - 1) / 2).tolist(), strict=True))
        groups, n = defaultdict(list), len(values)
        for group, rating in values:
            groups[group].append(mean_rank[rating])
        h = 12 / (n * (n + 1)) * sum(sum(g) ** 2 / len(g) for g in groups.values()) - 3 * (n + 1)
        h /= 1 - sum(c**3 - c for c in counts.tolist()) / (n**3 - n)
        assert (row.n_groups, row.n_reviews) == (len(groups), n)
        assert row.h == pytest.approx(h, rel=1e-6) and row.effect == pytest.approx(h / (n - 1), rel=1e-6)
        assert row.p_value == pytest.approx(statistics.chi_squared_tail(h, len(groups) - 1), abs=1e-6)


def test_rating_difference_without_reviews(spark):
    t = load_tables(spark, base("sf0.001"))
    found = statistics.rating_difference_test(t.with_table("review", t.review.where("false"))).collect()
    assert sorted(map(tuple, found)) == [(a, 0, 0, None, None, None) for a in ("gender", "marital_status", "state")]


def test_chi_squared_tail_has_the_values_of_printed_tables():
    for freedom, x, chance in [(1, 3.841, 0.05), (2, 5.991, 0.05), (5, 15.086, 0.01), (10, 18.307, 0.05), (29, 42.557, 0.05), (100, 77.929, 0.95)]:
        assert statistics.chi_squared_tail(x, freedom) == pytest.approx(chance, abs=2e-5)
    assert statistics.chi_squared_tail(0, 3) == 1 and statistics.chi_squared_tail(5000, 3) < 1e-300


def gap_by_hand(people):
    """Amount for men in the fit over one column per role and level, and whether the rows determine it."""
    roles, levels = sorted({p.job_role for p in people}), sorted({p.edu_id for p in people})
    days = [(dt.date(2026, 12, 31) - p.hire_date).days / 1000 for p in people]
    x = np.array(
        [[*(p.job_role == r for r in roles), *(p.edu_id == e for e in levels), d, p.gender == "Male"] for p, d in zip(people, days, strict=True)], float
    )
    if np.linalg.matrix_rank(x) == np.linalg.matrix_rank(x[:, :-1]):
        return None
    return np.linalg.lstsq(x, np.array([p.salary for p in people], float), rcond=None)[0][-1]


@pytest.mark.parametrize("where", ["true", "gender = 'Male'", "salary > 120000", "emp_id < '02'", "false"])
@FOLDERS
def test_adjusted_pay_gap_matches_a_direct_fit(spark, folder, where):
    t = load_tables(spark, base(folder))
    t = t.with_table("employee", t.employee.where(where))
    (row,) = statistics.adjusted_pay_gap(t).collect()
    people = t.employee.where("attrition = false AND gender IN ('Female', 'Male')").dropna(subset=["job_role", "edu_id", "hire_date", "salary"]).collect()
    pay = {g: [p.salary for p in people if p.gender == g] for g in ("Female", "Male")}
    assert (row.n_women, row.n_men) == (len(pay["Female"]), len(pay["Male"]))
    assert (row.avg_women is None) == (not pay["Female"])
    expected = gap_by_hand(people) if people else None
    if expected is None:
        assert row.unexplained is None and row.explained is None
    else:
        assert row.unexplained == pytest.approx(expected, rel=1e-6, abs=1e-3)
        assert row.explained + row.unexplained == pytest.approx(np.mean(pay["Male"]) - np.mean(pay["Female"]))
