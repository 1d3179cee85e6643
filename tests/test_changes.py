"""Bulk changes: SQL statements for single-kind changes, a sequential replay for the whole feed."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from staffwise.functions.expressions import raise_by, raise_repeatedly
from staffwise.operators import changes
from staffwise.sources.tables import EMPLOYEE_CHANGE_SCHEMA, EMPLOYEE_COLUMNS, EMPLOYEE_SCHEMA, load_tables
from tests.oracle import _key, _norm, assert_same, duck
from tests.replay import replay


def _base(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


SINGLE = [
    ("insert_employees", lambda t: changes.insert_employees(t.employee, t.employee_change)),
    ("update_salaries", lambda t: changes.update_salaries(t.employee, t.employee_change)),
    ("transfer_employees", lambda t: changes.transfer_employees(t.employee, t.employee_change, t.department)),
    ("delete_employees", lambda t: changes.delete_employees(t.employee, t.employee_change)),
    ("marital_status_raise", lambda t: changes.marital_status_raise(t.employee, t.employee_change)),
    ("annual_raise", lambda t: changes.annual_raise(t.employee)),
    ("onboarding_messages", lambda t: changes.onboarding_messages(t.employee, t.employee_change)),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn", SINGLE)
def test_single_kind_change_matches_sql(spark, name, fn, folder):
    t = load_tables(spark, _base(folder))
    assert_same(fn(t), duck(_base(folder)), getattr(changes, name.upper() + "_SQL"))


def test_raise_is_exact(spark):
    df = spark.createDataFrame([("a", 100), ("b", -100), ("c", None), ("d", 9)], "emp_id string, s int")
    assert [r[0] for r in df.select(raise_by(F.col("s"), 15)).collect()] == [115, -115, None, 10]
    assert [r[0] for r in df.select(raise_repeatedly(F.col("s"), F.lit(2))).collect()] == [121, -121, None, 9]


def test_raise_past_the_int_range_names_the_employee(spark):
    rich = spark.createDataFrame(
        [("RICH", "Sales", 2_000_000_000, False)], "emp_id string, job_role string, salary int, attrition boolean"
    )
    employee = rich.select(*[F.col(c) if c in rich.columns else F.lit(None).cast(EMPLOYEE_SCHEMA[c].dataType).alias(c) for c in EMPLOYEE_COLUMNS])
    feed = spark.createDataFrame([(1, "marital", "RICH", None, None, None, "Married", None)], EMPLOYEE_CHANGE_SCHEMA)
    department = spark.createDataFrame([], "dept_id int")
    for raised in (
        changes.annual_raise(employee),
        changes.marital_status_raise(employee, feed),
        changes.apply_employee_changes(employee, department, feed),
        employee.limit(1).select(raise_repeatedly(F.lit(10), F.lit(100_000))),
    ):
        with pytest.raises(Exception, match="emp_id RICH"):
            raised.collect()


def test_hire_forms(spark):
    base = _base("odd")
    t = load_tables(spark, base)
    accepted = changes.accepted_hires(t.employee, t.hire_form)
    refused = changes.refused_forms(t.hire_form, accepted)
    assert accepted.count() + refused.count() == t.hire_form.select("form_id").distinct().count()
    assert {r.reason for r in refused.where("emp_id IS NULL").collect()} <= {"missing id"}
    hired = changes.hire_from_forms_job(spark, base)
    assert_same(hired, duck(base), changes.HIRE_FROM_FORMS_SQL)
    assert changes.accepted_hires(hired, t.hire_form).isEmpty()


def _rows(df):
    return sorted([tuple(_norm(r[c]) for c in df.columns) for r in df.collect()], key=_key)


def _check_replay(spark, employee, department, feed, chunk_seqs):
    emp_rows = [r.asDict() for r in employee.collect()]
    dept_ids = {r.dept_id for r in department.collect()}
    ch_rows = [r.asDict() for r in feed.collect()]
    exp_rows, exp_status = replay(emp_rows, dept_ids, ch_rows)
    got = changes.apply_employee_changes(employee, department, feed, chunk_seqs=chunk_seqs)
    exp = sorted([tuple(_norm(r[c]) for c in EMPLOYEE_COLUMNS) for r in exp_rows], key=_key)
    assert _rows(got.select(*EMPLOYEE_COLUMNS)) == exp
    st = changes.employee_change_status(employee, department, feed, chunk_seqs=chunk_seqs)
    assert _rows(st) == sorted([tuple(_norm(x) for x in s) for s in exp_status], key=_key)
    assert {r.status for r in st.collect()} <= set(changes.STATUSES)


@pytest.mark.parametrize("chunk_seqs", [3, changes.DEFAULT_CHUNK_SEQS])
def test_replay_small_case(spark, chunk_seqs):
    # Made-up people and changes for the test: repeats, re-hires, late copies.
    emp = [
        ("A1", "Ana", "Diaz", "Female", 30, None, 1, 5, None, 4, "Analyst", "Single", 100, True, None, False),
        ("A1", "Ana", "Diaz", "Female", 30, None, 1, 5, None, 4, "Analyst", "Single", 100, True, None, False),
        ("B2", "Bo", "Chen", "Male", 40, None, 2, 9, None, 3, "Clerk", "Married", 9, False, None, False),
    ]
    employee = spark.createDataFrame(emp, EMPLOYEE_SCHEMA)
    department = spark.createDataFrame([(1, "Ops", "A1"), (2, "Labs", None)], "dept_id int, dept_name string, manager_id string")
    ts = dt.datetime(2026, 1, 1)
    feed = [
        (1, "marital", "A1", None, None, None, "Married", ts),
        (2, "salary", "A1", None, 200, None, None, ts),
        (3, "marital", "A1", None, None, None, "Married", ts),
        (3, "marital", "A1", None, None, None, "Married", ts),
        (4, "insert", "A1", "Dup", 5, 1, None, ts),
        (5, "delete", "A1", None, None, None, None, ts),
        (6, "salary", "A1", None, 300, None, None, ts),
        (7, "insert", "A1", "Ana2", 50, 7, None, ts),
        (8, "transfer", "A1", None, None, 2, None, ts),
        (9, "transfer", "A1", None, None, 7, None, ts),
        (10, "marital", "A1", None, None, None, "Married", ts),
        (11, "insert", None, "Nobody", 1, 1, None, ts),
        (12, "delete", "ZZ", None, None, None, None, ts),
        (13, "insert", "C3", "Cy", None, None, None, ts),
        (14, "marital", "C3", None, None, None, "married", ts),
        (15, "delete", "B2", None, None, None, None, ts),
        (16, "delete", "B2", None, None, None, None, ts),
        (17, "insert", "B2", "Bo2", 1000, 2, None, ts),
        (18, "marital", "B2", None, None, None, "Married", ts),
        (19, "salary", "B2", None, None, None, None, ts),
        (20, "marital", "B2", None, None, None, "Married", ts),
    ]
    df = spark.createDataFrame(feed, EMPLOYEE_CHANGE_SCHEMA)
    _check_replay(spark, employee, department, df, chunk_seqs)


@pytest.mark.parametrize("folder,chunk_seqs", [("sf0.001", 50), ("odd", 97), ("odd", changes.DEFAULT_CHUNK_SEQS)])
def test_replay_matches_sequential(spark, folder, chunk_seqs):
    t = load_tables(spark, _base(folder))
    _check_replay(spark, t.employee, t.department, t.employee_change, chunk_seqs)
