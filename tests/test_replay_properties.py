"""Properties of the change-feed replay over random made-up feeds.

The Spark replay must equal a one-at-a-time replay for any feed and any width
of the seq ranges its prefix scan is split into, and single-kind changes must
keep the set of employee ids.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staffwise.operators import changes
from staffwise.sources.tables import EMPLOYEE_CHANGE_SCHEMA, EMPLOYEE_COLUMNS, EMPLOYEE_SCHEMA
from tests.oracle import _key, _norm
from tests.replay import replay

IDS = ["A", "B", "C", None]
OPS = ["insert", "salary", "transfer", "marital", "delete"]
TS = dt.datetime(2026, 3, 1)

change = st.tuples(
    st.sampled_from(OPS),
    st.sampled_from(IDS),
    st.sampled_from(["Ann", None]),
    st.one_of(st.none(), st.integers(min_value=-50, max_value=5000)),
    st.sampled_from([1, 2, 9, None]),
    st.sampled_from(["Married", "Single", "married", None]),
)
feeds = st.lists(change, min_size=0, max_size=25)
starts = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(min_value=0, max_value=3000)), max_size=4)


def _employee_rows(start):
    rows = []
    for eid, salary in start:
        r = {c: None for c in EMPLOYEE_COLUMNS}
        r.update(emp_id=eid, first_name="X", salary=salary, dept_id=1, marital_status="Single", attrition=False)
        rows.append(r)
    return rows


def _sorted(rows):
    return sorted([tuple(_norm(x) for x in r) for r in rows], key=_key)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(start=starts, feed=feeds, chunk=st.sampled_from([1, 2, 5, 1000]), copies=st.booleans())
def test_replay_equals_sequential(spark, start, feed, chunk, copies):
    emp_rows = _employee_rows(start)
    ch_rows = [
        dict(seq=i + 1, op=op, emp_id=eid, first_name=fn, salary=sal, dept_id=dep, marital_status=ms, changed_at=TS)
        for i, (op, eid, fn, sal, dep, ms) in enumerate(feed)
    ]
    delivered = list(reversed(ch_rows)) + (ch_rows[: len(ch_rows) // 2] if copies else [])
    employee = spark.createDataFrame([tuple(r[c] for c in EMPLOYEE_COLUMNS) for r in emp_rows], EMPLOYEE_SCHEMA)
    department = spark.createDataFrame([(1, "Ops", "A"), (2, "Labs", None)], "dept_id int, dept_name string, manager_id string")
    feed_df = spark.createDataFrame(
        [tuple(r[f.name] for f in EMPLOYEE_CHANGE_SCHEMA.fields) for r in delivered], EMPLOYEE_CHANGE_SCHEMA
    )
    want_rows, want_status = replay(emp_rows, {1, 2}, ch_rows)
    got = changes.apply_employee_changes(employee, department, feed_df, chunk_seqs=chunk)
    assert _sorted([tuple(r[c] for c in EMPLOYEE_COLUMNS) for r in got.collect()]) == _sorted(
        [tuple(r[c] for c in EMPLOYEE_COLUMNS) for r in want_rows]
    )
    st_df = changes.employee_change_status(employee, department, feed_df, chunk_seqs=chunk)
    assert _sorted([tuple(r) for r in st_df.select("seq", "op", "emp_id", "status").collect()]) == _sorted(want_status)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(start=starts, feed=feeds)
def test_single_kind_changes_keep_ids(spark, start, feed):
    emp_rows = _employee_rows(start)
    employee = spark.createDataFrame([tuple(r[c] for c in EMPLOYEE_COLUMNS) for r in emp_rows], EMPLOYEE_SCHEMA)
    department = spark.createDataFrame([(1, "Ops", "A")], "dept_id int, dept_name string, manager_id string")
    feed_df = spark.createDataFrame(
        [(i + 1, op, eid, fn, sal, dep, ms, TS) for i, (op, eid, fn, sal, dep, ms) in enumerate(feed)],
        EMPLOYEE_CHANGE_SCHEMA,
    )
    ids = sorted(r.emp_id for r in employee.collect())
    for out in (
        changes.update_salaries(employee, feed_df),
        changes.transfer_employees(employee, feed_df, department),
        changes.marital_status_raise(employee, feed_df),
        changes.annual_raise(employee),
    ):
        assert sorted(r.emp_id for r in out.collect()) == ids
