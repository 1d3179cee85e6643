"""Career, education, version and constraint jobs against plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from staffwise.functions.joins import likely_among
from staffwise.operators import careers, changes, constraints, education, learning, versions
from staffwise.sources import sheets
from staffwise.sources.tables import EMPLOYEE_COLUMNS, SCHEMAS, HRTables, load_tables
from tests.oracle import assert_same, duck
from tests.replay import raise10, replay

END = dt.date(2026, 12, 31)
FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def tables(spark, folder):
    return load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))


@pytest.fixture
def no_small_tables(spark):
    """Plans as for tables that are too large to be sent to every task."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def careers_of(t):
    people = defaultdict(dict)
    for e in t.career_event.collect():
        people[e.emp_id][e.event_id] = e
    return {p: sorted(events.values(), key=lambda e: (e.event_date, e.event_id)) for p, events in people.items()}


def same(df, expected):
    assert Counter(map(tuple, df.collect())) == Counter(expected)


@FOLDERS
def test_position_on_the_day_of_each_review(spark, folder):
    t = tables(spark, folder)
    people, expected = careers_of(t), []
    for r in t.review.collect():
        past = [e for e in people.get(r.emp_id, []) if e.event_date <= r.review_date]
        held = (past[-1].job_role, past[-1].dept_id, past[-1].manager_id) if past and past[-1].event != "leave" else (None,) * 3
        expected.append((r.review_id, r.emp_id, r.review_date, r.manager_rating, *held))
    same(careers.reviews_by_position_held(t), expected)


@pytest.mark.parametrize("share", [0.01, 0.5])
def test_positions_of_frequent_and_other_ids(spark, monkeypatch, share):
    # With a share of 0.5, at most two ids count as frequent; with 0.01 all of these few do.
    monkeypatch.setattr(careers, "LARGE_SHARE", share)
    days = [dt.date(2020, 1, n) for n in range(1, 13)]
    hired, left = days[3], days[9]
    held = {f"p{k}": ("Clerk", k, "boss") for k in range(5)} | {"p1": (None, 1, None)}
    events = [(k, f"p{k}", "hire", hired, "Clerk", k, "boss") for k in range(5)] + [(k + 5, f"p{k}", "leave", left, None, k, None) for k in range(5)]
    events += [events[2], (20, "p1", "change", hired, None, 1, None), (21, None, "hire", hired, "Clerk", 1, "boss"), (22, "p2", "hire", None, "Clerk", 2, "boss")]
    reviews = [(f"r{n % 40}", "p0", days[n % 12], 3) for n in range(60)] + [(f"q{k}{n}", f"p{k}", days[n], k) for k in range(1, 6) for n in (2, 3, 8, 9)]
    reviews += [reviews[-6], ("n1", None, hired, 3), ("n2", "p1", None, 3), ("n3", None, None, None), (None, "p2", hired, None)]
    expected = []
    for review in reviews:
        _, emp_id, day, _ = review
        employed = emp_id in held and day is not None and hired <= day < left
        expected.append((*review, *(held[emp_id] if employed else (None, None, None))))
    t = HRTables(spark).with_table("career_event", spark.createDataFrame(events, SCHEMAS["career_event"]))
    rows = spark.createDataFrame(reviews, "review_id string, emp_id string, review_date date, manager_rating int")
    same(careers.reviews_by_position_held(t.with_table("review", rows)), expected)


def test_reviews_and_events_of_most_people_are_moved_once(spark, capsys, no_small_tables):
    careers.reviews_by_position_held(tables(spark, "sf0.01")).explain()
    most_people = capsys.readouterr().out.split("Union")[1].split("\n   +- ")[0]
    assert most_people.count("Exchange hashpartitioning(emp_id") == most_people.count("Exchange") == 2


@FOLDERS
def test_workforce_of_every_month(spark, folder):
    t = tables(spark, folder)
    counts = defaultdict(lambda: [0, 0, 0])
    for events in careers_of(t).values():
        events = [e for e in events if e.event_date <= END]
        for e in events:
            if e.event in ("hire", "leave"):
                counts[e.event_date.replace(day=1), e.dept_id][1 if e.event == "hire" else 2] += 1
        month = events[0].event_date.replace(day=1) if events else END
        at = 0
        while month <= END:
            following = (month + dt.timedelta(days=31)).replace(day=1)
            while at < len(events) and events[at].event_date < following:
                at += 1
            if events[at - 1].event != "leave":
                counts[month, events[at - 1].dept_id][0] += 1
            month = following
    same(careers.workforce_by_month(t), [(*key, *c) for key, c in counts.items()])


def years(start, end):
    return end.year - start.year - ((end.month, end.day) < (start.month, start.day))


@FOLDERS
def test_career_counters(spark, folder):
    t = tables(spark, folder)
    expected = []
    for person, events in careers_of(t).items():
        events = [e for e in events if e.event_date <= END]
        hires = [i for i, e in enumerate(events) if e.event == "hire"]
        events = events[hires[-1] if hires else 0 :]
        held = [e for e in events if e.event != "leave"]
        if not held:
            continue
        end = events[-1].event_date if events[-1].event == "leave" else END
        starts = [held[0].event_date]
        for column in ("job_role", "manager_id"):
            at = len(held) - 1
            while at and held[at - 1][column] == held[-1][column]:
                at -= 1
            starts.append(held[at].event_date)
        promoted = [e.event_date for e in held if e.event == "promotion"] or [held[0].event_date]
        starts.insert(2, promoted[-1])
        expected.append((person, *[years(s, end) for s in starts]))
    same(careers.build_career_history(t), expected)


@FOLDERS
def test_education_is_raised_but_never_lowered(spark, folder):
    t = tables(spark, folder)
    levels = {r.edu_id for r in t.education_level.collect()}
    best = {}
    for r in t.education_record.collect():
        if r.edu_id in levels:
            field = (r.education_field or "").strip() or None
            rank = (-r.edu_id, -(r.completed_on or dt.date.min).toordinal(), field is None, field or "")
            best[r.emp_id] = min(best.get(r.emp_id, (rank, r.edu_id, field)), (rank, r.edu_id, field), key=lambda b: b[0])
    expected = []
    for e in t.employee.collect():
        _, level, field = best.get(e.emp_id, (None, None, None))
        row = e.asDict()
        if level is not None and (e.edu_id not in levels or level > e.edu_id):
            row["edu_id"] = level
        expected.append((*[row[c] for c in EMPLOYEE_COLUMNS], field))
    same(education.update_employee_education(t), expected)


def versions_one_by_one(rows, dept_ids, feed):
    """Every version of every row, by applying one change after another."""
    applied = {seq for seq, _, _, status in replay(rows, dept_ids, feed)[1] if status == "applied"}
    by_id, out = defaultdict(dict), []
    for c in feed:
        if c["seq"] in applied:
            by_id[c["emp_id"]][c["seq"]] = c
    states = defaultdict(list)
    for r in rows:
        states[r["emp_id"]].append([r["salary"], r["dept_id"], r["marital_status"]])
    for emp_id in states.keys() | by_id.keys():
        now, since = states.get(emp_id, []), None
        for seq, c in [*sorted(by_id[emp_id].items()), (None, {"op": "end"})]:
            out += [(emp_id, since, seq, *state) for state in now]
            since = seq
            if c["op"] == "insert":
                now = [[c["salary"], c["dept_id"], None]]
            elif c["op"] == "delete":
                now = []
            for state in now:
                if c["op"] == "salary":
                    state[0] = c["salary"]
                elif c["op"] == "transfer":
                    state[1] = c["dept_id"]
                elif c["op"] == "marital":
                    state[2] = c["marital_status"]
                    state[0] = raise10(state[0]) if c["marital_status"] == "Married" else state[0]
    return out


@pytest.mark.parametrize("folder,chunk_seqs", [("sf0.001", 1 << 14), ("sf0.001", 7), ("odd", 50)])
def test_versions_of_employee_rows(spark, folder, chunk_seqs):
    t = tables(spark, folder)
    annotated = changes.annotate_changes(t.employee, t.department, t.employee_change, chunk_seqs)
    got = versions.versions_from_annotated(t.employee, annotated, chunk_seqs)
    feed = [r.asDict() for r in t.employee_change.collect()]
    rows = [r.asDict() for r in t.employee.collect()]
    same(got, versions_one_by_one(rows, {r.dept_id for r in t.department.collect()}, feed))


def test_versions_of_one_busy_employee(spark):
    # Made up for the test: two rows of one id, raises, an exit and a return.
    t = tables(spark, "sf0.001")
    blank = dict.fromkeys(EMPLOYEE_COLUMNS)
    rows = [blank | {"emp_id": "A", "salary": s, "dept_id": 1, "marital_status": "Single"} for s in (100, 1005)]
    steps = [("marital", {"marital_status": "Married"}), ("salary", {"salary": 500}), ("marital", {"marital_status": "Married"}),
             ("marital", {"marital_status": "Married"}), ("transfer", {"dept_id": 2}), ("delete", {}), ("salary", {"salary": 9}),
             ("insert", {"first_name": "Ann", "salary": 50}), ("marital", {"marital_status": None}), ("transfer", {"dept_id": 1})]
    empty = dict.fromkeys(t.employee_change.columns)
    feed = [empty | {"seq": seq, "op": op, "emp_id": "A"} | values for seq, (op, values) in enumerate(steps)]
    employee = spark.createDataFrame([tuple(r[c] for c in EMPLOYEE_COLUMNS) for r in rows], t.employee.schema)
    change = spark.createDataFrame([tuple(c.values()) for c in feed], t.employee_change.schema)
    for chunk_seqs in (1, 3, 100):
        got = versions.versions_from_annotated(
            employee, changes.annotate_changes(employee, t.department, change, chunk_seqs), chunk_seqs
        )
        same(got, versions_one_by_one(rows, {1, 2}, feed))


@FOLDERS
def test_constrained_tables_keep_every_row_the_second_time(spark, folder, tmp_path):
    t = tables(spark, folder)
    counts = {r.table_name: r for r in constraints.build_constrained_tables(t, str(tmp_path / "first")).collect()}
    people = {r.emp_id for r in t.employee.collect()}
    for name, key in constraints.PRIMARY_KEYS.items():
        keys = [r[key] for r in t.table(name).collect()]
        owned = name in constraints.OWNED_BY_EMPLOYEE
        rows = t.table(name).collect()
        valid = [r[key] for r in rows if not owned or r.emp_id in people]
        c = counts[name]
        assert (c.n_rows, c.n_orphans, c.n_kept) == (len(keys), len(keys) - len(valid), len(set(valid)))
        assert c.n_repeats == len(valid) - len(set(valid))
    assert spark.read.parquet(str(tmp_path / "first/rejected")).count() == sum(c.n_orphans + c.n_repeats for c in counts.values())
    again = constraints.build_constrained_tables(load_tables(spark, str(tmp_path / "first")), str(tmp_path / "again"))
    assert {r.table_name: (r.n_rows, r.n_kept) for r in again.collect()} == {n: (c.n_kept, c.n_kept) for n, c in counts.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_import_differences(spark, folder):
    t = tables(spark, folder)
    assert_same(sheets.sheet_import_differences_job(spark, t.base), duck(t.base), sheets.SHEET_IMPORT_DIFFERENCES_SQL)
    imported = sheets.import_employee_sheets(t.employee_sheet)
    assert sheets.sheet_import_differences(sheets.merge_sheet_import(t.employee, imported), imported).isEmpty()


def test_only_employees_that_sheets_may_name_are_joined(spark, capsys, no_small_tables):
    people = spark.range(20_000).select(F.format_string("id %d", F.col("id") % 19_000).alias("emp_id"), "id")
    people = people.union(spark.createDataFrame([(None, -1), ("", -2)], "emp_id string, id long"))
    named = people.where("id % 40 = 0 OR id < 0").select("emp_id")
    kept = likely_among(people, named, "emp_id")
    matches = people.join(named.distinct(), "emp_id", "left_semi")
    assert matches.exceptAll(kept).isEmpty() and matches.count() <= kept.count() < 1.02 * matches.count() + 10
    assert likely_among(people, named.limit(0), "emp_id").isEmpty()

    t = tables(spark, "sf0.001")
    capsys.readouterr()
    sheets.sheet_import_differences(t.employee, sheets.import_employee_sheets(t.employee_sheet)).explain()
    employees = capsys.readouterr().out.split("SortMergeJoin")[1].split("Exchange")[1]
    assert "LeftSemi" in employees and "employee.parquet" in employees


def test_expected_salary_is_close_for_people_held_out(spark):
    t = tables(spark, "sf0.01")
    estimates = learning.expected_salary(t).cache()
    active = t.employee.where("attrition = false").select("emp_id").distinct()
    assert estimates.count() == active.count() == estimates.join(active, "emp_id").where("expected_salary > 0").count()
    assert learning.held_out_pay_error(t.employee, estimates).first().median_error <= 0.22


def test_careers_without_events(spark):
    t = tables(spark, "sf0.001")
    empty = HRTables(spark, t.base).with_table("career_event", t.career_event.limit(0))
    assert careers.workforce_by_month(empty).isEmpty() and careers.build_career_history(empty).isEmpty()
    assert careers.reviews_by_position_held(empty).count() == t.review.count()


@FOLDERS
def test_common_career_paths(spark, folder):
    t, counts, n = tables(spark, folder), Counter(), 0
    for events in careers_of(t).values():
        roles = [e.job_role for e in events if e.event_date <= END and e.event != "leave" and e.job_role is not None]
        roles = [r for k, r in enumerate(roles) if k == 0 or roles[k - 1] != r]
        n += bool(roles)
        paths = {()}
        for role in roles:
            paths |= {(*p, role) for p in paths if not p or p[-1] != role}
        counts.update(p for p in paths if len(p) > 1)
    expected = {(p, c, c / n) for p, c in counts.items() if c / n >= 0.01}
    assert len(expected) > 5
    assert {(tuple(r.path), r.n_people, r.share) for r in careers.common_career_paths(t).collect()} == expected


@FOLDERS
def test_updated_employee_careers(spark, folder):
    t = tables(spark, folder)
    people, known, expected = careers_of(t), {d.dept_id for d in t.department.collect()}, []
    for row in t.employee.collect():
        now = row.asDict()
        events = [e for e in people.get(row.emp_id, []) if e.event_date <= END]
        if events:
            last = events[-1]
            hired = [e.event_date for e in events if e.event == "hire"]
            now |= {"attrition": last.event == "leave", "job_role": last.job_role or row.job_role}
            now |= {"dept_id": last.dept_id if last.dept_id in known else row.dept_id, "hire_date": hired[-1] if hired else row.hire_date}
        expected.append(tuple(now[c] for c in EMPLOYEE_COLUMNS))
    once = careers.update_employee_careers(t)
    same(once, expected)
    same(careers.update_employee_careers(t.with_table("employee", once)), expected)


def test_constrained_tables_move_rows_once_and_keep_the_greatest(spark, tmp_path, capsys):
    # Made-up reviews: r1 occurs three times, once for an unknown person; r2 has no person.
    rows = [("r1", "a", 3), ("r1", "a", 4), ("r1", "x", 5), ("r2", None, 3)]
    review = spark.createDataFrame([(r, p, None, *[None] * 4, n, None) for r, p, n in rows], SCHEMAS["review"])
    employee = spark.createDataFrame([tuple(["a", *[None] * 15])] * 2, SCHEMAS["employee"])
    t = HRTables(spark, None, {"review": review, "employee": employee})
    marked = constraints.marked_rows(t, "review", str(tmp_path))
    capsys.readouterr()
    marked.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert {(r.review_id, r.emp_id, r.manager_rating, r.reason) for r in marked.collect()} == {
        ("r1", "a", 3, "repeat"), ("r1", "a", 4, "kept"), ("r1", "x", 5, "orphan"), ("r2", None, 3, "orphan")
    }
