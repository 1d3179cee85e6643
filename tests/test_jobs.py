"""Jobs whose result has no single SQL statement: checked against exact counts, brute force,
held-out accuracy or round trips."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staffwise.functions.ranking import rank_within
from staffwise.operators import approx, learning, reports, rules
from staffwise.plans import catalog, refresh
from staffwise.sources import clustered
from staffwise.sources.tables import load_tables, read_table
from tests.oracle import _key, _norm, duck


def _base(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _rows(df):
    return sorted([tuple(_norm(r[c]) for c in df.columns) for r in df.collect()], key=_key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_bounds(spark, folder):
    got = {(r[0], r[1]): r[2] for r in approx.approx_reviewed_employees_by_month(load_tables(spark, _base(folder))).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck(_base(folder)).execute(approx.EXACT_REVIEWED_EMPLOYEES_BY_MONTH_SQL).fetchall()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_rank_bounds(spark, sf001):
    t = load_tables(spark, sf001)
    got = {r.job_role: r for r in approx.approx_salary_quantiles_by_role(t).collect()}
    salaries = {}
    for r in t.employee.where("attrition = false AND job_role IS NOT NULL AND salary IS NOT NULL").collect():
        salaries.setdefault(r.job_role, []).append(r.salary)
    assert set(got) == set(salaries)
    for role, vals in salaries.items():
        vals.sort()
        n = len(vals)
        assert got[role].n_employees == n
        for q, v in ((0.5, got[role].median_salary), (0.9, got[role].p90_salary)):
            lo = vals.index(v)
            hi = n - 1 - vals[::-1].index(v)
            slack = max(0.01 * n, 1)
            assert lo - slack <= q * n <= hi + 1 + slack
        assert got[role].median_salary <= got[role].p90_salary


def test_attrition_risk_held_out_auc(spark, sf001):
    scores = learning.attrition_risk(load_tables(spark, sf001)).cache()
    n_ids = load_tables(spark, sf001).employee.select("emp_id").distinct().count()
    assert scores.count() == n_ids == scores.select("emp_id").distinct().count()
    assert scores.where((F.col("risk") < 0) | (F.col("risk") > 1) | F.col("risk").isNull()).count() == 0
    auc = learning.held_out_auc(scores).first()[0]
    assert auc >= 0.65


def test_segments_are_a_kmeans_fixed_point(spark, sf001):
    seg = learning.satisfaction_segments(load_tables(spark, sf001), k=4)
    pdf = seg.toPandas()
    assert pdf.emp_id.is_unique
    feats = [c for c in pdf.columns if c.startswith("avg_")]
    x = pdf[feats].fillna(pdf[feats].mean()).to_numpy()
    centers = np.stack([x[pdf.segment.to_numpy() == s].mean(axis=0) for s in range(4)])
    nearest = np.argmin(((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == pdf.segment.to_numpy()).mean() >= 0.99


def test_rank_within_equals_plain_window(spark):
    # Made-up groups: one huge partition, ties on score, NULL scores and names.
    rows = [("big", (i % 4) if i % 17 else None, None if i % 50 == 0 else f"n{i:05d}") for i in range(3000)]
    rows += [("small", 1, "a"), ("small", 2, "b"), (None, 3, "c"), (None, None, "d")]
    g = spark.createDataFrame(rows, "part string, score int, name string").dropDuplicates(["part", "name"])
    # One range per shuffle partition, so that parts span several of them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = rank_within(g, "part", "score", "name").select("part", "name", "row_num", "dense_rnk")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    w = Window.partitionBy("part").orderBy(F.desc_nulls_last("score"), F.asc_nulls_first("name"))
    wd = Window.partitionBy("part").orderBy(F.desc_nulls_last("score"))
    want = g.select("part", "name", F.row_number().over(w).alias("row_num"), F.dense_rank().over(wd).alias("dense_rnk"))
    assert _rows(got) == _rows(want)


def test_catalog_functions_agree_with_dataframes(spark, sf001):
    t = load_tables(spark, sf001)
    listing = {r.object_name: r.n_rows for r in catalog.register_hr_catalog(t).collect()}
    assert set(listing) == set(catalog.VIEWS) | set(catalog.FUNCTIONS)
    via_sql = spark.sql(
        "SELECT emp_id, promotion_qualified(emp_id) AS qualified FROM (SELECT DISTINCT emp_id FROM employee)"
    )
    assert _rows(via_sql) == _rows(rules.promotion_eligibility(t))
    via_sql = spark.sql("SELECT dept_id, attrition_rate(dept_id) AS attrition_pct FROM department")
    want = {r.dept_id: r.attrition_pct for r in rules.attrition_rate_by_dept(t).collect()}
    for r in via_sql.collect():
        got, exp = r.attrition_pct, want.get(r.dept_id)
        assert (got is None and exp is None) or math.isclose(got, exp)
    best = spark.sql("SELECT d.dept_id, b.full_name FROM department d, LATERAL best_employee_department(d.dept_id) b")
    assert _rows(best) == _rows(rules.best_employee_by_dept(t).select("dept_id", "full_name"))


def test_clustered_copy_round_trips_and_joins_without_shuffle(spark, sf001, capsys):
    back = clustered.cluster_by_employee(spark, sf001, buckets=4)
    assert _rows(back) == _rows(read_table(spark, sf001, "history"))
    names = [x.name for x in spark.catalog.listTables() if x.name.startswith("review_by_employee_")]
    rev = spark.table(sorted(names)[-1])
    assert _rows(rev) == _rows(read_table(spark, sf001, "review"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        capsys.readouterr()
        back.join(rev, "emp_id").explain()
        plan = capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_refresh_publishes_every_report(spark, sf001):
    t = load_tables(spark, sf001)
    out = tempfile.mkdtemp(prefix="refresh-") + "/run"
    manifest = {r.report_name: r.n_rows for r in refresh.hr_report_refresh(t, out).collect()}
    assert set(manifest) == set(refresh.REPORTS)
    assert manifest["dept_payroll"] == reports.dept_payroll(t).count()
    assert _rows(refresh.read_published(spark, out, "dept_payroll")) == _rows(reports.dept_payroll(t))
    with pytest.raises(KeyError):
        refresh.read_published(spark, out, "not_a_report")
    with pytest.raises(ValueError):
        refresh.read_published(spark, tempfile.mkdtemp(prefix="unpublished-"), "dept_payroll")


def test_refresh_joins_reviews_to_staff_once(spark, sf0001):
    t = load_tables(spark, sf0001)
    out = tempfile.mkdtemp(prefix="refresh-") + "/run"
    refresh.hr_report_refresh(t, out)
    shared = t
    for name in ("review_summary", "reviewed_staff", "all_facts"):
        shared = shared.with_table(name, spark.read.parquet(f"{out}/_{name}"))
    for name in ("latest_review", "best_employee_by_dept", "satisfaction_by_dept", "rating_differences", "most_satisfied_role",
                 "rating_by_state", "dept_manager_summary", "dept_summary_per_employee", "employee_profile"):
        report = refresh.REPORTS[name]
        assert not [f for f in report(shared).inputFiles() if "/review.parquet" in f], name
        assert _rows(refresh.read_published(spark, out, name)) == _rows(report(t)), name


def test_profile_agrees_with_rules(spark, sf001):
    t = load_tables(spark, sf001)
    prof = rules.employee_profile(t)
    assert prof.count() == t.employee.select("emp_id").distinct().count()
    joined = rules.employee_performance(t).join(rules.promotion_eligibility(t), "emp_id")
    assert _rows(prof.select("emp_id", "performance", "qualified")) == _rows(joined)
    n = {r.emp_id: r[1] for r in t.review.groupBy("emp_id").count().collect()}
    for r in prof.select("emp_id", "n_reviews").collect():
        assert r.n_reviews == n.get(r.emp_id, 0)
