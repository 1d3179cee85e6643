"""Recompute every HR report from one snapshot and publish them together.

All reports of a refresh read the same input files. Each is written under
the run's folder; the manifest, listing every report with its row count, is
written last. Readers take only runs that have a manifest, so a refresh that
stops halfway is never seen, and a rerun writes a new run instead of
touching a published one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from staffwise.functions.joins import REVIEW_SUMMARY, REVIEWED_STAFF, review_summary, reviewed_staff
from staffwise.operators import approx, hierarchy, insights, reports, rules
from staffwise.session import new_output_dir
from staffwise.sources.tables import HRTables, load_tables

# Reports are written once and kept, so denser files are worth their time.
COMPRESSION = "zstd"

# Every report a refresh publishes, by name.
REPORTS = {
    "dept_payroll": reports.dept_payroll,
    "dept_salary_stats": reports.dept_salary_stats,
    "top_two_salaries": reports.top_two_salaries,
    "average_age": reports.average_age,
    "age_bands": reports.age_bands,
    "dept_headcount": reports.dept_headcount,
    "hires_by_year": reports.hires_by_year,
    "reviews_by_month": reports.reviews_by_month,
    "environment_satisfaction_counts": reports.environment_satisfaction_counts,
    "job_satisfaction_counts": reports.job_satisfaction_counts,
    "relationship_satisfaction_counts": reports.relationship_satisfaction_counts,
    "work_life_balance_counts": reports.work_life_balance_counts,
    "self_rating_counts": reports.self_rating_counts,
    "review_trends_by_year": reports.review_trends_by_year,
    "active_employees": reports.active_employees,
    "most_satisfied_role": reports.most_satisfied_role,
    "least_satisfied_role": reports.least_satisfied_role,
    "dept_employee_ranking": reports.dept_employee_ranking,
    "gender_by_dept": reports.gender_by_dept,
    "older_than_average": reports.older_than_average,
    "travel_frequency": reports.travel_frequency,
    "long_commuters": reports.long_commuters,
    "headcount_by_dept_state": reports.headcount_by_dept_state,
    "salary_by_education": reports.salary_by_education,
    "headcount_by_role": reports.headcount_by_role,
    "salary_by_role": reports.salary_by_role,
    "overtime_by_role": reports.overtime_by_role,
    "rating_by_marital_status": reports.rating_by_marital_status,
    "rating_by_gender": reports.rating_by_gender,
    "rating_by_state": reports.rating_by_state,
    "dept_manager_summary": reports.dept_manager_summary,
    "attrition_rate_by_dept": rules.attrition_rate_by_dept,
    "overtime_share": rules.overtime_share,
    "overtime_share_by_role": rules.overtime_share_by_role,
    "best_employee_by_dept": rules.best_employee_by_dept,
    "employee_profile": rules.employee_profile,
    "reporting_chain": hierarchy.reporting_chain,
    "approx_salary_quantiles_by_role": approx.approx_salary_quantiles_by_role,
    "approx_reviewed_employees_by_month": approx.approx_reviewed_employees_by_month,
    "dept_summary_per_employee": reports.dept_summary_per_employee,
    "dept_employee_ranking_per_employee": reports.dept_employee_ranking_per_employee,
    "latest_review": rules.latest_review,
    "review_gap_by_employee": insights.review_gap_by_employee,
    "rating_differences": insights.rating_differences,
    "pay_gap_by_role": insights.pay_gap_by_role,
    "attrition_by_hire_year": insights.attrition_by_hire_year,
    "manager_span": insights.manager_span,
    "promotion_backlog_by_dept": insights.promotion_backlog_by_dept,
    "review_coverage_by_year": insights.review_coverage_by_year,
    "salary_band_by_education": insights.salary_band_by_education,
    "satisfaction_by_dept": insights.satisfaction_by_dept,
    "dept_turnover_by_year": insights.dept_turnover_by_year,
}


def hr_report_refresh(t: HRTables, out: str, parallel_jobs: int = 8) -> DataFrame:
    """Write every report under ``out`` and then the manifest; return the manifest.

    The reports are independent Spark jobs; up to ``parallel_jobs`` are
    submitted at once so small reports do not leave the cluster idle.
    """
    spark = t.spark
    # What many reports need from each person is joined and written once: first the reviews, then what builds on them.
    for name, shared in {REVIEW_SUMMARY: review_summary, REVIEWED_STAFF: reviewed_staff, rules.ALL_FACTS: rules.all_facts}.items():
        rows, path = shared(t), f"{out}/_{name}"
        rows.write.parquet(path, compression=COMPRESSION)
        t = t.with_table(name, spark.read.schema(rows.schema).parquet(path))

    def write(item):
        name, op = item
        op(t).write.parquet(f"{out}/{name}", compression=COMPRESSION)

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        list(pool.map(write, REPORTS.items()))
    counts = [
        spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("report_name"), "n_rows"
        )
        for name in REPORTS
    ]
    manifest = reduce(lambda a, b: a.unionByName(b), counts)
    manifest.coalesce(1).write.parquet(f"{out}/_manifest")
    return spark.read.parquet(f"{out}/_manifest")


def hr_report_refresh_job(spark: SparkSession, base: str) -> DataFrame:
    return hr_report_refresh(load_tables(spark, base), new_output_dir(spark, "hr_report_refresh"))


def read_published(spark: SparkSession, out: str, name: str) -> DataFrame:
    """One report of a published refresh run.

    Refuses runs without a manifest (a refresh that stopped before
    publishing) and reports the manifest does not list.
    """
    try:
        listed = {r.report_name for r in spark.read.parquet(f"{out}/_manifest").select("report_name").collect()}
    except AnalysisException as exc:
        raise ValueError(f"{out} is not a published refresh run") from exc
    if name not in listed:
        raise KeyError(f"report {name!r} is not published in {out}")
    return spark.read.parquet(f"{out}/{name}")
