"""Publish the HR views and per-id functions in the session's SQL catalogue.

Analysts who work in SQL get the same results as the DataFrame operators:
each view is a temporary view over the operator's plan, and each per-id
function is a SQL function whose body reads a view holding the answer for
every id, so calling it for many ids is one join, not one query per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffwise.operators import reports, rules
from staffwise.sources.tables import HRTables, load_tables

# The tables that the views read.
TABLES = ("employee", "review", "history", "department", "education_level")

# View name -> operator. Names follow the analysts' vocabulary.
VIEWS = {
    "dept_info": reports.dept_manager_summary,
    "active_employees": reports.active_employees,
    "environment_satisfaction": reports.environment_satisfaction_counts,
    "job_satisfaction": reports.job_satisfaction_counts,
    "relationships_satisfaction": reports.relationship_satisfaction_counts,
    "work_life_balance_satisfaction": reports.work_life_balance_counts,
    "self_rate": reports.self_rating_counts,
    "attrition_rates": rules.attrition_rate_by_dept,
    "promotion_decisions": rules.promotion_eligibility,
    "best_employees": rules.best_employee_by_dept,
    "performance_labels": rules.employee_performance,
}

# SQL functions over the views: per-id answers for analysts.
FUNCTIONS = {
    "attrition_rate": """
CREATE OR REPLACE TEMPORARY FUNCTION attrition_rate(id INT) RETURNS DOUBLE
RETURN SELECT first(attrition_pct) FROM attrition_rates WHERE dept_id = id""",
    "promotion_qualified": """
CREATE OR REPLACE TEMPORARY FUNCTION promotion_qualified(id STRING) RETURNS BOOLEAN
RETURN SELECT first(qualified) FROM promotion_decisions WHERE emp_id = id""",
    "best_employee_department": """
CREATE OR REPLACE TEMPORARY FUNCTION best_employee_department(id INT)
RETURNS TABLE (full_name STRING, department STRING)
RETURN SELECT full_name, dept_name FROM best_employees WHERE dept_id = id""",
    "employee_performance_label": """
CREATE OR REPLACE TEMPORARY FUNCTION employee_performance_label(id STRING) RETURNS STRING
RETURN SELECT first(performance) FROM performance_labels WHERE emp_id = id""",
}


def register_hr_catalog(t: HRTables) -> DataFrame:
    """Register the base tables, the views and the functions; return what was published.

    The result lists every view and function with the number of rows it
    answers for (the functions are called for every department or
    employee), so publishing also proves each object resolves.
    """
    spark = t.spark
    for name in TABLES:
        t.table(name).createOrReplaceTempView(name)
    for name, op in VIEWS.items():
        op(t).createOrReplaceTempView(name)
    for ddl in FUNCTIONS.values():
        spark.sql(ddl)
    parts = [f"SELECT '{v}' AS object_name, 'view' AS kind, COUNT(*) AS n_rows FROM {v}" for v in VIEWS]
    parts += [
        "SELECT 'attrition_rate' AS object_name, 'function' AS kind, "
        "COUNT(attrition_rate(dept_id)) AS n_rows FROM department",
        "SELECT 'promotion_qualified', 'function', COUNT_IF(promotion_qualified(emp_id)) "
        "FROM (SELECT DISTINCT emp_id FROM employee)",
        "SELECT 'employee_performance_label', 'function', COUNT(employee_performance_label(emp_id)) "
        "FROM (SELECT DISTINCT emp_id FROM employee)",
        "SELECT 'best_employee_department', 'function', COUNT(*) "
        "FROM department d, LATERAL best_employee_department(d.dept_id)",
    ]
    return spark.sql("\nUNION ALL\n".join(parts))


def register_hr_catalog_job(spark: SparkSession, base: str) -> DataFrame:
    return register_hr_catalog(load_tables(spark, base))
