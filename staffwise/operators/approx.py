"""Approximate aggregates for dashboards over very large review and employee tables.

Both use mergeable sketches, so each task summarizes its rows into a
fixed-size sketch and only sketches cross the shuffle, whatever the data
size or skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions.expressions import active_filter
from staffwise.sources.tables import HRTables

# Theta sketch size (log2 of its nominal entries). Counts up to 2^14 distinct
# values are exact; above that the relative standard error is about
# 1 / sqrt(2^14), under 1%.
THETA_LG_NOMINAL = 14

# Quantile sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_reviewed_employees_by_month(t: HRTables, lg_nominal: int = THETA_LG_NOMINAL) -> DataFrame:
    """Estimated number of distinct employees reviewed per (year, month)."""
    return (
        t.review.where(F.col("emp_id").isNotNull())
        .groupBy(F.year("review_date").alias("review_year"), F.month("review_date").alias("review_month"))
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg("emp_id", lg_nominal)).cast("long").alias("n_employees"))
    )


EXACT_REVIEWED_EMPLOYEES_BY_MONTH_SQL = """
SELECT CAST(year(review_date) AS INTEGER) AS review_year, CAST(month(review_date) AS INTEGER) AS review_month,
       COUNT(DISTINCT emp_id) AS n_employees
FROM review GROUP BY 1, 2
"""


def approx_salary_quantiles_by_role(t: HRTables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile salary of active staff per job role, with exact headcount."""
    rows = t.employee.where(active_filter() & F.col("job_role").isNotNull() & F.col("salary").isNotNull())
    q = F.percentile_approx("salary", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("job_role")
        .agg(F.count(F.lit(1)).alias("n_employees"), q.alias("_q"))
        .select(
            "job_role",
            "n_employees",
            F.col("_q")[0].cast("int").alias("median_salary"),
            F.col("_q")[1].cast("int").alias("p90_salary"),
        )
    )
