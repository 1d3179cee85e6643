"""Workforce insights beyond the standing reports: cohorts, spans of control, promotion backlog,
review coverage, salary bands and satisfaction by department."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions.expressions import active_filter, long_div, pct
from staffwise.functions.joins import SATISFACTION_COLUMNS, reviewed_staff
from staffwise.sources.tables import HRTables


def attrition_by_hire_year(t: HRTables) -> DataFrame:
    """Turnover per hiring cohort: rows hired each year, how many have a known status, how many left, and the share.

    Reads every employee row with a hire date, repeats included; the share is
    leavers over rows of known status, NULL when none is known.
    """
    return (
        t.employee.where(F.col("hire_date").isNotNull())
        .groupBy(F.year("hire_date").alias("hire_year"))
        .agg(
            F.count(F.lit(1)).alias("n_employees"),
            F.count("attrition").alias("n_known"),
            F.count_if(F.col("attrition")).alias("n_leavers"),
        )
        .withColumn("attrition_pct", pct(F.col("n_leavers"), F.col("n_known")))
        .orderBy("hire_year")
    )


ATTRITION_BY_HIRE_YEAR_SQL = """
SELECT CAST(year(hire_date) AS INTEGER) AS hire_year, COUNT(*) AS n_employees, COUNT(attrition) AS n_known,
       COUNT(*) FILTER (WHERE attrition) AS n_leavers,
       100.0 * COUNT(*) FILTER (WHERE attrition) / NULLIF(COUNT(attrition), 0) AS attrition_pct
FROM employee WHERE hire_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def manager_span(t: HRTables) -> DataFrame:
    """Per department manager: departments managed and distinct active people in them, the manager excluded."""
    depts = t.department.where(F.col("manager_id").isNotNull()).select("dept_id", "manager_id")
    staff = t.employee.where(active_filter()).select("emp_id", "dept_id").distinct()
    reports_to = staff.join(depts, "dept_id").where(F.col("emp_id") != F.col("manager_id"))
    people = reports_to.groupBy("manager_id").agg(F.count_distinct("emp_id").alias("n_active_staff"))
    return (
        depts.groupBy("manager_id")
        .agg(F.count_distinct("dept_id").alias("n_departments"))
        .join(people, "manager_id", "left")
        .select("manager_id", "n_departments", F.coalesce(F.col("n_active_staff"), F.lit(0)).alias("n_active_staff"))
    )


MANAGER_SPAN_SQL = """
WITH d AS (SELECT dept_id, manager_id FROM department WHERE manager_id IS NOT NULL),
s AS (SELECT DISTINCT emp_id, dept_id FROM employee WHERE attrition = false),
p AS (SELECT d.manager_id, COUNT(DISTINCT s.emp_id) AS n FROM s JOIN d ON s.dept_id = d.dept_id
      WHERE s.emp_id <> d.manager_id GROUP BY d.manager_id)
SELECT d.manager_id, COUNT(DISTINCT d.dept_id) AS n_departments, COALESCE(MAX(p.n), 0) AS n_active_staff
FROM d LEFT JOIN p ON d.manager_id = p.manager_id GROUP BY d.manager_id
"""


def promotion_backlog_by_dept(t: HRTables, years: int = 5) -> DataFrame:
    """Per department name: active people with a history row, and how many waited ``years`` or more since promotion.

    People are distinct emp_ids; one counts as waiting if any of their history
    rows says so. The share is of people with a history row.
    """
    hist = t.history.groupBy("emp_id").agg(
        F.bool_or(F.coalesce(F.col("years_since_promotion") >= years, F.lit(False))).alias("waiting")
    )
    people = t.employee.where(active_filter()).join(t.department, "dept_id").select("dept_name", "emp_id").distinct()
    j = people.join(hist, "emp_id")
    return (
        j.groupBy("dept_name")
        .agg(F.count(F.lit(1)).alias("n_people"), F.count_if("waiting").alias("n_waiting"))
        .withColumn("waiting_pct", pct(F.col("n_waiting"), F.col("n_people")))
    )


PROMOTION_BACKLOG_BY_DEPT_SQL = """
WITH h AS (SELECT emp_id, BOOL_OR(COALESCE(years_since_promotion >= 5, false)) AS waiting FROM history GROUP BY emp_id),
p AS (SELECT DISTINCT d.dept_name, e.emp_id FROM employee e JOIN department d ON e.dept_id = d.dept_id
      WHERE e.attrition = false)
SELECT p.dept_name, COUNT(*) AS n_people, COUNT(*) FILTER (WHERE h.waiting) AS n_waiting,
       100.0 * COUNT(*) FILTER (WHERE h.waiting) / NULLIF(COUNT(*), 0) AS waiting_pct
FROM p JOIN h ON p.emp_id = h.emp_id GROUP BY p.dept_name
"""


def review_coverage_by_year(t: HRTables) -> DataFrame:
    """Per review year: active people hired by then, how many of them were reviewed that year, and the share.

    A person is a distinct emp_id with an active row and a hire date; their
    hire year is the earliest among their active rows. Headcount per year is
    a running sum over the calendar of hire and review years (a few dozen
    rows whatever the workforce size, so one task suffices), and no
    people-by-years product is ever formed.
    """
    people = (
        t.employee.where(active_filter() & F.col("hire_date").isNotNull())
        .groupBy("emp_id")
        .agg(F.min(F.year("hire_date")).alias("hire_year"))
    )
    years = t.review.select(F.year("review_date").alias("review_year")).distinct()
    hired = people.groupBy("hire_year").agg(F.count(F.lit(1)).alias("n_hired"))
    timeline = years.join(hired, years.review_year == hired.hire_year, "full_outer").select(
        F.coalesce("review_year", "hire_year").alias("year"),
        F.col("review_year").isNotNull().alias("_is_review_year"),
        F.coalesce("n_hired", F.lit(0)).alias("n_hired"),
    )
    w = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    headcount = timeline.select(
        F.col("year").alias("review_year"), "_is_review_year", F.sum("n_hired").over(w).alias("n_active")
    ).where("_is_review_year")
    reviewed = (
        t.review.groupBy("emp_id")
        .agg(F.collect_set(F.year("review_date")).alias("review_years"))
        .join(people, "emp_id")
        .select("hire_year", F.explode("review_years").alias("review_year"))
        .where(F.col("hire_year") <= F.col("review_year"))
        .groupBy("review_year")
        .agg(F.count(F.lit(1)).alias("n_reviewed"))
    )
    return (
        headcount.join(reviewed, "review_year", "left")
        .select(
            "review_year",
            F.col("n_active").cast("long").alias("n_active"),
            F.coalesce("n_reviewed", F.lit(0)).alias("n_reviewed"),
        )
        .withColumn("coverage_pct", pct(F.col("n_reviewed"), F.col("n_active")))
    )


REVIEW_COVERAGE_BY_YEAR_SQL = """
WITH people AS (
  SELECT emp_id, MIN(year(hire_date)) AS hire_year FROM employee
  WHERE attrition = false AND hire_date IS NOT NULL GROUP BY emp_id
), years AS (SELECT DISTINCT year(review_date) AS review_year FROM review),
act AS (SELECT y.review_year, COUNT(p.emp_id) AS n_active FROM years y LEFT JOIN people p ON p.hire_year <= y.review_year
        GROUP BY y.review_year),
rev AS (SELECT y, COUNT(*) AS n_reviewed FROM (SELECT DISTINCT r.emp_id, year(r.review_date) AS y FROM review r) x
        JOIN people p ON p.emp_id = x.emp_id WHERE p.hire_year <= x.y GROUP BY y)
SELECT CAST(a.review_year AS INTEGER) AS review_year, a.n_active, COALESCE(r.n_reviewed, 0) AS n_reviewed,
       100.0 * COALESCE(r.n_reviewed, 0) / NULLIF(a.n_active, 0) AS coverage_pct
FROM act a LEFT JOIN rev r ON a.review_year = r.y
"""


def salary_band_by_education(t: HRTables, accuracy: int = 10_000) -> DataFrame:
    """Approximate salary quartiles of active staff per education level, with exact headcount.

    A quantile sketch per group (rank error at most n / accuracy), so no
    education level's salaries are ever gathered in one place.
    """
    rows = t.employee.where(active_filter() & F.col("salary").isNotNull()).join(t.education_level, "edu_id")
    q = F.percentile_approx("salary", [0.25, 0.5, 0.75], accuracy)
    return (
        rows.groupBy("education_level")
        .agg(F.count(F.lit(1)).alias("n_employees"), q.alias("_q"))
        .select(
            "education_level",
            "n_employees",
            F.col("_q")[0].cast("int").alias("q1_salary"),
            F.col("_q")[1].cast("int").alias("median_salary"),
            F.col("_q")[2].cast("int").alias("q3_salary"),
        )
    )


def satisfaction_by_dept(t: HRTables) -> DataFrame:
    """Per department name: reviews of active staff and the truncated average of each satisfaction rating.

    Every joined review row counts, as in the rating reports; reviews are
    first reduced to per-employee sums and those to per-department sums
    before department names are joined.
    """
    sums = ["n_rev"] + [f"{k}_{c}" for c in SATISFACTION_COLUMNS for k in ("s", "c")]
    per_dept = (
        reviewed_staff(t)
        .where(active_filter() & F.col("n_rev").isNotNull())
        .groupBy("dept_id")
        .agg(*[F.sum(x).alias(x) for x in sums])
        .join(t.department, "dept_id")
    )
    return per_dept.groupBy("dept_name").agg(
        F.sum("n_rev").alias("n_reviews"),
        *[long_div(F.sum(f"s_{c}"), F.sum(f"c_{c}")).alias(f"avg_{c}") for c in SATISFACTION_COLUMNS],
    )


SATISFACTION_BY_DEPT_SQL = f"""
SELECT d.dept_name, COUNT(*) AS n_reviews,
  {", ".join(f"CAST(SUM(r.{c}) // NULLIF(COUNT(r.{c}), 0) AS BIGINT) AS avg_{c}" for c in SATISFACTION_COLUMNS)}
FROM employee e JOIN department d ON e.dept_id = d.dept_id JOIN review r ON r.emp_id = e.emp_id
WHERE e.attrition = false
GROUP BY d.dept_name
"""


def dept_turnover_by_year(t: HRTables) -> DataFrame:
    """Per department name and hire year: rows hired, rows of known status, leavers, and the leaver share.

    Employee rows are counted per (dept_id, hire year) before department
    names are joined; departments sharing a name merge.
    """
    per_dept = (
        t.employee.where(F.col("hire_date").isNotNull())
        .groupBy("dept_id", F.year("hire_date").alias("hire_year"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count("attrition").alias("_known"),
            F.count_if(F.col("attrition")).alias("_left"),
        )
        .join(t.department, "dept_id")
    )
    return (
        per_dept.groupBy("dept_name", "hire_year")
        .agg(
            F.sum("_n").alias("n_employees"),
            F.sum("_known").alias("n_known"),
            F.sum("_left").alias("n_leavers"),
        )
        .withColumn("attrition_pct", pct(F.col("n_leavers"), F.col("n_known")))
    )


DEPT_TURNOVER_BY_YEAR_SQL = """
SELECT d.dept_name, CAST(year(e.hire_date) AS INTEGER) AS hire_year, COUNT(*) AS n_employees,
       COUNT(e.attrition) AS n_known, COUNT(*) FILTER (WHERE e.attrition) AS n_leavers,
       100.0 * COUNT(*) FILTER (WHERE e.attrition) / NULLIF(COUNT(e.attrition), 0) AS attrition_pct
FROM employee e JOIN department d ON e.dept_id = d.dept_id
WHERE e.hire_date IS NOT NULL
GROUP BY d.dept_name, 2
"""


def review_gap_by_employee(t: HRTables) -> DataFrame:
    """Active employees whose newest review is more than a year older than the latest review of anyone."""
    latest = t.review.agg(F.max("review_date")).scalar()
    return (
        reviewed_staff(t)
        .where(active_filter() & (F.col("last_review_date") < F.add_months(latest, -12)))
        .select("emp_id", "last_review_date")
        .distinct()
        .withColumn("days_since_review", F.date_diff(latest, "last_review_date"))
    )


REVIEW_GAP_BY_EMPLOYEE_SQL = """
WITH latest AS (SELECT MAX(review_date) AS r FROM review)
SELECT emp_id, MAX(review_date) AS last_review_date, CAST(ANY_VALUE(r) - MAX(review_date) AS INTEGER) AS days_since_review
FROM review, latest WHERE emp_id IN (SELECT emp_id FROM employee WHERE attrition = false)
GROUP BY emp_id HAVING MAX(review_date) < ANY_VALUE(r) - INTERVAL 1 YEAR
"""


def rating_differences(t: HRTables) -> DataFrame:
    """Exact average manager rating of active staff, with the reviews behind it, by gender, marital status and state.

    Reviews are summed per employee before they meet employee rows; every employee row counts, repeats included.
    """
    gender = F.when(F.col("gender").isin("Male", "Female"), F.col("gender"))
    values = {"gender": gender, "marital_status": F.col("marital_status"), "state": F.col("state")}
    groups = F.array(*[F.struct(F.lit(name).alias("attribute"), value.alias("value")) for name, value in values.items()])
    return (
        reviewed_staff(t)
        .where(active_filter() & F.col("n_rev").isNotNull())
        .select(F.col("cnt_rating").alias("n"), F.col("sum_rating").alias("total"), F.inline(groups))
        .where(F.col("value").isNotNull())
        .groupBy("attribute", "value")
        .agg(F.sum("n").alias("n_reviews"), F.sum("total").alias("total"))
        .select("attribute", "value", "n_reviews", F.try_divide("total", "n_reviews").alias("avg_rating"))
    )


RATING_DIFFERENCES_SQL = """
WITH rated AS (SELECT e.*, r.manager_rating FROM employee e JOIN review r USING (emp_id) WHERE e.attrition = false)
SELECT 'gender' AS attribute, gender AS value, COUNT(manager_rating) AS n_reviews, AVG(manager_rating) AS avg_rating
FROM rated WHERE gender IN ('Male', 'Female') GROUP BY gender
UNION ALL
SELECT 'marital_status', marital_status, COUNT(manager_rating), AVG(manager_rating)
FROM rated WHERE marital_status IS NOT NULL GROUP BY marital_status
UNION ALL
SELECT 'state', state, COUNT(manager_rating), AVG(manager_rating) FROM rated WHERE state IS NOT NULL GROUP BY state
"""


def pay_gap_by_role(t: HRTables) -> DataFrame:
    """Average pay of active women and men in each role; the gap is positive where men earn more."""
    woman, man = F.col("gender") == "Female", F.col("gender") == "Male"
    return (
        t.employee.where(active_filter() & F.col("job_role").isNotNull() & F.col("salary").isNotNull() & (woman | man))
        .groupBy("job_role")
        .agg(
            F.count_if(woman).alias("n_women"),
            F.count_if(man).alias("n_men"),
            F.avg(F.when(woman, F.col("salary"))).alias("avg_women"),
            F.avg(F.when(man, F.col("salary"))).alias("avg_men"),
        )
        .withColumn("gap_pct", pct(F.col("avg_men") - F.col("avg_women"), F.col("avg_men")))
    )


PAY_GAP_BY_ROLE_SQL = """
WITH paid AS (
  SELECT job_role, COUNT(*) FILTER (WHERE gender = 'Female') AS n_women, COUNT(*) FILTER (WHERE gender = 'Male') AS n_men,
         AVG(salary) FILTER (WHERE gender = 'Female') AS avg_women, AVG(salary) FILTER (WHERE gender = 'Male') AS avg_men
  FROM employee
  WHERE attrition = false AND job_role IS NOT NULL AND salary IS NOT NULL AND gender IN ('Female', 'Male') GROUP BY job_role
)
SELECT *, (avg_men - avg_women) / NULLIF(avg_men, 0) * 100 AS gap_pct FROM paid
"""
