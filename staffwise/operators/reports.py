"""Headcount, pay, review and satisfaction reports.

Each report is a function from the table bundle to a lazy DataFrame.
"Everyone" reports read every employee row; "active" reports keep rows
whose attrition is false. Department reports group by department *name*,
so two departments that share a name report together.

Reports that combine employees with their reviews never join the two row by
row: reviews are first reduced to a few sums per employee (a partial
aggregate before the shuffle), and those sums, multiplied by the employee
rows they meet, give exactly the counts and averages of the row-level join.
That keeps an employee with a very large share of reviews (the agency
placeholder) from landing in a single task, and shrinks the shuffle to one
row per employee.

Next to each report, ``<NAME>_SQL`` states the same result in plain SQL over
tables registered under their own names; the tests run it in DuckDB and
compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions.expressions import active, active_filter, full_name, iavg, long_div
from staffwise.functions.joins import reviewed_staff
from staffwise.functions.ranking import rank_within
from staffwise.sources.tables import EMPLOYEE_COLUMNS, HRTables

# ---------------------------------------------------------------- everyone


def _per_lookup_key(rows: DataFrame, lookup: DataFrame, key: str, by: list[str], aggs: list) -> DataFrame:
    """Aggregate ``rows`` per (``key``, *by*) first, then join the small result to ``lookup`` on ``key``.

    One department can hold a third of all staff; aggregating before the
    lookup join keeps that department from reaching one task, whether or not
    the lookup is small enough to broadcast.
    """
    return rows.groupBy(key, *by).agg(*aggs).join(lookup, key)


def dept_payroll(t: HRTables) -> DataFrame:
    """Headcount and total payroll per department name, largest payroll first."""
    per_dept = _per_lookup_key(
        t.employee,
        t.department,
        "dept_id",
        [],
        [F.count("emp_id").alias("_n"), F.sum(F.col("salary").cast("long")).alias("_s")],
    )
    return (
        per_dept.groupBy("dept_name")
        .agg(F.sum("_n").alias("n_employees"), F.sum("_s").alias("total_salary"))
        .orderBy(F.desc_nulls_last("total_salary"))
    )


DEPT_PAYROLL_SQL = """
SELECT d.dept_name, COUNT(e.emp_id) AS n_employees, CAST(SUM(e.salary) AS BIGINT) AS total_salary
FROM employee e JOIN department d ON e.dept_id = d.dept_id
GROUP BY d.dept_name
ORDER BY total_salary DESC NULLS LAST
"""


def dept_salary_stats(t: HRTables) -> DataFrame:
    """Highest, lowest and truncated average salary per department name."""
    per_dept = _per_lookup_key(
        t.employee,
        t.department,
        "dept_id",
        [],
        [
            F.max("salary").alias("_max"),
            F.min("salary").alias("_min"),
            F.sum(F.col("salary").cast("long")).alias("_s"),
            F.count("salary").alias("_c"),
        ],
    )
    return per_dept.groupBy("dept_name").agg(
        F.max("_max").alias("max_salary"),
        F.min("_min").alias("min_salary"),
        long_div(F.sum("_s"), F.sum("_c")).alias("avg_salary"),
    )


DEPT_SALARY_STATS_SQL = """
SELECT d.dept_name, MAX(e.salary) AS max_salary, MIN(e.salary) AS min_salary,
       CAST(SUM(e.salary) // NULLIF(COUNT(e.salary), 0) AS BIGINT) AS avg_salary
FROM employee e JOIN department d ON e.dept_id = d.dept_id
GROUP BY d.dept_name
"""


def top_salaries(t: HRTables, n: int = 2) -> DataFrame:
    """The ``n`` highest salaries of all employee rows, repeats kept, NULL lowest."""
    return t.employee.select("salary").orderBy(F.desc_nulls_last("salary")).limit(n)


def top_two_salaries(t: HRTables) -> DataFrame:
    """The two highest salaries in the company, repeats kept."""
    return top_salaries(t, 2)


TOP_TWO_SALARIES_SQL = """
SELECT salary FROM employee ORDER BY salary DESC NULLS LAST LIMIT 2
"""


def average_age(t: HRTables) -> DataFrame:
    """Truncated average age of all employee rows, current and former."""
    return t.employee.agg(iavg("age").alias("avg_age"))


AVERAGE_AGE_SQL = """
SELECT CAST(SUM(age) // NULLIF(COUNT(age), 0) AS BIGINT) AS avg_age FROM employee
"""


def age_bands(t: HRTables) -> DataFrame:
    """Rows aged 25 to 40 inclusive, and over 40 up to 60 inclusive."""
    age = F.col("age")
    return t.employee.agg(
        F.count_if(age.between(25, 40)).alias("age_25_to_40"),
        F.count_if((age > 40) & (age <= 60)).alias("age_40_to_60"),
    )


AGE_BANDS_SQL = """
SELECT COUNT(*) FILTER (WHERE age BETWEEN 25 AND 40) AS age_25_to_40,
       COUNT(*) FILTER (WHERE age > 40 AND age <= 60) AS age_40_to_60
FROM employee
"""


def dept_headcount(t: HRTables) -> DataFrame:
    """Employee rows per department name, smallest first."""
    per_dept = _per_lookup_key(t.employee, t.department, "dept_id", [], [F.count(F.lit(1)).alias("_n")])
    return per_dept.groupBy("dept_name").agg(F.sum("_n").alias("n_employees")).orderBy("n_employees")


DEPT_HEADCOUNT_SQL = """
SELECT d.dept_name, COUNT(*) AS n_employees
FROM employee e JOIN department d ON e.dept_id = d.dept_id
GROUP BY d.dept_name ORDER BY n_employees
"""


def hires_by_year(t: HRTables) -> DataFrame:
    """Hires per calendar year, busiest year first."""
    return (
        t.employee.where(F.col("hire_date").isNotNull())
        .groupBy(F.year("hire_date").alias("hire_year"))
        .agg(F.count("emp_id").alias("n_employees"))
        .orderBy(F.desc("n_employees"))
    )


HIRES_BY_YEAR_SQL = """
SELECT CAST(year(hire_date) AS INTEGER) AS hire_year, COUNT(emp_id) AS n_employees
FROM employee WHERE hire_date IS NOT NULL
GROUP BY 1 ORDER BY n_employees DESC
"""

# ---------------------------------------------------------------- reviews


def reviews_by_month(t: HRTables) -> DataFrame:
    """Reviews per month number (1-12), years pooled, busiest month first."""
    return (
        t.review.groupBy(F.month("review_date").alias("review_month"))
        .agg(F.count("review_id").alias("n_reviews"))
        .orderBy(F.desc("n_reviews"))
    )


REVIEWS_BY_MONTH_SQL = """
SELECT CAST(month(review_date) AS INTEGER) AS review_month, COUNT(review_id) AS n_reviews
FROM review GROUP BY 1 ORDER BY n_reviews DESC
"""


def rating_counts(t: HRTables, rating: str) -> DataFrame:
    """How many reviews gave each value of one rating, in rating order, NULL first.

    Counts review rows (leavers' and repeats included) with a non-NULL
    emp_id; NULL and out-of-scale values are groups of their own.
    """
    return (
        t.review.groupBy(F.col(rating).alias("rating"))
        .agg(F.count("emp_id").alias("n_reviews"))
        .orderBy(F.asc_nulls_first("rating"))
    )


def environment_satisfaction_counts(t: HRTables) -> DataFrame:
    return rating_counts(t, "environment_satisfaction")


def job_satisfaction_counts(t: HRTables) -> DataFrame:
    return rating_counts(t, "job_satisfaction")


def relationship_satisfaction_counts(t: HRTables) -> DataFrame:
    return rating_counts(t, "relationship_satisfaction")


def work_life_balance_counts(t: HRTables) -> DataFrame:
    return rating_counts(t, "work_life_balance")


def self_rating_counts(t: HRTables) -> DataFrame:
    return rating_counts(t, "self_rating")


def rating_counts_sql(rating: str) -> str:
    return f"""
SELECT {rating} AS rating, COUNT(emp_id) AS n_reviews
FROM review GROUP BY {rating} ORDER BY rating NULLS FIRST
"""


ENVIRONMENT_SATISFACTION_COUNTS_SQL = rating_counts_sql("environment_satisfaction")
JOB_SATISFACTION_COUNTS_SQL = rating_counts_sql("job_satisfaction")
RELATIONSHIP_SATISFACTION_COUNTS_SQL = rating_counts_sql("relationship_satisfaction")
WORK_LIFE_BALANCE_COUNTS_SQL = rating_counts_sql("work_life_balance")
SELF_RATING_COUNTS_SQL = rating_counts_sql("self_rating")


def review_trends_by_year(t: HRTables) -> DataFrame:
    """Per review year: number of reviews and the truncated average of each rating."""
    names = {
        "environment_satisfaction": "avg_environment",
        "job_satisfaction": "avg_job",
        "relationship_satisfaction": "avg_relationship",
        "work_life_balance": "avg_work_life",
        "manager_rating": "avg_manager_rating",
        "self_rating": "avg_self_rating",
    }
    return t.review.groupBy(F.year("review_date").alias("review_year")).agg(
        F.count(F.lit(1)).alias("n_reviews"), *[iavg(c).alias(a) for c, a in names.items()]
    )


REVIEW_TRENDS_BY_YEAR_SQL = """
SELECT CAST(year(review_date) AS INTEGER) AS review_year, COUNT(*) AS n_reviews,
  CAST(SUM(environment_satisfaction) // NULLIF(COUNT(environment_satisfaction), 0) AS BIGINT) AS avg_environment,
  CAST(SUM(job_satisfaction) // NULLIF(COUNT(job_satisfaction), 0) AS BIGINT) AS avg_job,
  CAST(SUM(relationship_satisfaction) // NULLIF(COUNT(relationship_satisfaction), 0) AS BIGINT) AS avg_relationship,
  CAST(SUM(work_life_balance) // NULLIF(COUNT(work_life_balance), 0) AS BIGINT) AS avg_work_life,
  CAST(SUM(manager_rating) // NULLIF(COUNT(manager_rating), 0) AS BIGINT) AS avg_manager_rating,
  CAST(SUM(self_rating) // NULLIF(COUNT(self_rating), 0) AS BIGINT) AS avg_self_rating
FROM review GROUP BY 1
"""


def decoded_reviews(t: HRTables) -> DataFrame:
    """Every review row with its ratings shown as level names from the lookups.

    The lookups hold each id once, so the left joins neither drop nor
    multiply reviews; a NULL or off-scale value gets a NULL label.
    """
    sat = t.satisfaction_level
    rate = t.rating_level
    out = t.review
    for c, label in [
        ("environment_satisfaction", "environment_label"),
        ("job_satisfaction", "job_label"),
        ("relationship_satisfaction", "relationship_label"),
    ]:
        lk = sat.select(F.col("satisfaction_id").alias(c), F.col("satisfaction_level").alias(label))
        out = out.join(lk, c, "left")
    for c, label in [("manager_rating", "manager_label"), ("self_rating", "self_label")]:
        lk = rate.select(F.col("rating_id").alias(c), F.col("rating_level").alias(label))
        out = out.join(lk, c, "left")
    return out.select(
        "review_id",
        "emp_id",
        "review_date",
        "environment_label",
        "job_label",
        "relationship_label",
        "work_life_balance",
        "manager_label",
        "self_label",
    )


DECODED_REVIEWS_SQL = """
SELECT r.review_id, r.emp_id, r.review_date,
       s1.satisfaction_level AS environment_label, s2.satisfaction_level AS job_label,
       s3.satisfaction_level AS relationship_label, r.work_life_balance,
       r1.rating_level AS manager_label, r2.rating_level AS self_label
FROM review r
LEFT JOIN satisfaction_level s1 ON r.environment_satisfaction = s1.satisfaction_id
LEFT JOIN satisfaction_level s2 ON r.job_satisfaction = s2.satisfaction_id
LEFT JOIN satisfaction_level s3 ON r.relationship_satisfaction = s3.satisfaction_id
LEFT JOIN rating_level r1 ON r.manager_rating = r1.rating_id
LEFT JOIN rating_level r2 ON r.self_rating = r2.rating_id
"""

# ---------------------------------------------------------------- active staff


def active_employees(t: HRTables) -> DataFrame:
    """Employee rows whose attrition is false, all columns, repeats kept."""
    return t.employee.where(active_filter()).select(*EMPLOYEE_COLUMNS)


ACTIVE_EMPLOYEES_SQL = """
SELECT * FROM employee WHERE attrition = false
"""


def _role_with_most(t: HRTables, score: int) -> DataFrame:
    hits = F.col(f"n_job_{score}")
    return (
        reviewed_staff(t)
        .where(active_filter() & (hits > 0))
        .groupBy("job_role")
        .agg(F.sum(hits).alias("n_reviews"))
        .orderBy(F.desc("n_reviews"), F.asc_nulls_first("job_role"))
        .limit(1)
    )


def most_satisfied_role(t: HRTables) -> DataFrame:
    """Role of active staff with the most reviews scoring job satisfaction 5."""
    return _role_with_most(t, 5)


def least_satisfied_role(t: HRTables) -> DataFrame:
    """Role of active staff with the most reviews scoring job satisfaction 1."""
    return _role_with_most(t, 1)


def _role_with_most_sql(score: int) -> str:
    return f"""
SELECT e.job_role, COUNT(*) AS n_reviews
FROM employee e JOIN review r ON r.emp_id = e.emp_id
WHERE r.job_satisfaction = {score} AND e.attrition = false
GROUP BY e.job_role
ORDER BY n_reviews DESC, e.job_role ASC NULLS FIRST
LIMIT 1
"""


MOST_SATISFIED_ROLE_SQL = _role_with_most_sql(5)
LEAST_SATISFIED_ROLE_SQL = _role_with_most_sql(1)


def gender_by_dept(t: HRTables) -> DataFrame:
    """Active male and female headcount per department name, largest first."""
    rows = t.employee.where(active_filter() & F.col("gender").isin("Male", "Female"))
    per_dept = _per_lookup_key(rows, t.department, "dept_id", ["gender"], [F.count(F.lit(1)).alias("_n")])
    return (
        per_dept.groupBy("dept_name", "gender")
        .agg(F.sum("_n").alias("n_employees"))
        .orderBy(F.desc("n_employees"))
    )


GENDER_BY_DEPT_SQL = """
SELECT d.dept_name, e.gender, COUNT(*) AS n_employees
FROM employee e JOIN department d ON e.dept_id = d.dept_id
WHERE e.attrition = false AND e.gender IN ('Male', 'Female')
GROUP BY d.dept_name, e.gender ORDER BY n_employees DESC
"""


def older_than_average(t: HRTables) -> DataFrame:
    """Active rows older than the truncated average age of all rows."""
    avg_age = t.employee.agg(iavg("age")).scalar()
    return t.employee.where(active_filter() & (F.col("age") > avg_age)).agg(F.count(F.lit(1)).alias("n_employees"))


OLDER_THAN_AVERAGE_SQL = """
SELECT COUNT(*) AS n_employees FROM employee
WHERE attrition = false AND age > (SELECT SUM(age) // COUNT(age) FROM employee)
"""


def _active_count_by(t: HRTables, key: str) -> DataFrame:
    return (
        t.employee.where(active_filter() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_employees"))
        .orderBy(F.desc("n_employees"))
    )


def travel_frequency(t: HRTables) -> DataFrame:
    """Active headcount per business travel category, largest first."""
    return _active_count_by(t, "business_travel")


TRAVEL_FREQUENCY_SQL = """
SELECT business_travel, COUNT(*) AS n_employees FROM employee
WHERE attrition = false AND business_travel IS NOT NULL
GROUP BY business_travel ORDER BY n_employees DESC
"""


def headcount_by_role(t: HRTables) -> DataFrame:
    """Active headcount per job role, largest first."""
    return _active_count_by(t, "job_role")


HEADCOUNT_BY_ROLE_SQL = """
SELECT job_role, COUNT(*) AS n_employees FROM employee
WHERE attrition = false AND job_role IS NOT NULL
GROUP BY job_role ORDER BY n_employees DESC
"""


def long_commuters(t: HRTables, km: int = 35) -> DataFrame:
    """Active rows living strictly more than ``km`` away, and their truncated average age."""
    return t.employee.where(active_filter() & (F.col("distance_km") > km)).agg(
        F.count(F.lit(1)).alias("n_employees"), iavg("age").alias("avg_age")
    )


LONG_COMMUTERS_SQL = """
SELECT COUNT(*) AS n_employees, CAST(SUM(age) // NULLIF(COUNT(age), 0) AS BIGINT) AS avg_age
FROM employee WHERE attrition = false AND distance_km > 35
"""


def headcount_by_dept_state(t: HRTables) -> DataFrame:
    """Active headcount per department name and state."""
    rows = t.employee.where(active_filter() & F.col("state").isNotNull())
    per_dept = _per_lookup_key(rows, t.department, "dept_id", ["state"], [F.count(F.lit(1)).alias("_n")])
    return per_dept.groupBy("dept_name", "state").agg(F.sum("_n").alias("n_employees"))


HEADCOUNT_BY_DEPT_STATE_SQL = """
SELECT d.dept_name, e.state, COUNT(*) AS n_employees
FROM employee e JOIN department d ON e.dept_id = d.dept_id
WHERE e.state IS NOT NULL AND e.attrition = false
GROUP BY d.dept_name, e.state
"""


def salary_by_education(t: HRTables) -> DataFrame:
    """Truncated average salary of active staff per education level, highest first."""
    per_level = _per_lookup_key(
        t.employee.where(active_filter()),
        t.education_level,
        "edu_id",
        [],
        [F.sum(F.col("salary").cast("long")).alias("_s"), F.count("salary").alias("_c")],
    )
    return (
        per_level.groupBy("education_level")
        .agg(long_div(F.sum("_s"), F.sum("_c")).alias("avg_salary"))
        .orderBy(F.desc_nulls_last("avg_salary"))
    )


SALARY_BY_EDUCATION_SQL = """
SELECT el.education_level, CAST(SUM(e.salary) // NULLIF(COUNT(e.salary), 0) AS BIGINT) AS avg_salary
FROM employee e JOIN education_level el ON e.edu_id = el.edu_id
WHERE e.attrition = false
GROUP BY el.education_level ORDER BY avg_salary DESC NULLS LAST
"""


def salary_by_role(t: HRTables) -> DataFrame:
    """Truncated average salary of active staff per job role, highest first."""
    return (
        t.employee.where(active_filter() & F.col("job_role").isNotNull())
        .groupBy("job_role")
        .agg(iavg("salary").alias("avg_salary"))
        .orderBy(F.desc_nulls_last("avg_salary"))
    )


SALARY_BY_ROLE_SQL = """
SELECT job_role, CAST(SUM(salary) // NULLIF(COUNT(salary), 0) AS BIGINT) AS avg_salary
FROM employee WHERE job_role IS NOT NULL AND attrition = false
GROUP BY job_role ORDER BY avg_salary DESC NULLS LAST
"""


def overtime_by_role(t: HRTables, active_only: bool = False) -> DataFrame:
    """Per role: rows with overtime (leavers included) and active rows without it.

    ``AND`` binds before ``OR`` in the business rule, so leavers who work
    overtime are counted; ``active_only=True`` counts active staff only.
    """
    ot = F.col("overtime")
    keep = (ot & active()) | (~ot & active()) if active_only else ot | (~ot & ~F.col("attrition"))
    return (
        t.employee.where(keep)
        .groupBy("job_role", "overtime")
        .agg(F.count(F.lit(1)).alias("n_employees"))
        .orderBy(F.desc_nulls_last("job_role"))
    )


OVERTIME_BY_ROLE_SQL = """
SELECT job_role, overtime, COUNT(*) AS n_employees FROM employee
WHERE overtime = true OR (overtime = false AND attrition = false)
GROUP BY job_role, overtime ORDER BY job_role DESC NULLS LAST
"""


def _rating_by(t: HRTables, key: str, keep) -> DataFrame:
    return (
        reviewed_staff(t)
        .where(active_filter() & keep & F.col("n_rev").isNotNull())
        .groupBy(key)
        .agg(long_div(F.sum("sum_rating"), F.sum("cnt_rating")).alias("avg_rating"))
    )


def rating_by_marital_status(t: HRTables) -> DataFrame:
    """Truncated average manager rating over active staff's reviews, per marital status."""
    return _rating_by(t, "marital_status", F.col("marital_status").isNotNull())


def rating_by_gender(t: HRTables) -> DataFrame:
    """Truncated average manager rating over active male and female staff's reviews."""
    return _rating_by(t, "gender", F.col("gender").isin("Male", "Female"))


def rating_by_state(t: HRTables) -> DataFrame:
    """Truncated average manager rating over active staff's reviews, per state."""
    return _rating_by(t, "state", F.col("state").isNotNull())


def _rating_by_sql(key: str, keep: str) -> str:
    return f"""
SELECT e.{key}, CAST(SUM(r.manager_rating) // NULLIF(COUNT(r.manager_rating), 0) AS BIGINT) AS avg_rating
FROM employee e JOIN review r ON r.emp_id = e.emp_id
WHERE {keep} AND e.attrition = false
GROUP BY e.{key}
"""


RATING_BY_MARITAL_STATUS_SQL = _rating_by_sql("marital_status", "e.marital_status IS NOT NULL")
RATING_BY_GENDER_SQL = _rating_by_sql("gender", "e.gender IN ('Male', 'Female')")
RATING_BY_STATE_SQL = _rating_by_sql("state", "e.state IS NOT NULL")

# ---------------------------------------------------------------- department summaries


def dept_manager_summary(t: HRTables) -> DataFrame:
    """Per (manager, department name): active staff counted once per review.

    An employee with three reviews counts three times and unreviewed staff
    not at all: the summary weighs staff by review activity
    (:func:`dept_summary_per_employee` counts each person once). The review
    join is replaced by per-employee sums, so the result is exact without
    shuffling review rows.
    """
    salary = F.col("salary").cast("long")
    per_dept = _per_lookup_key(
        reviewed_staff(t).where(active_filter() & F.col("n_rev").isNotNull()),
        t.department,
        "dept_id",
        [],
        [
            F.sum("n_rev").alias("_n"),
            F.sum(salary * F.col("n_rev")).alias("_pay"),
            F.sum(F.when(F.col("salary").isNotNull(), F.col("n_rev")).otherwise(0)).alias("_paid"),
            F.sum("sum_rating").alias("_sr"),
            F.sum("cnt_rating").alias("_cr"),
        ],
    )
    return per_dept.groupBy("manager_id", "dept_name").agg(
        F.sum("_n").alias("n_employees"),
        F.sum("_pay").alias("total_salary"),
        long_div(F.sum("_pay"), F.sum("_paid")).alias("avg_salary"),
        long_div(F.sum("_sr"), F.sum("_cr")).alias("avg_rating"),
    )


DEPT_MANAGER_SUMMARY_SQL = """
SELECT d.manager_id, d.dept_name, COUNT(e.emp_id) AS n_employees,
       CAST(SUM(e.salary) AS BIGINT) AS total_salary,
       CAST(SUM(e.salary) // NULLIF(COUNT(e.salary), 0) AS BIGINT) AS avg_salary,
       CAST(SUM(r.manager_rating) // NULLIF(COUNT(r.manager_rating), 0) AS BIGINT) AS avg_rating
FROM employee e JOIN review r ON e.emp_id = r.emp_id JOIN department d ON e.dept_id = d.dept_id
WHERE e.attrition = false
GROUP BY d.dept_name, d.manager_id
"""


def dept_summary_per_employee(t: HRTables) -> DataFrame:
    """Per (manager, department name): active staff with each person counted once.

    Headcount is distinct people, pay is over the employee rows as stored,
    and the rating average covers every review of the group's people,
    reviewed or not.
    """
    keys = ["manager_id", "dept_name"]
    # All rows of a person hold the same review sums; they count once.
    people = (
        reviewed_staff(t)
        .where(active_filter())
        .join(t.department, "dept_id")
        .groupBy(*keys, "emp_id")
        .agg(
            F.sum(F.col("salary").cast("long")).alias("_pay"),
            F.count("salary").alias("_paid"),
            F.max("sum_rating").alias("_sr"),
            F.max("cnt_rating").alias("_cr"),
        )
    )
    return people.groupBy(*keys).agg(
        F.count("emp_id").alias("n_employees"),
        F.sum("_pay").alias("total_salary"),
        long_div(F.sum("_pay"), F.sum("_paid")).alias("avg_salary"),
        long_div(F.sum("_sr"), F.sum("_cr")).alias("avg_rating"),
    )


DEPT_SUMMARY_PER_EMPLOYEE_SQL = """
WITH staff AS (
  SELECT d.manager_id, d.dept_name, e.emp_id, e.salary
  FROM employee e JOIN department d ON e.dept_id = d.dept_id WHERE e.attrition = false
), pay AS (
  SELECT manager_id, dept_name, COUNT(DISTINCT emp_id) AS n_employees,
         CAST(SUM(salary) AS BIGINT) AS total_salary,
         CAST(SUM(salary) // NULLIF(COUNT(salary), 0) AS BIGINT) AS avg_salary
  FROM staff GROUP BY manager_id, dept_name
), people AS (SELECT DISTINCT manager_id, dept_name, emp_id FROM staff),
rat AS (
  SELECT p.manager_id, p.dept_name,
         CAST(SUM(r.manager_rating) // NULLIF(COUNT(r.manager_rating), 0) AS BIGINT) AS avg_rating
  FROM people p JOIN review r ON r.emp_id = p.emp_id GROUP BY p.manager_id, p.dept_name
)
SELECT pay.manager_id, pay.dept_name, n_employees, total_salary, avg_salary, rat.avg_rating
FROM pay LEFT JOIN rat ON pay.manager_id IS NOT DISTINCT FROM rat.manager_id AND pay.dept_name = rat.dept_name
"""

# ---------------------------------------------------------------- rankings


def _staff_rating_groups(t: HRTables, group_key: str) -> DataFrame:
    """Active staff joined to department and reviews, summed per (dept_name, group_key)."""
    names = [F.min("full_name").alias("full_name")] if group_key != "full_name" else []
    return (
        reviewed_staff(t)
        .where(active_filter() & F.col("n_rev").isNotNull())
        .withColumn("full_name", full_name())
        .join(t.department, "dept_id")
        .groupBy("dept_name", group_key)
        .agg(long_div(F.sum("sum_rating"), F.sum("cnt_rating")).alias("avg_rating"), *names)
    )


def dept_employee_ranking(t: HRTables) -> DataFrame:
    """Rank active staff of each department name by truncated average manager rating.

    Groups by (department name, full name), so namesakes in a department
    merge; :func:`dept_employee_ranking_per_employee` keeps them apart.
    ``row_num`` breaks ties by name (NULL first);
    ``dense_rnk`` gives equal averages equal ranks with no gaps.
    """
    groups = _staff_rating_groups(t, "full_name")
    ranked = rank_within(groups, part="dept_name", score="avg_rating", tie="full_name")
    return ranked.select("full_name", "dept_name", "row_num", "dense_rnk")


DEPT_EMPLOYEE_RANKING_SQL = """
SELECT e.first_name || ' ' || e.last_name AS full_name, d.dept_name,
  CAST(ROW_NUMBER() OVER (PARTITION BY d.dept_name
       ORDER BY SUM(r.manager_rating) // NULLIF(COUNT(r.manager_rating), 0) DESC NULLS LAST,
                e.first_name || ' ' || e.last_name ASC NULLS FIRST) AS INTEGER) AS row_num,
  CAST(DENSE_RANK() OVER (PARTITION BY d.dept_name
       ORDER BY SUM(r.manager_rating) // NULLIF(COUNT(r.manager_rating), 0) DESC NULLS LAST) AS INTEGER) AS dense_rnk
FROM employee e JOIN department d ON e.dept_id = d.dept_id JOIN review r ON e.emp_id = r.emp_id
WHERE e.attrition = false
GROUP BY d.dept_name, e.first_name || ' ' || e.last_name
"""


def dept_employee_ranking_per_employee(t: HRTables) -> DataFrame:
    """As :func:`dept_employee_ranking`, one entry per person: namesakes stay apart, ties by emp_id."""
    groups = _staff_rating_groups(t, "emp_id")
    ranked = rank_within(groups, part="dept_name", score="avg_rating", tie="emp_id")
    return ranked.select("emp_id", "full_name", "dept_name", "row_num", "dense_rnk")


DEPT_EMPLOYEE_RANKING_PER_EMPLOYEE_SQL = """
SELECT e.emp_id, MIN(e.first_name || ' ' || e.last_name) AS full_name, d.dept_name,
  CAST(ROW_NUMBER() OVER (PARTITION BY d.dept_name
       ORDER BY SUM(r.manager_rating) // NULLIF(COUNT(r.manager_rating), 0) DESC NULLS LAST,
                e.emp_id ASC) AS INTEGER) AS row_num,
  CAST(DENSE_RANK() OVER (PARTITION BY d.dept_name
       ORDER BY SUM(r.manager_rating) // NULLIF(COUNT(r.manager_rating), 0) DESC NULLS LAST) AS INTEGER) AS dense_rnk
FROM employee e JOIN department d ON e.dept_id = d.dept_id JOIN review r ON e.emp_id = r.emp_id
WHERE e.attrition = false
GROUP BY d.dept_name, e.emp_id
"""
