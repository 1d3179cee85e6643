"""Business rules scored for the whole workforce at once.

Each rule answers for every id in one plan; an optional id argument only
filters the result, after every company-wide average has been taken, so
asking for one id gives exactly that id's row of the full answer.

Company averages are one-row aggregates joined to the per-employee rows (a
one-row side is the only thing ever broadcast here). The "newest review" is
the one with the greatest (review_date, review_id). All that the rules read
from the reviews comes from one aggregate per employee (``review_summary``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.functions.expressions import active, active_filter, full_name, iavg, long_div, pct
from staffwise.functions.joins import review_summary, reviewed_staff
from staffwise.sources.tables import RATING_COLUMNS, HRTables

# ---------------------------------------------------------------- attrition


def _sentence(value: Column, digits: int = 6) -> Column:
    """A number as text with ``digits`` significant digits, trailing zeros dropped; 'unknown' for NULL."""
    text = F.regexp_replace(F.regexp_replace(F.format_string(f"%.{digits}g", value), r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.coalesce(text, F.lit("unknown"))


def attrition_rate(t: HRTables, dept_id: int | None = None) -> DataFrame:
    """Percent of leavers among rows of known status, per department id with employees.

    Departments that share a name stay separate. NULL when no row of the
    department has a known status. Employees are counted per department id
    before the department names are joined, so a department holding a large
    share of staff never meets the lookup row by row.
    """
    per_dept = t.employee.groupBy("dept_id").agg(
        F.count_if(F.col("attrition")).alias("_left"), F.count("attrition").alias("_known")
    )
    out = per_dept.join(t.department, "dept_id").select(
        "dept_id", "dept_name", pct(F.col("_left"), F.col("_known")).alias("attrition_pct")
    )
    return out if dept_id is None else out.where(F.col("dept_id") == dept_id)


def attrition_rate_by_dept(t: HRTables) -> DataFrame:
    return attrition_rate(t)


ATTRITION_RATE_BY_DEPT_SQL = """
SELECT d.dept_id, d.dept_name,
       100.0 * COUNT(*) FILTER (WHERE e.attrition) / NULLIF(COUNT(e.attrition), 0) AS attrition_pct
FROM employee e JOIN department d ON e.dept_id = d.dept_id
GROUP BY d.dept_id, d.dept_name
"""

# ---------------------------------------------------------------- overtime


def overtime_share(
    t: HRTables, by: tuple[str, ...] = (), active_only: bool = False, message: bool = False
) -> DataFrame:
    """Active staff with and without overtime, each as a percent of all rows with known overtime.

    The denominator includes leavers and unknown status, so the two shares
    can add up to less than 100; ``active_only=True`` divides by active rows
    with known overtime instead, so the shares add up to 100. ``by`` computes
    the shares within groups; ``message=True`` adds a sentence.
    """
    ot = F.col("overtime")
    denominator = F.count_if(ot.isNotNull() & active()) if active_only else F.count(ot)
    aggs = [
        pct(F.count_if(ot & active()), denominator).alias("yes_pct"),
        pct(F.count_if(~ot & active()), denominator).alias("no_pct"),
    ]
    out = t.employee.groupBy(*by).agg(*aggs) if by else t.employee.agg(*aggs)
    if message:
        out = out.withColumn(
            "message",
            F.concat(F.lit("Overtime: "), _sentence(F.col("yes_pct")), F.lit("% yes, "),
                     _sentence(F.col("no_pct")), F.lit("% no")),
        )
    return out


def overtime_share_by_role(t: HRTables) -> DataFrame:
    """The overtime shares within each job role (NULL role its own group)."""
    return overtime_share(t, by=("job_role",))


OVERTIME_SHARE_SQL = """
SELECT 100.0 * COUNT(*) FILTER (WHERE overtime AND attrition = false) / NULLIF(COUNT(overtime), 0) AS yes_pct,
       100.0 * COUNT(*) FILTER (WHERE NOT overtime AND attrition = false) / NULLIF(COUNT(overtime), 0) AS no_pct
FROM employee
"""

OVERTIME_SHARE_BY_ROLE_SQL = """
SELECT job_role,
       100.0 * COUNT(*) FILTER (WHERE overtime AND attrition = false) / NULLIF(COUNT(overtime), 0) AS yes_pct,
       100.0 * COUNT(*) FILTER (WHERE NOT overtime AND attrition = false) / NULLIF(COUNT(overtime), 0) AS no_pct
FROM employee GROUP BY job_role
"""

# ---------------------------------------------------------------- newest review


def latest_review(t: HRTables) -> DataFrame:
    """Each reviewed emp_id's newest review: greatest review_date, then review_id.

    One aggregate with a partial step before the shuffle: an id with a huge
    number of reviews contributes one row per task, not all its rows to one.
    """
    columns = ["review_id", "review_date", *RATING_COLUMNS]
    return review_summary(t).where(F.col("emp_id").isNotNull()).select("emp_id", *[f"latest.{c}" for c in columns])


LATEST_REVIEW_SQL = """
SELECT emp_id, review_id, review_date, environment_satisfaction, job_satisfaction,
       relationship_satisfaction, work_life_balance, manager_rating, self_rating
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY emp_id ORDER BY review_date DESC, review_id DESC,
      environment_satisfaction DESC NULLS LAST, job_satisfaction DESC NULLS LAST,
      relationship_satisfaction DESC NULLS LAST, work_life_balance DESC NULLS LAST,
      manager_rating DESC NULLS LAST, self_rating DESC NULLS LAST) AS rn
  FROM review WHERE emp_id IS NOT NULL
) WHERE rn = 1
"""


# ---------------------------------------------------------------- what the rules weigh, one row per employee


def _activity() -> list[Column]:
    return [
        F.count_if(active()).alias("n_active"),
        F.bool_or(active() & F.coalesce(F.col("overtime"), F.lit(False))).alias("active_overtime"),
    ]


def people_facts(t: HRTables) -> DataFrame:
    """Per emp_id of employee: active rows, and whether any active row works overtime."""
    return t.employee.groupBy("emp_id").agg(*_activity())


def staff_facts(t: HRTables) -> DataFrame:
    """The columns of :func:`people_facts`, whether any active row has a known education level above 3, and who it is.

    Where an id has several rows, ``person`` is the smallest by (full_name, dept_name, education_level).
    """
    # One row per key, so that no employee row counts twice.
    departments = t.department.groupBy("dept_id").agg(F.min("dept_name").alias("dept_name"))
    levels = t.education_level.groupBy("edu_id").agg(F.min("education_level").alias("education_level"), F.lit(True).alias("known"))
    high = active() & F.col("known").isNotNull() & F.coalesce(F.col("edu_id") > 3, F.lit(False))
    return (
        t.employee.join(departments, "dept_id", "left")
        .join(levels, "edu_id", "left")
        .groupBy("emp_id")
        .agg(
            *_activity(),
            F.bool_or(high).alias("edu_ok"),
            F.min(F.struct(full_name().alias("full_name"), "dept_name", "education_level")).alias("person"),
        )
    )


def career_facts(t: HRTables) -> DataFrame:
    """Per emp_id of history: rows, and sum, count and maximum of the two counters that the promotion rule reads."""
    counters = ("years_in_role", "years_since_promotion")
    return t.history.groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("n_history"),
        *[F.sum(F.col(c).cast("long")).alias(f"sum_{c}") for c in counters],
        *[F.count(c).alias(f"n_{c}") for c in counters],
        *[F.max(c).alias(f"max_{c}") for c in counters],
    )


def _true(test: Column) -> Column:
    return F.coalesce(test, F.lit(False))


# ---------------------------------------------------------------- performance


def employee_performance(t: HRTables, emp_id: str | None = None) -> DataFrame:
    """Label each employee Excellent, Good or Needs Evaluation.

    Test A: the newest review's manager rating is above the company's
    truncated average rating. Test B: the employee works overtime. Both give
    Excellent, one gives Good, neither gives Needs Evaluation, as does anyone
    not active or never reviewed. Where an id has several rows, the best
    label any combination earns wins.
    """
    average = F.broadcast(t.review.agg(iavg("manager_rating").alias("company_rating")))
    rows = people_facts(t).join(review_summary(t), "emp_id", "left").crossJoin(average)
    out = rows.select("emp_id", _performance().alias("performance"))
    return out if emp_id is None else out.where(F.col("emp_id") == emp_id)


def _performance() -> Column:
    above = _true(F.col("newest.manager_rating") > F.col("company_rating"))
    overtime = F.col("active_overtime")
    return (
        F.when((F.col("n_active") == 0) | F.col("newest").isNull(), "Needs Evaluation")
        .when(above & overtime, "Excellent")
        .when(above | overtime, "Good")
        .otherwise("Needs Evaluation")
    )


EMPLOYEE_PERFORMANCE_SQL = """
WITH avg_r AS (SELECT SUM(manager_rating) // COUNT(manager_rating) AS a FROM review),
newest AS (
  SELECT emp_id, MAX(review_date) AS d FROM review GROUP BY emp_id
), newest2 AS (
  SELECT r.emp_id, MAX(r.review_id) AS rid FROM review r JOIN newest n ON r.emp_id = n.emp_id AND r.review_date = n.d
  GROUP BY r.emp_id
), test_a AS (
  SELECT r.emp_id, BOOL_OR(COALESCE(r.manager_rating > (SELECT a FROM avg_r), false)) AS a
  FROM review r JOIN newest n ON r.emp_id = n.emp_id AND r.review_date = n.d
  JOIN newest2 n2 ON r.emp_id = n2.emp_id AND r.review_id = n2.rid
  GROUP BY r.emp_id
), people AS (
  SELECT emp_id, BOOL_OR(attrition = false) AS act,
         BOOL_OR(attrition = false AND overtime) AS ot
  FROM employee GROUP BY emp_id
)
SELECT p.emp_id,
  CASE WHEN NOT COALESCE(p.act, false) OR ta.a IS NULL THEN 'Needs Evaluation'
       WHEN ta.a AND COALESCE(p.ot, false) THEN 'Excellent'
       WHEN ta.a OR COALESCE(p.ot, false) THEN 'Good'
       ELSE 'Needs Evaluation' END AS performance
FROM people p LEFT JOIN test_a ta ON p.emp_id = ta.emp_id
"""

# ---------------------------------------------------------------- promotion


def promotion_eligibility(t: HRTables, emp_id: str | None = None, message: bool = False) -> DataFrame:
    """Whether each employee qualifies for promotion.

    Qualified: active, with a known education level above 3, a history row
    and a review, and at least one of: newest manager rating >= the company
    average, years in role > the average, years since promotion > the
    average. The three averages are truncated integer averages over the join
    of active employee rows, reviews and history rows, every joined row
    counting; they are computed from per-employee sums so the join never
    materializes. Anyone else is not qualified.
    """
    rows = all_facts(t)
    out = rows.where("n_active IS NOT NULL").crossJoin(F.broadcast(_averages(rows))).select("emp_id", _qualified().alias("qualified"))
    if message:
        out = out.withColumn(
            "message",
            F.when(F.col("qualified"), F.lit("Qualified for promotion")).otherwise(F.lit("Not qualified for promotion")),
        )
    return out if emp_id is None else out.where(F.col("emp_id") == emp_id)


ALL_FACTS = "all_facts"


def all_facts(t: HRTables) -> DataFrame:
    """All facts per emp_id of employee or review; ids without an employee row have no ``n_active``.

    The averages and the rows compared with them both read the facts. A run of many reports
    can write them once and put them among the tables under the name ``ALL_FACTS``.
    """
    if ALL_FACTS in t.frames:
        return t.frames[ALL_FACTS]
    reviews = review_summary(t).select("emp_id", "n_rev", "sum_rating", "cnt_rating", "newest")
    return staff_facts(t).join(career_facts(t), "emp_id", "left").join(reviews, "emp_id", "full_outer")


def _averages(facts: DataFrame) -> DataFrame:
    """One row: the company's rating average, and the three averages of the promotion rule.

    An employee's sums count once for each row that the other tables would join to them.
    """

    def joined(total: str, count: str, other_rows: str) -> Column:
        copies = F.col("n_active") * F.col(other_rows)
        return long_div(F.sum(copies * F.col(total)), F.sum(copies * F.col(count)))

    return facts.agg(
        long_div(F.sum("sum_rating"), F.sum("cnt_rating")).alias("company_rating"),
        joined("sum_rating", "cnt_rating", "n_history").alias("average_rating"),
        joined("sum_years_in_role", "n_years_in_role", "n_rev").alias("average_in_role"),
        joined("sum_years_since_promotion", "n_years_since_promotion", "n_rev").alias("average_since_promotion"),
    )


def _qualified() -> Column:
    return _true(
        F.col("edu_ok")
        & F.col("n_history").isNotNull()
        & F.col("newest").isNotNull()
        & (
            _true(F.col("newest.manager_rating") >= F.col("average_rating"))
            | _true(F.col("max_years_in_role") > F.col("average_in_role"))
            | _true(F.col("max_years_since_promotion") > F.col("average_since_promotion"))
        )
    )


PROMOTION_ELIGIBILITY_SQL = """
WITH j AS (
  SELECT r.manager_rating, h.years_in_role, h.years_since_promotion
  FROM employee e JOIN review r ON e.emp_id = r.emp_id JOIN history h ON e.emp_id = h.emp_id
  WHERE e.attrition = false
), av AS (
  SELECT SUM(manager_rating) // NULLIF(COUNT(manager_rating), 0) AS ar,
         SUM(years_in_role) // NULLIF(COUNT(years_in_role), 0) AS ay,
         SUM(years_since_promotion) // NULLIF(COUNT(years_since_promotion), 0) AS ap
  FROM j
), nk AS (
  SELECT emp_id, MAX(review_date) AS d FROM review GROUP BY emp_id
), nk2 AS (
  SELECT r.emp_id, r.review_date AS d, MAX(r.review_id) AS rid
  FROM review r JOIN nk ON r.emp_id = nk.emp_id AND r.review_date = nk.d GROUP BY r.emp_id, r.review_date
), newest AS (
  SELECT r.* FROM review r JOIN nk2 ON r.emp_id = nk2.emp_id AND r.review_date = nk2.d AND r.review_id = nk2.rid
), combos AS (
  SELECT e.emp_id,
    (e.edu_id > 3 AND (n.manager_rating >= av.ar OR h.years_in_role > av.ay
                       OR h.years_since_promotion > av.ap)) AS ok
  FROM employee e
  JOIN education_level el ON e.edu_id = el.edu_id
  JOIN history h ON e.emp_id = h.emp_id
  JOIN newest n ON e.emp_id = n.emp_id
  CROSS JOIN av
  WHERE e.attrition = false
)
SELECT p.emp_id, COALESCE(BOOL_OR(COALESCE(c.ok, false)), false) AS qualified
FROM (SELECT DISTINCT emp_id FROM employee) p LEFT JOIN combos c ON p.emp_id = c.emp_id
GROUP BY p.emp_id
"""

# ---------------------------------------------------------------- best employee


def best_employee(t: HRTables, dept_id: int | None = None, active_only: bool = False) -> DataFrame:
    """Per department id: the person who received the single highest manager rating.

    Leavers are included unless ``active_only``. NULL ratings rank below all
    numbers; ties go to the smallest emp_id. Reviews are reduced to each
    employee's best rating first, and the winner is a ``min`` over an ordered
    struct, so both steps are partial aggregates.
    """
    staff = reviewed_staff(t).where(F.col("n_rev").isNotNull())
    rows = (staff.where(active_filter()) if active_only else staff).join(t.department, "dept_id")
    key = F.struct(
        F.col("best_rating").isNull().alias("no_rating"),
        (-F.col("best_rating")).alias("neg_rating"),
        F.col("emp_id"),
        full_name().alias("full_name"),
        F.col("dept_name"),
    )
    out = rows.groupBy("dept_id").agg(F.min(key).alias("w")).select("dept_id", "w.full_name", "w.dept_name")
    return out if dept_id is None else out.where(F.col("dept_id") == dept_id)


def best_employee_by_dept(t: HRTables) -> DataFrame:
    return best_employee(t)


BEST_EMPLOYEE_BY_DEPT_SQL = """
SELECT dept_id, full_name, dept_name FROM (
  SELECT d.dept_id, e.first_name || ' ' || e.last_name AS full_name, d.dept_name,
    ROW_NUMBER() OVER (PARTITION BY d.dept_id ORDER BY r.manager_rating DESC NULLS LAST, e.emp_id,
                       e.first_name || ' ' || e.last_name NULLS FIRST) AS rn
  FROM employee e JOIN department d ON e.dept_id = d.dept_id JOIN review r ON r.emp_id = e.emp_id
) WHERE rn = 1
"""

# ---------------------------------------------------------------- profile


def employee_profile(t: HRTables) -> DataFrame:
    """One wide row per employee: names, department, education, review activity and the two rules.

    Where an id has several rows, name, department and education come from
    one of them, the smallest by (full_name, dept_name, education_level).
    """
    facts = all_facts(t)
    return (
        facts.where("n_active IS NOT NULL")
        .crossJoin(F.broadcast(_averages(facts)))
        .select(
            "emp_id",
            "person.full_name",
            "person.dept_name",
            "person.education_level",
            F.coalesce(F.col("n_rev"), F.lit(0)).alias("n_reviews"),
            F.col("newest.review_date").alias("latest_review_date"),
            _performance().alias("performance"),
            _qualified().alias("qualified"),
        )
    )


EMPLOYEE_PROFILE_SQL = f"""
WITH named AS (
  SELECT e.emp_id, e.first_name || ' ' || e.last_name AS full_name, d.dept_name, el.education_level,
         ROW_NUMBER() OVER (PARTITION BY e.emp_id ORDER BY e.first_name || ' ' || e.last_name ASC NULLS FIRST,
                            d.dept_name ASC NULLS FIRST, el.education_level ASC NULLS FIRST) AS rn
  FROM employee e LEFT JOIN department d ON e.dept_id = d.dept_id
  LEFT JOIN education_level el ON e.edu_id = el.edu_id
), activity AS (
  SELECT emp_id, COUNT(*) AS n_reviews, MAX(review_date) AS latest_review_date FROM review GROUP BY emp_id
), perf AS ({EMPLOYEE_PERFORMANCE_SQL}), promo AS ({PROMOTION_ELIGIBILITY_SQL})
SELECT n.emp_id, n.full_name, n.dept_name, n.education_level, COALESCE(a.n_reviews, 0) AS n_reviews,
       a.latest_review_date, perf.performance, promo.qualified
FROM named n LEFT JOIN activity a ON n.emp_id = a.emp_id
JOIN perf ON n.emp_id = perf.emp_id JOIN promo ON n.emp_id = promo.emp_id
WHERE n.rn = 1
"""
