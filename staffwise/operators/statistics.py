"""Estimates and tests over the workforce: how long people stay, whether ratings differ, what explains a pay gap.

The large tables are reduced to counts and sums on the cluster. What is left has one row
per label, rating or day of service, however many people there are, and the estimate is
made from that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions.expressions import active_filter
from staffwise.operators.careers import AS_OF
from staffwise.sources.tables import HRTables


def attrition_survival(t: HRTables, as_of: str = AS_OF) -> DataFrame:
    """Kaplan-Meier estimate per department: the share of its hires still employed after each year of service.

    A stay runs from a person's first event, or the first after a leave, to the next leave.
    Stays that are still open on ``as_of`` count as long as they have lasted.
    """
    end = F.lit(as_of).cast("date")
    in_order = Window.partitionBy("emp_id").orderBy("event_date", "event_id")
    leaves, before = F.col("event") == "leave", F.lag("event").over(in_order)
    # Starts and leaves take turns, so a stay's end is the next row.
    turns = (
        t.career_event.where(F.col("event_date") <= end)
        .select("emp_id", "event_id", "event", "event_date", "dept_id")
        .dropDuplicates(["emp_id", "event_id"])
        .withColumn("outside", F.coalesce(before == "leave", F.lit(True)))
        .where(leaves != F.col("outside"))
        .withColumn("left_on", F.lead("event_date").over(in_order))
    )
    stays = turns.where(~leaves).select(
        "dept_id", F.date_diff(F.coalesce("left_on", end), "event_date").alias("days"), F.col("left_on").isNotNull().cast("int").alias("left")
    )
    by_length = stays.groupBy("dept_id", "days").agg(F.count("*").alias("n"), F.sum("left").alias("n_left"), F.lit(None).cast("int").alias("service_year"))
    years = by_length.groupBy("dept_id").agg(F.floor(F.max("days") / 365).cast("int").alias("most")).where("most > 0")
    year = F.explode(F.sequence(F.lit(1), "most")).alias("service_year")
    marks = years.select("dept_id", year).select(
        "dept_id", F.expr("365 * service_year + service_year div 4").cast("int").alias("days"), F.lit(0).alias("n"), F.lit(0).alias("n_left"), "service_year"
    )
    longer = Window.partitionBy("dept_id").orderBy(F.desc("days"))
    so_far = Window.partitionBy("dept_id").orderBy("days")
    lost = F.col("n_left") / F.col("n_at_risk")
    # Logarithms turn the product over all lengths so far into a sum; nobody stays once all at risk have left.
    survived = F.when(F.max(lost).over(so_far) == 1, 0.0).otherwise(F.exp(F.sum(F.when(lost < 1, F.log1p(-lost))).over(so_far)))
    return (
        by_length.unionByName(marks)
        .withColumn("n_at_risk", F.sum("n").over(longer))
        .where("n_at_risk > 0")
        .withColumn("still_employed", survived)
        .where("service_year IS NOT NULL")
        .select("dept_id", "service_year", "n_at_risk", "still_employed")
    )


ATTRITION_SURVIVAL_SQL = """
WITH events AS (
  SELECT *, LAG(event) OVER (PARTITION BY emp_id ORDER BY event_date, event_id) AS before
  FROM (SELECT DISTINCT * FROM career_event WHERE event_date <= DATE '2026-12-31')
),
starts AS (SELECT * FROM events WHERE event <> 'leave' AND (before IS NULL OR before = 'leave')),
stays AS (
  SELECT s.dept_id, COALESCE(e.event_date, DATE '2026-12-31') - s.event_date AS days, e.event_date IS NOT NULL AS gone
  FROM starts s LEFT JOIN LATERAL (
    SELECT event_date FROM events e WHERE e.emp_id = s.emp_id AND e.event = 'leave' AND (e.event_date, e.event_id) > (s.event_date, s.event_id)
    ORDER BY e.event_date, e.event_id LIMIT 1
  ) e ON true
),
lengths AS (
  SELECT dept_id, days, COUNT(*) FILTER (WHERE gone) AS n_left,
         SUM(COUNT(*)) OVER (PARTITION BY dept_id ORDER BY days DESC) AS at_risk
  FROM stays GROUP BY dept_id, days
),
years AS (SELECT y AS service_year, 365 * y + y // 4 AS reached FROM range(1, 200) r(y))
SELECT s.dept_id, CAST(service_year AS INTEGER) AS service_year, COUNT(*) AS n_at_risk,
       (SELECT COALESCE(PRODUCT(1 - n_left / at_risk), 1) FROM lengths l
        WHERE l.dept_id IS NOT DISTINCT FROM s.dept_id AND l.days <= reached) AS still_employed
FROM stays s JOIN years ON s.days >= reached GROUP BY s.dept_id, service_year, reached
"""


def chi_squared_tail(x: float, freedom: int) -> float:
    """Chance that a chi-squared variable with whole degrees of freedom is at least x."""
    half = x / 2
    if half <= 0:
        return 1.0
    start = 0.0 if freedom % 2 == 0 else 0.5
    terms = (math.exp(k * math.log(half) - half - math.lgamma(k + 1)) for k in np.arange(start, freedom / 2 - 0.5))
    return min(1.0, math.fsum(terms) + (math.erfc(math.sqrt(half)) if start else 0.0))


def rating_difference_test(t: HRTables) -> DataFrame:
    """Kruskal-Wallis test of manager ratings by gender, marital status and state of active staff.

    effect is the share of the variation in ranks that goes with the attribute. Equal
    ratings share their mean rank, so the ranks follow from counts per group and rating.
    """
    attributes = ["gender", "marital_status", "state"]
    gender = F.when(F.col("gender").isin("Male", "Female"), F.col("gender"))
    groups = F.array(*[F.struct(F.lit(a).alias("attribute"), (gender if a == "gender" else F.col(a)).alias("value")) for a in attributes])
    per_employee = t.review.where("manager_rating IS NOT NULL").groupBy("emp_id", "manager_rating").agg(F.count("*").alias("n"))
    counts = (
        t.employee.where(active_filter())
        .join(per_employee, "emp_id")
        .select("manager_rating", "n", F.inline(groups))
        .where(F.col("value").isNotNull())
        .groupBy("attribute", "value", "manager_rating")
        .agg(F.sum("n").alias("n"))
    )
    by_rating = counts.groupBy("attribute", "manager_rating").agg(F.sum("n").alias("tied"))
    whole, below = Window.partitionBy("attribute"), Window.partitionBy("attribute").orderBy("manager_rating")
    # Ranks are taken from their mean, which keeps the sums of squares exact for many reviews.
    total = F.sum("tied").over(whole)
    ranks = by_rating.select("attribute", "manager_rating", "tied", (F.sum("tied").over(below) - F.col("tied") / 2 - total / 2).alias("rank"))
    between = (
        counts.join(ranks.select("attribute", "manager_rating", "rank"), ["attribute", "manager_rating"])
        .groupBy("attribute", "value")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("rank")).alias("ranks"))
        .groupBy("attribute")
        .agg(F.count("*").alias("n_groups"), F.sum("n").alias("n_reviews"), F.sum(F.col("ranks") * F.col("ranks") / F.col("n")).alias("between"))
    )
    within = ranks.groupBy("attribute").agg(F.sum(F.col("tied") * F.col("rank") * F.col("rank")).alias("whole"), F.count("*").alias("n_ratings"))

    @F.pandas_udf("double")
    def chance(h: pd.Series, freedom: pd.Series) -> pd.Series:
        return pd.Series([None if math.isnan(x) else round(chi_squared_tail(x, int(f)), 6) for x, f in zip(h, freedom, strict=True)], dtype="float64")

    effect = F.when((F.col("n_groups") > 1) & (F.col("n_ratings") > 1), F.least(F.col("between") / F.col("whole"), F.lit(1.0)))
    tested = between.join(within, "attribute").withColumn("effect", effect).withColumn("h", F.col("effect") * (F.col("n_reviews") - 1))
    names = t.spark.createDataFrame([(a,) for a in attributes], "attribute string")
    zero = F.lit(0).cast("long")
    return (
        names.join(tested.withColumn("p_value", F.when(F.col("h").isNotNull(), chance("h", F.col("n_groups") - 1))), "attribute", "left")
        .select("attribute", F.coalesce("n_groups", zero).alias("n_groups"), F.coalesce("n_reviews", zero).alias("n_reviews"), "h", "p_value", "effect")
    )


def adjusted_gap(cells: list[dict]) -> float | None:
    """What men earn more than women alike in role, education and service, by least squares from sums per cell.

    A cell holds all people of one role, education level and gender. Role and education
    amounts are solved for first; the days of service and the gap follow from what they
    leave. None if the people don't determine the gap.
    """
    if not cells:
        return None
    n = sum(c["n"] for c in cells)
    # Whole numbers moved near zero before they are squared; this changes no slope.
    day, pay = sum(c["days"] for c in cells) // n, sum(c["salary"] for c in cells) // n
    roles = {r: k for k, r in enumerate(dict.fromkeys(c["job_role"] for c in cells))}
    levels = {e: len(roles) + k for k, e in enumerate(dict.fromkeys(c["edu_id"] for c in cells))}
    size = len(roles) + len(levels)
    labels, sums, products = np.zeros((size, size)), np.zeros((size, 3)), np.zeros((3, 3))
    for c in cells:
        m, man = c["n"], int(c["man"])
        days, salary = c["days"] - m * day, c["salary"] - m * pay
        at = [roles[c["job_role"]], levels[c["edu_id"]]]
        labels[np.ix_(at, at)] += m
        sums[at] += (days, man * m, salary)
        days_squared = c["days_squared"] - 2 * day * c["days"] + m * day * day
        days_salary = c["days_salary"] - day * c["salary"] - pay * c["days"] + m * day * pay
        products += [[days_squared, man * days, days_salary], [man * days, man * m, man * salary], [days_salary, man * salary, 0]]
    left = products - sums.T @ np.linalg.lstsq(labels, sums, rcond=None)[0]
    (days_days, days_man, days_pay), (_, man_man, man_pay) = left[:2]
    varied = days_days > 1e-9 * max(products[0, 0], 1)
    slope = days_man / days_days if varied else 0.0
    own = man_man - slope * days_man
    return (man_pay - slope * days_pay) / own if own > 1e-9 * n else None


def adjusted_pay_gap(t: HRTables, as_of: str = AS_OF) -> DataFrame:
    """The pay gap between active men and women, split into a part that role, education and service explain and a rest."""
    days = F.date_diff(F.lit(as_of).cast("date"), "hire_date").cast("long")
    people = t.employee.where(
        active_filter() & F.col("gender").isin("Female", "Male") & F.expr("job_role IS NOT NULL AND edu_id IS NOT NULL AND hire_date IS NOT NULL AND salary IS NOT NULL")
    ).select("job_role", "edu_id", (F.col("gender") == "Male").alias("man"), days.alias("days"), F.col("salary").cast("long").alias("salary"))
    cells = people.groupBy("job_role", "edu_id", "man").agg(
        F.count("*").alias("n"),
        F.sum("days").alias("days"),
        F.sum("salary").alias("salary"),
        F.sum(F.col("days") * F.col("days")).alias("days_squared"),
        F.sum(F.col("days") * F.col("salary")).alias("days_salary"),
    )

    def solve(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part.drop(columns="cells").assign(unexplained=[adjusted_gap(list(c)) for c in part["cells"]]).astype({"unexplained": "float64"})

    def mean(man: bool) -> Column:
        return F.try_divide(F.sum(F.when(F.col("man") == man, F.col("salary"))), F.sum(F.when(F.col("man") == man, F.col("n"))))

    # A row per role, education level and gender at most, so the list stays small.
    summed = cells.agg(
        F.coalesce(F.sum(F.when(~F.col("man"), F.col("n"))), F.lit(0)).alias("n_women"),
        F.coalesce(F.sum(F.when(F.col("man"), F.col("n"))), F.lit(0)).alias("n_men"),
        mean(False).alias("avg_women"),
        mean(True).alias("avg_men"),
        F.collect_list(F.struct("*")).alias("cells"),
    )
    schema = "n_women long, n_men long, avg_women double, avg_men double, unexplained double"
    gap = F.col("avg_men") - F.col("avg_women")
    return summed.mapInPandas(solve, schema).select(
        "n_women", "n_men", "avg_women", "avg_men", gap.alias("gap"), (gap - F.col("unexplained")).alias("explained"), "unexplained"
    )
