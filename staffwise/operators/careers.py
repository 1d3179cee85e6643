"""Reports from dated career events: position on a day, counters per person, workforce per month.

A career event is a hire, promotion, change or leave with the position held from that day.
A person's events are ordered by date, then event id; rows with equal event ids are copies.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.operators.changes import publish
from staffwise.session import new_output_dir
from staffwise.sources.tables import EMPLOYEE_COLUMNS, HRTables

AS_OF = "2026-12-31"
POSITION = ("job_role", "dept_id", "manager_id")
# An id with more than this share of all reviews and events has too many of them for one task.
LARGE_SHARE = 0.01


def _last_by(events: DataFrame, period: str) -> DataFrame:
    """Per person and period (a date column), the period's last event and when the next period with events begins.

    Copies can't change which event is last, and a person has one row per period at
    most, so neither copies nor busy days weigh on the ordering that follows.
    """
    last = F.max(F.struct("event_date", "event_id", "event", *POSITION)).alias("last")
    following = F.lead(period).over(Window.partitionBy("emp_id").orderBy(period))
    return events.groupBy("emp_id", period).agg(last).select("emp_id", period, "last", following.alias("until"))


def positions_on_days(t: HRTables, days: DataFrame, how: str = "inner") -> DataFrame:
    """The rows of ``days`` on whose review_date the person with their emp_id was employed, with the position held.

    With ``how`` "left" the other rows stay too, without a position. All rows of an emp_id meet in one task.
    """
    held = _last_by(t.career_event, "event_date").where(F.col("last.event") != "leave").alias("h")
    within = (F.col("review_date") >= F.col("event_date")) & (F.col("until").isNull() | (F.col("review_date") < F.col("until")))
    on_day = days.alias("d").join(held, (F.col("d.emp_id") == F.col("h.emp_id")) & within, how)
    return on_day.select("d.*", *[F.col(f"last.{c}").alias(c) for c in POSITION])


def reviews_by_position_held(t: HRTables) -> DataFrame:
    """Every review with the role, department and manager the person had on its day; NULL when not employed then.

    Reviews and events are brought together by person. Only for the few ids that hold a
    large share of them, such as a placeholder, positions are looked up once per day and
    sent to all tasks: few ids have few days, however many reviews there are.
    """
    reviews = t.review.select("review_id", "emp_id", "review_date", "manager_rating")
    ids = reviews.select("emp_id").union(t.career_event.select("emp_id"))
    frequent = [emp_id for emp_id in ids.freqItems(["emp_id"], LARGE_SHARE).first()[0] if emp_id is not None]
    is_frequent = F.col("emp_id").isNull() | F.col("emp_id").isin(frequent)
    many, few = reviews.where(is_frequent), reviews.where(~is_frequent)
    on_day = positions_on_days(t, many.select("emp_id", "review_date").distinct())
    in_place = many.join(F.broadcast(on_day), ["emp_id", "review_date"], "left").select(*reviews.columns, *POSITION)
    # Dealt by person first, the events are not moved again to find each day's last one, to order them and to join them.
    by_person = t.with_table("career_event", t.career_event.repartition("emp_id"))
    return positions_on_days(by_person, few, "left").unionByName(in_place)


def workforce_by_month(t: HRTables, as_of: str = AS_OF) -> DataFrame:
    """Month-end headcount, hires and leavers per department, for every month in which any of them is above zero.

    Each person adds one to a department in the month they join it and takes one away in
    the month they are gone; running sums of these few monthly changes give the headcounts.
    """
    month = F.trunc("event_date", "month")
    events = t.career_event.where(F.col("event_date") <= F.lit(as_of).cast("date")).withColumn("month", month)
    zero, one = F.lit(0), F.lit(1)
    employed = _last_by(events, "month").where(F.col("last.event") != "leave")
    moves = employed.select(
        F.col("last.dept_id").alias("dept_id"),
        F.inline(F.array(F.struct(F.col("month"), one.alias("net")), F.struct(F.col("until").alias("month"), (-one).alias("net")))),
    ).where(F.col("month").isNotNull())
    steps = (
        events.where(F.col("event").isin("hire", "leave"))
        .dropDuplicates(["event_id"])
        .select(
            "dept_id", "month", zero.alias("net"),
            (F.col("event") == "hire").cast("int").alias("hired"), (F.col("event") == "leave").cast("int").alias("left"),
        )
    )
    monthly = (
        moves.select("dept_id", "month", "net", zero.alias("hired"), zero.alias("left"))
        .unionByName(steps)
        .groupBy("dept_id", "month")
        .agg(*[F.sum(c).alias(c) for c in ("net", "hired", "left")])
    )
    in_order = Window.partitionBy("dept_id").orderBy("month")
    last_month = F.add_months(F.lead("month", 1).over(in_order), -1)
    spans = monthly.select(
        "dept_id", "month", "hired", "left",
        F.sum("net").over(in_order).alias("n_employees"),
        F.coalesce(last_month, F.trunc(F.lit(as_of).cast("date"), "month")).alias("last_month"),
    )
    months = F.sequence("month", "last_month", F.expr("interval 1 month"))
    return (
        spans.withColumn("each", F.explode(months))
        .select(
            F.col("each").alias("month"), "dept_id", "n_employees",
            *[F.when(F.col("each") == F.col("month"), F.col(c)).otherwise(0).alias(f"n_{c}") for c in ("hired", "left")],
        )
        .where("n_employees > 0 OR n_hired > 0 OR n_left > 0")
    )


def whole_years(start: Column, end: Column) -> Column:
    """Years from start to end, less one if the end's month and day come before the start's."""

    def day_of_year(date: Column) -> Column:
        return F.month(date) * 100 + F.dayofmonth(date)

    return F.year(end) - F.year(start) - (day_of_year(end) < day_of_year(start)).cast("int")


def build_career_history(t: HRTables, as_of: str = AS_OF) -> DataFrame:
    """Career counters of every person from their events since the last hire, up to their leave or ``as_of``.

    A person's events are few, so they are put in order once, and every counter comes
    from that order: a role or manager is held since the last event that changed it.
    """
    person = Window.partitionBy("emp_id")
    in_order = person.orderBy("event_date", "event_id")
    key = F.struct("event_date", "event_id")
    events = (
        t.career_event.where(F.col("event_date") <= F.lit(as_of).cast("date"))
        .repartition("emp_id")
        .dropDuplicates(["emp_id", "event_id"])
        .withColumn("last_hire", F.max(F.when(F.col("event") == "hire", key)).over(person))
        .withColumn("last", F.max(F.struct("event_date", "event_id", "event")).over(person))
        .where(F.col("last_hire").isNull() | (key >= F.col("last_hire")))
        .where(F.col("event") != "leave")
        .withColumn("before", F.lag(F.struct("job_role", "manager_id")).over(in_order))
    )

    def changed(c: str) -> Column:
        return F.col("before").isNull() | ~F.col(f"before.{c}").eqNullSafe(F.col(c))

    starts = events.groupBy("emp_id").agg(
        F.max("last").alias("last"),
        F.min("event_date").alias("at_company"),
        F.max(F.when(changed("job_role"), F.col("event_date"))).alias("in_role"),
        F.max(F.when(F.col("event") == "promotion", F.col("event_date"))).alias("promoted"),
        F.max(F.when(changed("manager_id"), F.col("event_date"))).alias("with_manager"),
    )
    end = F.when(F.col("last.event") == "leave", F.col("last.event_date")).otherwise(F.lit(as_of).cast("date"))
    return starts.select(
        "emp_id",
        whole_years(F.col("at_company"), end).alias("years_at_company"),
        whole_years(F.col("in_role"), end).alias("years_in_role"),
        whole_years(F.coalesce("promoted", "at_company"), end).alias("years_since_promotion"),
        whole_years(F.col("with_manager"), end).alias("years_with_manager"),
    )


def build_career_history_job(spark: SparkSession, base: str) -> DataFrame:
    """The history table computed from the career events under ``base``; written to a new folder."""
    return publish(spark, build_career_history(HRTables(spark, base)), "history")


def common_career_paths(t: HRTables, least_share: float = 0.01, as_of: str = AS_OF) -> DataFrame:
    """Sequences of two or more job roles that at least ``least_share`` of all people went through, in that order.

    Other roles may lie between those of a path. Spark's PrefixSpan grows paths role by role
    and drops those of too few people, so paths of any length are found.
    """
    steps = t.career_event.where((F.col("event_date") <= F.lit(as_of).cast("date")) & (F.col("event") != "leave") & F.col("job_role").isNotNull())
    people = steps.groupBy("emp_id").agg(F.sort_array(F.collect_set(F.struct("event_date", "event_id", "job_role")))["job_role"].alias("roles"))
    changes = F.filter("roles", lambda role, k: (k == 0) | (role != F.get("roles", k - 1)))
    path = new_output_dir(t.spark, "career_paths")
    people.select(F.transform(changes, lambda role: F.array(role)).alias("sequence")).write.parquet(path)
    careers = t.spark.read.parquet(path)
    n = careers.count()
    # The share is compared exactly below; the search gets a little less, so that rounding loses no path.
    found = PrefixSpan(minSupport=max(0.0, least_share - 1e-9), maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(careers)
    roles = F.flatten("sequence")
    no_repeats = F.forall(F.sequence(F.lit(1), F.size("path") - 1), lambda k: F.get("path", k) != F.get("path", k - 1))
    return (
        found.select(roles.alias("path"), F.col("freq").alias("n_people"), (F.col("freq") / F.lit(n)).alias("share"))
        .where((F.size("path") > 1) & (F.col("share") >= least_share))
        .where(no_repeats)
    )


def update_employee_careers(t: HRTables, as_of: str = AS_OF) -> DataFrame:
    """The employee table with role, department, hire date and status as the career events have them; people without events stay.

    Roles that are missing and departments that don't exist change nothing.
    """
    key = ("event_date", "event_id")
    last = (
        t.career_event.where(F.col("event_date") <= F.lit(as_of).cast("date"))
        .groupBy("emp_id")
        .agg(
            F.max(F.struct(*key, "event", "job_role", "dept_id")).alias("last"),
            F.max(F.when(F.col("event") == "hire", F.col("event_date"))).alias("hired_on"),
        )
        .join(t.department.select(F.col("dept_id").alias("known_dept")).distinct(), F.col("last.dept_id") == F.col("known_dept"), "left")
    )
    updates = {
        "attrition": F.when(F.col("last").isNotNull(), F.col("last.event") == "leave").otherwise(F.col("attrition")),
        "job_role": F.coalesce("last.job_role", "job_role"),
        "dept_id": F.coalesce("known_dept", "dept_id"),
        "hire_date": F.coalesce("hired_on", "hire_date"),
    }
    return t.employee.join(last, "emp_id", "left").select(*[updates.get(c, F.col(c)).alias(c) for c in EMPLOYEE_COLUMNS])


def update_employee_careers_job(spark: SparkSession, base: str) -> DataFrame:
    """The updated employee table of the snapshot under ``base``; written to a new folder."""
    return publish(spark, update_employee_careers(HRTables(spark, base)), "employee_careers")
