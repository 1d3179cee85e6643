"""Join policy.

Lookup tables (departments, five-level scales) are joined without a
broadcast hint: Spark broadcasts a side only when its estimated size is
under ``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution
re-checks that with the real size after each shuffle, falling back to a
sort-merge join otherwise. So what every executor receives is bounded by the
threshold, never by the data. Tables that grow with the workforce are never
hinted and are joined by shuffle; skewed partitions are split at run time.

Where a growing table meets one row per employee, the growing side is first
aggregated per employee (see :func:`review_summary`) so no employee,
however many rows it owns, sends them all to one task.

Where a large table meets the few ids of a smaller one that may grow too, a filter of
fixed size goes to all tasks first (see :func:`likely_among`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.sources.tables import RATING_COLUMNS, HRTables


REVIEW_SUMMARY = "review_summary"
REVIEWED_STAFF = "reviewed_staff"
# What reports on reviewed staff read of an employee row.
STAFF_COLUMNS = ("emp_id", "first_name", "last_name", "gender", "dept_id", "state", "job_role", "marital_status", "salary", "attrition")
SATISFACTION_COLUMNS = ("environment_satisfaction", "job_satisfaction", "relationship_satisfaction", "work_life_balance")

# The filter of likely_among has so many rows of 64 bits: a few megabytes.
FILTER_ROWS = 1 << 17


def likely_among(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` has a value that ``keys`` has in it too, and few others.

    A join of both then shuffles little of ``rows``. Each key sets one bit, picked by its
    hash; the filter's size doesn't grow with the keys, more of them only let more rows through.
    """
    hashed = F.xxhash64(column)
    place, bit = F.pmod(hashed, F.lit(FILTER_ROWS)), F.shiftrightunsigned(hashed, 58).cast("int")
    one_bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    found = keys.groupBy(place.alias("_place")).agg(F.bit_or(one_bit).alias("_bits"))
    return rows.join(F.broadcast(found), (place == F.col("_place")) & (F.bit_get("_bits", bit) == 1), "left_semi")


def review_summary(t: HRTables) -> DataFrame:
    """All that reports and rules read from the reviews of one emp_id, in one pass.

    Spark computes only the columns that a report uses. A run of many reports can write
    the summary once and put it among the tables under the name ``REVIEW_SUMMARY``.

    Rules compare the newest rating with a lower bound, so among equally newest
    reviews the one with the greatest manager rating decides (``newest``); ``latest``
    is one whole review, the greatest by its ratings in table order.
    """
    if REVIEW_SUMMARY in t.frames:
        return t.frames[REVIEW_SUMMARY]
    job = F.col("job_satisfaction")

    def known(c: str) -> Column:
        # Missing ratings are few, and their zeros take far less room in a shuffle than counts of the known ones.
        return F.count(F.lit(1)) - F.count_if(F.col(c).isNull())

    return t.review.groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("n_rev"),
        F.sum(F.col("manager_rating").cast("long")).alias("sum_rating"),
        known("manager_rating").alias("cnt_rating"),
        F.max("manager_rating").alias("best_rating"),
        F.count_if(job == 5).alias("n_job_5"),
        F.count_if(job == 1).alias("n_job_1"),
        *[F.sum(F.col(c).cast("long")).alias(f"s_{c}") for c in SATISFACTION_COLUMNS],
        *[known(c).alias(f"c_{c}") for c in SATISFACTION_COLUMNS],
        F.max(F.struct("review_date", "review_id", "manager_rating")).alias("newest"),
        F.max(F.struct("review_date", "review_id", *RATING_COLUMNS)).alias("latest"),
    )


def reviewed_staff(t: HRTables) -> DataFrame:
    """Every employee row with the sums of its emp_id's reviews, NULL for people never reviewed.

    A run of many reports can write this once and put it among the tables under the
    name ``REVIEWED_STAFF``, so that employees meet their reviews in one join.
    """
    if REVIEWED_STAFF in t.frames:
        return t.frames[REVIEWED_STAFF]
    reviews = review_summary(t).withColumn("last_review_date", F.col("newest.review_date")).drop("newest", "latest")
    return t.employee.select(*STAFF_COLUMNS).join(reviews, "emp_id", "left")
