"""Notices about people without a recent review, given while review forms stream in.

The stream keeps the day of every review in Parquet files. Each batch looks again only at
days whose notice it can change: those that became due, and those close before a new review.
The clock is the newest review date seen so far, so the result depends on the rows alone,
not on when they arrive. A late review that disproves a notice withdraws it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.functions.expressions import active_filter
from staffwise.session import new_output_dir
from staffwise.sources.tables import REVIEW_SCHEMA, read_table
from staffwise.streaming.feeds import watchable

MONTHS_BETWEEN_REVIEWS = 13
NOTICE = "emp_id string, last_review_date date, due_date date, withdrawn boolean"

OVERDUE_REVIEWS_SQL = """
WITH days AS (SELECT DISTINCT emp_id, review_date FROM review WHERE review_date IS NOT NULL),
dues AS (
  SELECT emp_id, review_date, CAST(review_date + INTERVAL 13 MONTH AS DATE) AS due_date,
         LEAD(review_date) OVER (PARTITION BY emp_id ORDER BY review_date) AS following
  FROM days
)
SELECT emp_id, review_date AS last_review_date, due_date FROM dues
WHERE emp_id IN (SELECT emp_id FROM employee WHERE attrition = false)
  AND (following IS NULL OR following > due_date) AND due_date < (SELECT MAX(review_date) FROM review)
"""


def changed_notices(seen: DataFrame, active: DataFrame, batch_id: int) -> DataFrame:
    """Notices that became due or were disproved by one batch of the review days ``seen``."""
    earlier, new = F.col("batch_id") < batch_id, F.col("batch_id") == batch_id
    before, today, first_new = seen.agg(F.max(F.when(earlier, F.col("day"))), F.max("day"), F.min(F.when(new, F.col("day")))).first()
    # A month more than needed, as months differ in length.
    oldest = F.add_months(F.least(F.lit(before).cast("date"), F.lit(first_new).cast("date")), -MONTHS_BETWEEN_REVIEWS - 1)
    days = seen.where(F.col("day") >= oldest).groupBy("emp_id", "day").agg(F.min("batch_id").alias("batch_id"))
    later = Window.partitionBy("emp_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)

    def overdue(following: Column, clock) -> Column:
        unanswered = following.isNull() | (following > F.col("due_date"))
        return unanswered & F.coalesce(F.col("due_date") < F.lit(clock).cast("date"), F.lit(False))

    return (
        days.join(active, "emp_id", "left_semi")
        .withColumn("due_date", F.add_months("day", MONTHS_BETWEEN_REVIEWS))
        .withColumn("told", earlier & overdue(F.min(F.when(earlier, F.col("day"))).over(later), before))
        .withColumn("tell", overdue(F.min("day").over(later), today))
        .where("told != tell")
        .select("emp_id", F.col("day").alias("last_review_date"), "due_date", F.col("told").alias("withdrawn"))
    )


def stream_overdue_reviews(
    spark: SparkSession, employee: DataFrame, source: str, out: str, checkpoint: str, max_files: int | None = None, available_now: bool = True
):
    """Write a notice under ``out/notices`` for every active employee 13 months without a new review.

    ``employee`` stays fixed. Each batch has its own folder there and under ``out/days``,
    which a repeated batch writes anew. A notice disproved later follows again, marked as
    withdrawn; :func:`overdue_notices_table` reads those that stand. Returns the started query.
    """
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # People who left take part up to here, as their reviews move the clock too.
    days = reader.parquet(watchable(source)).where("review_date IS NOT NULL").select("emp_id", F.col("review_date").alias("day"))
    active = employee.where(active_filter()).select("emp_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/days/batch_id={batch_id}")
        seen = spark.read.schema("emp_id string, day date, batch_id long").parquet(f"{out}/days")
        changed_notices(seen, active, batch_id).write.mode("overwrite").parquet(f"{out}/notices/batch_id={batch_id}")

    w = days.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def overdue_notices_table(spark: SparkSession, out: str) -> DataFrame:
    """The notices given so far that no later review disproved."""
    given = spark.read.schema(f"{NOTICE}, batch_id long").parquet(f"{out}/notices")
    newest = given.groupBy("emp_id", "last_review_date", "due_date").agg(F.max_by("withdrawn", "batch_id").alias("withdrawn"))
    return newest.where("NOT withdrawn").drop("withdrawn")


def stream_overdue_reviews_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream the reviews under ``base`` to completion and return the notices that stand."""
    run = new_output_dir(spark, "stream_overdue_reviews")
    query = stream_overdue_reviews(spark, read_table(spark, base, "employee"), f"{base.rstrip('/')}/review.parquet", run, f"{run}/checkpoint")
    query.awaitTermination()
    return overdue_notices_table(spark, run)
