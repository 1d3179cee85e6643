"""Manager ratings made comparable by taking out how strict or lenient each manager is.

A rating is seen as the person's own level plus the leniency of the manager they had on
the day of the review. Both are fitted by least squares, with a penalty that keeps the
leniency of managers with few reviews near zero. People who had several managers link
these managers to each other; only their reviews decide the leniencies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.operators.careers import positions_on_days
from staffwise.session import new_output_dir
from staffwise.sources.tables import HRTables, load_tables


def ratings_by_manager(t: HRTables) -> DataFrame:
    """Number and sum of the ratings of every person under every manager; copies of a review count once."""
    reviews = t.review.where("manager_rating BETWEEN 1 AND 5").distinct()
    days = reviews.groupBy("emp_id", "review_date").agg(F.count("*").alias("n"), F.sum("manager_rating").alias("ratings"))
    held = positions_on_days(t, days).where("manager_id IS NOT NULL")
    return held.groupBy("emp_id", "manager_id").agg(F.sum("n").alias("n"), F.sum("ratings").alias("ratings"))


def own_mean(value: Column) -> Column:
    """The mean of a value over all reviews of the row's person."""
    person = Window.partitionBy("emp_id")
    return F.sum(F.col("n") * value).over(person) / F.sum("n").over(person)


def fit_leniency(spark: SparkSession, pairs: DataFrame, out: str, penalty: float, tolerance: float) -> DataFrame:
    """manager_id and leniency of every manager who shares a person with another one, by conjugate gradients.

    ``pairs`` holds n and ratings per person and manager. With the people's levels solved
    for, a linear system in the leniencies alone is left. Each step reads the pairs twice
    and writes a row per manager under ``out``; five sums pass through the driver. No
    leniency is off by more than ``tolerance`` at the end: the system's smallest
    eigenvalue is at least ``penalty``, so the length of what remains bounds the error.
    """
    several = F.count("*").over(Window.partitionBy("emp_id")) > 1
    pairs.withColumn("several", several).where("several").drop("several").write.parquet(f"{out}/shared")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Kept by person and by manager, so that a step moves levels and steps instead of pairs.
    shared = spark.read.parquet(f"{out}/shared").repartition(parts, "emp_id").cache()
    share = F.col("n") / F.sum("n").over(Window.partitionBy("emp_id"))
    shares = shared.select("emp_id", "manager_id", share.alias("share")).repartition(parts, "manager_id").cache()
    excess = F.col("ratings") - F.col("n") * own_mean(F.col("ratings") / F.col("n"))
    start = shared.withColumn("excess", excess).groupBy("manager_id").agg(F.sum("n").alias("n_shared"), F.sum("excess").alias("rest"))
    # Dividing by the diagonal evens out managers with many and with few reviews.
    diagonal = F.col("n_shared") + penalty
    scaled = F.col("rest") / diagonal
    start.select("*", F.lit(0.0).alias("leniency"), scaled.alias("step")).write.parquet(f"{out}/step=0")
    state, number = spark.read.parquet(f"{out}/step=0"), 0
    size, left = state.agg(F.sum(F.col("rest") * scaled), F.sum(F.col("rest") * F.col("rest"))).first()
    while left and left > (penalty * tolerance) ** 2:
        number += 1
        # What a step changes: a manager's own reviews count fully, less what their people's levels take up.
        steps = state.select("manager_id", "step").hint("merge")
        levels = shares.join(steps, "manager_id").groupBy("emp_id").agg(F.sum(F.col("share") * F.col("step")).alias("level"))
        taken = shared.join(levels.hint("merge"), "emp_id").groupBy("manager_id").agg(F.sum(F.col("n") * F.col("level")).alias("taken"))
        change = diagonal * F.col("step") - F.col("taken")
        state.join(taken, "manager_id").withColumn("change", change).drop("taken").write.parquet(f"{out}/step={number}")
        changed = spark.read.parquet(f"{out}/step={number}")
        products = [F.col("step"), scaled, F.col("change") / diagonal, F.col("rest"), F.col("change")]
        along, rest_scaled, change_scaled, rest, squared = changed.agg(*[F.sum(p * F.col("change")) for p in products]).first()
        length, before = size / along, size
        # The sums of squares of the new rest follow from those of the old one.
        size += length * (length * change_scaled - 2 * rest_scaled)
        left += length * (length * squared - 2 * rest)
        moved = changed.select(
            "manager_id", "n_shared", "step",
            (F.col("leniency") + length * F.col("step")).alias("leniency"), (F.col("rest") - length * F.col("change")).alias("rest"),
        )
        state = moved.withColumn("step", scaled + size / before * F.col("step"))
    state.select("manager_id", "leniency").write.parquet(f"{out}/fitted")
    shared.unpersist()
    shares.unpersist()
    return spark.read.parquet(f"{out}/fitted")


def fair_manager_ratings(t: HRTables, out: str, penalty: float = 10.0, tolerance: float = 1e-4) -> DataFrame:
    """Every reviewed person's mean manager rating and the same without their managers' leniency.

    Writes each manager's leniency and number of reviews to ``out/manager_leniency``.
    ``penalty`` is the weight of the squared leniencies against the squared errors, in
    reviews; a manager whose people had no other manager gets 0.
    """
    ratings_by_manager(t).write.parquet(f"{out}/pairs")
    pairs = t.spark.read.parquet(f"{out}/pairs")
    fitted = fit_leniency(t.spark, pairs, f"{out}/fit", penalty, tolerance)
    managers = pairs.groupBy("manager_id").agg(F.sum("n").alias("n_reviews")).join(fitted, "manager_id", "left").fillna(0.0, ["leniency"])
    managers.write.parquet(f"{out}/manager_leniency")
    leniency = t.spark.read.parquet(f"{out}/manager_leniency").select("manager_id", "leniency")
    people = pairs.join(leniency, "manager_id").groupBy("emp_id").agg(
        F.sum("n").alias("n_reviews"), F.sum("ratings").alias("ratings"), F.sum(F.col("n") * F.col("leniency")).alias("leniency")
    )
    average = F.col("ratings") / F.col("n_reviews")
    return people.select("emp_id", "n_reviews", average.alias("avg_rating"), (average - F.col("leniency") / F.col("n_reviews")).alias("fair_rating"))


def fair_manager_ratings_job(spark: SparkSession, base: str) -> DataFrame:
    """Comparable ratings from the tables under ``base``; managers' leniencies go to a new folder."""
    return fair_manager_ratings(load_tables(spark, base), new_output_dir(spark, "fair_manager_ratings"))
