"""Ranking within large partitions without sorting a partition in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.session import new_output_dir

# monotonically_increasing_id holds the task above these bits and the row within it below.
ROW_BITS = 33


def rank_within(groups: DataFrame, part: str, score: str, tie: str) -> DataFrame:
    """Add ``row_num`` and ``dense_rnk`` within ``part``: ``score`` descending (NULL last).

    ``row_num`` breaks ties by ``tie`` ascending (NULL first) and must be
    unique within ``part``; ``dense_rnk`` ignores the tie-breaker.

    A plain ``row_number().over(partitionBy(part))`` sorts a whole partition
    in one task, and one department may hold a third of all staff. Here all
    rows are sorted across tasks, by ranges that Spark balances, and written
    once with their place in the task's range. How many rows of a part lie
    in earlier ranges then turns that place into the row number. Windows
    only run over these counts, so more tasks always mean less work for each.
    """
    path = new_output_dir(groups.sparkSession, "ranked")
    in_order = groups.orderBy(F.asc_nulls_first(part), F.desc_nulls_last(score), F.asc_nulls_first(tie))
    in_order.withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    rows = groups.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_at", ROW_BITS))

    earlier = Window.partitionBy("_r_part").orderBy("_r_range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = (
        rows.groupBy(F.col(part).alias("_r_part"), F.col("_range").alias("_r_range"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    )
    by_score = Window.partitionBy("_s_part").orderBy(F.desc_nulls_last("_s_score"))
    per_score = (
        rows.select(F.col(part).alias("_s_part"), F.col(score).alias("_s_score"))
        .distinct()
        .withColumn("dense_rnk", F.dense_rank().over(by_score))
    )
    return (
        rows.join(per_range, F.col(part).eqNullSafe(F.col("_r_part")) & (F.col("_range") == F.col("_r_range")))
        .join(per_score, F.col(part).eqNullSafe(F.col("_s_part")) & F.col(score).eqNullSafe(F.col("_s_score")))
        .select(*groups.columns, "dense_rnk", (F.col("_before") + F.col("_at") - F.col("_first") + 1).cast("int").alias("row_num"))
    )
