"""Copies of review and history laid out by employee id.

Parquet has no indexes; the equivalent of an index on ``emp_id`` is a
bucketed, sorted table. Two tables bucketed the same way on ``emp_id`` join
without a shuffle, and a lookup of one id reads one bucket.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from staffwise.session import new_output_dir
from staffwise.sources.tables import read_table


def write_clustered(df: DataFrame, table: str, path: str, key: str = "emp_id", buckets: int | None = None) -> DataFrame:
    """Write ``df`` bucketed and sorted by ``key`` as table ``table`` stored at ``path``; return it read back.

    Adaptive execution splits a bucket that a busy key makes large over several tasks, each with its own file.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        df.hint("rebalance", n, key)
        .write.bucketBy(n, key)
        .sortBy(key)
        .option("path", path)
        .mode("errorifexists")
        .saveAsTable(table)
    )
    return spark.table(table)


def cluster_by_employee(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Write history and review clustered by emp_id under a new folder; return history read back."""
    out = new_output_dir(spark, "cluster_by_employee")
    run = uuid.uuid4().hex[:12]
    write_clustered(read_table(spark, base, "review"), f"review_by_employee_{run}", f"{out}/review", buckets=buckets)
    return write_clustered(read_table(spark, base, "history"), f"history_by_employee_{run}", f"{out}/history", buckets=buckets)


# The clustered copy holds exactly the rows of history.
CLUSTER_BY_EMPLOYEE_SQL = """
SELECT * FROM history
"""
