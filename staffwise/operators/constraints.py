"""The HR tables as a database with keys and references would hold them.

Rows without the employee they belong to and rows whose key is taken are set aside;
references to rows that do not exist become NULL.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffwise.operators.audits import FOREIGN_KEYS, PRIMARY_KEYS
from staffwise.session import new_output_dir
from staffwise.sources.tables import SCHEMAS, HRTables

# Tables whose rows belong to an employee and mean nothing without one.
OWNED_BY_EMPLOYEE = ("review", "history")


def marked_rows(t: HRTables, table: str, out: str) -> DataFrame:
    """The table's rows with a ``reason``: kept, orphan or repeat.

    Of the rows that share a key, the one with the greatest values is kept, so reruns keep
    the same rows. The rows are moved once, by key: only ids are compared with the employees,
    and the ids without an employee are written to ``out`` first, as they are mostly few.
    """
    rows, orphan = t.table(table), F.lit(False)
    if table in OWNED_BY_EMPLOYEE:
        rows.select("emp_id").distinct().join(t.employee.select("emp_id"), "emp_id", "left_anti").write.parquet(f"{out}/unknown/{table}")
        unknown = t.spark.read.schema("emp_id string").parquet(f"{out}/unknown/{table}").select(F.col("emp_id").alias("_unknown"), F.lit(True).alias("_orphan"))
        rows = rows.join(unknown, F.col("emp_id").eqNullSafe(F.col("_unknown")), "left").drop("_unknown")
        orphan = F.coalesce("_orphan", F.lit(False))
    greatest_first = Window.partitionBy(PRIMARY_KEYS[table], "_orphan").orderBy(*[F.desc(c) for c in t.table(table).columns])
    reason = F.when(F.col("_orphan"), "orphan").when(F.row_number().over(greatest_first) > 1, "repeat").otherwise("kept")
    return rows.withColumn("_orphan", orphan).withColumn("reason", reason).drop("_orphan")


def without_broken_references(t: HRTables, table: str, rows: DataFrame) -> DataFrame:
    """The rows with NULL in place of every reference that has no parent row."""
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child != table or (table in OWNED_BY_EMPLOYEE and column == "emp_id"):
            continue
        parents = t.table(parent).select(F.col(parent_key).alias("_parent")).distinct()
        found = F.when(F.col("_parent").isNotNull(), F.col(column))
        rows = rows.join(parents, F.col(column) == F.col("_parent"), "left").withColumn(column, found).drop("_parent")
    return rows


def write_constrained(t: HRTables, table: str, out: str) -> None:
    """Write one table's kept rows, and its rejected ones to a folder of their own."""
    marked_rows(t, table, out).write.partitionBy("reason").parquet(f"{out}/marked/{table}")
    marked = t.spark.read.schema(T.StructType([*t.table(table).schema.fields, T.StructField("reason", T.StringType())])).parquet(f"{out}/marked/{table}")
    without_broken_references(t, table, marked.where("reason = 'kept'").drop("reason")).write.parquet(f"{out}/{table}.parquet")
    rejected = marked.where("reason != 'kept'").select("reason", F.to_json(F.struct(*t.table(table).columns)).alias("row"))
    rejected.write.parquet(f"{out}/rejected/table_name={table}")


def build_constrained_tables(t: HRTables, out: str) -> DataFrame:
    """Write the seven tables under ``out`` and the rejected rows to ``out/rejected``; return the counts per table.

    ``rejected`` holds the reason (``orphan`` or ``repeat``), the row as JSON and the table's name, by which it is
    partitioned. ``marked`` and ``unknown`` hold what the run needs in between. The tables don't wait for each
    other: small ones are written while large ones run.
    """
    spark = t.spark
    with ThreadPoolExecutor(max_workers=len(PRIMARY_KEYS)) as pool:
        list(pool.map(lambda table: write_constrained(t, table, out), PRIMARY_KEYS))
    written = [
        spark.read.schema(SCHEMAS[table]).parquet(f"{out}/{table}.parquet").select(F.lit(table).alias("table_name"), F.lit("kept").alias("reason"))
        for table in PRIMARY_KEYS
    ]
    written.append(spark.read.parquet(f"{out}/rejected").select("table_name", "reason"))
    every = reduce(DataFrame.unionByName, written).groupBy("table_name").agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(F.col("reason") == r).alias(c) for r, c in (("kept", "n_kept"), ("orphan", "n_orphans"), ("repeat", "n_repeats"))],
    )
    names = spark.createDataFrame([(table,) for table in PRIMARY_KEYS], "table_name string")
    return names.join(every, "table_name", "left").fillna(0)


def build_constrained_tables_job(spark: SparkSession, base: str) -> DataFrame:
    """The tables under ``base`` with their keys and references enforced, in a new folder."""
    return build_constrained_tables(HRTables(spark, base), new_output_dir(spark, "constrained_tables"))
