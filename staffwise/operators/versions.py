"""The past of the employee table: every state of pay, department and marital status that the change feed produced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.functions.expressions import raise_repeatedly
from staffwise.operators.changes import DEFAULT_CHUNK_SEQS, seq_range, annotate_changes, publish
from staffwise.sources.tables import HRTables

VERSION_COLUMNS = ("emp_id", "from_seq", "to_seq", "salary", "dept_id", "marital_status")


def _states(applied: DataFrame, chunk_seqs: int) -> DataFrame:
    """Each applied change with what was last set up to it, the raises since, and the next change's seq.

    Running values are taken within ranges of seq and carried over from one summary row
    per earlier range, so that an id with very many changes is never in one task.
    """
    op = F.col("op")
    raised = (op == "marital") & F.coalesce(F.col("marital_status") == "Married", F.lit(False))
    in_range = Window.partitionBy("emp_id", "chunk").orderBy("seq")
    sets = {
        "hired": F.when(op == "insert", F.struct("seq")),
        "paid": F.when(op.isin("insert", "salary"), F.struct("seq", "salary", "raises")),
        "placed": F.when(op.isin("insert", "transfer"), F.struct("seq", "dept_id")),
        "married": F.when(
            op.isin("insert", "marital"), F.struct("seq", F.when(op == "marital", F.col("marital_status")).alias("marital_status"))
        ),
    }
    rows = applied.withColumn("chunk", seq_range(chunk_seqs)).withColumn("raises", F.sum(raised.cast("int")).over(in_range))
    rows = rows.select(
        "emp_id", "chunk", "seq", "op", "raises",
        *[F.max(value).over(in_range).alias(name) for name, value in sets.items()],
        F.lead("seq").over(in_range).alias("next_seq"),
    )
    ranges = rows.groupBy("emp_id", "chunk").agg(
        F.max("raises").alias("n"), F.min("seq").alias("first_seq"), *[F.max(name).alias(name) for name in sets]
    )
    of_id = Window.partitionBy("emp_id").orderBy("chunk")
    earlier = of_id.rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    paid = F.struct("paid.seq", "paid.salary", (F.col("paid.raises") + F.col("raises_before")).alias("raises"))
    carried = (
        ranges.withColumn("raises_before", before)
        .withColumn("paid", F.when(F.col("paid").isNotNull(), paid))
        .select(
            "emp_id", "chunk", "raises_before",
            *[F.max(name).over(earlier).alias(f"{name}_before") for name in sets],
            F.lead("first_seq").over(of_id).alias("next_range"),
        )
    )
    own_paid = F.when(
        F.col("paid").isNotNull(),
        F.struct("paid.seq", "paid.salary", (F.col("paid.raises") + F.col("raises_before")).alias("raises")),
    )
    return rows.join(carried, ["emp_id", "chunk"]).select(
        "emp_id", "seq", "op",
        (F.col("raises") + F.col("raises_before")).alias("raises"),
        F.coalesce(own_paid, "paid_before").alias("paid"),
        *[F.coalesce(name, f"{name}_before").alias(name) for name in sets if name != "paid"],
        F.coalesce("next_seq", "next_range").alias("to_seq"),
    )


def versions_from_annotated(employee: DataFrame, annotated: DataFrame, chunk_seqs: int = DEFAULT_CHUNK_SEQS) -> DataFrame:
    """All versions of all employee rows, from the starting table and the annotated changes."""
    applied = annotated.where(F.col("status") == "applied")
    first = applied.groupBy("emp_id").agg(F.min("seq").alias("to_seq"))
    starts = employee.join(first, "emp_id", "left").withColumn("from_seq", F.lit(None).cast("long"))

    states = _states(applied, chunk_seqs).where(F.col("op") != "delete").withColumnRenamed("seq", "from_seq")
    own = employee.select("emp_id", *[F.col(c).alias(f"old_{c}") for c in ("salary", "dept_id", "marital_status")])
    # Until an insert replaces them, all starting rows of an id live on side by side.
    old = states.where(F.col("hired").isNull()).join(own, "emp_id")
    new = states.where(F.col("hired").isNotNull())

    def value(setter: str, c: str, old_value: Column) -> Column:
        return F.when(F.col(setter).isNotNull(), F.col(f"{setter}.{c}")).otherwise(old_value).alias(c)

    def versions(rows: DataFrame, old_value) -> DataFrame:
        raises = F.col("raises") - F.coalesce("paid.raises", F.lit(0))
        return rows.select(
            "emp_id", "from_seq", "to_seq",
            raise_repeatedly(value("paid", "salary", old_value("salary")), raises).alias("salary"),
            value("placed", "dept_id", old_value("dept_id")),
            value("married", "marital_status", old_value("marital_status")),
        )

    nothing = {"salary": "int", "dept_id": "int", "marital_status": "string"}
    return (
        starts.select(*VERSION_COLUMNS)
        .unionByName(versions(old, lambda c: F.col(f"old_{c}")))
        .unionByName(versions(new, lambda c: F.lit(None).cast(nothing[c])))
    )


def employee_versions_job(spark: SparkSession, base: str) -> DataFrame:
    """Replay the feed under ``base``, write every version of every employee row, return the written table."""
    t = HRTables(spark, base)
    annotated = publish(spark, annotate_changes(t.employee, t.department, t.employee_change), "annotated_changes")
    return publish(spark, versions_from_annotated(t.employee, annotated), "employee_versions")
