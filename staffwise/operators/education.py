"""Education levels brought up to date from the records of completed degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.operators.changes import publish
from staffwise.sources.sheets import OUTER_SPACE
from staffwise.sources.tables import EMPLOYEE_COLUMNS, HRTables


def top_records(t: HRTables) -> DataFrame:
    """Per person the record with the highest known level, then the latest date, then the first field by name."""
    field = F.nullif(F.regexp_replace("education_field", OUTER_SPACE, ""), F.lit(""))
    records = t.education_record.join(t.education_level.select("edu_id"), "edu_id", "left_semi")
    by_rank = F.struct(
        (-F.col("edu_id").cast("long")).alias("level"),
        F.col("completed_on").isNull().alias("undated"),
        (-F.unix_date("completed_on")).alias("age"),
        field.isNull().alias("unnamed"),
        field.alias("field"),
        "edu_id",
    )
    return records.groupBy("emp_id").agg(F.min(by_rank).alias("top")).select(
        "emp_id", F.col("top.edu_id").alias("top_edu_id"), F.col("top.field").alias("education_field")
    )


def update_employee_education(t: HRTables) -> DataFrame:
    """Every employee row with the level of the person's top record, if higher or if the row has no known level, and its field."""
    levels = t.education_level.select("edu_id", F.lit(True).alias("known")).distinct()
    rows = t.employee.join(levels, "edu_id", "left").join(top_records(t), "emp_id", "left")
    better = F.col("top_edu_id").isNotNull() & (F.col("known").isNull() | (F.col("top_edu_id") > F.col("edu_id")))
    edu_id = F.when(better, F.col("top_edu_id")).otherwise(F.col("edu_id")).alias("edu_id")
    return rows.select(*[edu_id if c == "edu_id" else c for c in EMPLOYEE_COLUMNS], "education_field")


def update_employee_education_job(spark: SparkSession, base: str) -> DataFrame:
    """The employee snapshot under ``base`` with education brought up to date; written to a new folder."""
    return publish(spark, update_employee_education(HRTables(spark, base)), "update_employee_education")
