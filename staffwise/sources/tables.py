"""Typed scans of the HR tables.

Every table is read with a declared schema (no inference), so a file whose
columns drift fails loudly instead of silently changing types. The bundle
reads lazily: a job that needs two tables scans two files, and Catalyst
prunes columns and pushes filters into each Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EMPLOYEE_SCHEMA = T.StructType(
    [
        T.StructField("emp_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("business_travel", T.StringType()),
        T.StructField("dept_id", T.IntegerType()),
        T.StructField("distance_km", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("edu_id", T.IntegerType()),
        T.StructField("job_role", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("salary", T.IntegerType()),
        T.StructField("overtime", T.BooleanType()),
        T.StructField("hire_date", T.DateType()),
        T.StructField("attrition", T.BooleanType()),
    ]
)

EMPLOYEE_COLUMNS = [f.name for f in EMPLOYEE_SCHEMA.fields]

RATING_COLUMNS = [
    "environment_satisfaction",
    "job_satisfaction",
    "relationship_satisfaction",
    "work_life_balance",
    "manager_rating",
    "self_rating",
]

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("emp_id", T.StringType()),
        T.StructField("review_date", T.DateType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in RATING_COLUMNS]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("emp_id", T.StringType()),
        T.StructField("years_at_company", T.IntegerType()),
        T.StructField("years_in_role", T.IntegerType()),
        T.StructField("years_since_promotion", T.IntegerType()),
        T.StructField("years_with_manager", T.IntegerType()),
    ]
)

DEPARTMENT_SCHEMA = T.StructType(
    [
        T.StructField("dept_id", T.IntegerType()),
        T.StructField("dept_name", T.StringType()),
        T.StructField("manager_id", T.StringType()),
    ]
)

EDUCATION_LEVEL_SCHEMA = T.StructType(
    [T.StructField("edu_id", T.IntegerType()), T.StructField("education_level", T.StringType())]
)
RATING_LEVEL_SCHEMA = T.StructType(
    [T.StructField("rating_id", T.IntegerType()), T.StructField("rating_level", T.StringType())]
)
SATISFACTION_LEVEL_SCHEMA = T.StructType(
    [T.StructField("satisfaction_id", T.IntegerType()), T.StructField("satisfaction_level", T.StringType())]
)

EMPLOYEE_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("emp_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("salary", T.IntegerType()),
        T.StructField("dept_id", T.IntegerType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

# Raw spreadsheet rows: file and row number, then every employee column as text.
EMPLOYEE_SHEET_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("sheet_row", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in EMPLOYEE_COLUMNS]
)

# Hire forms: the form's number and every employee column.
HIRE_FORM_SCHEMA = T.StructType([T.StructField("form_id", T.LongType()), *EMPLOYEE_SCHEMA.fields])

# Dated steps of each person's career, with the position held from that day.
CAREER_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("emp_id", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("job_role", T.StringType()),
        T.StructField("dept_id", T.IntegerType()),
        T.StructField("manager_id", T.StringType()),
    ]
)

EDUCATION_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("emp_id", T.StringType()),
        T.StructField("edu_id", T.IntegerType()),
        T.StructField("education_field", T.StringType()),
        T.StructField("completed_on", T.DateType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "employee": EMPLOYEE_SCHEMA,
    "review": REVIEW_SCHEMA,
    "history": HISTORY_SCHEMA,
    "department": DEPARTMENT_SCHEMA,
    "education_level": EDUCATION_LEVEL_SCHEMA,
    "rating_level": RATING_LEVEL_SCHEMA,
    "satisfaction_level": SATISFACTION_LEVEL_SCHEMA,
    "employee_change": EMPLOYEE_CHANGE_SCHEMA,
    "employee_sheet": EMPLOYEE_SHEET_SCHEMA,
    "hire_form": HIRE_FORM_SCHEMA,
    "career_event": CAREER_EVENT_SCHEMA,
    "education_record": EDUCATION_RECORD_SCHEMA,
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Typed scan of one table stored as ``{base}/{name}.parquet``; a missing or otherwise typed column is an error."""
    path = f"{base.rstrip('/')}/{name}.parquet"
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema}
    wrong = [f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name] if found.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"{path} does not have the columns {', '.join(wrong)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass
class HRTables:
    """The HR tables of one snapshot, as DataFrames.

    Build it from a folder with :func:`load_tables`, or directly from
    DataFrames (tests and jobs that feed a changed snapshot back in).
    """

    spark: SparkSession
    base: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.base is None:
                raise KeyError(f"table {name!r} was not given")
            self.frames[name] = read_table(self.spark, self.base, name)
        return self.frames[name]

    def with_table(self, name: str, df: DataFrame) -> "HRTables":
        """A copy of the bundle in which one table is replaced."""
        frames = dict(self.frames)
        frames[name] = df
        return HRTables(self.spark, self.base, frames)


def load_tables(spark: SparkSession, base: str) -> HRTables:
    """All HR tables under ``base``, read lazily on first use."""
    return HRTables(spark, base)
