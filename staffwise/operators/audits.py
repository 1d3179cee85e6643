"""Integrity audits: the keys, references and ranges a relational database would enforce.

Parquet tables carry no constraints, so each constraint becomes a query
that returns its violations; clean data gives no rows. Child tables are
reduced to one row per referenced value (a partial aggregate) before they
meet the parent's keys, so a value referenced by a large share of rows (the
agency placeholder in ``review``) costs one row, not a skewed join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.session import new_output_dir
from staffwise.sources.tables import RATING_COLUMNS, HRTables

# Primary key of each table.
PRIMARY_KEYS = {
    "employee": "emp_id",
    "review": "review_id",
    "history": "emp_id",
    "department": "dept_id",
    "education_level": "edu_id",
    "rating_level": "rating_id",
    "satisfaction_level": "satisfaction_id",
}

# The ten references of the schema: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("employee", "dept_id", "department", "dept_id"),
    ("employee", "edu_id", "education_level", "edu_id"),
    ("department", "manager_id", "employee", "emp_id"),
    ("history", "emp_id", "employee", "emp_id"),
    ("review", "emp_id", "employee", "emp_id"),
    ("review", "environment_satisfaction", "satisfaction_level", "satisfaction_id"),
    ("review", "job_satisfaction", "satisfaction_level", "satisfaction_id"),
    ("review", "relationship_satisfaction", "satisfaction_level", "satisfaction_id"),
    ("review", "manager_rating", "rating_level", "rating_id"),
    ("review", "self_rating", "rating_level", "rating_id"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique_manager(t: HRTables) -> DataFrame:
    """Managers of more than one department; NULL managers collide like any other value."""
    return (
        t.department.groupBy("manager_id")
        .agg(F.count(F.lit(1)).alias("n_departments"))
        .where(F.col("n_departments") > 1)
    )


CHECK_UNIQUE_MANAGER_SQL = """
SELECT manager_id, COUNT(*) AS n_departments FROM department GROUP BY manager_id HAVING COUNT(*) > 1
"""


def check_primary_keys(t: HRTables) -> DataFrame:
    """NULL or repeated primary-key values, with how many rows hold each."""
    frames = []
    for table, key in PRIMARY_KEYS.items():
        counts = t.table(table).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
        frames.append(
            counts.where(F.col(key).isNull() | (F.col("n_rows") > 1)).select(
                F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), "n_rows"
            )
        )
    return _union(frames)


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, COUNT(*) AS n_rows FROM {t} "
    f"GROUP BY {k} HAVING {k} IS NULL OR COUNT(*) > 1"
    for t, k in PRIMARY_KEYS.items()
)


def check_foreign_keys(t: HRTables) -> DataFrame:
    """Non-NULL references with no parent row, per relationship and value."""
    frames = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        per_value = (
            t.table(child).where(F.col(ccol).isNotNull()).groupBy(F.col(ccol).alias("_v")).agg(
                F.count(F.lit(1)).alias("n_rows")
            )
        )
        parents = t.table(parent).select(F.col(pcol).alias("_v")).distinct()
        orphans = per_value.join(parents, "_v", "left_anti")
        frames.append(
            orphans.select(
                F.lit(child).alias("table_name"),
                F.lit(ccol).alias("column_name"),
                F.col("_v").cast("string").alias("key_value"),
                "n_rows",
            )
        )
    return _union(frames)


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS table_name, '{cc}' AS column_name, CAST({cc} AS VARCHAR) AS key_value, COUNT(*) AS n_rows "
    f"FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for c, cc, p, pc in FOREIGN_KEYS
)


def check_rating_range(t: HRTables, low: int = 1, high: int = 5) -> DataFrame:
    """Every non-NULL review rating outside ``low``..``high``: review_id, column and value."""
    long = t.review.unpivot("review_id", list(RATING_COLUMNS), "column_name", "rating")
    return long.where(F.col("rating").isNotNull() & ~F.col("rating").between(low, high))


CHECK_RATING_RANGE_SQL = "\nUNION ALL\n".join(
    f"SELECT review_id, '{c}' AS column_name, {c} AS rating FROM review WHERE {c} IS NOT NULL AND ({c} < 1 OR {c} > 5)"
    for c in RATING_COLUMNS
)


def integrity_audit(t: HRTables) -> DataFrame:
    """All four audits in one table, each row tagged with its ``check``."""
    manager = check_unique_manager(t).select(
        F.lit("unique_manager").alias("check"),
        F.lit("department").alias("table_name"),
        F.lit("manager_id").alias("column_name"),
        F.col("manager_id").alias("key_value"),
        F.col("n_departments").alias("n_rows"),
    )
    key_col = F.create_map(*[x for kv in PRIMARY_KEYS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    pk = check_primary_keys(t).select(
        F.lit("primary_key").alias("check"),
        "table_name",
        key_col[F.col("table_name")].alias("column_name"),
        "key_value",
        "n_rows",
    )
    fk = check_foreign_keys(t).select(F.lit("foreign_key").alias("check"), "table_name", "column_name", "key_value", "n_rows")
    rng = (
        check_rating_range(t)
        .groupBy("review_id", "column_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            F.lit("rating_range").alias("check"),
            F.lit("review").alias("table_name"),
            "column_name",
            F.col("review_id").alias("key_value"),
            "n_rows",
        )
    )
    return _union([manager, pk, fk, rng])


INTEGRITY_AUDIT_SQL = f"""
SELECT 'unique_manager' AS "check", 'department' AS table_name, 'manager_id' AS column_name,
       manager_id AS key_value, n_departments AS n_rows FROM ({CHECK_UNIQUE_MANAGER_SQL})
UNION ALL
SELECT 'primary_key', table_name,
  CASE table_name {' '.join(f"WHEN '{t}' THEN '{k}'" for t, k in PRIMARY_KEYS.items())} END,
  key_value, n_rows FROM ({CHECK_PRIMARY_KEYS_SQL})
UNION ALL
SELECT 'foreign_key', table_name, column_name, key_value, n_rows FROM ({CHECK_FOREIGN_KEYS_SQL})
UNION ALL
SELECT 'rating_range', 'review', column_name, review_id, COUNT(*) FROM ({CHECK_RATING_RANGE_SQL})
GROUP BY review_id, column_name
"""


def integrity_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Run every audit over the tables under ``base``, write the audit table, return it."""
    df = integrity_audit(HRTables(spark, base))
    out = new_output_dir(spark, "integrity_audit")
    df.write.parquet(out)
    return spark.read.schema(df.schema).parquet(out)


LABELS = {
    "employee": ("gender", "business_travel", "state", "job_role", "marital_status"),
    "department": ("dept_name",),
    "education_record": ("education_field",),
}


def label_variants(t: HRTables) -> DataFrame:
    """Labels with other spellings in their column that differ only in case or trailing spaces, with the most used spelling.

    Databases often compare text that way, while reports here compare exactly and count
    such labels apart. Spark's collation of that kind puts them together.
    """
    parts = []
    for name, columns in LABELS.items():
        each = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in columns]))
        parts.append(t.table(name).select(F.lit(name).alias("table_name"), each))
    counts = _union(parts).where("label IS NOT NULL").groupBy("table_name", "column_name", "label").agg(F.count("*").alias("n_rows"))
    alike = Window.partitionBy("table_name", "column_name", F.collate("label", "UTF8_LCASE_RTRIM"))
    return (
        counts.withColumn("usual_label", F.min(F.struct(-F.col("n_rows"), "label")).over(alike)["label"])
        .withColumn("n_alike", F.count("*").over(alike))
        .where("n_alike > 1")
        .drop("n_alike")
        .select("table_name", "column_name", "label", "n_rows", "usual_label")
    )


LABEL_VARIANTS_SQL = f"""
WITH labels AS ({" UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{c}' AS column_name, {c} AS label FROM {name}" for name, columns in LABELS.items() for c in columns
)}),
counts AS (SELECT table_name, column_name, label, COUNT(*) AS n_rows FROM labels WHERE label IS NOT NULL GROUP BY ALL)
SELECT *, FIRST_VALUE(label) OVER (alike ORDER BY n_rows DESC, label) AS usual_label FROM counts
WINDOW alike AS (PARTITION BY table_name, column_name, lower(rtrim(label, ' ')))
QUALIFY COUNT(*) OVER (PARTITION BY table_name, column_name, lower(rtrim(label, ' '))) > 1
"""
