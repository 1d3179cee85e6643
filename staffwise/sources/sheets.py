"""Import of employee rows exported from spreadsheets.

Spreadsheet exports arrive as text: stray spaces, placeholder tokens for
"empty", numbers typed with thousands separators or currency signs, flags in
every spelling and dates either as ISO text or as spreadsheet day numbers.
The import reads them with a declared all-text schema, cleans and types
every column with built-in expressions (no per-row Python), sets aside rows
with a value that does not parse, and keeps one row per employee id: the
one from the latest file and row.

:func:`verify_sheet_import` reports, per column, how many values are
missing and how many fail their type, using exactly the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.functions.joins import likely_among
from staffwise.session import new_output_dir
from staffwise.sources.tables import EMPLOYEE_COLUMNS, EMPLOYEE_SCHEMA, EMPLOYEE_SHEET_SCHEMA, read_table

INT_COLUMNS = ("age", "dept_id", "distance_km", "edu_id", "salary")
FLAG_COLUMNS = ("overtime", "attrition")
DATE_COLUMNS = ("hire_date",)
TEXT_COLUMNS = tuple(c for c in EMPLOYEE_COLUMNS if c not in INT_COLUMNS + FLAG_COLUMNS + DATE_COLUMNS)
LABEL_COLUMNS = ("gender", "marital_status")

# Tokens typed into a cell to mean "no value" (compared ignoring case).
NULL_TOKENS = ("n/a", "-", "null")

# Canonical spellings of gender and marital-status labels, matched ignoring case.
CANONICAL_LABELS = ("Female", "Male", "Non-Binary", "Married", "Single", "Divorced", "Widowed")

# Whole numbers: an optional minus sign, then digits, optionally grouped in threes by commas.
INT_PATTERN = r"^-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)$"
# ISO dates, optionally followed by a midnight time.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"
# Spreadsheet day numbers count days after this date.
SHEET_EPOCH = "1899-12-30"

FLAG_TRUE = ("true", "yes", "1")
FLAG_FALSE = ("false", "no", "0")


def read_sheet_rows(spark: SparkSession, path: str) -> DataFrame:
    """Raw sheet rows (source_file, sheet_row and 16 text columns) with a declared schema."""
    return spark.read.schema(EMPLOYEE_SHEET_SCHEMA).parquet(path)


def read_sheet_exports(spark: SparkSession, path: str) -> DataFrame:
    """Raw sheet rows from spreadsheet exports saved as CSV (a header row, then one row per employee).

    Returns the same columns as :func:`read_sheet_rows`: every value as text
    (no inference), ``source_file`` the file's path and ``sheet_row`` the row
    number in the sheet (the header is row 1). Columns are found by their
    name in the header, in any order; a missing one is an error, and so is a
    file whose header differs from the others'. Each file is read whole by
    one task (``multiLine``), which keeps its rows in order.
    """
    rows = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    missing = [c for c in EMPLOYEE_COLUMNS if c not in rows.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    rows = rows.select("*", F.col("_metadata.file_path").alias("source_file"), F.monotonically_increasing_id().alias("_pos"))
    in_file = Window.partitionBy("source_file").orderBy("_pos")
    return rows.select(
        "source_file", (F.row_number().over(in_file) + 1).cast("int").alias("sheet_row"), *EMPLOYEE_COLUMNS
    )


# White space at the ends of a cell, non-breaking and other Unicode spaces included.
OUTER_SPACE = r"^[\s\x0B\x85\pZ]+|[\s\x0B\x85\pZ]+$"


def cleaned_text(c: str) -> Column:
    """Trimmed value, NULL when empty or a "no value" token."""
    v = F.regexp_replace(F.col(c), OUTER_SPACE, "")
    return F.when((v == "") | F.lower(v).isin(*NULL_TOKENS), F.lit(None)).otherwise(v)


def _parsed_int(v: Column) -> Column:
    return F.when(v.rlike(INT_PATTERN), F.regexp_replace(v, ",", "").try_cast("int"))


def _parsed_flag(v: Column) -> Column:
    lv = F.lower(v)
    return F.when(lv.isin(*FLAG_TRUE), F.lit(True)).when(lv.isin(*FLAG_FALSE), F.lit(False))


def _parsed_date(v: Column) -> Column:
    iso = F.when(v.rlike(ISO_DATE_PATTERN), F.try_to_date(F.substring(v, 1, 10), "yyyy-MM-dd"))
    days = F.when(v.rlike(r"^[0-9]+$"), F.date_add(F.lit(SHEET_EPOCH).cast("date"), v.try_cast("int")))
    return F.coalesce(iso, days)


def _canonical_label(v: Column) -> Column:
    out = v
    for label in reversed(CANONICAL_LABELS):
        out = F.when(F.lower(v) == label.lower(), F.lit(label)).otherwise(out)
    return out


def typed_value(c: str) -> Column:
    """The cleaned, typed value of one sheet column (NULL when missing or invalid)."""
    v = cleaned_text(c)
    if c in INT_COLUMNS:
        return _parsed_int(v)
    if c in FLAG_COLUMNS:
        return _parsed_flag(v)
    if c in DATE_COLUMNS:
        return _parsed_date(v)
    if c == "emp_id":
        return F.upper(v)
    if c in LABEL_COLUMNS:
        return _canonical_label(v)
    return v


def is_invalid(c: str) -> Column:
    """True when the cleaned value is present but does not parse as the column's type."""
    if c in TEXT_COLUMNS:
        return F.lit(False)
    return cleaned_text(c).isNotNull() & typed_value(c).isNull()


def typed_rows(raw: DataFrame) -> DataFrame:
    """Every sheet row typed: source_file, sheet_row, the 16 typed columns and ``_invalid``,
    the names of the columns whose value did not parse."""
    bad = F.array_compact(F.array(*[F.when(is_invalid(c), F.lit(c)) for c in EMPLOYEE_COLUMNS]))
    return raw.select(
        "source_file",
        "sheet_row",
        *[typed_value(c).cast(EMPLOYEE_SCHEMA[c].dataType).alias(c) for c in EMPLOYEE_COLUMNS],
        bad.alias("_invalid"),
    )


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Rows set aside: one row per (sheet row, failing column); a missing emp_id fails as ``emp_id``."""
    return quarantine_from_typed(typed_rows(raw))


def quarantine_from_typed(t: DataFrame) -> DataFrame:
    """:func:`quarantined_rows` from already typed rows."""
    failing = F.when(F.col("emp_id").isNull(), F.array_union(F.array(F.lit("emp_id")), F.col("_invalid"))).otherwise(
        F.col("_invalid")
    )
    return (
        t.select("source_file", "sheet_row", F.explode(failing).alias("column_name"))
        .dropDuplicates(["source_file", "sheet_row", "column_name"])
    )


def import_employee_sheets(raw: DataFrame) -> DataFrame:
    """Typed employee rows, one per emp_id, from the latest (source_file, sheet_row) among valid rows.

    The pick is a ``max`` over an ordered struct, a partial aggregate, so an
    id that appears in many files never gathers all its rows in one task.
    """
    return latest_valid_from_typed(typed_rows(raw))


def latest_valid_from_typed(typed: DataFrame) -> DataFrame:
    """:func:`import_employee_sheets` from already typed rows."""
    t = typed.where(F.col("emp_id").isNotNull() & (F.size("_invalid") == 0))
    pick = F.max(F.struct("source_file", "sheet_row", *EMPLOYEE_COLUMNS[1:])).alias("_p")
    return t.groupBy("emp_id").agg(pick).select("emp_id", *[F.col(f"_p.{c}").alias(c) for c in EMPLOYEE_COLUMNS[1:]])


def verify_sheet_import(raw: DataFrame) -> DataFrame:
    """Per employee column: all rows, missing values, and present values that fail the column's type.

    One pass over the rows computes every count; the 16 results are then
    turned into rows.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in EMPLOYEE_COLUMNS:
        aggs.append(F.count_if(cleaned_text(c).isNull()).alias(f"null_{c}"))
        aggs.append(F.count_if(is_invalid(c)).alias(f"bad_{c}"))
    wide = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"null_{c}").alias("n_null"), F.col(f"bad_{c}").alias("n_invalid"))
            for c in EMPLOYEE_COLUMNS
        ]
    )
    return wide.select("n_rows", F.inline(rows)).select("column_name", "n_rows", "n_null", "n_invalid")


def merge_sheet_import(employee: DataFrame, imported: DataFrame) -> DataFrame:
    """Upsert: employee rows whose id the sheets do not name, plus every imported row as it is."""
    kept = employee.join(imported.select("emp_id"), "emp_id", "left_anti").select(*EMPLOYEE_COLUMNS)
    return kept.unionByName(imported.select(*EMPLOYEE_COLUMNS))


def sheet_import_differences(employee: DataFrame, imported: DataFrame) -> DataFrame:
    """Every value of the imported rows that no employee row of the same id holds, with the table's value beside it.

    Where an id has several rows, the table's value is the first of theirs in string order.
    Sheets name few of all employees, so the others are left out before the join.
    """
    columns = EMPLOYEE_COLUMNS[1:]
    named = likely_among(employee, imported, "emp_id")
    both = named.select("emp_id", F.struct(*columns).alias("t")).join(
        imported.select("emp_id", F.struct(*columns).alias("s")), "emp_id"
    )
    compared = both.groupBy("emp_id").agg(
        F.first("s").alias("s"),
        *[F.bool_or(F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}"))).alias(f"same_{c}") for c in columns],
        *[F.min(F.col(f"t.{c}").cast("string")).alias(f"table_{c}") for c in columns],
    )
    values = [
        F.when(
            ~F.col(f"same_{c}"),
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"table_{c}").alias("table_value"),
                F.col(f"s.{c}").cast("string").alias("sheet_value"),
            ),
        )
        for c in columns
    ]
    return compared.select("emp_id", F.inline(F.array_compact(F.array(*values))))


# ---------------------------------------------------------------- SQL statements of the same rules

_SQL_TRIMMED = f"regexp_replace({{c}}, '{OUTER_SPACE}', '', 'g')"
_SQL_CLEAN = f"CASE WHEN {_SQL_TRIMMED} = '' OR lower({_SQL_TRIMMED}) IN ('n/a', '-', 'null') THEN NULL ELSE {_SQL_TRIMMED} END"


def _sql_typed(c: str) -> str:
    v = _SQL_CLEAN.format(c=c)
    if c in INT_COLUMNS:
        return f"CASE WHEN regexp_full_match({v}, '-?([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)') THEN TRY_CAST(replace({v}, ',', '') AS INTEGER) END"
    if c in FLAG_COLUMNS:
        return f"CASE WHEN lower({v}) IN ('true','yes','1') THEN true WHEN lower({v}) IN ('false','no','0') THEN false END"
    if c in DATE_COLUMNS:
        return (
            f"COALESCE(CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( 00:00:00)?') "
            f"THEN CAST(try_strptime(substr({v}, 1, 10), '%Y-%m-%d') AS DATE) END, "
            f"CASE WHEN regexp_full_match({v}, '[0-9]+') THEN CAST(DATE '1899-12-30' + TRY_CAST({v} AS INTEGER) AS DATE) END)"
        )
    if c == "emp_id":
        return f"upper({v})"
    if c in LABEL_COLUMNS:
        cases = " ".join(f"WHEN lower({v}) = '{x.lower()}' THEN '{x}'" for x in CANONICAL_LABELS)
        return f"CASE {cases} ELSE {v} END"
    return v


def _sql_invalid(c: str) -> str:
    if c in TEXT_COLUMNS:
        return "false"
    return f"(({_SQL_CLEAN.format(c=c)}) IS NOT NULL AND ({_sql_typed(c)}) IS NULL)"


VERIFY_SHEET_IMPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE ({_SQL_CLEAN.format(c=c)}) IS NULL) AS n_null, "
    f"COUNT(*) FILTER (WHERE {_sql_invalid(c)}) AS n_invalid FROM employee_sheet"
    for c in EMPLOYEE_COLUMNS
)

IMPORT_EMPLOYEE_SHEETS_SQL = (
    "WITH typed AS (SELECT source_file, sheet_row, "
    + ", ".join(f"{_sql_typed(c)} AS {c}" for c in EMPLOYEE_COLUMNS)
    + ", ("
    + " OR ".join(_sql_invalid(c) for c in EMPLOYEE_COLUMNS)
    + ") AS bad FROM employee_sheet), ok AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY emp_id "
    "ORDER BY source_file DESC, sheet_row DESC) AS rn FROM typed WHERE emp_id IS NOT NULL AND NOT bad) "
    "SELECT " + ", ".join(EMPLOYEE_COLUMNS) + " FROM ok WHERE rn = 1"
)


# ---------------------------------------------------------------- jobs over a folder of tables


def import_employee_sheets_job(spark: SparkSession, base: str) -> DataFrame:
    """Import the raw sheet rows under ``base``: write the typed table, the quarantine and the check counts.

    The rows are typed once and written; quarantine and employee table are
    derived from that copy.
    """
    raw = read_sheet_rows(spark, f"{base.rstrip('/')}/employee_sheet.parquet")
    out = new_output_dir(spark, "import_employee_sheets")
    return import_into(spark, raw, out)


def import_into(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Import raw sheet rows into the folder ``out``: check counts, typed rows, quarantine and the employee table, which is returned."""
    verify_sheet_import(raw).write.parquet(f"{out}/verify")
    typed = typed_rows(raw)
    typed.write.parquet(f"{out}/typed")
    written = spark.read.schema(typed.schema).parquet(f"{out}/typed")
    quarantine_from_typed(written).write.parquet(f"{out}/quarantine")
    employee = latest_valid_from_typed(written)
    employee.write.parquet(f"{out}/employee")
    return spark.read.schema(employee.schema).parquet(f"{out}/employee")


def verify_sheet_import_job(spark: SparkSession, base: str) -> DataFrame:
    return verify_sheet_import(read_sheet_rows(spark, f"{base.rstrip('/')}/employee_sheet.parquet"))


def merge_sheet_import_job(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the cleaned sheet rows into the employee table; write the import, the quarantine and the merged table."""
    raw = read_sheet_rows(spark, f"{base.rstrip('/')}/employee_sheet.parquet")
    out = new_output_dir(spark, "merge_sheet_import")
    imported = import_into(spark, raw, f"{out}/import")
    merged = merge_sheet_import(read_table(spark, base, "employee"), imported)
    merged.write.parquet(f"{out}/employee")
    return spark.read.schema(merged.schema).parquet(f"{out}/employee")


def sheet_import_differences_job(spark: SparkSession, base: str) -> DataFrame:
    """Import the sheet rows under ``base`` and list where they disagree with the employee table."""
    raw = read_sheet_rows(spark, f"{base.rstrip('/')}/employee_sheet.parquet")
    imported = import_into(spark, raw, new_output_dir(spark, "sheet_import_differences"))
    return sheet_import_differences(read_table(spark, base, "employee"), imported)


SHEET_IMPORT_DIFFERENCES_SQL = (
    "WITH s AS (" + IMPORT_EMPLOYEE_SHEETS_SQL + "), e AS (SELECT * FROM employee WHERE emp_id IN (SELECT emp_id FROM s)) "
    + " UNION ALL ".join(
        f"SELECT s.emp_id, '{c}' AS column_name, (SELECT MIN(CAST(e.{c} AS VARCHAR)) FROM e WHERE e.emp_id = s.emp_id) "
        f"AS table_value, CAST(s.{c} AS VARCHAR) AS sheet_value FROM s WHERE emp_id IN (SELECT emp_id FROM e) "
        f"AND NOT EXISTS (SELECT 1 FROM e WHERE e.emp_id = s.emp_id AND e.{c} IS NOT DISTINCT FROM s.{c})"
        for c in EMPLOYEE_COLUMNS[1:]
    )
)

MERGE_SHEET_IMPORT_SQL = (
    "WITH s AS (" + IMPORT_EMPLOYEE_SHEETS_SQL + ") "
    "SELECT * FROM employee WHERE emp_id NOT IN (SELECT emp_id FROM s) UNION ALL SELECT * FROM s"
)
