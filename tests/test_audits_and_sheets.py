"""Integrity audits and the spreadsheet import against their SQL statements run in DuckDB."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from staffwise.operators import audits
from staffwise.sources import sheets
from staffwise.sources.tables import load_tables, read_table
from tests.oracle import assert_same, duck


def _base(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name", ["check_unique_manager", "check_primary_keys", "check_foreign_keys", "check_rating_range", "integrity_audit"]
)
def test_audit_matches_sql(spark, name, folder):
    df = getattr(audits, name)(load_tables(spark, _base(folder)))
    assert_same(df, duck(_base(folder)), getattr(audits, name.upper() + "_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sheet_import_matches_sql(spark, folder):
    raw = read_table(spark, _base(folder), "employee_sheet")
    con = duck(_base(folder))
    assert_same(sheets.verify_sheet_import(raw), con, sheets.VERIFY_SHEET_IMPORT_SQL)
    assert_same(sheets.import_employee_sheets(raw), con, sheets.IMPORT_EMPLOYEE_SHEETS_SQL)
    merged = sheets.merge_sheet_import(read_table(spark, _base(folder), "employee"), sheets.import_employee_sheets(raw))
    assert_same(merged, con, sheets.MERGE_SHEET_IMPORT_SQL)


def test_sheet_parse_rules(spark):
    # Made-up cells typed into a sheet, one per rule.
    cols = ["source_file", "sheet_row"] + [f.name for f in sheets.EMPLOYEE_SCHEMA.fields]
    base = {c: None for c in cols}
    rows = []
    cases = [
        ("a", {"emp_id": " ab12-cd34 ", "salary": "52,000", "overtime": "Yes", "attrition": "0", "hire_date": "44259", "gender": " fEMALE "}),
        ("b", {"emp_id": "X1", "salary": "$52000"}),
        ("c", {"emp_id": "X2", "age": "43.0"}),
        ("d", {"emp_id": "X3", "hire_date": "2021-13-40"}),
        ("e", {"emp_id": "X4", "distance_km": "32 km"}),
        ("f", {"emp_id": "n/a", "age": "30"}),
        ("g", {"emp_id": "X5", "hire_date": "2021-03-04 00:00:00", "attrition": "TRUE", "age": "-", "marital_status": "single"}),
        ("h", {"emp_id": "X6", "salary": "1,00"}),
    ]
    for i, (f, vals) in enumerate(cases):
        r = dict(base, source_file=f, sheet_row=i)
        r.update(vals)
        rows.append(tuple(r[c] for c in cols))
    raw = spark.createDataFrame(rows, sheets.EMPLOYEE_SHEET_SCHEMA)
    out = {r.emp_id: r for r in sheets.import_employee_sheets(raw).collect()}
    assert set(out) == {"AB12-CD34", "X5"}
    a = out["AB12-CD34"]
    assert (a.salary, a.overtime, a.attrition, str(a.hire_date), a.gender) == (52000, True, False, "2021-03-04", "Female")
    g = out["X5"]
    assert (str(g.hire_date), g.attrition, g.age, g.marital_status) == ("2021-03-04", True, None, "Single")
    q = {(r.sheet_row, r.column_name) for r in sheets.quarantined_rows(raw).collect()}
    assert q == {(1, "salary"), (2, "age"), (3, "hire_date"), (4, "distance_km"), (5, "emp_id"), (7, "salary")}


def test_sheet_exports_read_back_as_rows(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "employee_sheet")
    some = sorted({r.source_file for r in raw.select("source_file").distinct().collect()})[:3]
    folder = tmp_path / "exports"
    folder.mkdir()
    cols = [f.name for f in sheets.EMPLOYEE_SCHEMA.fields]

    expected = []
    for name in some:
        part = raw.where(raw.source_file == name).dropDuplicates(["sheet_row"]).orderBy("sheet_row").collect()
        with open(folder / name.replace(".xlsx", ".csv"), "w", newline="", encoding="utf-8") as fh:
            w = csv.writer(fh)
            w.writerow(cols)
            for i, r in enumerate(part):
                w.writerow(["" if r[c] is None else r[c] for c in cols])
                expected.append((name.replace(".xlsx", ".csv"), i + 2, *[r[c] for c in cols]))
    exports = sheets.read_sheet_exports(spark, str(folder))
    assert exports.where(~exports.source_file.contains("/exports/")).isEmpty()
    got = exports.withColumn("source_file", F.element_at(F.split("source_file", "/"), -1))

    def norm(v):
        # An empty cell and a missing one read back the same.
        return None if v in (None, "") else v

    got_rows = sorted(tuple(norm(x) if i > 1 else x for i, x in enumerate(r)) for r in got.collect())
    want_rows = sorted(tuple(norm(x) if i > 1 else x for i, x in enumerate(r)) for r in expected)
    assert got_rows == want_rows
    assert sheets.verify_sheet_import(got).count() == 16


def test_sheet_columns_are_found_by_name(spark, tmp_path):
    cols = [f.name for f in sheets.EMPLOYEE_SCHEMA.fields]
    (tmp_path / "turned.csv").write_text(",".join(reversed(cols)) + "\n" + ",".join(f"my {c}" for c in reversed(cols)) + "\n")
    row = sheets.read_sheet_exports(spark, str(tmp_path / "turned.csv")).first()
    assert [row[c] for c in cols] == [f"my {c}" for c in cols]
    (tmp_path / "short.csv").write_text(",".join(cols[1:]) + "\n")
    with pytest.raises(ValueError, match=cols[0]):
        sheets.read_sheet_exports(spark, str(tmp_path / "short.csv"))


def test_table_with_another_column_name_is_refused(spark, sf001, tmp_path):
    read_table(spark, sf001, "employee").withColumnRenamed("salary", "pay").write.parquet(str(tmp_path / "employee.parquet"))
    with pytest.raises(ValueError, match="salary int"):
        read_table(spark, str(tmp_path), "employee")


def test_non_breaking_spaces_are_trimmed(spark):
    df = spark.createDataFrame([("\u00a0 AB1\u2003",)], "emp_id string")
    assert df.select(sheets.cleaned_text("emp_id")).first()[0] == "AB1"
