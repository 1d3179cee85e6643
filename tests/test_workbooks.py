"""The workbook import on small workbooks written here, with every kind of cell."""

from __future__ import annotations

import csv
import zipfile
from xml.sax.saxutils import escape

import pytest

from staffwise.sources import sheets, workbooks
from staffwise.sources.tables import EMPLOYEE_COLUMNS

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATION = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
# Cell style 1 shows a date by its own format, 2 by a built-in one, 3 shows a number with two decimals, 4 hours and minutes.
STYLES = f"""<styleSheet {MAIN}><numFmts><numFmt numFmtId="164" formatCode="[$-409]d\\ mmm&quot;h&quot;"/><numFmt numFmtId="165" formatCode="[h]:mm"/></numFmts>
<cellXfs><xf/><xf numFmtId="164"/><xf numFmtId="14"/><xf numFmtId="2"/><xf numFmtId="165"/></cellXfs></styleSheet>"""


def write_workbook(path, rows: list[str], strings: list[str] = (), settings: str = "") -> None:
    """A workbook whose second part in the archive is its first sheet; rows are given as XML."""
    with zipfile.ZipFile(path, "w") as parts:
        parts.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData/></worksheet>")
        parts.writestr("xl/worksheets/sheet2.xml", f"<worksheet {MAIN}><cols/><sheetData>{''.join(rows)}</sheetData></worksheet>")
        sheets_part = '<sheets><sheet name="b" r:id="rId7"/><sheet name="a" r:id="rId1"/></sheets>'
        parts.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{RELATION}">{settings}{sheets_part}</workbook>')
        parts.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="r"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId7" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        )
        parts.writestr("xl/styles.xml", STYLES)
        parts.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{''.join(strings)}</sst>")


def text_row(number: int, values: list[str | None]) -> str:
    cells = [
        f'<c r="{chr(65 + k)}{number}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>'
        for k, v in enumerate(values)
        if v is not None
    ]
    return f'<row r="{number}">{"".join(cells)}</row>'


HEADER = text_row(1, EMPLOYEE_COLUMNS)


def test_every_kind_of_cell(spark, tmp_path):
    strings = [
        '<si><t xml:space="preserve"> Zoë &lt;b&gt; </t></si>',
        "<si><r><t>Two </t></r><r><t>runs</t></r><rPh><t>left out</t></rPh></si>",
        "<si><t>a_x000A_b_x005F_x0041_</t></si>",
    ]
    cells = (
        '<row r="4"><c r="A4" t="str"><f>"E"&amp;1</f><v>E1</v></c><c r="B4" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="D4" t="s"><v>2</v></c>'
        '<c r="E4"><v>4.3E1</v></c><c r="G4" s="3"><v>2.50</v></c><c r="H4" s="4"><v>0.5</v></c><c r="I4"><v>-120</v></c>'
        '<c r="M4"><v>52000</v></c><c r="N4" t="b"><v>1</v></c><c r="O4" s="1"><v>44259</v></c><c r="P4" t="b"><v>0</v></c></row>'
    )
    more = '<row><c r="A5" t="inlineStr"><is><t>E2</t></is></c><c r="O5" s="2"><v>44259.75</v></c></row><row/><row r="9"><c r="A9"/></row>'
    write_workbook(tmp_path / "one.xlsx", [HEADER, cells, more], strings)
    (tmp_path / "~$one.xlsx").write_text("a lock file")
    found = {r.sheet_row: r for r in workbooks.read_workbooks(spark, str(tmp_path)).collect()}
    assert set(found) == {4, 5}
    assert found[4] == (
        "one.xlsx", 4, "E1", " Zoë <b> ", "Two runs", "a\nb_x0041_", "43", None, "2.5", "0.5", "-120", None, None, None,
        "52000", "true", "2021-03-04", "false",
    )
    assert (found[5].emp_id, found[5].hire_date) == ("E2", "2021-03-04")


def test_days_counted_from_1904(spark, tmp_path):
    row = '<row r="2"><c r="A2" t="inlineStr"><is><t>E1</t></is></c><c r="O2" s="2"><v>42797</v></c></row>'
    write_workbook(tmp_path / "mac.xlsx", [HEADER, row], settings='<workbookPr date1904="1"/>')
    assert workbooks.read_workbooks(spark, str(tmp_path)).first().hire_date == "2021-03-04"


def test_a_missing_column_is_an_error(spark, tmp_path):
    write_workbook(tmp_path / "short.xlsx", [text_row(1, EMPLOYEE_COLUMNS[1:])])
    with pytest.raises(Exception, match="short.xlsx has no column emp_id"):
        workbooks.read_workbooks(spark, str(tmp_path)).collect()


def test_workbooks_import_like_their_csv_exports(spark, tmp_path):
    # Made-up rows; columns stand in another order in the second file.
    good = ["A1", "Ann", "Lee", "female", "41", "Rarely", "2", "7", "North", "3", "Analyst", "Single", "52,000", "Yes", "2021-03-04", "no"]
    rows = [good, ["a1", *good[1:]], ["B2", *good[1:12], "$5", *good[13:]], [None, *good[1:]], ["C3", *[None] * 15]]
    for folder in ("books/old", "exports"):
        (tmp_path / folder).mkdir(parents=True)
    for name, turn in (("one", 1), ("two", -1)):
        lines = [list(line)[::turn] for line in ([*EMPLOYEE_COLUMNS], *rows)]
        where = tmp_path / ("books" if turn > 0 else "books/old")
        write_workbook(where / f"{name}.xlsx", [text_row(k, line) for k, line in enumerate(lines, 1)])
        with open(tmp_path / "exports" / f"{name}.csv", "w", newline="") as out:
            csv.writer(out).writerows(lines)
    imported = workbooks.import_workbooks(spark, str(tmp_path / "books"))
    exported = sheets.read_sheet_exports(spark, str(tmp_path / "exports" / "one.csv"))
    assert sorted(map(tuple, imported.collect())) == sorted(map(tuple, sheets.import_employee_sheets(exported).collect()))
    read = workbooks.read_workbooks(spark, str(tmp_path / "books"))
    quarantined = {(r.source_file, r.sheet_row, r.column_name) for r in sheets.quarantined_rows(read).collect()}
    assert quarantined == {(f, n, c) for f in ("one.xlsx", "two.xlsx") for n, c in ((4, "salary"), (5, "emp_id"))}
