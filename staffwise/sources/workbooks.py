"""Employee rows straight from Excel workbooks, without exporting them first.

A workbook is a zip archive of XML parts. Spark's binary file source hands each workbook
to one task, which reads its first sheet row by row, so a long sheet is never held as a
whole. Every cell becomes the text a person would have typed, and the rows go through the
same cleaning, typing and quarantine as other sheet rows.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from staffwise.session import new_output_dir
from staffwise.sources.sheets import import_into, read_sheet_rows
from staffwise.sources.tables import EMPLOYEE_COLUMNS, EMPLOYEE_SHEET_SCHEMA

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
RELATION_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Number formats that every workbook has without declaring them and that show a date.
DATE_FORMATS = {14, 15, 16, 17, 22, *range(27, 32), 36, *range(50, 55), 57, 58}
# Parts of a number format that are no format letters: quoted text, escaped characters, colours and conditions.
LITERAL = re.compile(r'"[^"]*"|\\.|_.|\*.|\[(?![hms]+\])[^\]]*\]')
# Characters that XML can't hold are written by their number, as in _x000D_.
ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
BATCH_ROWS = 5000


def shows_date(code: str) -> bool:
    letters = LITERAL.sub("", code.lower())
    return "y" in letters or "d" in letters or "m" in letters and not re.search("[hs]", letters)


def text_of(element: ElementTree.Element) -> str:
    """The text of a string item; its formatted runs are joined, reading aids for Japanese are not part of it."""
    runs = [element.find(f"{MAIN}t"), *(run.find(f"{MAIN}t") for run in element.findall(f"{MAIN}r"))]
    return unescaped("".join(t.text or "" for t in runs if t is not None))


def unescaped(text: str) -> str:
    return ESCAPED.sub(lambda m: chr(int(m[1], 16)), text) if "_x" in text else text


def plain_number(value: str) -> str:
    """A stored number without exponent or trailing zeros."""
    if value.isdigit():
        return value
    digits = format(Decimal(repr(float(value))), "f")
    return digits.rstrip("0").rstrip(".") if "." in digits else digits


class Workbook:
    """The first sheet of a workbook and what its cells refer to."""

    def __init__(self, content: bytes) -> None:
        self.parts = zipfile.ZipFile(io.BytesIO(content))
        book = ElementTree.fromstring(self.parts.read("xl/workbook.xml"))
        settings = book.find(f"{MAIN}workbookPr")
        self.from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        relations = ElementTree.fromstring(self.parts.read("xl/_rels/workbook.xml.rels"))
        first = book.find(f"{MAIN}sheets/{MAIN}sheet").get(RELATION_ID)
        target = next(r.get("Target") for r in relations if r.get("Id") == first)
        self.sheet = posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
        names = set(self.parts.namelist())
        self.strings = [text_of(s) for s in self._items("xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in names else []
        self.date_styles = self._date_styles() if "xl/styles.xml" in names else set()

    def _items(self, part: str, tag: str) -> Iterator[ElementTree.Element]:
        """The string items or rows of a part, each dropped after use."""
        with self.parts.open(part) as source:
            for event, element in ElementTree.iterparse(source, events=("start", "end")):
                if event == "start" and element.tag in (f"{MAIN}sst", f"{MAIN}sheetData"):
                    container = element
                elif event == "end" and element.tag == MAIN + tag:
                    yield element
                    container.clear()

    def _date_styles(self) -> set[int]:
        styles = ElementTree.fromstring(self.parts.read("xl/styles.xml"))
        own = {int(f.get("numFmtId")): shows_date(f.get("formatCode", "")) for f in styles.iter(f"{MAIN}numFmt")}
        used = styles.find(f"{MAIN}cellXfs")
        formats = [int(x.get("numFmtId", 0)) for x in used] if used is not None else []
        return {k for k, number in enumerate(formats) if own.get(number, number in DATE_FORMATS)}

    def date(self, value: str) -> str:
        """The date of a day number; a number that is no date stays as it is."""
        days = int(float(value))
        if self.from_1904:
            days += 1462
        elif days < 60:
            # Day numbers count a 29 February 1900 that never was.
            days += 1
        try:
            return (dt.date(1899, 12, 30) + dt.timedelta(days)).isoformat()
        except OverflowError:
            return plain_number(value)

    def cell_text(self, cell: ElementTree.Element) -> str | None:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            inline = cell.find(f"{MAIN}is")
            return None if inline is None else text_of(inline)
        stored = cell.find(f"{MAIN}v")
        if stored is None or stored.text is None:
            return None
        if kind == "s":
            return self.strings[int(stored.text)]
        if kind == "b":
            return "true" if stored.text.strip() == "1" else "false"
        if kind == "d":
            return stored.text[:10]
        if kind == "n":
            return self.date(stored.text) if int(cell.get("s", 0)) in self.date_styles else plain_number(stored.text.strip())
        return unescaped(stored.text)

    def rows(self) -> Iterator[tuple[int, dict[int, str]]]:
        """Number and filled cells, by column, of every row of the sheet."""
        number = 0
        for row in self._items(self.sheet, "row"):
            number = int(row.get("r", number + 1))
            cells, column = {}, 0
            for cell in row:
                letters = cell.get("r", "").rstrip("0123456789")
                column = column_number(letters) if letters else column + 1
                text = self.cell_text(cell)
                if text is not None:
                    cells[column] = text
            yield number, cells


def column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = 26 * number + ord(letter) - 64
    return number


def employee_rows(name: str, content: bytes) -> Iterator[tuple]:
    """source_file, sheet_row and the employee columns of every row below a workbook's header."""
    places = None
    for number, cells in Workbook(content).rows():
        if places is None:
            if cells:
                found = {text.strip(): column for column, text in cells.items()}
                missing = [c for c in EMPLOYEE_COLUMNS if c not in found]
                if missing:
                    raise ValueError(f"{name} has no column {', '.join(missing)}")
                places = [found[c] for c in EMPLOYEE_COLUMNS]
        elif cells:
            yield name, number, *(cells.get(p) for p in places)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Raw sheet rows, as text, of all .xlsx workbooks in a folder and the folders within.

    ``source_file`` is the workbook's name and ``sheet_row`` the row's number in its first
    sheet. The first row with any cell is the header; columns are found by name, in any
    order, and a missing one is an error. Rows without any value are left out. A number
    counts as its plain digits, a date as yyyy-mm-dd, a true/false cell as that word and a
    formula as its stored result. Lock files that Excel leaves beside open workbooks are skipped.
    """
    columns = EMPLOYEE_SHEET_SCHEMA.names
    types = [pa.string(), pa.int32(), *[pa.string()] * len(EMPLOYEE_COLUMNS)]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(v, t) for v, t in zip(zip(*rows, strict=True), types, strict=True)], names=columns)

    def read(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in files:
            for file, content in zip(part["path"], part["content"], strict=True):
                rows = []
                for row in employee_rows(file.as_py().rsplit("/", 1)[-1], content.as_py()):
                    rows.append(row)
                    if len(rows) == BATCH_ROWS:
                        yield batch(rows)
                        rows = []
                if rows:
                    yield batch(rows)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "[!~]*.xlsx").load(path)
    return files.select("path", "content").mapInArrow(read, EMPLOYEE_SHEET_SCHEMA)


def import_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """The typed employee table from a folder of workbooks.

    The rows are read from the workbooks once and written to a new folder, with the typed
    rows, the quarantined ones (by file, row and failing column) and the employee table.
    """
    out = new_output_dir(spark, "import_employee_workbooks")
    read_workbooks(spark, path).write.parquet(f"{out}/rows")
    return import_into(spark, read_sheet_rows(spark, f"{out}/rows"), out)
