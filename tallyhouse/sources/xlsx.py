"""Parses the first sheet of .xlsx files inside Spark tasks.

Spark has no reader for the format (zipped XML, ECMA-376), so this is the only place where Python processes
individual cells. It only extracts cell types and values. Header mapping, number and date parsing, and
deduplication run in Spark; see :mod:`tallyhouse.sources.workbooks`. This module is pickled by value for
the executors, so it must not import the rest of the package.
"""

from __future__ import annotations

import io
import posixpath
import re
import string
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pyarrow as pa

CELL = pa.struct(
    [
        ("sheet_column", pa.int32()),
        ("kind", pa.string()),
        ("num", pa.float64()),
        ("text", pa.string()),
        ("date", pa.timestamp("us")),
    ]
)
SHEET_PART = pa.struct(
    [
        ("part", pa.int32()),
        ("problem", pa.string()),
        ("data_rows", pa.int64()),
        ("header", pa.list_(CELL)),
        (
            "rows",
            pa.list_(pa.struct([("sheet_row", pa.int32()), ("cells", pa.list_(CELL))])),
        ),
    ]
)
ROWS_PER_PART = 200
_ROWS_PER_BATCH = 2_000
_STREAMED_BYTES = 2**20

# Built-in number format IDs for dates and times (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Custom format tokens that are not date fields: quoted text, escaped or padding characters, colours and locales.
_FORMAT_LITERAL = re.compile(
    r'"[^"]*"|[\\_*].|\[(?!(?:h+|m+|s+)\])[^\]]*\]', re.IGNORECASE
)
_DATE_FIELD = re.compile("[ymdhs]", re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile("_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_LARGEST_POSITION = 2**31 - 1

_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class _Workbook:
    """An open workbook, with the shared string and style tables that its cells reference."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_path = self._links("").get("officeDocument", "xl/workbook.xml")
        workbook = self._parse(workbook_path)
        rels = self._links(workbook_path)
        self._ns = workbook.tag.removesuffix("workbook")
        sheet = workbook.findall(f"{self._ns}sheets/{self._ns}sheet")[0]
        self._sheet_path = rels[
            [value for name, value in sheet.items() if name.endswith("}id")][0]
        ]
        self._from_1904 = any(
            node.get("date1904") in ("1", "true")
            for node in workbook.iter(f"{self._ns}workbookPr")
        )
        self._strings = [
            self._text(item)
            for item in self._parse(rels.get("sharedStrings", "xl/sharedStrings.xml"))
        ]
        self._date_styles = self._find_date_styles(
            self._parse(rels.get("styles", "xl/styles.xml"))
        )

    def rows(self) -> Iterator[tuple[int, list[tuple]]]:
        """Yield (row number, cells) for each non-empty row of the first sheet."""
        cell_tag = f"{self._ns}c"
        value_tag = f"{self._ns}v"
        row_number = 0
        for row in self._elements(self._sheet_path, f"{self._ns}row"):
            column, address, cells = 0, "", []
            for cell in row.findall(cell_tag):
                address = cell.get("r", "")
                column = (
                    _column_letters_to_number(address.rstrip(string.digits))
                    or column + 1
                )
                if content := self._content(cell, cell.findtext(value_tag)):
                    cells.append((column, *content))
            row_number = int(
                address.lstrip(string.ascii_letters) or row.get("r", row_number + 1)
            )
            if not 0 < row_number <= _LARGEST_POSITION:
                raise ValueError(f"impossible row number {row_number}")
            if cells:
                yield row_number, cells
            row.clear()

    def _parse(self, path: str) -> ElementTree.Element:
        """Parse an XML part, returning an empty element if it is missing from the archive."""
        return ElementTree.fromstring(
            self._archive.read(path)
            if path in self._archive.namelist()
            else "<absent/>"
        )

    def _elements(self, path: str, tag: str) -> Iterator[ElementTree.Element]:
        """Iterate over the elements of an XML part that have the given tag.

        Large parts are streamed, which is slower but avoids holding the whole tree in memory.
        """
        if self._archive.getinfo(path).file_size < _STREAMED_BYTES:
            return iter(list(self._parse(path).iter(tag)))
        return (
            element
            for _, element in ElementTree.iterparse(self._archive.open(path))
            if element.tag == tag
        )

    def _links(self, path: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        parent_dir, name = posixpath.split(path)
        rels = {}
        for rel in self._parse(posixpath.join(parent_dir, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(parent_dir, rel.attrib["Target"])
            ).lstrip("/")
            rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = (
                target
            )
        return rels

    def _find_date_styles(self, styles: ElementTree.Element) -> set[str]:
        is_date_format = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
        for custom_format in styles.findall(f"{self._ns}numFmts/{self._ns}numFmt"):
            fields = _FORMAT_LITERAL.sub("", custom_format.get("formatCode", ""))
            is_date_format[custom_format.get("numFmtId")] = bool(
                _DATE_FIELD.search(fields)
            )
        cell_styles = styles.findall(f"{self._ns}cellXfs/{self._ns}xf")
        return {
            str(index)
            for index, style in enumerate(cell_styles)
            if is_date_format.get(style.get("numFmtId"))
        }

    def _text(self, item: ElementTree.Element) -> str:
        """Extract the text of a plain or rich-text string, excluding phonetic hints."""
        tag = f"{self._ns}t"
        return _unescape(
            "".join(
                [run.findtext(tag, "") for run in (item, *item.findall(f"{self._ns}r"))]
            )
        )

    def _content(
        self, cell: ElementTree.Element, raw_value: str | None
    ) -> tuple | None:
        """Return a cell's (kind, num, text, date), or None if it is empty. Formulas use their cached result."""
        match cell.get("t"), raw_value:
            case "inlineStr", _:
                text = "".join(map(self._text, cell.findall(f"{self._ns}is")))
            case _, None | "":
                return None
            case "s", index:
                text = self._strings[int(index)]
            case "str", result:
                text = _unescape(result)
            case "b", flag:
                return "boolean", float(flag.strip() in ("1", "true")), None, None
            case "e", code:
                return "error", None, code, None
            case "d", iso_timestamp:
                rounded = datetime.fromisoformat(iso_timestamp) + timedelta(
                    milliseconds=500
                )
                return "date", None, None, rounded.replace(microsecond=0, tzinfo=None)
            case _, serial if cell.get("s", "0") in self._date_styles:
                return self._date(float(serial))
            case _, number:
                return "number", float(number), None, None
        return ("text", None, text, None) if text else None

    def _date(self, serial: float) -> tuple:
        # The 1900 date system includes the nonexistent 29 February 1900, which shifts all later serials by a day.
        epoch = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 31 if 0 < serial < 60 else 30)
        )
        try:
            return (
                "date",
                None,
                None,
                epoch + timedelta(seconds=(serial * 86_400 + 0.5) // 1),
            )
        except (OverflowError, ValueError):
            return "error", None, "#VALUE!", None


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_letters_to_number(letters: str) -> int:
    """Convert column letters to a 1-based index ('A' is 1, 'AB' is 28). Return 0 for a cell without an address."""
    if len(letters) > 3:
        raise ValueError(f"impossible column {letters}")
    number = 0
    for letter in letters:
        number = number * 26 + int(letter, 36) - 9
    return number


def _parse_sheet_parts(content: bytes | None) -> list[tuple]:
    """Parse a workbook into one or more SHEET_PART values. Any corruption yields one error record with no cells.

    Each full part is converted to Arrow immediately, so a long sheet is never held entirely as Python objects.
    """
    header, parts, row_count = [], [[]], 0
    try:
        for row_number, cells in _Workbook(content or b"").rows():
            if row_number == 1:
                header += cells
                continue
            if len(parts[-1]) == ROWS_PER_PART:
                parts[-1:] = pa.scalar(parts[-1], SHEET_PART.field("rows").type), []
            parts[-1].append((row_number, cells))
            row_count += 1
    except _DAMAGE as error:
        return [(0, f"{type(error).__name__}: {error}", None, None, [])]
    return [(part, None, row_count, header, rows) for part, rows in enumerate(parts)]


def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``xlsx_bytes`` with a ``sheet`` column, one row per part of the first sheet. Used with ``mapInArrow``."""
    for batch in batches:
        metadata = batch.drop_columns(["xlsx_bytes"])
        source_indices, parts, pending_rows = [], [], 0
        for index, content in enumerate(batch["xlsx_bytes"]):
            for part in _parse_sheet_parts(content.as_py()):
                source_indices.append(index)
                parts.append(part)
                pending_rows += len(part[-1])
                if pending_rows >= _ROWS_PER_BATCH:
                    yield metadata.take(source_indices).append_column(
                        "sheet", pa.array(parts, SHEET_PART)
                    )
                    source_indices, parts, pending_rows = [], [], 0
        if parts:
            yield metadata.take(source_indices).append_column(
                "sheet", pa.array(parts, SHEET_PART)
            )
