"""Builders for small .xlsx files. All content is synthetic test data."""

import io
import zipfile
from dataclasses import dataclass
from datetime import datetime
from xml.sax.saxutils import escape, quoteattr

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


@dataclass(frozen=True)
class RawCell:
    """A cell specified by its raw XML attributes and content."""

    attributes: str
    content: str = ""


ERROR_CELL = RawCell('t="e"', "<v>#N/A</v>")


def _column_number_to_letters(number):
    return (_column_number_to_letters((number - 1) // 26) if number > 26 else "") + chr(
        ord("A") + (number - 1) % 26
    )


def _links(*targets):
    relationships_xml = "".join(
        f'<Relationship Id="rId{number}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for number, (rel_type, target) in enumerate(targets, 1)
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{relationships_xml}</Relationships>'
    )


def workbook(
    rows,
    *,
    shared=True,
    from_1904=False,
    formats=(),
    addresses=True,
    tail="</sheetData></worksheet>",
):
    """Return the bytes of a workbook whose first sheet contains ``rows``.

    That sheet is stored second in the archive, after a dummy sheet that readers must ignore.
    A None value omits the cell. Style 1 is a built-in date format; ``formats`` become styles 2 and up.
    """
    shared_strings = {}

    def to_raw_cell(value):
        if isinstance(value, RawCell):
            return value
        if isinstance(value, bool):
            return RawCell('t="b"', f"<v>{int(value)}</v>")
        if isinstance(value, datetime):
            epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
            return RawCell(
                's="1"', f"<v>{(value - epoch).total_seconds() / 86400!r}</v>"
            )
        if not isinstance(value, str):
            return RawCell("", f"<v>{value!r}</v>")
        if shared:
            return RawCell(
                't="s"',
                f"<v>{shared_strings.setdefault(value, len(shared_strings))}</v>",
            )
        return RawCell(
            't="inlineStr"', f'<is><t xml:space="preserve">{escape(value)}</t></is>'
        )

    def render_row(number, values):
        cells_xml = ""
        for column, value in enumerate(values, 1):
            if value is not None:
                cell = to_raw_cell(value)
                address = (
                    f'r="{_column_number_to_letters(column)}{number}"'
                    if addresses
                    else ""
                )
                cells_xml += f"<c {address} {cell.attributes}>{cell.content}</c>"
        return (
            f'<row r="{number}">{cells_xml}</row>'
            if addresses
            else f"<row>{cells_xml}</row>"
        )

    rows_xml = "".join(
        render_row(number, values) for number, values in enumerate(rows, 1)
    )
    dummy_xml = render_row(1, ["not the data"])
    num_fmts = "".join(
        f'<numFmt numFmtId="{164 + i}" formatCode={quoteattr(code)}/>'
        for i, code in enumerate(formats)
    )
    styles = "".join(
        f'<xf numFmtId="{format_id}"/>'
        for format_id in (0, 22, *range(164, 164 + len(formats)))
    )
    strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    parts = {
        "_rels/.rels": _links(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": _links(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><workbookPr date1904="{int(from_1904)}"/><sheets>'
            '<sheet name="Data" sheetId="2" r:id="rId2"/><sheet name="Other" sheetId="1" r:id="rId1"/>'
            "</sheets></workbook>"
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{dummy_xml}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}{tail}',
        "xl/styles.xml": (
            f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts>{num_fmts}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>'
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
