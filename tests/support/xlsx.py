"""A minimal XLSX workbook writer."""

import io
from typing import NamedTuple
from xml.sax.saxutils import escape
from zipfile import ZipFile

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


class RawCell(NamedTuple):
    """A cell defined by its type attribute and raw XML content."""

    kind: str
    xml: str


def build_workbook(sheets: dict[str, list[list]], shared_strings: bool = True) -> bytes:
    """Build a workbook from the named sheets. Each cell is a string, a number, a `RawCell`, or None to omit it."""
    string_table = []

    def render_cell(address, value):
        if isinstance(value, str):
            runs = f"<r><t>{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r>"
            string_table.append(
                f"<si><t>{escape(value)}</t><rPh><t>reading aid</t></rPh></si>"
            )
            shared_cell = RawCell("s", f"<v>{len(string_table) - 1}</v>")
            inline_cell = RawCell("inlineStr", f"<is>{runs}</is>")
            value = shared_cell if shared_strings else inline_cell
        elif not isinstance(value, RawCell):
            value = RawCell("n", f"<v>{value}</v>")
        return f'<c r="{address}" t="{value.kind}">{value.xml}</c>'

    def render_row(row_number, values):
        cells = (
            render_cell(f"{chr(65 + index)}{row_number}", value)
            for index, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    buffer, sheets_xml = io.BytesIO(), ""
    relationships_xml = f'<Relationship Id="strings" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    with ZipFile(buffer, "w") as package:
        for index, (name, rows) in enumerate(sheets.items()):
            part_name = f"worksheets/sheet{len(sheets) - index}.xml"
            rows_xml = "".join(
                render_row(row_number, values)
                for row_number, values in enumerate(rows, 1)
            )
            package.writestr(
                f"xl/{part_name}",
                f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
            )
            sheets_xml += (
                f'<sheet name="{name}" sheetId="{index + 1}" r:id="id{index}"/>'
            )
            relationships_xml += f'<Relationship Id="id{index}" Type="{RELATIONSHIPS_NS}/worksheet" Target="{part_name}"/>'
        workbook_xml = f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        package.writestr("xl/workbook.xml", workbook_xml)
        package.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        package.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{MAIN_NS}">{"".join(string_table)}</sst>',
        )
    return buffer.getvalue()
