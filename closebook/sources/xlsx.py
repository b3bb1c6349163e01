"""Decode XLSX cells inside Spark tasks, since Spark has no built-in XLSX reader.

This module is serialized to the executors with the job, so it must not import anything from `closebook`.
"""

import io
import posixpath
import re
import zlib
from collections.abc import Collection, Iterable, Iterator
from itertools import islice
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

_CELLS = pa.map_(pa.string(), pa.string())
SHEET_ROWS = pa.schema(
    {
        "file_id": pa.int64(),
        "received_at": pa.timestamp("us"),
        "problem": pa.string(),
        "sheet": pa.string(),
        "sheet_row": pa.int32(),
        "texts": _CELLS,
        "numbers": _CELLS,
    }
)

_ROWS_PER_BATCH = 10_000
_DAMAGE = (
    BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    RuntimeError,
)
_ESCAPED_CHARACTER = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


def _iter_elements(
    package: ZipFile, part: str, tag: str
) -> Iterator[tuple[str, ElementTree.Element]]:
    """Incrementally parse an XML part, yielding (namespace prefix, element) for each element matching `tag`."""
    with package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element.tag.removesuffix(tag), element
                element.clear()


def _parse_string_item(item: ElementTree.Element, ns: str) -> str:
    text = "".join(
        run.findtext(f"{ns}t", "") for run in (item, *item.findall(f"{ns}r"))
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cells(
    row: ElementTree.Element, ns: str, shared_strings: list[str]
) -> dict[int, tuple[str, bool]]:
    """Return the row's non-empty cells as a mapping of column number to (text, is_numeric)."""
    cells, column = {}, 0
    for cell in row.findall(f"{ns}c"):
        column = _parse_column_number(cell.get("r", "")) or column + 1
        cell_type = cell.get("t", "n")
        text = cell.findtext(f"{ns}v")
        if cell_type == "inlineStr":
            text = "".join(
                _parse_string_item(item, ns) for item in cell.findall(f"{ns}is")
            )
        elif cell_type == "s" and text:
            text = shared_strings[int(text)]
        if text:
            cells[column] = (text, cell_type == "n")
    return cells


def _iter_sheet_rows(
    package: ZipFile, part: str, shared_strings: list[str]
) -> Iterator[dict]:
    yield {"sheet_row": 1}
    columns, row_number = {}, 0
    for ns, row in _iter_elements(package, part, "row"):
        row_number = int(row.get("r", row_number + 1))
        cells = _parse_cells(row, ns, shared_strings)
        if row_number == 1:
            columns = {
                header: column for column, (header, _) in reversed(cells.items())
            }
        elif cells:
            values = [
                (header, *cells.get(column, (None, False)))
                for header, column in columns.items()
            ]
            yield {
                "sheet_row": row_number,
                "texts": [(header, text) for header, text, _ in values],
                "numbers": [
                    (header, text if is_numeric else None)
                    for header, text, is_numeric in values
                ],
            }


def _iter_workbook_rows(content: bytes, sheets: Collection[str]) -> Iterator[dict]:
    with ZipFile(io.BytesIO(content)) as package:
        parts, shared_strings = {}, []
        for _, rel in _iter_elements(
            package, "xl/_rels/workbook.xml.rels", "Relationship"
        ):
            part = parts[rel.get("Id")] = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            )[1:]
            if rel.attrib["Type"].endswith("/sharedStrings"):
                shared_strings = [
                    _parse_string_item(item, ns)
                    for ns, item in _iter_elements(package, part, "si")
                ]
        for _, sheet in _iter_elements(package, "xl/workbook.xml", "sheet"):
            attrs = {name.rpartition("}")[2]: value for name, value in sheet.items()}
            if attrs["name"] in sheets:
                for row in _iter_sheet_rows(
                    package, parts[attrs["id"]], shared_strings
                ):
                    yield {"sheet": attrs["name"], **row}


def _decode_workbook(file: dict, sheets: Collection[str]) -> list[pa.RecordBatch]:
    """Decode a workbook into Arrow batches, buffering them all so that a corrupt file emits no partial data."""
    rows = (file | row for row in _iter_workbook_rows(file.pop("content"), sheets))
    try:
        chunks = iter(lambda: list(islice(rows, _ROWS_PER_BATCH)), [])
        return [pa.RecordBatch.from_pylist(chunk, SHEET_ROWS) for chunk in chunks]
    except _DAMAGE as error:
        return [
            pa.RecordBatch.from_pylist(
                [file | {"problem": f"{type(error).__name__}: {error}"}], SHEET_ROWS
            )
        ]


def decode(
    batches: Iterable[pa.RecordBatch], sheets: Collection[str]
) -> Iterator[pa.RecordBatch]:
    """Decode workbook files into `SHEET_ROWS` batches. A corrupt file yields one row with the error in `problem`."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield from _decode_workbook(batch.slice(index, 1).to_pylist()[0], sheets)
