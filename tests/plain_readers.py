"""Simple, unoptimized reference readers for source files. They share no code with the library's readers."""

import csv
import io
import re
import zipfile
from datetime import date, timedelta
from decimal import Decimal
from xml.dom.minidom import parseString

import pyarrow.parquet as pq

from tieout.layouts import ACCOUNT_MAP, LEDGER, NULL_MARKERS, PACKAGE, SCOPE
from tieout.sources.tables import table_path


def files(data_dir: str, table_name: str) -> dict[str, bytes]:
    return {
        row["file_path"]: row["content"]
        for row in pq.read_table(table_path(data_dir, table_name)).to_pylist()
    }


def csv_records(content: bytes, separator: str = ",") -> dict[int, list[str]]:
    """Parse CSV content into records keyed by row index, with the header at index -1."""
    records = csv.reader(
        io.StringIO(content.decode("utf-8-sig"), newline=""), delimiter=separator
    )
    return dict(enumerate(filter(None, records), start=-1))


def split_csv_records(text: str) -> list[str]:
    """Split CSV text into records, scanning field by field. A record with an unmatched quote ends at the line break."""

    def find_first_of(characters, start):
        return next(
            (pos for pos in range(start, len(text)) if text[pos] in characters),
            len(text),
        )

    def find_field_end(start):
        if text[start : start + 1] != '"':
            return find_first_of(",\r\n", start)
        closing_quote = find_first_of('"', start + 1)
        line_end = find_first_of("\r\n", start)
        while text[closing_quote : closing_quote + 2] == '""':
            closing_quote = find_first_of('"', closing_quote + 2)
        end = find_first_of(",\r\n", closing_quote)
        return end if closing_quote < line_end or end == closing_quote + 1 else line_end

    records, start = [], 0
    while start < len(text):
        end = find_field_end(start)
        while text[end : end + 1] == ",":
            end = find_field_end(end + 1)
        records.append(text[start:end])
        start = end + 1
    return list(filter(None, records))


def sheet_records(content: bytes) -> dict[int, list[str | None]] | None:
    """Parse the first sheet into rows keyed by index, with the header at -1. Assumes cell styles 1 and 2 are dates."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return (
            parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node):
        return (
            node.data
            if node.nodeType == node.TEXT_NODE
            else "".join(map(get_text, node.childNodes))
        )

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        if cell_type == "s":
            return shared_strings[int(get_text(cell))]
        if cell.getAttribute("s") in ("1", "2"):
            return str(date(1899, 12, 30) + timedelta(int(get_text(cell))))
        return None if cell_type == "e" else get_text(cell)

    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target")
        for rel in find_elements("xl/_rels/workbook.xml.rels", "*")
    }
    first_sheet = targets[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ]
    shared_strings = [
        get_text(item) for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    columns = [
        prefix + letter
        for prefix in ("", "A")
        for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ]
    records = {}
    for row in find_elements(f"xl/{first_sheet}", "row"):
        row_number = row.getAttribute("r")
        cells = {cell.getAttribute("r"): parse_cell(cell) for cell in row.childNodes}
        if cells:
            records[int(row_number) - 2] = [
                cells.get(column + row_number) for column in columns
            ]
    return records


def bind_records(path: str, records: dict | None, layout) -> list[dict]:
    if records is None or not set(layout.required_headers) <= set(records[-1]):
        return []
    header = records[-1]
    rows = []
    for row_idx, cells in records.items():
        if row_idx >= 0 and len(cells) == len(header):
            values = {
                name: None if cell in NULL_MARKERS else cell
                for name, cell in zip(header, cells)
            }
            columns = {
                column: values.get(name, "") for column, name in layout.headers.items()
            }
            rows.append({"file_path": path, "row_idx": row_idx, **columns})
    return rows


def select_files(contents: dict[str, bytes]) -> list[tuple[str, int, bytes]]:
    selected_files = {}
    for path in sorted(contents):
        folder, _, name = path.rpartition("/")
        months = [int(token) for token in re.findall(r" ([0-9]{1,3})M", name)]
        if months:
            selected_files.setdefault(
                (folder, months[0]), (path, months[0], contents[path])
            )
    return list(selected_files.values())


def package_rows(data_dir: str) -> list[dict]:
    return [
        {
            **row,
            "file_month": month,
            "p_amount": row["p_amount"] and Decimal(row["p_amount"]),
        }
        for path, month, content in select_files(files(data_dir, "package_files"))
        for row in bind_records(path, csv_records(content, ";"), PACKAGE)
        if re.fullmatch(r"-?[0-9]{1,18}(\.[0-9]{1,6})?", row["p_amount"] or "0")
    ]


def scope_rows(data_dir: str) -> list[dict]:
    return [
        {**row, "file_month": month}
        for path, month, content in select_files(files(data_dir, "scope_workbooks"))
        for row in bind_records(path, sheet_records(content), SCOPE)
    ]


def workbook_lines(data_dir: str, only_new: bool = False) -> list[dict]:
    staged_files = files(data_dir, "staged_files") if only_new else {}
    workbooks = {
        path: content
        for path, content in files(data_dir, "ledger_workbooks").items()
        if path[:-4] + "csv" not in staged_files
    }
    return [
        row
        for path, content in workbooks.items()
        for row in bind_records(path, sheet_records(content), LEDGER)
    ]


def staged_lines(data_dir: str) -> list[dict]:
    staged_files = {
        path: content
        for path, content in files(data_dir, "staged_files").items()
        if "csv" in path.split("/")[-1]
    }
    return [
        row
        for path, content in staged_files.items()
        for row in bind_records(path, csv_records(content), LEDGER)
    ]


def account_map_rows(data_dir: str) -> list[dict]:
    return [
        row
        for path, content in files(data_dir, "map_files").items()
        for row in bind_records(path, csv_records(content), ACCOUNT_MAP)
    ]
