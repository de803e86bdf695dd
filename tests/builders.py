"""Builders for small test inputs. All units, accounts, amounts and text are synthetic."""

import csv
import io
import zipfile
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from tieout.layouts import LEDGER, PACKAGE, PACKAGE_CODES, SCOPE

RECEIVED_AT = datetime(2020, 6, 1, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
_SNAPSHOT_SCHEMA = {
    "file_month": pa.int32(),
    **dict.fromkeys(PACKAGE_CODES, pa.string()),
    "p_amount": pa.decimal128(24, 6),
}
_FILE_SCHEMA = {
    "file_path": pa.string(),
    "modified_at": _TIMESTAMP_TYPE,
    "content": pa.binary(),
}
FILE_TABLES = (
    "package_files",
    "scope_workbooks",
    "ledger_workbooks",
    "staged_files",
    "map_files",
)
TABLE_SCHEMAS = {
    "ledger_lines": {
        "source_file": pa.string(),
        "row_idx": pa.int64(),
        "received_at": _TIMESTAMP_TYPE,
        **dict.fromkeys(LEDGER.columns, pa.string()),
    },
    "package_lines": _SNAPSHOT_SCHEMA,
    "package_resubmissions": {
        "submission_id": pa.int64(),
        "submitted_at": _TIMESTAMP_TYPE,
        **_SNAPSHOT_SCHEMA,
    },
    "scope_rows": {
        "file_month": pa.int32(),
        "row_idx": pa.int64(),
        **dict.fromkeys(SCOPE.columns, pa.string()),
    },
    "account_map": {"sap_local": pa.string(), "sap_cons": pa.string()},
    "scope_aliases": {"scope_name": pa.string(), "scope_code": pa.string()},
    "exchange_rates": {
        "rate_id": pa.int64(),
        "currency": pa.string(),
        "rate_month": pa.date32(),
        **dict.fromkeys(("average_rate", "closing_rate"), pa.decimal128(12, 6)),
    },
    **dict.fromkeys(FILE_TABLES, _FILE_SCHEMA),
}
ALIASES = [
    {"scope_name": "GRP-N", "scope_code": "N"},
    {"scope_name": "GRP-S", "scope_code": "S"},
]


def make_table(name: str, rows: list[dict]) -> pa.Table:
    """Build the named input table. Missing columns are null, and ``row_idx`` defaults to the row's position."""
    return pa.Table.from_pylist(
        [{"row_idx": index, **row} for index, row in enumerate(rows)],
        pa.schema(TABLE_SCHEMAS[name]),
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except ``scope_aliases``, which has defaults."""
    folder.mkdir(parents=True, exist_ok=True)
    tables = {"scope_aliases": ALIASES, **tables}
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def snapshot_row(month, unit, account, flow, partner, amount, **overrides) -> dict:
    codes = {"d_ca": "ACT", "d_dp": "2020", "d_pe": "2020-01-01", "d_au": "0LIA01"}
    dimensions = {"d_ru": unit, "d_ac": account, "d_fl": flow, "d_t1": partner}
    return {
        "file_month": month,
        **codes,
        **dimensions,
        "p_amount": None if amount is None else Decimal(amount),
        **overrides,
    }


def ledger_line(
    unit="3001",
    account="600",
    partner=None,
    day="2020/02/01",
    amount="1.00",
    **overrides,
) -> dict:
    amounts = dict.fromkeys(("amount_local", "amount_doc", "amount_gl"), amount)
    codes = {
        "company_code": unit,
        "gl_account": account,
        "trading_partner": partner,
        "document_currency": "EUR",
    }
    return {
        "source_file": "gl.csv",
        "received_at": RECEIVED_AT,
        "posting_date": day,
        **codes,
        **amounts,
        **overrides,
    }


def scope_row(month, unit, scope="GRP-N", method="Full", **overrides) -> dict:
    return {
        "file_month": month,
        "unit_code": unit,
        "scope_name": scope,
        "conso_method": method,
        **overrides,
    }


def file_row(path: str, content: bytes, modified_at: datetime = RECEIVED_AT) -> dict:
    return {"file_path": path, "modified_at": modified_at, "content": content}


def make_files_df(spark, files: dict[str, bytes] | list[dict]):
    rows = (
        [file_row(*item) for item in files.items()]
        if isinstance(files, dict)
        else files
    )
    return spark.createDataFrame(make_table("staged_files", rows))


def make_records(layout, rows: list[dict], without=()) -> list[list]:
    """Convert rows to a header and data records in the given source file layout."""
    columns = [column for column in layout.columns if column not in without]
    return [
        [layout.headers[column] for column in columns],
        *([row.get(column) for column in columns] for row in rows),
    ]


def make_csv(records: list[list], delimiter=",", line_terminator="\n") -> bytes:
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=delimiter).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_terminator)
    return "".join(lines).encode()


def make_package_file(rows: list[dict]) -> bytes:
    return make_csv(make_records(PACKAGE, rows), ";")


def make_ledger_workbook(lines: list[dict], without=()) -> bytes:
    return make_workbook(make_records(LEDGER, lines, without))


class RawCell(str):
    """Raw cell XML, inserted verbatim after the cell reference attribute."""


def make_workbook(
    records: list[list],
    shared_strings=True,
    from_1904=False,
    damage=lambda sheet: sheet,
) -> bytes:
    """Build an xlsx file whose first tab is stored in sheet2.xml, not sheet1.xml. Cells set to None are omitted."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    string_table = {}

    def text_xml(text):
        return '<t xml:space="preserve">' + escape(text, {"\r": "&#13;"}) + "</t>"

    def cell_xml(value):
        if isinstance(value, RawCell):
            return value
        if isinstance(value, date):
            return f's="2"><v>{(value - (date(1904, 1, 1) if from_1904 else date(1899, 12, 30))).days}</v>'
        if not isinstance(value, str):
            return f's="3"><v>{value}</v>'
        if shared_strings:
            return f't="s"><v>{string_table.setdefault(value, len(string_table))}</v>'
        return f't="inlineStr"><is>{text_xml(value)}</is>'

    def column_letters(index):
        return (column_letters(index // 26 - 1) if index >= 26 else "") + chr(
            ord("A") + index % 26
        )

    def row_xml(row_number, values):
        cells = (
            f'<c r="{column_letters(i)}{row_number}" {cell_xml(v)}</c>'
            for i, v in enumerate(values)
            if v is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    def relationships_xml(*targets):
        elements = (
            f'<Relationship Id="r{i}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="urn:links">{"".join(elements)}</Relationships>'

    def sheet_xml(rows):
        body = "".join(
            row_xml(row_number, values)
            for row_number, values in enumerate(rows, start=1)
        )
        return f'<worksheet xmlns="{main_ns}"><sheetData>{body}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}"><workbookPr date1904="{int(from_1904)}"/><sheets>'
            '<sheet name="Data" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": sheet_xml([["not the first tab"]]),
        "xl/worksheets/sheet2.xml": damage(sheet_xml(records)),
        "xl/styles.xml": (
            f'<styleSheet xmlns="{main_ns}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
            '<numFmt numFmtId="165" formatCode="[Red]#,##0.00 &quot;days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
            '<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
        ),
    }
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{main_ns}">{"".join(f"<si>{text_xml(s)}</si>" for s in string_table)}</sst>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
