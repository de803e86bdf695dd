"""Read cell values from the first sheet of an ``.xlsx`` file. Spark has no built-in reader for the format."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from xml.etree.ElementTree import Element, ParseError, iterparse, parse

# Exceptions that reading a truncated, malformed or non-xlsx file can raise.
WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    RuntimeError,
)

# IDs of the built-in number formats for dates (ECMA-376, part 1, 18.8.30).
_BUILT_IN_DATE_FORMATS = {
    14,
    15,
    16,
    17,
    22,
    27,
    28,
    29,
    30,
    31,
    36,
    50,
    51,
    54,
    57,
    58,
}
_FORMAT_LITERAL = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


class FirstSheetReader:
    """Row-by-row reader for a workbook's first sheet."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = self._links("")["officeDocument"]
        workbook = self._xml(workbook_part)
        relationships = self._links(workbook_part)
        self._ns = workbook.tag.removesuffix("workbook")

        first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        self._sheet_part = relationships[
            [value for name, value in first_sheet.items() if name.endswith("}id")][0]
        ]
        self._strings = []
        if "sharedStrings" in relationships:
            self._strings = [
                self._text(item)
                for item in self._elements(relationships["sharedStrings"], "si")
            ]
        self._date_styles = (
            _date_styles(self._xml(relationships["styles"]))
            if "styles" in relationships
            else set()
        )
        uses_1904_epoch = any(
            properties.get("date1904") in ("1", "true")
            for properties in workbook.findall("{*}workbookPr")
        )
        self._day_zero = date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30)

    def rows(self) -> Iterator[tuple[int, list[str | None]]]:
        """Yield the row number and cells of each non-empty row. Empty, missing and error cells are None."""
        row_number = 0
        for row in self._elements(self._sheet_part, "row"):
            row_number = int(row.get("r", row_number + 1))
            values_by_column, column_idx = {}, -1
            for cell in row.iterfind(self._ns + "c"):
                column_idx = (
                    _column_index(cell.get("r"))
                    if "r" in cell.attrib
                    else column_idx + 1
                )
                if (value := self._value(cell)) != "":
                    values_by_column[column_idx] = value
            if values_by_column:
                yield row_number, [
                    values_by_column.get(column_idx)
                    for column_idx in range(max(values_by_column) + 1)
                ]

    def _value(self, cell: Element) -> str | None:
        """Return a cell's value: text and numbers as stored, dates as yyyy-mm-dd, None for errors and "" if empty."""
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.findall(self._ns + "is")))
        raw_value = cell.findtext(self._ns + "v", "")
        if not raw_value:
            return ""
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "n":
            return (
                self._day(raw_value)
                if cell.get("s", "0") in self._date_styles
                else raw_value
            )
        return {
            "e": None,
            "b": "TRUE" if raw_value == "1" else "FALSE",
            "d": raw_value[:10],
        }.get(cell_type, raw_value)

    def _day(self, serial: str) -> str:
        try:
            return (self._day_zero + timedelta(days=float(serial))).isoformat()
        except OverflowError:
            return serial

    def _text(self, item: Element) -> str:
        """Return a string item's unescaped text, concatenating any rich text runs."""
        text = "".join(
            run.findtext(self._ns + "t", "")
            for run in (item, *item.findall(self._ns + "r"))
        )
        return (
            _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
            if "_x" in text
            else text
        )

    def _links(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        relationships = {}
        for rel in self._xml(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join("/", folder, rel.attrib["Target"])
            ).lstrip("/")
            relationships[rel.attrib["Id"]] = relationships[
                posixpath.basename(rel.attrib["Type"])
            ] = target
        return relationships

    def _xml(self, part: str) -> Element:
        with self._archive.open(part) as stream:
            return parse(stream).getroot()

    def _elements(self, part: str, tag: str) -> Iterator[Element]:
        """Stream the elements with the given tag from a large part, clearing each after use to free memory."""
        tag = self._ns + tag
        with self._archive.open(part) as stream:
            for _, element in iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()


def _column_index(address: str) -> int:
    index = 0
    for letter in address.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    if not 1 <= index <= 16_384:
        raise ValueError(f"no cell address: {address!r}")
    return index - 1


def _date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that use a date format."""
    is_date_format = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        format_chars = set(
            _FORMAT_LITERAL.sub("", custom_format.attrib["formatCode"]).lower()
        )
        is_date_format[int(custom_format.attrib["numFmtId"])] = bool(
            format_chars & set("dy")
        ) or format_chars & set("hms") == {"m"}
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    )
    return {
        str(style_idx)
        for style_idx, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }
