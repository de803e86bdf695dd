"""Find record boundaries in an arbitrary byte range of a CSV file.

Files may have a byte order mark and any line ending; blank lines are skipped. A quote is special only at the
start of a field. A quoted field may span lines if its closing quote ends the field. Otherwise the opening
quote is treated as unmatched: the record ends at the end of that line, and the next line starts a new record.

A range covers the lines that start within it. The only state it needs from the preceding bytes is whether its
first line continues a quoted field.
"""

import codecs
import re

import pyarrow as pa

# A quote still open after this many bytes is treated as unmatched, to avoid buffering an entire file in memory.
LONGEST_FIELD = 256 << 20

_READ_CHUNK_BYTES = 1 << 16

# All quantifiers are possessive, so matching needs no backtracking stack regardless of field length.
QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


def read_lines(file: pa.NativeFile, start: int, stop: int) -> bytes:
    """Read the complete lines that start within a byte range."""
    start = _find_line_start(file, start)
    stop = _find_line_start(file, stop)
    return file.read_at(stop - start, start) if stop > start else b""


def read_records(
    file: pa.NativeFile,
    start: int,
    stop: int,
    separator: str,
    is_continued: bool = False,
) -> tuple[list[bytes], bool]:
    """Return the records that start within a byte range, and whether the next line continues a quoted field."""
    text = read_lines(file, start, stop)
    if b'"' not in text:
        return (
            [] if is_continued else [line for line in text.splitlines() if line]
        ), is_continued

    # For a continued record, prepend a quote as a placeholder for the part that precedes the range.
    matches = list(
        _compile_record_pattern(separator, may_go_on=True).finditer(
            b'"' * is_continued + text
        )
    )
    records = [match[0] for match in matches]
    ends_in_quotes = False
    if matches[-1]["open"]:
        partial_record = records.pop()
        extended = _read_to_record_end(
            file, partial_record, _find_line_start(file, stop), separator
        )
        for match in _compile_record_pattern(separator).finditer(extended):
            if match.start() >= len(partial_record):
                break
            records.append(match[0])
            ends_in_quotes = match.end() > len(partial_record)
    return records[is_continued:], ends_in_quotes


def read_first_record(file: pa.NativeFile, separator: str) -> bytes | None:
    for start in range(0, file.size(), _READ_CHUNK_BYTES):
        for record in read_records(file, start, start + _READ_CHUNK_BYTES, separator)[
            0
        ]:
            return record
    return None


def _read_to_record_end(
    file: pa.NativeFile, text: bytes, offset: int, separator: str
) -> bytes:
    """Extend a partial record with lines read from ``offset`` until its end can be determined."""
    pattern = _compile_record_pattern(separator, may_go_on=True)
    while (
        offset < file.size()
        and 0 < (open_bytes := len(pattern.match(text)["open"] or b"")) < LONGEST_FIELD
    ):
        chunk = read_lines(
            file,
            offset,
            offset + min(open_bytes + _READ_CHUNK_BYTES, LONGEST_FIELD - open_bytes),
        )
        text, offset = text + chunk, offset + len(chunk)
    return text


def _compile_record_pattern(
    separator: str, may_go_on: bool = False
) -> re.Pattern[bytes]:
    field_char = rf"[^{separator}\r\n]"
    quoted_patterns = [
        rf'"{QUOTED_CONTENT_PATTERN}"(?!{field_char})',
        r'"(?:[^"\r\n]++|"")*+"?+',
    ]
    if may_go_on:
        quoted_patterns.insert(1, rf'(?P<open>"{QUOTED_CONTENT_PATTERN}\Z)')
    return re.compile(
        rf'(?:[^"\r\n]++|(?<!{field_char})(?:{"|".join(quoted_patterns)})|")++'.encode()
    )


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if (
        offset <= len(codecs.BOM_UTF8)
        and file.size()
        and file.read_at(len(codecs.BOM_UTF8), 0) == codecs.BOM_UTF8
    ):
        return len(codecs.BOM_UTF8)
    if not offset:
        return 0
    for start in range(offset - 1, file.size(), _READ_CHUNK_BYTES):
        if line_end := re.search(rb"[\r\n]", file.read_at(_READ_CHUNK_BYTES, start)):
            return start + line_end.end()
    return file.size()
