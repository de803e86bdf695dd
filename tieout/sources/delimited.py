"""Read CSV files of any size into record blocks.

``spark.read.csv`` maps columns by position across files, does not expose a record's index in its file,
cannot read file contents stored in a table, and cannot split files with multiline fields. Instead, Python
tasks find only the record boundaries, one split at a time, and built-in functions parse the cells.

The splits of a large external file are distributed across tasks. A first pass counts each split's records for
both possible start states: inside or outside a quoted field. A sequential scan of those results resolves each
split's actual state and first row index, so rows, indices and errors do not depend on the split boundaries.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tieout.sources.blocks import RECORDS_PER_BLOCK, non_empty_headers
from tieout.sources.files import iter_rows, split_inline_and_external, open_file
from tieout.sources.records import (
    QUOTED_CONTENT_PATTERN,
    read_first_record,
    read_lines,
    read_records,
)
from tieout.storage.scratch import materialize
from tieout.storage.sizes import repartition_for_decoding

SPLIT_BYTES_SETTING = "spark.tieout.csvPieceBytes"
DEFAULT_SPLIT_BYTES = 32 << 20

_RAW_BLOCKS_SCHEMA = "file_path string, error string, header string, first_row bigint, texts array<string>"
_SPLIT_COUNTS_SCHEMA = "file_path string, uri string, start bigint, is_text boolean, counts array<bigint>, go_on array<boolean>"
_SPLITS_SCHEMA = "file_path string, uri string, start bigint, is_text boolean, is_continued boolean, first_row bigint"


def read_csv_blocks(files: DataFrame, separator: str) -> DataFrame:
    """Read the files into blocks of data records, indexed from 0 and parsed into cells."""

    def parse_record(text: Column, position: Column) -> Column:
        row_idx = (F.col("first_row") + position).alias("row_idx")
        return F.struct(
            row_idx, _parse_cells(text, separator).alias("cells"), text.alias("text")
        )

    def validate_record(record: Column) -> Column:
        matches_header = F.size(record["cells"]).eqNullSafe(F.size("header"))
        malformed = F.when(~matches_header, record["text"]).alias("malformed")
        return F.struct(
            record["row_idx"].alias("row_idx"),
            record["cells"].alias("cells"),
            malformed,
        )

    data_records = F.filter(
        F.transform("texts", parse_record), lambda record: record["row_idx"] >= 0
    )
    return _read_raw_blocks(files, separator).select(
        "file_path",
        (F.col("first_row") < 0).alias("is_first"),
        "error",
        "header",
        F.transform(data_records, validate_record).alias("records"),
    )


def read_csv_headers(files: DataFrame, separator: str) -> DataFrame:
    """Return each file's ``header``, or null if it is unreadable. Data records are ignored."""

    def read_header(path: str, file: pa.NativeFile) -> Iterator[tuple]:
        yield path, read_first_record(file, separator)

    header_dfs = (
        _flat_map_files(source, read_header, "file_path string, first binary")
        for source in split_inline_and_external(files)
    )
    raw_headers = reduce(DataFrame.union, header_dfs).withColumn(
        "first", F.try_validate_utf8(F.col("first").cast("string"))
    )
    return raw_headers.select(
        "file_path", _parse_cells(F.col("first"), separator).alias("header")
    )


def get_csv_shapes(files: DataFrame, separator: str) -> DataFrame:
    """Count the data records and named columns in each file. Counts are null for unreadable files."""
    is_readable = F.isnull("error")
    return (
        _read_raw_blocks(files, separator)
        .groupBy("file_path")
        .agg(
            (F.sum(F.when(is_readable, F.size("texts"))) - 1).alias("row_count"),
            F.max(F.when(is_readable, F.size(non_empty_headers()))).alias(
                "column_count"
            ),
        )
    )


def _read_raw_blocks(files: DataFrame, separator: str) -> DataFrame:
    """Read blocks of raw record ``texts`` starting at ``first_row`` (-1 is the header), with ``header`` or ``error``."""
    split_bytes = int(
        files.sparkSession.conf.get(SPLIT_BYTES_SETTING, str(DEFAULT_SPLIT_BYTES))
    )

    def read_file(path: str, file: pa.NativeFile) -> Iterator[tuple]:
        starts = range(0, file.size(), split_bytes)
        is_text = all(
            _is_utf8(read_lines(file, start, start + split_bytes)) for start in starts
        )
        return _iter_blocks(path, file, separator, starts, is_text, False, -1)

    def read_split(
        path: str, file: pa.NativeFile, start: int, *state: bool | int
    ) -> Iterator[tuple]:
        return _iter_blocks(
            path, file, separator, range(start, start + 1, split_bytes), *state
        )

    block_dfs = []
    for source in split_inline_and_external(files):
        if "content" in source.columns:
            # An inline file is a single value, so it can only be parallelized after it is split into blocks.
            block_dfs.append(
                repartition_for_decoding(
                    _flat_map_files(source, read_file, _RAW_BLOCKS_SCHEMA),
                    "file_path",
                    "first_row",
                )
            )
            continue
        is_large = F.col("length") > split_bytes
        block_dfs.append(
            _flat_map_files(source.where(~is_large), read_file, _RAW_BLOCKS_SCHEMA)
        )
        if splits := _pieces(source.where(is_large), separator, split_bytes):
            block_dfs.append(
                _flat_map_files(
                    splits, read_split, _RAW_BLOCKS_SCHEMA, splits.columns[2:]
                )
            )

    blocks = reduce(DataFrame.union, block_dfs).withColumn(
        "header", _parse_cells(F.col("header"), separator)
    )
    return blocks.withColumn(
        "error", F.coalesce("error", F.when(F.isnull("header"), "no header"))
    )


def _pieces(files: DataFrame, separator: str, split_bytes: int) -> DataFrame | None:
    """Return one row per file split with the parser state needed to read it, or None if there are no files."""
    starts = files.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))),
    )
    num_splits = starts.count()
    if not num_splits:
        return None

    def count_records(
        path: str, file: pa.NativeFile, uri: str, start: int
    ) -> Iterator[tuple]:
        results = (
            read_records(file, start, start + split_bytes, separator, state)
            for state in (False, True)
        )
        counts, end_states = zip(
            *((len(records), ends_in_quotes) for records, ends_in_quotes in results)
        )
        yield path, uri, start, _is_utf8(
            read_lines(file, start, start + split_bytes)
        ), counts, end_states

    def resolve_states(stats: pa.Table) -> pa.Table:
        stats, states = stats.sort_by("start"), [(False, -1)]
        for counts, end_states in zip(
            stats["counts"].to_pylist(), stats["go_on"].to_pylist()
        ):
            is_continued, first_row = states[-1]
            states.append((end_states[is_continued], first_row + counts[is_continued]))
        is_continued, first_row = zip(*states[:-1])
        is_text = [all(stats["is_text"].to_pylist())] * len(stats)
        key_columns = {name: stats[name] for name in ("file_path", "uri", "start")}
        return pa.table(
            key_columns
            | {"is_text": is_text, "is_continued": is_continued, "first_row": first_row}
        )

    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_splits, max(num_splits * split_bytes // DEFAULT_SPLIT_BYTES, parallelism)
    )
    stats = _flat_map_files(
        starts.repartition(num_partitions),
        count_records,
        _SPLIT_COUNTS_SCHEMA,
        ["uri", "start"],
    )
    return materialize(
        stats.groupBy("uri").applyInArrow(resolve_states, _SPLITS_SCHEMA), "pieces"
    ).repartition(num_partitions)


def _iter_blocks(
    path: str,
    file: pa.NativeFile,
    separator: str,
    starts: range,
    is_text: bool,
    is_continued: bool,
    first_row: int,
) -> Iterator[tuple]:
    header = read_first_record(file, separator)
    if not is_text or header is None:
        if not starts.start:
            yield path, None if is_text else "not UTF-8 text", None, -1, ()
        return
    for start in starts:
        records, is_continued = read_records(
            file, start, start + starts.step, separator, is_continued
        )
        for block in batched(records, RECORDS_PER_BLOCK):
            yield path, None, header, first_row, block
            first_row += len(block)


def _flat_map_files(
    files: DataFrame,
    read_fn: Callable[..., Iterator[tuple]],
    schema: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Call ``read_fn`` with each file's path, open handle and extra column values, and return the rows it yields."""
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, source, *values in iter_rows(batches):
            with open_file(source) as file:
                for row in read_fn(path, file, *values):
                    yield pa.RecordBatch.from_struct_array(pa.array([row], row_type))

    source = F.col("content" if "content" in files.columns else "uri").alias("source")
    return files.select("file_path", source, *extra_columns).mapInArrow(
        read_files, schema
    )


def _is_utf8(text: bytes) -> bool:
    try:
        text.decode()
    except UnicodeDecodeError:
        return False
    return True


def _parse_cells(record: Column, separator: str) -> Column:
    """Split a record into unquoted fields, or return null if it has an unclosed quote."""

    def unquote(text: Column) -> Column:
        content, suffix = (
            F.regexp_extract(text, rf'(?s)\A"({QUOTED_CONTENT_PATTERN})"(.*)', group)
            for group in (1, 2)
        )
        return F.when(
            text.startswith('"'),
            F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix),
        ).otherwise(text)

    field_pattern = (
        rf'[{separator}]((?>"{QUOTED_CONTENT_PATTERN}"|(?!"))[^{separator}]*+)'
    )
    prefixed = F.concat(F.lit(separator), record)
    quoted_cells = F.transform(
        F.regexp_extract_all(prefixed, F.lit(field_pattern), 1), unquote
    )
    plain_cells = F.split(record, re.escape(separator))
    return F.when(~record.contains('"'), plain_cells).when(
        prefixed.rlike(rf"\A(?:{field_pattern})++\z"), quoted_cells
    )
