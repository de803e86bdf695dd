"""Load input files as rows of ``file_path``, ``modified_at`` and ``content``.

All readers accept this schema, so they work on both folders and archive tables. Files in a folder also have
``uri`` and ``length`` columns, which let readers process them in splits instead of loading the full content.
"""

import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.session import register_module_by_value
from tieout.sources.tables import FILES_SCHEMA
from tieout.storage.folders import Folder
from tieout.storage.scratch import materialize

register_module_by_value(__package__)

_HIDDEN_PATH_PATTERN = re.compile(r"(?:\A|/)[._]")
_FILE_TYPE = pa.struct(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "content": pa.binary(),
    }
)


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder recursively, with file paths relative to it. Contents are only loaded when used.

    Spark skips empty files and names that start with ``_`` or ``.``.
    """
    root = Folder(spark, path).uri
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    rel_path = F.when(F.col("path") == root, file_name("path")).otherwise(
        F.substr("path", F.lit(len(root) + 2))
    )
    # A non-nullable uri lets Spark prune this scan when filtering for inline files.
    uri = F.coalesce("path", F.lit(root))
    return files.select(rel_path, "modificationTime", "content", uri, "length").toDF(
        *_FILE_TYPE.names, "uri", "length"
    )


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder like ``read_folder``, but include empty files so that failed uploads are reported."""
    root_uri = Folder(spark, path).uri

    def list_root_entries(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_file_system(root_uri)
        yield pa.record_batch(
            [
                pa.array(
                    [
                        info.path
                        for info in _list_folders_and_empty_files(file_system, root)
                    ],
                    pa.string(),
                )
            ],
            ["entry"],
        )

    def find_empty_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_file_system(root_uri)
        for (entry,) in iter_rows(batches):
            file_infos = (
                info
                for info in _list_folders_and_empty_files(
                    file_system, entry, recursive=True
                )
                if info.size == 0
            )
            rows = (
                (info.path[len(root) + 1 :] or info.base_name, info.mtime, b"")
                for info in file_infos
            )
            visible_rows = [
                row for row in rows if not _HIDDEN_PATH_PATTERN.search(row[0])
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(visible_rows, _FILE_TYPE))

    entries = spark.range(0, 1, 1, 1).mapInArrow(list_root_entries, "entry string")
    empty_files = entries.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        find_empty_files, FILES_SCHEMA
    )
    return read_folder(spark, path).unionByName(
        materialize(empty_files, "empty-files"), allowMissingColumns=True
    )


def split_inline_and_external(files: DataFrame) -> list[DataFrame]:
    """Separate inline files (``content`` stored in a table) from any external files (``uri`` and ``length``)."""
    if "uri" not in files.columns:
        return [files.select("file_path", "content")]
    inline_files = files.filter(F.isnull("uri"))
    external_files = files.filter(F.isnotnull("uri"))
    return [
        inline_files.select("file_path", "content"),
        external_files.select("file_path", "uri", "length"),
    ]


def open_file(content_or_uri: bytes | str) -> pa.NativeFile:
    if isinstance(content_or_uri, bytes):
        return pa.BufferReader(content_or_uri)
    file_system, path = open_file_system(content_or_uri)
    return file_system.open_input_file(path)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows from Arrow batches, copying only one file's content at a time."""
    for batch in batches:
        for values in zip(*batch.columns):
            yield tuple(value.as_py() for value in values)


def open_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub(r"\As3a:", "s3:", uri), safe=":/@"))


def file_name(path_column: str = "file_path") -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path_column, "/", -1)


def folder_name(path_column: str = "file_path") -> Column:
    """Return the part of a path before its last slash, or an empty string if it has no slash."""
    return F.left(
        path_column, F.length(path_column) - F.length(file_name(path_column)) - 1
    )


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Keep only files whose name contains ``csv``."""
    return files.filter(file_name().contains("csv"))


def _list_folders_and_empty_files(
    file_system: FileSystem, path: str, recursive: bool = False
) -> list[FileInfo]:
    """List the subfolders and empty files under ``path``, or the file itself if ``path`` is an empty file."""
    info = file_system.get_file_info(path)
    is_folder = info.type == FileType.Directory
    entries = (
        file_system.get_file_info(FileSelector(path, recursive=recursive))
        if is_folder
        else [info]
    )
    return [entry for entry in entries if not entry.size]
