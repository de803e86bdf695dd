"""Publish the results of a financial close to an output folder."""

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tieout.layouts import OUTPUT_HEADERS
from tieout.storage.folders import Folder
from tieout.storage.scratch import create_scratch_folder

# Standard CSV: quotes are doubled and whitespace is preserved. Null is an empty field, the empty string is "".
_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Fields may contain line breaks, so the files are not splittable: each is read by a single task.
ROWS_PER_CSV_FILE = 100_000


class OutputFolder:
    """Outputs named by kind and year, such as ``monthly_package_2020``, each a folder of part files.

    An output is written under ``_incoming`` and takes its name only when it is complete, so a failed
    run leaves its predecessor in place. Nothing is deleted: a predecessor moves to ``_superseded``,
    where it stays as the record of what was published before.

    Without a path the outputs go to scratch space and last until the application ends.
    """

    def __init__(self, spark: SparkSession, path: str | None, year: int | None = None):
        self._spark = spark
        self._folder = Folder(spark, path or create_scratch_folder(spark, "outputs"))
        self._year = year
        self.root = self._folder.uri

    def path(self, kind: str) -> str:
        return self._folder.path(self._name(kind))

    def holds(self, kind: str) -> bool:
        return self._folder.exists(self._name(kind))

    def publish_csv(self, kind: str, df: DataFrame) -> DataFrame:
        """Publish a DataFrame as CSV with business headers, replacing any previous version, and read it back."""
        max_records_per_file = (
            int(self._spark.conf.get("spark.sql.files.maxRecordsPerFile"))
            or ROWS_PER_CSV_FILE
        )
        writer = df.toDF(*map(_get_output_header, df.columns)).write.options(
            **_CSV_FORMAT, maxRecordsPerFile=max_records_per_file
        )
        self._publish(kind, writer.csv)
        return self.read_csv(kind, df.schema)

    def publish_table(
        self, kind: str, df: DataFrame, **options: str | int
    ) -> DataFrame:
        """Publish a DataFrame as Parquet, replacing any previous version, and read it back."""
        self._publish(kind, df.write.options(**options).parquet)
        return self._spark.read.schema(df.schema).parquet(self.path(kind))

    def read_csv(self, kind: str, schema: StructType) -> DataFrame:
        """Read a published CSV output using the schema's column names and types."""
        file_schema = StructType(
            [
                StructField(_get_output_header(field.name), field.dataType)
                for field in schema
            ]
        )
        # Use a null sentinel that matches no real value, to distinguish a quoted empty string from an empty field.
        reader = self._spark.read.options(
            **_CSV_FORMAT, multiLine=True, nullValue=f"\0{uuid.uuid4().hex}"
        )
        return reader.schema(file_schema).csv(self.path(kind)).toDF(*schema.names)

    def _publish(self, kind: str, write: Callable[[str], None]) -> None:
        name = self._name(kind)
        versioned_name = (
            f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        write(self._folder.path(f"_incoming/{versioned_name}"))
        if self._folder.exists(name):
            self._folder.rename(name, f"_superseded/{versioned_name}")
        self._folder.rename(f"_incoming/{versioned_name}", name)

    def _name(self, kind: str) -> str:
        return kind if self._year is None else f"{kind}_{self._year}"


def _get_output_header(column: str) -> str:
    return OUTPUT_HEADERS.get(column, column)
