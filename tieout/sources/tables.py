"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in a data folder."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout import layouts
from tieout.errors import MissingColumnsError
from tieout.functions.amounts import AMOUNT_TYPE, RATE_TYPE


def _text(columns: Iterable[str]) -> str:
    return ", ".join(f"{column} string" for column in columns)


FILES_SCHEMA = "file_path string, modified_at timestamp, content binary"
_SNAPSHOT_SCHEMA = (
    f"file_month int, {_text(layouts.PACKAGE_CODES)}, p_amount {AMOUNT_TYPE}"
)

SCHEMAS = {
    "ledger_lines": f"source_file string, row_idx bigint, received_at timestamp, {_text(layouts.LEDGER.columns)}",
    "package_lines": _SNAPSHOT_SCHEMA,
    "package_resubmissions": f"submission_id bigint, submitted_at timestamp, {_SNAPSHOT_SCHEMA}",
    "scope_rows": f"file_month int, row_idx bigint, {_text(layouts.SCOPE.columns)}",
    "account_map": _text(layouts.ACCOUNT_MAP.columns),
    "scope_aliases": "scope_name string, scope_code string",
    "exchange_rates": f"rate_id bigint, currency string, rate_month date, average_rate {RATE_TYPE}, closing_rate {RATE_TYPE}",
    "package_files": FILES_SCHEMA,
    "scope_workbooks": FILES_SCHEMA,
    "ledger_workbooks": FILES_SCHEMA,
    "staged_files": FILES_SCHEMA,
    "map_files": FILES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema.

    The schema is not passed to the reader, which would silently fill missing columns with nulls.
    """
    return conform_to_schema(spark.read.parquet(table_path(data_dir, name)), name)


def create_alias_table(spark: SparkSession, aliases: Mapping[str, str]) -> DataFrame:
    """Build the ``scope_aliases`` input from a mapping of scope names to the codes used in reports."""
    columns = {"scope_name": list(aliases), "scope_code": list(aliases.values())}
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.string()) for name, values in columns.items()}
        )
    )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast a DataFrame to an input table's schema, so that numeric codes are compared as strings.

    Missing optional ledger columns default to the empty string, as for file inputs. Extra columns are preserved.
    """
    defaults = {**dict.fromkeys(layouts.LEDGER.optional, ""), "received_at": None}
    actual_types = {field.name: field.dataType for field in df.schema}
    mismatched_fields = [
        field
        for field in StructType.fromDDL(SCHEMAS[name])
        if actual_types.get(field.name) != field.dataType
    ]
    missing_columns = [
        field.name
        for field in mismatched_fields
        if field.name not in actual_types and field.name not in defaults
    ]
    if missing_columns:
        raise MissingColumnsError(f"{name} lacks {', '.join(missing_columns)}")

    def get_column_or_default(column: str) -> Column:
        return F.col(column) if column in actual_types else F.lit(defaults[column])

    return df.withColumns(
        {
            field.name: get_column_or_default(field.name).cast(field.dataType)
            for field in mismatched_fields
        }
    )
