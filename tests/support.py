"""Helpers shared by the tests."""

from collections import Counter
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa

from tieout.operators.skew import ROWS_PER_TASK_SETTING

# Spark settings that force every operator onto its code path for large, skewed data.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_TASK_SETTING: "3",
}


@contextmanager
def spark_conf(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(sql: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run a SQL query in DuckDB over the Parquet tables in a directory, with optional table overrides."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name, table in overrides.items():
            conn.register(name, table)
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql and path.stem not in overrides:
                conn.read_parquet(str(path)).create_view(path.stem)
        return pa.table(conn.sql(sql))


def row_multiset(table: pa.Table) -> Counter:
    """Return a table's rows as a multiset, with floats rounded to nine significant digits for comparison."""

    def normalize(value):
        if isinstance(value, list):
            return tuple(value)
        return float(f"{value:.9g}") if isinstance(value, float) else value

    return Counter(
        zip(
            *(
                [normalize(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, counting duplicates and ignoring row order. Accepts DataFrames or Arrow tables."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_rows = row_multiset(actual)
    expected_rows = row_multiset(expected)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows such as {list(unexpected)[:3]}, "
        f"{missing.total()} missing such as {list(missing)[:3]}"
    )


def sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect the given columns of a DataFrame (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    """Recursively read all files in a folder and return their contents keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def failing_once(owner: type, method: str, after_calls: int = 0):
    """Patch a method to raise SimulatedCrash right after `after_calls` successful calls, or without running if 0."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        result = original(*args, **kwargs) if after_calls else None
        if next(call_counter) >= after_calls:
            raise SimulatedCrash
        return result

    with patch.object(owner, method, inject_failure):
        yield
