"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "12 ... 34",
    "\0 \U0001f600 ÄÖ İ ǅ",
    "y" * 70_000,
    "ab cd. " * 30_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size",
    "count",
    "score",
    "token",
    "length",
    "start",
    "group",
    "component",
    "label",
    "rank",
    "key",
    "_row",
)


def make_df(spark, schema: dict[str, pa.DataType], rows: Iterable[tuple]):
    """Build a DataFrame from rows, adding columns whose names collide with the operators' internal columns."""
    table = pa.Table.from_struct_array(pa.array(list(rows), pa.struct(schema)))
    for name in CONFLICTING_COLUMNS:
        if name not in schema:
            table = table.append_column(
                name, pa.array(["extra"] * len(table), pa.string())
            )
    return spark.createDataFrame(table).coalesce(3)


def documents(
    spark, texts: Iterable[str | None], ids: Iterable[int | None] | None = None
):
    rows = enumerate(texts) if ids is None else zip(ids, texts)
    return make_df(spark, {"doc_id": pa.int64(), "text": pa.string()}, rows)


def labels(spark, values: Iterable[int | None]):
    return make_df(
        spark, {"doc_id": pa.int64(), "label": pa.int32()}, enumerate(values)
    )


def evaluate_column(spark, column, texts: Iterable[str | None]) -> list:
    """Evaluate a column expression on each text and return the results in input order."""
    return [row[0] for row in documents(spark, texts).select(column).collect()]


def random_words(
    rng: random.Random, count: int, syllables: str = "ka lo mi ra tu ne so vi da pe"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(count)
    ]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}
