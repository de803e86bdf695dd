"""A merge-on-read Parquet table with atomic commits whose cost is proportional to the data changed.

Overwriting files in place is not crash-safe, and would rewrite a whole month partition for one changed key.
Instead, every change is written as a new layer: the added rows, plus tombstones for the keys whose earlier
rows it deletes. A small numbered commit file lists the layers, and readers filter out the deleted rows.

    <table>/data/<id>/table_month=3/part-*.parquet
    <table>/data/<id>/retired/part-*.parquet
    <table>/commits/0000000007.json

Files are sorted by a hash of the key, so a lookup of a few keys can use Parquet page statistics to skip
almost all data. When there are too many layers, the newest are compacted until their size exceeds that of
the preceding layer, so a row is rewritten about once each time the table doubles in size.

Files are never modified or deleted, so a DataFrame read before a commit remains valid after it.
Concurrent writers are not supported.
"""

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.operators.skew import lookup_join
from tieout.session import with_splits_up_to
from tieout.settings import MONTHS
from tieout.storage.folders import Folder
from tieout.storage.sizes import HELD_BYTES_PER_TASK

# Rows without a month from 1 to 12 are stored in partition 0.
ALL_MONTHS = (0, *MONTHS)
MAX_LAYERS = 12

_PARTITION = "table_month"
_RETIRED = "retired"
_PLACE = "table_place"
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2_000}

# A lookup of more leading key values than this would read most pages anyway, so it falls back to a full scan.
_MAX_RANGES = 128


class Layer(NamedTuple):
    """Metadata for one data folder: its active month partitions, whether it has tombstones, and its size in bytes."""

    name: str
    months: Sequence[int]
    retires: bool
    size: int


class StagedLayer(NamedTuple):
    """A layer that is written but not committed."""

    schema: StructType
    layer: Layer


class StoredTable:
    """A table partitioned by month number: by default the month of ``pe``, regardless of year.

    Args:
        key: SQL expressions used to look up and delete rows; values need not be unique. The first should have
            low cardinality within a batch, such as the unit. The key is fixed when the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        month: Column | None = None,
        key: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        month = F.month("pe") if month is None else month
        self._month = F.when(month.between(1, 12), month).otherwise(0)
        self._key = self._latest().get("key", list(key))

    def exists(self) -> bool:
        return self._folder.exists(_get_commit_path(1))

    def has_batch(self, batch: str) -> bool:
        return batch == self._latest()["batch"] or self._folder.exists(
            _get_batch_marker_path(batch)
        )

    def key(self) -> Column:
        """Return the row key as a single struct, which makes comparisons null-safe."""
        if not self._key:
            raise ValueError(f"the table at {self._folder.uri} has no key")
        return F.struct(
            *(F.expr(expr).alias(f"part_{i}") for i, expr in enumerate(self._key))
        ).alias("_table_key")

    def read(self, months: Iterable[int] = ALL_MONTHS) -> DataFrame:
        """Read the given month partitions from the latest snapshot of the table."""
        return self._resolved(*self._contents(), months)

    def read_staged(self, staged: StagedLayer) -> DataFrame:
        return self._resolved(staged.schema, [staged.layer], ALL_MONTHS)

    def near(
        self,
        df: DataFrame,
        months: Iterable[int] = ALL_MONTHS,
        parts: int | None = None,
    ) -> DataFrame:
        """Return a superset of the ``matching`` rows by filtering on sort key ranges instead of joining to ``df``."""
        key_prefix = self._key[:parts]
        sort_key = _build_sort_key(key_prefix)
        ranges = (
            df.groupBy(F.shiftright(sort_key, 32))
            .agg(F.min(sort_key), F.max(sort_key))
            .take(_MAX_RANGES + 1)
        )
        if len(key_prefix) < len(self._key):
            ranges = [
                (leading_hash, leading_hash << 32, (leading_hash + 1 << 32) - 1)
                for leading_hash, _, _ in ranges
            ]
        predicate = (
            " OR ".join(
                f"{_PLACE} >= {low} AND {_PLACE} <= {high}" for _, low, high in ranges
            )
            or "false"
        )
        return self._resolved(
            *self._contents(),
            months,
            predicate if len(ranges) <= _MAX_RANGES else "true",
        )

    def matching(
        self,
        df: DataFrame,
        months: Iterable[int] = ALL_MONTHS,
        parts: int | None = None,
    ) -> DataFrame:
        """Return the stored rows that match a row of ``df`` on the full key, or on its first ``parts`` expressions."""
        key_prefix = self._key[:parts]
        candidates_df = self.near(df, months, parts)
        join_key = F.struct(
            *(F.expr(expr).alias(f"part_{i}") for i, expr in enumerate(key_prefix))
        ).alias("_sought")
        return lookup_join(
            candidates_df.select("*", join_key),
            df.select(join_key),
            ["_sought"],
            "left_semi",
        ).drop("_sought")

    def months_of(self, df: DataFrame) -> list[int]:
        """Return the month partitions that the rows of ``df`` belong to."""
        return sorted(row[0] for row in df.select(self._month).distinct().collect())

    def start_with(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist."""
        if not self.exists():
            self.append(df)

    def start_empty(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.commit(StagedLayer(schema, Layer("", (), False, 0)))

    def append(
        self, df: DataFrame, batch: str | None = None, retiring: DataFrame | None = None
    ) -> None:
        """Append ``df``, deleting any existing rows whose ``key()`` is in the single column of ``retiring``."""
        self.commit(self.stage(df, retiring), batch=batch)

    def replace(
        self,
        df: DataFrame,
        months: Iterable[int] = ALL_MONTHS,
        batch: str | None = None,
    ) -> None:
        """Drop the given month partitions and append ``df``. Files in other partitions are unchanged."""
        self.commit(self.stage(df), replacing=months, batch=batch)

    def merge(
        self,
        changes_df: DataFrame,
        delete_if: Column | None = None,
        batch: str | None = None,
    ) -> None:
        """Upsert and delete rows by key without reading existing data."""
        self.append(
            changes_df if delete_if is None else changes_df.filter(~delete_if),
            batch,
            changes_df.select(self.key()),
        )

    def stage(self, df: DataFrame, retiring: DataFrame | None = None) -> StagedLayer:
        """Write a layer. It is not visible to readers until it is committed."""
        layer_dir = f"data/{uuid.uuid4().hex}"
        keyed_df = df.withColumns(
            {_PARTITION: self._month, _PLACE: _build_sort_key(self._key)}
        )
        writer = keyed_df.sortWithinPartitions(_PARTITION, _PLACE).write.options(
            **_SMALL_PAGE_OPTIONS
        )
        # Each task sorts its whole input split, so small splits bound memory use without a shuffle.
        with with_splits_up_to(df.sparkSession, HELD_BYTES_PER_TASK):
            writer.partitionBy(_PARTITION).parquet(self._folder.path(layer_dir))
        months = [
            int(entry.partition("=")[2])
            for entry in self._folder.names(layer_dir)
            if entry.startswith(_PARTITION)
        ]
        if retiring is not None:
            tombstones_df = retiring.toDF("_table_key").distinct()
            tombstones_df = tombstones_df.withColumn(
                _PLACE,
                _build_sort_key(
                    [f"_table_key.part_{i}" for i in range(len(self._key))]
                ),
            )
            writer = tombstones_df.sortWithinPartitions(_PLACE).write.options(
                **_SMALL_PAGE_OPTIONS
            )
            writer.parquet(self._folder.path(f"{layer_dir}/{_RETIRED}"))
        return StagedLayer(
            df.schema,
            Layer(
                layer_dir, months, retiring is not None, self._folder.size(layer_dir)
            ),
        )

    def commit(
        self,
        staged: StagedLayer,
        replacing: Iterable[int] = (),
        batch: str | None = None,
    ) -> None:
        """Commit a staged layer to the table, together with the ID of its source batch."""
        latest_commit, replacing = self._latest(), set(replacing)
        retained_layers = _get_active_layers(
            Layer(name, sorted(set(months) - replacing), *rest)
            for name, months, *rest in latest_commit["layers"]
        )
        if (
            retained_layers
            and StructType.fromJson(latest_commit["schema"]).simpleString()
            != staged.schema.simpleString()
        ):
            raise ValueError(
                f"the rows do not have the columns of the table at {self._folder.uri}"
            )
        layers = self._compacted(
            staged.schema, _get_active_layers([*retained_layers, staged.layer])
        )

        # A commit records only its own batch ID. The next one writes a marker for it, avoiding an unbounded list of IDs.
        if latest_commit["batch"] is not None and not self._folder.exists(
            _get_batch_marker_path(latest_commit["batch"])
        ):
            self._folder.write_text(
                _get_batch_marker_path(latest_commit["batch"]), latest_commit["batch"]
            )
        number = latest_commit["number"] + 1
        temp_name = f"_{uuid.uuid4().hex}.json"
        table_metadata = {
            "key": self._key,
            "schema": staged.schema.jsonValue(),
            "layers": layers,
        }
        commit_record = {"number": number, "batch": batch, **table_metadata}
        self._folder.write_text(temp_name, json.dumps(commit_record))
        self._folder.rename(temp_name, _get_commit_path(number))

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted data folders. They are safe to delete while no job is using the table."""
        layers = self._contents()[1]
        referenced_dirs = {
            f"{layer.name}/{_PARTITION}={month}"
            for layer in layers
            for month in layer.months
        }
        referenced_dirs |= {
            f"{layer.name}/{_RETIRED}" for layer in layers if layer.retires
        }
        layer_dirs = (f"data/{name}" for name in self._folder.names("data"))
        entries = (
            (layer_dir, entry)
            for layer_dir in layer_dirs
            for entry in self._folder.names(layer_dir)
        )
        existing_dirs = (
            f"{layer_dir}/{entry}"
            for layer_dir, entry in entries
            if entry.startswith((_PARTITION, _RETIRED))
        )
        return [
            self._folder.path(name)
            for name in existing_dirs
            if name not in referenced_dirs
        ]

    def _resolved(
        self,
        schema: StructType,
        layers: Sequence[Layer],
        months: Iterable[int],
        predicate: str = "true",
    ) -> DataFrame:
        """Read consecutive layers, excluding rows deleted by a tombstone in a later one."""
        months = set(months)
        empty_df = self._spark.range(0).select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        data_dfs, tombstone_dfs = [], []
        for layer_idx, layer in enumerate(layers):
            if layer.retires and data_dfs:
                deleted_keys_df = self._scan(
                    empty_df.select(self.key()).schema,
                    [f"{layer.name}/{_RETIRED}"],
                    predicate,
                )
                tombstone_dfs.append(
                    deleted_keys_df.withColumn("_layer", F.lit(layer_idx))
                )
            if partition_dirs := [
                f"{layer.name}/{_PARTITION}={month}"
                for month in months.intersection(layer.months)
            ]:
                data_dfs.append(
                    self._scan(schema, partition_dirs, predicate).withColumn(
                        "_layer", F.lit(layer_idx)
                    )
                )
        if not tombstone_dfs:
            return reduce(DataFrame.union, data_dfs or [empty_df]).select(*schema.names)
        latest_tombstones_df = (
            reduce(DataFrame.union, tombstone_dfs)
            .groupBy("_table_key")
            .agg(F.max("_layer").alias("_retired_by"))
        )
        joined_df = lookup_join(
            reduce(DataFrame.union, data_dfs).select("*", self.key()),
            latest_tombstones_df,
            ["_table_key"],
        )
        return joined_df.filter(
            F.col("_layer") >= F.coalesce("_retired_by", F.lit(0))
        ).select(*schema.names)

    def _scan(
        self, schema: StructType, dirs: Iterable[str], predicate: str
    ) -> DataFrame:
        reader = self._spark.read.schema(StructType(list(schema)).add(_PLACE, "long"))
        return (
            reader.parquet(*map(self._folder.path, dirs)).filter(predicate).drop(_PLACE)
        )

    def _compacted(self, schema: StructType, layers: list[Layer]) -> list[Layer]:
        if len(layers) <= MAX_LAYERS:
            return layers
        sizes = [layer.size for layer in layers]
        start_idx = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(layers) - 2,
        )
        merged_df = self._resolved(schema, layers[start_idx:], ALL_MONTHS)
        tombstone_dirs = [
            f"{layer.name}/{_RETIRED}"
            for layer in layers[start_idx:]
            if layer.retires and start_idx
        ]
        tombstones_df = (
            self._scan(merged_df.select(self.key()).schema, tombstone_dirs, "true")
            if tombstone_dirs
            else None
        )
        return _get_active_layers(
            [*layers[:start_idx], self.stage(merged_df, tombstones_df).layer]
        )

    def _contents(self) -> tuple[StructType, list[Layer]]:
        latest_commit = self._latest()
        if not latest_commit["number"]:
            raise FileNotFoundError(
                f"no table has been committed at {self._folder.uri}"
            )
        return StructType.fromJson(latest_commit["schema"]), [
            Layer(*layer) for layer in latest_commit["layers"]
        ]

    def _latest(self) -> dict:
        """Return the latest commit. Commit numbers are contiguous, so a binary search avoids a directory listing."""
        upper_bound = 1
        while self._folder.exists(_get_commit_path(upper_bound)):
            upper_bound *= 2
        if upper_bound == 1:
            return {"number": 0, "batch": None, "layers": []}
        first_missing = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self._folder.exists(_get_commit_path(n)),
        )
        return json.loads(self._folder.read_text(_get_commit_path(first_missing - 1)))


def _build_sort_key(key: Sequence[str]) -> Column:
    """Build a sort key that orders rows by a hash of the first key expression, then by a hash of the full key."""
    if not key:
        return F.lit(0).cast("long")
    key_columns = [F.expr(expr) for expr in key]
    return F.shiftleft(F.hash(key_columns[0]).cast("long"), 32) + F.pmod(
        F.xxhash64(*key_columns), F.lit(1 << 32)
    )


def _get_active_layers(layers: Iterable[Layer]) -> list[Layer]:
    """Return the layers that contain rows, or tombstones that can apply to an earlier layer."""
    active_layers = []
    for layer in layers:
        if layer.months or (layer.retires and active_layers):
            active_layers.append(layer)
    return active_layers


def _get_commit_path(number: int) -> str:
    return f"commits/{number:010d}.json"


def _get_batch_marker_path(batch: str) -> str:
    return f"batches/{hashlib.sha256(batch.encode()).hexdigest()}"
