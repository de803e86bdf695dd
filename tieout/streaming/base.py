"""Base class and shared helpers for streaming jobs."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tieout.session import with_defaults
from tieout.sources.tables import conform_to_schema, table_path
from tieout.storage.outputs import OutputFolder
from tieout.storage.scratch import scratch_scope
from tieout.storage.sizes import (
    file_count,
    repartition_small_table,
    estimate_source_bytes,
)

_BYTES_PER_REPLAYED_FILE = 512 << 10

_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """Base class for jobs that read a streaming source and write checkpoints and results to a folder."""

    # Source columns required by the job.
    reads: Sequence[str] = ("*",)

    def __init__(self, source: DataFrame, folder: str):
        self.spark = source.sparkSession
        self.source = source
        self.folder = folder

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's configured stream writers, keyed by query name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start or resume the queries with a trigger such as ``processingTime="5 minutes"``.

        Defaults to the RocksDB state store and one shuffle partition per core, unless the session overrides them.
        """
        writers = self.writers()
        shuffle_config = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        with with_defaults(self.spark, _ROCKSDB_STATE_STORE_CONFIG | shuffle_config):
            return [
                writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in writers.items()
            ]

    def catch_up(self) -> DataFrame:
        """Process all available data in micro-batches, then stop and return the result."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


def for_each_batch(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, str], object]
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch`` with each micro-batch and a name that is stable across retries."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, f"stream batch {batch_id}")

    return stream_df.writeStream.foreachBatch(process_batch)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    folder: str,
    columns: Sequence[str] = ("*",),
    num_batches: int = 3,
) -> DataFrame:
    """Replay the selected columns of an input table as a stream of micro-batches to backfill a job.

    Micro-batches consist of whole files. A table with too few files is first split into more files under
    ``folder``, and later runs reuse that copy.
    """
    path = table_path(data_dir, name)
    source_df = spark.read.parquet(path)
    if file_count(source_df) >= max(num_batches, 2):
        return conform_to_schema(
            _read_parquet_stream(source_df, path, num_batches), name
        ).select(*columns)

    landing = OutputFolder(spark, f"{folder}/landing")
    df = conform_to_schema(source_df, name).select(*columns)
    if not landing.holds(name):
        tasks_per_batch = math.ceil(
            estimate_source_bytes(source_df) / num_batches / _BYTES_PER_REPLAYED_FILE
        )
        num_files = num_batches * max(
            1, min(tasks_per_batch, spark.sparkContext.defaultParallelism)
        )
        landing.publish_table(
            name,
            repartition_small_table(df),
            maxRecordsPerFile=math.ceil(source_df.count() / num_files),
        )
    return _read_parquet_stream(
        spark.read.schema(df.schema).parquet(landing.path(name)),
        landing.path(name),
        num_batches,
    )


def _read_parquet_stream(df: DataFrame, path: str, num_batches: int) -> DataFrame:
    files_per_batch = max(1, math.ceil(file_count(df) / num_batches))
    reader = df.sparkSession.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(df.schema).parquet(path)
