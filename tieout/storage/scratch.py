"""Scratch storage that is shared by all executors and survives executor loss."""

import re
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tieout.storage.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under ``spark.checkpoint.dir`` that is deleted when the scope or the application exits."""
    return Folder(spark, _shared_root(spark)).make_temporary(
        f"tieout-{purpose}", until=_scope.get()
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the ``with`` block when it exits."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    Unlike a cache, the table survives executor loss, truncates the lineage, allows column pruning
    for every reader and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def frees_scratch[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to materialize its result and clean up its intermediate scratch tables."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_scope = _scope.get()
        with scratch_scope():
            result_df = job(*args, **kwargs)
            _scope.set(outer_scope)
            return materialize(result_df, "result")

    return wrapper


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    # In local mode, Spark's own scratch directory is shared by all tasks.
    local_dirs = spark.conf.get(
        "spark.local.dir", None
    ) or spark._jvm.System.getProperty("java.io.tmpdir")
    return f"file:{Path(local_dirs.split(',')[0]).absolute()}"
