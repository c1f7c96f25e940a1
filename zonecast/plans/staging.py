"""Materialise intermediate results so that they are computed once and survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from zonecast.sources import files

# Dictionary encoding can compress a table 1000x, against about 20x at most for Snappy alone.
# Disabling it lets a staged table's size on disk bound its memory footprint, and speeds up writes.
_STAGING_WRITE_OPTIONS = {
    "compression": "snappy",
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_releases", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="zonecast-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder below `spark.checkpoint.dir` that lasts as long as the application."""
    prefix = f"{_get_checkpoint_dir(spark)}/zonecast-{label}"
    folder, cleanup = files.create_temp_folder(spark, prefix)
    if stack := _cleanup_stack.get():
        stack.callback(cleanup)
    return folder


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch folders created within this context on exit.

    This prevents streams and merges from accumulating folders across batches. DataFrames staged
    inside the context can't be read after it exits.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action within this context.

    Otherwise shuffle files remain until garbage collection and accumulate across staged steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stage_at(rows: DataFrame, folder: str, **write_options) -> DataFrame:
    """Write the rows as Parquet to an empty scratch folder and read them back."""
    rows.write.mode("append").options(
        **_STAGING_WRITE_OPTIONS, **write_options
    ).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def stage(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet to truncate its lineage.

    Unlike a checkpoint, this supports column pruning and gives the optimiser an accurate size.
    """
    return stage_at(rows, create_scratch_folder(rows.sparkSession, "stage"))


def with_columns_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, without re-evaluating expensive expressions in later filters.

    Catalyst pushes a filter below a projection by inlining the expressions, which evaluates them
    twice. Wrapping them in a single-row generator blocks this predicate pushdown.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = (
        quote_identifier(name) for name in rows.columns if name not in columns
    )
    return rows.select(*passthrough_cols, inline(array(values)))


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that Spark treats special characters in headers literally."""
    return "`" + name.replace("`", "``") + "`"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small stages don't leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
        return [future.result() for future in futures]
