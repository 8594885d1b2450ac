"""Scratch space for intermediate results on the cluster's shared storage."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from meterledger.session import is_local_mode
from meterledger.sources.files import NewFolder, append_files

_SCRATCH_PREFIX = "meterledger-"

# Cleanup stack of the current thread's innermost :func:`temporary_results` context.
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("block", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lives as long as the application."""
    folder = NewFolder(spark, _get_checkpoint_dir(spark), _SCRATCH_PREFIX)
    folder.discard_on_exit()
    return folder.path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Like :func:`create_scratch_folder`, but delete the directory when the context exits."""
    folder = NewFolder(spark, _get_checkpoint_dir(spark), _SCRATCH_PREFIX)
    try:
        yield folder.path
    finally:
        folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    The result is computed only once, survives executor loss, and gives the optimizer its actual
    size instead of an estimate. Unlike an aggregate, it also gets a new shuffle when joined, which
    adaptive query execution needs in order to split a skewed key on the other side.

    The files are deleted when the enclosing :func:`temporary_results` context exits or, if there
    is none, when the application exits.
    """
    return _materialize_to_parquet(rows, _cleanup_stack.get())


@contextmanager
def temporary_results() -> Iterator[None]:
    """Delete everything materialized within this context on exit."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediates it materialized."""
    outer_stack = _cleanup_stack.get()
    with temporary_results():
        return _materialize_to_parquet(build_df(), outer_stack)


def _materialize_to_parquet(rows: DataFrame, stack: ExitStack | None) -> DataFrame:
    spark = rows.sparkSession
    path = (
        create_scratch_folder(spark)
        if stack is None
        else stack.enter_context(temporary_folder(spark))
    )
    append_files(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise ValueError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
