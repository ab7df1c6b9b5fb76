"""Scratch storage in the cluster's shared folder, which survives executor loss."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Sequence
from contextlib import ExitStack, suppress
from functools import cache

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tripmart.storage.files import FileStore

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Results are read lazily, so their folders must be kept until the process exits.
_process_exit_stack = ExitStack()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, falling back to a temp folder in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _create_local_temp_folder()


def create_scratch_folder(
    spark: SparkSession, scope: ExitStack = _process_exit_stack
) -> str:
    """Create an empty folder that is deleted when `scope` closes (at process exit by default)."""
    base_dir = get_shared_folder(spark)
    return scope.enter_context(
        FileStore(spark, base_dir).temporary_folder(f"{base_dir}/tripmart-")
    )


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a new scratch folder."""
    return out_dir.rstrip("/") if out_dir else create_scratch_folder(spark)


def materialize(
    frame: DataFrame,
    partition_by: Sequence[str] = (),
    scope: ExitStack = _process_exit_stack,
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to truncate its lineage.

    The result is readable until `scope` closes. Unlike a cache, it survives executor loss. Unlike
    a checkpoint, it supports column pruning and has accurate size statistics, which Spark uses to
    plan broadcast joins.
    """
    spark = frame.sparkSession
    folder = f"{create_scratch_folder(spark, scope)}/rows"
    frame.write.partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


@cache
def _create_local_temp_folder() -> str:
    folder = _process_exit_stack.enter_context(
        tempfile.TemporaryDirectory(prefix="tripmart-")
    )
    return f"file:{folder}"


@atexit.register
def _cleanup_scratch_folders() -> None:
    # The JVM may have shut down already, leaving the file system unreachable.
    with suppress(Py4JError, OSError):
        _process_exit_stack.close()
