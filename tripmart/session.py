"""SparkSession setup for the CLI, and utilities that work with any session."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.storage.files import FileStore

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

# A trip takes about 20 bytes in Parquet and ten times that during deduplication.
INPUT_BYTES_PER_PARTITION = 64 << 20
MAX_SHUFFLE_PARTITIONS = 200_000

# About 800,000 trips, which a task can merge in a few hundred megabytes of memory.
TRIP_BYTES_PER_TASK = 16 << 20

# Spark's default limit is 64 MB, and each task holds several copies of a batch off-heap.
ARROW_BATCH_BYTES = 2 << 20

# Must be set before Spark starts. Neither these nor `TUNING_SETTINGS` affect results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates a few hundred classes, which every month or batch reuses.
    # Cache the compiled classes and share them with each streaming query's cloned session.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
_OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
TUNING_SETTINGS = {
    # Trip data compresses 10x, so keep splits small and spread even small files across tasks.
    "spark.sql.files.maxPartitionBytes": str(INPUT_BYTES_PER_PARTITION),
    "spark.sql.files.openCostInBytes": "1m",
    # A task writes to only a few output partitions, so it can skip the sort by partition key.
    _OPEN_WRITERS: "16",
    # Listing a few dozen partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a tuned session; `settings` override the project defaults."""
    builder = SparkSession.builder.appName("tripmart")
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_default_settings(spark, TUNING_SETTINGS)
    return spark


def build_session_for_folder(folder: str) -> SparkSession:
    """Return a tuned session with shuffle partitions sized for the data in `folder`."""
    spark = build_session()
    return tune_shuffle_partitions(spark, FileStore(spark, folder).size(folder))


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Set the shuffle partition count from the input size, unless it was set at startup."""
    num_partitions = shuffle_partitions(
        input_bytes, spark.sparkContext.defaultParallelism
    )
    apply_default_settings(spark, {"spark.sql.shuffle.partitions": num_partitions})
    return spark


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> None:
    """Apply each setting that was not explicitly configured at Spark startup."""
    startup_conf = spark.sparkContext.getConf()
    for name, value in settings.items():
        if not startup_conf.contains(name):
            spark.conf.set(name, value)


def limit_task_size(spark: SparkSession, input_bytes: int) -> None:
    """Cap the input size per task so that larger inputs produce more tasks.

    A deduplication task holds all its trips in memory, on both sides of the shuffle. Evaluation is
    lazy, so the settings persist on the session. Settings that already give smaller tasks are kept.
    """
    task_bytes = max(
        TRIP_BYTES_PER_TASK, math.ceil(input_bytes / MAX_SHUFFLE_PARTITIONS)
    )
    _cap_size_setting(spark, "spark.sql.files.maxPartitionBytes", task_bytes)
    # Lower the open cost too, or a handful of tiny files would fill a task.
    _cap_size_setting(spark, "spark.sql.files.openCostInBytes", task_bytes // 16)
    num_partitions = math.ceil(input_bytes / task_bytes)
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers for the rest of the session."""
    _cap_size_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES
    )


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write partitioned Parquet, using concurrent output writers to avoid a sort.

    By default Spark first sorts each task's rows by partition key in memory. Concurrent writers
    are enabled on the session unless it already has a value for that setting.
    """
    spark = df.sparkSession
    if partition_by and spark.conf.get(_OPEN_WRITERS, None) is None:
        spark.conf.set(_OPEN_WRITERS, TUNING_SETTINGS[_OPEN_WRITERS])
    df.write.partitionBy(*partition_by).parquet(path)


def shuffle_partitions(input_bytes: int, cores: int) -> int:
    """Return a partition count that uses every core and keeps partitions under 1 GB in memory.

    The count is capped: above about 12 TB, tracking more partitions costs more than spilling.
    """
    required_partitions = math.ceil(input_bytes / INPUT_BYTES_PER_PARTITION)
    return max(cores, min(required_partitions, MAX_SHUFFLE_PARTITIONS))


def in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group and scheduler pool, so they are cancelled with it.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], columns: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size."""
    schema = StructType.fromDDL(columns)
    table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    )
    return spark.createDataFrame(table, schema)


def _cap_size_setting(spark: SparkSession, name: str, max_bytes: int) -> None:
    """Lower a byte-size session setting to `max_bytes` if it exceeds that limit."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    if java_utils.byteStringAsBytes(spark.conf.get(name)) > max_bytes:
        spark.conf.set(name, max_bytes)
