"""Helpers for configuring a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# A basket row takes about 9 bytes on disk and roughly 15 times that during aggregation. With
# Spark's default partition sizes of 128 and 64 MB, a single task would need gigabytes of memory.
PARTITION_SIZE_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# Input bytes per initial shuffle partition. Adaptive query execution (AQE) coalesces small
# partitions, but never splits large ones for an aggregation.
INPUT_BYTES_PER_PARTITION = 4 * 2**20
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = (
        SparkSession.builder.appName("tillwise")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Capturing a call site for every column costs more than building the wide feature plans.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Folds and trials repeat the same wide stages, so cache their code to avoid slow recompiles.
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_default_partition_sizes(spark: SparkSession) -> None:
    """Set partition sizes that keep tasks small as data grows, unless already configured."""
    for key, size in PARTITION_SIZE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)


def scale_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase the initial shuffle partition count to fit the input size; never decrease it."""
    required_partitions = ceil(input_bytes / INPUT_BYTES_PER_PARTITION)
    if required_partitions > shuffle_width(spark):
        spark.conf.set(INITIAL_PARTITIONS_KEY, required_partitions)


def shuffle_width(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and AQE's initial count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions,
        int(spark.conf.get(INITIAL_PARTITIONS_KEY, None) or shuffle_partitions),
    )


def run_in_parallel(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run `job` for each item in a thread pool, so concurrent jobs can use otherwise idle cores.

    Results are returned in input order. Each job inherits the caller's job group and
    scheduler pool.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
