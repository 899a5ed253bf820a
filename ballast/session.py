"""Spark session setup, performance settings and configurable size limits.

Only `build_session` and the CLI tune a session. To tune your own session the same way, call `apply_runtime_settings`
and `scale_shuffle_partitions` on it; queries and analyses leave the session configuration unchanged. A rebuild applies
`RUNTIME_SETTINGS` temporarily while it runs.
"""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from ballast.sources import files

TASK_ROWS_KEY = "spark.ballast.taskRows"
BROADCAST_ROWS_KEY = "spark.ballast.broadcastRows"
WHOLE_FILE_BYTES_KEY = "spark.ballast.wholeFileBytes"
DEFAULT_TASK_ROWS = 200_000
DEFAULT_BROADCAST_ROWS = 500_000
DEFAULT_WHOLE_FILE_BYTES = 256 * 2**20

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
INPUT_BYTES_PER_PARTITION = 48 * 2**20

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
RUNTIME_SETTINGS = {
    # Whole-stage codegen over 60 columns produces one huge method, which runs slowly for the ~30 seconds the JVM
    # needs to JIT-compile it. Above this bytecode size, Spark falls back to separate, smaller methods.
    "spark.sql.codegen.hugeMethodLimit": "3000",
    # Inferred null filters would be pushed down below the projections, computing every derived metric twice.
    "spark.sql.constraintPropagation.enabled": "false",
    # Window partitions are known to fit in a single task, so they do not need a spillable buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": str(DEFAULT_TASK_ROWS),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines the cluster."""
    builder = SparkSession.builder.appName("ballast").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_runtime_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    """Apply any `RUNTIME_SETTINGS` not already set on the session. They affect performance only, not results."""
    for key, value in _get_unset_settings(spark).items():
        spark.conf.set(key, value)
    return spark


def temporary_runtime_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies any unset `RUNTIME_SETTINGS` for the duration of the block."""
    return overriding(spark, _get_unset_settings(spark))


def _get_unset_settings(spark: SparkSession) -> dict[str, str]:
    return {
        key: value
        for key, value in RUNTIME_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings for jobs that run inside the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def scale_shuffle_partitions(spark: SparkSession, *input_paths: str) -> None:
    """Increase the initial shuffle partition count based on input size. AQE coalesces any excess partitions."""
    cores = spark.sparkContext.defaultParallelism
    partitions_per_core = sum(
        files.size_in_bytes(spark, path) for path in input_paths
    ) // (INPUT_BYTES_PER_PARTITION * cores)
    target_partitions = partitions_per_core * cores
    if target_partitions > int(
        spark.conf.get(INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(INITIAL_PARTITIONS_KEY, target_partitions)


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that a single task may sort. Larger groups are split across tasks."""
    return int(spark.conf.get(TASK_ROWS_KEY, str(DEFAULT_TASK_ROWS)))


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for a broadcast table. Larger tables use a shuffle join."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, str(DEFAULT_BROADCAST_ROWS)))


def get_max_whole_file_bytes(spark: SparkSession) -> int:
    """Return the maximum release file size that a single task may read. Larger files are split into chunks first."""
    return int(spark.conf.get(WHOLE_FILE_BYTES_KEY, str(DEFAULT_WHOLE_FILE_BYTES)))
