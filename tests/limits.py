"""Lower the library's size thresholds so that small test inputs exercise the large-scale code paths."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from ballast.session import BROADCAST_ROWS_KEY, TASK_ROWS_KEY


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, int | bool]) -> Iterator[None]:
    """Temporarily set Spark config values. On exit they revert to their defaults, not to their previous values."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def tight_limits(
    spark: SparkSession, task_rows: int, broadcast_rows: int = 0
) -> AbstractContextManager[None]:
    """Split groups larger than `task_rows`, cap broadcasts at `broadcast_rows`, and disable partition coalescing."""
    values = {
        TASK_ROWS_KEY: task_rows,
        BROADCAST_ROWS_KEY: broadcast_rows,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    return settings(spark, values)
