"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
import threading
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ballast.sources import files
from ballast.sources.tables import write_parquet

CHECKPOINT_DIR = "spark.checkpoint.dir"

_setup_lock = threading.RLock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    with _setup_lock:
        folder = (
            spark.conf.get(CHECKPOINT_DIR, None)
            or spark.sparkContext.getCheckpointDir()
        )
        if folder:
            return folder
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(
            files.create_temporary_folder(spark, f"file:{tempfile.gettempdir()}")
        )
        return spark.sparkContext.getCheckpointDir()


@cache
def _get_application_folder(shared: str) -> str:
    return files.create_temporary_folder(SparkSession.active(), shared)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in shared storage, valid until the application ends."""
    with _setup_lock:
        return f"{_get_application_folder(get_shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back, so that later passes are cheap column-pruned scans."""
    path = path or new_scratch_path(df.sparkSession, "rows")
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitions and order. Cheaper than `materialize` for full scans."""
    spark = df.sparkSession
    with _setup_lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()
