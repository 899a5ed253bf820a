"""Backfill a streaming job by replaying historical data in batches.

Documents are hash-partitioned into batches, since no job depends on their order. The job is restarted after each
batch and resumes from its checkpoint.
"""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from ballast.operators.concurrency import run_concurrently
from ballast.sources import files
from ballast.sources.pieces import land_records
from ballast.sources.scratch import new_scratch_path
from ballast.sources.tables import write_parquet
from ballast.streaming import catch_up
from ballast.streaming.returns import watch_returns

NUM_DELIVERIES = 3


def replay_releases(
    raw_df: DataFrame,
    build_job: Callable[[str], DataStreamWriter],
    num_batches: int = NUM_DELIVERIES,
) -> None:
    """Replay a table of raw records as CSV files. `build_job` receives the path of the watched folder."""
    for folder in _deliver(raw_df, "file_name", land_records, num_batches):
        catch_up(build_job(folder))


def replay_returns(
    filings_df: DataFrame,
    build_job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = NUM_DELIVERIES,
) -> None:
    """Replay typed returns as Parquet files. `build_job` receives a streaming DataFrame that reads them."""
    for folder in _deliver(filings_df, "source_file", write_parquet, num_batches):
        catch_up(build_job(watch_returns(filings_df.sparkSession, folder)))


def _deliver(
    history_df: DataFrame,
    key_column: str,
    write_batch: Callable[[DataFrame, str], None],
    num_batches: int,
) -> Iterator[str]:
    """Stage all batches, then move each complete batch into the watched folder and yield that folder's path."""
    spark = history_df.sparkSession
    staging_dir = new_scratch_path(spark, "replay")
    batch_index = pmod(xxhash64(key_column), lit(num_batches))
    batch_names = [f"delivery-{i}" for i in range(num_batches)]
    run_concurrently(
        spark,
        *(
            partial(
                write_batch,
                history_df.filter(batch_index == i),
                f"{staging_dir}/{name}",
            )
            for i, name in enumerate(batch_names)
        ),
    )
    for name in batch_names:
        files.move(spark, f"{staging_dir}/{name}", f"{staging_dir}/watched/{name}")
        yield f"{staging_dir}/watched"
