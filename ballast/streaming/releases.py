"""Ingest release files exactly once as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ballast.sources import releases
from ballast.sources.warehouse import Warehouse
from ballast.streaming import file_stream

LOADED_RECORDS = "loaded_records"
FILES_PER_BATCH = 10_000


def load_releases(
    warehouse: Warehouse,
    folder: str,
    pattern: str = releases.RELEASE_PATTERN,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataStreamWriter:
    """Watch a folder and append the records of each new release, both accepted and quarantined.

    The stream contains only the file listing, because each file's columns must be mapped by its own header. Each
    micro-batch is committed with its batch ID, so a batch replayed after a failure is detected and skipped.
    """

    def append_batch(listing_df: DataFrame, batch_id: int) -> None:
        releases.check_no_hidden_releases(warehouse.spark, folder, pattern)
        new_files = releases.find_matching_files(listing_df, pattern)
        latest = warehouse.latest(LOADED_RECORDS)
        if new_files and (latest is None or latest.facts["batch_id"] != batch_id):
            warehouse.append(
                LOADED_RECORDS,
                releases.read_records(warehouse.spark, new_files),
                batch_id=batch_id,
            )

    releases.check_no_hidden_releases(warehouse.spark, folder, pattern)
    reader = file_stream(warehouse.spark).option("maxFilesPerTrigger", files_per_batch)
    writer = releases.list_folder(reader, folder).writeStream.foreachBatch(append_batch)
    return writer.option("checkpointLocation", warehouse.progress(LOADED_RECORDS))


def loaded_records(warehouse: Warehouse) -> DataFrame:
    """Read all records ingested so far.

    Use `releases.get_accepted_returns` and `releases.get_quarantined_records` to filter them by outcome.
    """
    return warehouse.read(LOADED_RECORDS)
