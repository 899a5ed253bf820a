"""Write releases in chunks from a table of raw records with columns `file_name`, `record_no` and `record_text`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

MIN_CHUNK_RECORDS = 2_000
MAX_PIECE_RECORDS = 400_000


def land_records(
    inbox: DataFrame,
    folder: str,
    piece_records: int | None = None,
    line_break: str = "\n",
) -> None:
    """Write each inbox file to a new directory as CSV chunks, repeating the header in every chunk.

    Chunks are distributed across tasks, so a file of any size can be written and later read in parallel. If
    `piece_records` is omitted, the chunk size targets one chunk per core, clamped to avoid very small or large files.
    """
    if piece_records is None:
        records_per_core = (
            inbox.count() // inbox.sparkSession.sparkContext.defaultParallelism
        )
        piece_records = min(max(records_per_core, MIN_CHUNK_RECORDS), MAX_PIECE_RECORDS)
    chunk_id = floor(inbox.record_no / piece_records)
    records = inbox.select(
        inbox.file_name.alias("release_file"),
        chunk_id.alias("piece"),
        "record_no",
        "record_text",
    )
    headerless_chunks = (
        records.filter(col("piece") > 0).select("release_file", "piece").distinct()
    )
    repeated_headers = (
        records.filter(col("record_no") == 0)
        .drop("piece")
        .join(headerless_chunks, "release_file")
    )
    partitioned_records = records.unionByName(repeated_headers).repartition(
        "release_file", "piece"
    )
    sorted_records = partitioned_records.sortWithinPartitions(
        "release_file", "piece", "record_no"
    ).drop("record_no")
    writer = sorted_records.write.partitionBy("release_file", "piece").option(
        "maxRecordsPerFile", 0
    )
    writer.text(folder, compression="none", lineSep=line_break)
