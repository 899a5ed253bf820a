"""Read CSV release files, mapping each file's columns to the filing schema by its own header.

A release is either a single file or a `release_file=<name>` folder of chunks that all repeat the same header.
Fields may contain line breaks, so the files are not splittable by Spark. Large files are therefore split into chunks
before they are read. As usual in Spark, folders whose names start with a dot or an underscore are ignored.
"""

import csv
import io
import logging
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial
from itertools import chain, starmap
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, isnull, when
from pyspark.sql.streaming import DataStreamReader

from ballast.functions import csv_fields
from ballast.operators.concurrency import run_concurrently
from ballast.operators.frames import union_all
from ballast.operators.joins import broadcast_if_small
from ballast.schema import FILING_FIELDS
from ballast.session import get_max_whole_file_bytes
from ballast.sources import files
from ballast.sources.large_files import BrokenQuotingError, split_release
from ballast.sources.scratch import new_scratch_path

RELEASE_PATTERN = "*990*.csv"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"
MAX_HEADER_BYTES = 64 * 1024

_CHUNK_FOLDER_PATTERN = re.compile(r".*/release_file=([^/]*)(?=/)")
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "columnNameOfCorruptRecord": "irregular_record",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReleaseFile:
    """An input file: its path, the URI that Spark reports for its rows, and its size in bytes."""

    path: str
    uri: str
    size: int

    @property
    def release(self) -> str:
        """The name of the release that the file belongs to. Releases in different folders may share a name."""
        folder_match = _CHUNK_FOLDER_PATTERN.match(self.path)
        return (
            unquote(folder_match[1]) if folder_match else self.path.rpartition("/")[2]
        )

    @property
    def origin(self) -> str:
        """The path of the release's file or chunk folder. Only files with the same origin must share a header."""
        folder_match = _CHUNK_FOLDER_PATTERN.match(self.path)
        return folder_match[0] if folder_match else self.path


@dataclass(frozen=True)
class Header:
    """The column names and line separator of a release."""

    names: list[str]
    line_break: str


def list_folder(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Recursively list each file's `path`, `uri` and `length`, as a batch or a stream, without opening any file."""
    listing_df = (
        reader.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(folder)
    )
    return listing_df.select("path", col("_metadata.file_path").alias("uri"), "length")


def find_matching_files(
    listing_df: DataFrame, pattern: str = RELEASE_PATTERN
) -> list[ReleaseFile]:
    """Return the listed files whose release name matches the case-sensitive glob pattern."""
    return [
        file
        for file in starmap(ReleaseFile, listing_df.collect())
        if fnmatchcase(file.release, pattern)
    ]


def check_no_hidden_releases(
    spark: SparkSession, folder: str, pattern: str = RELEASE_PATTERN
) -> None:
    """Raise ValueError if a file matches the pattern but Spark would silently skip it as hidden."""
    hidden = [
        path
        for path in files.list_hidden_files(spark, folder)
        if fnmatchcase(path.rpartition("/")[2], pattern)
    ]
    if hidden:
        raise ValueError(
            f"Spark cannot read names that start with '_' or '.'; rename or remove {', '.join(hidden)}"
        )


def find_releases(
    spark: SparkSession, folder: str, pattern: str = RELEASE_PATTERN
) -> list[ReleaseFile]:
    """Return all release files in a folder, or an empty list if the folder does not exist."""
    check_no_hidden_releases(spark, folder, pattern)
    return (
        find_matching_files(list_folder(spark.read, folder), pattern)
        if files.exists(spark, folder)
        else []
    )


def read_folder(
    spark: SparkSession, folder: str, pattern: str = RELEASE_PATTERN
) -> DataFrame:
    """Read all releases in a folder with `read_records`. Raise FileNotFoundError if there are none."""
    release_files = find_releases(spark, folder, pattern)
    if not release_files:
        raise FileNotFoundError(f"No release named {pattern} in {folder}")
    return read_records(spark, release_files)


def read_records(
    spark: SparkSession, release_files: Sequence[ReleaseFile]
) -> DataFrame:
    """Return one typed row per CSV record, with its `outcome`. Quarantined records also keep their `record_text`.

    Files with the same column count and line separator share one scan. Their columns are mapped through a lookup
    table of positions, so the query plan does not grow with the number of distinct column orders.
    """
    max_bytes = get_max_whole_file_bytes(spark)
    chunks = run_concurrently(
        spark,
        *(
            partial(_split_into_chunks, spark, file)
            for file in release_files
            if file.size > max_bytes
        ),
    )
    release_files = [
        *(file for file in release_files if file.size <= max_bytes),
        *chain.from_iterable(chunks),
    ]

    header_paths = {file.origin: file.path for file in release_files}
    log.info("Reading %d releases from %d files", len(header_paths), len(release_files))
    parsed_headers = run_concurrently(
        spark, *(partial(_read_header, spark, path) for path in header_paths.values())
    )
    headers = dict(zip(header_paths, parsed_headers, strict=True))
    paths_by_format = defaultdict(list)
    for file in release_files:
        header = headers[file.origin]
        paths_by_format[len(header.names), header.line_break].append(file.path)
    records_df = union_all(
        _scan(spark, paths, *csv_format)
        for csv_format, paths in paths_by_format.items()
    )

    file_metadata = [
        {"uri": f.uri, "release_file": f.release, "header": headers[f.origin].names}
        for f in release_files
    ]
    positions_df = spark.createDataFrame(pa.Table.from_pylist(file_metadata)).select(
        "uri",
        "release_file",
        csv_fields.header_positions(col("header")).alias("positions"),
    )
    raw_df = records_df.join(
        broadcast_if_small(positions_df, len(release_files)), "uri"
    ).withColumns(csv_fields.bound_fields())
    outcome = when(isnull("record_text"), ACCEPTED).otherwise(QUARANTINED)
    return cast_fields(raw_df).select(
        *FILING_FIELDS, "record_text", outcome.alias("outcome")
    )


def cast_fields(raw_df: DataFrame) -> DataFrame:
    """Cast string fields to their filing schema types. Unparseable values become null."""
    parse_exprs, narrowing_exprs = csv_fields.typing_steps()
    return raw_df.withColumns(parse_exprs).withColumns(narrowing_exprs)


def get_accepted_returns(records_df: DataFrame) -> DataFrame:
    """Select the accepted tax returns from the output of `read_records`."""
    return records_df.filter(col("outcome") == ACCEPTED).select(*FILING_FIELDS)


def get_quarantined_records(records_df: DataFrame) -> DataFrame:
    """Select the records with more fields than their header, in which any value may be in the wrong column."""
    return records_df.filter(col("outcome") == QUARANTINED).select(
        "release_file", "record_text"
    )


def _split_into_chunks(spark: SparkSession, file: ReleaseFile) -> list[ReleaseFile]:
    """Split a file into chunks in scratch storage, or return it unsplit if splitting could change its rows."""
    if file.origin != file.path:
        return [file]
    folder = new_scratch_path(spark, "pieces")
    try:
        split_release(
            spark, file.path, folder, _read_header(spark, file.path).line_break
        )
    except BrokenQuotingError as error:
        log.warning("Reading a large file in one task: %s", error)
        return [file]
    return find_matching_files(list_folder(spark.read, folder), "*")


def _read_header(spark: SparkSession, path: str) -> Header:
    first_bytes = files.read_first_bytes(spark, path, MAX_HEADER_BYTES)
    text = first_bytes.decode("utf-8-sig", errors="replace")
    line_break = re.search(r"\r\n|\n|\r", text)
    if not line_break and len(first_bytes) == MAX_HEADER_BYTES:
        raise ValueError(
            f"{path} has no header within its first {MAX_HEADER_BYTES} bytes"
        )
    records = csv.reader(io.StringIO(text, newline=""))
    return Header(
        next(filter(None, records), [""]), line_break.group() if line_break else "\n"
    )


def _scan(
    spark: SparkSession, paths: Sequence[str], width: int, line_break: str
) -> DataFrame:
    """Read CSV fields by position. Spark keeps the raw text of records with too few or too many fields.

    The line separator is set explicitly because auto-detection would also rewrite line breaks inside quoted fields.
    """
    columns = [f"field_{i}" for i in range(width)]
    schema = ", ".join(f"{name} string" for name in (*columns, "irregular_record"))
    escaped_paths = [files.escape_glob(path) for path in paths]
    fields = array(columns)
    corrupt_record = col("irregular_record")
    # Spark rejects scans of only the corrupt record column (e.g. a count). Deriving the width from `fields` avoids one.
    has_extra_fields = array_size(csv_fields.split_fields(corrupt_record)) > array_size(
        F.slice(fields, 1, width)
    )
    return spark.read.csv(
        escaped_paths, schema, lineSep=line_break, **_CSV_OPTIONS
    ).select(
        col("_metadata.file_path").alias("uri"),
        fields.alias("fields"),
        when(has_extra_fields, corrupt_record).alias("record_text"),
    )
