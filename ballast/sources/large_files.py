"""Split a release file that is too large for one task into chunks, in parallel.

Spark reads each split of a text file independently, so a task cannot tell whether a line break ends a record or is
inside a quoted field. A cumulative quote count over the whole file resolves this: an odd count means a field is open.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sort_array,
    struct,
    when,
)

from ballast.functions.csv_fields import is_well_quoted
from ballast.functions.expressions import or_zero
from ballast.operators.ranks import running_total
from ballast.sources import files
from ballast.sources.pieces import land_records
from ballast.sources.scratch import materialize


class BrokenQuotingError(ValueError):
    """Raised when malformed quoting prevents detecting record boundaries across file splits."""


def split_release(
    spark: SparkSession,
    path: str,
    output_dir: str,
    line_sep: str = "\n",
    piece_records: int | None = None,
) -> None:
    """Write a release file to a new directory as CSV chunks that parse like the original. Fail on malformed quoting."""
    lines = materialize(_read_lines(spark, path, line_sep))
    _validate_quoting(lines, path)
    header_line_no = (
        lines.filter(col("line") != "").agg(or_zero(F.min("line_no"))).first()[0]
    )
    content_lines = lines.withColumn("line_no", col("line_no") - header_line_no).filter(
        col("line_no") >= 0
    )
    records = _assemble_records(content_lines, line_sep).withColumn(
        "file_name", lit(path.rpartition("/")[2])
    )
    land_records(materialize(records), output_dir, piece_records, line_sep)


def _read_lines(spark: SparkSession, path: str, line_sep: str) -> DataFrame:
    """Read each `line` with its zero-based `line_no` and its `starts_quoted` and `ends_quoted` flags."""
    lines = spark.read.text(files.escape_glob(path), lineSep=line_sep).select(
        col("value").alias("line"),
        regexp_count("value", lit('"')).alias("quotes"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place_in_block"),
    )
    cumulative_quotes = col("quotes_so_far")
    return running_total(
        lines, ["block", "place_in_block"], "quotes", "quotes_so_far"
    ).select(
        "line",
        (col("row_no") - 1).alias("line_no"),
        ((cumulative_quotes - col("quotes")) % 2 == 1).alias("starts_quoted"),
        ((cumulative_quotes % 2 == 1) & (col("row_no") < col("group_size"))).alias(
            "ends_quoted"
        ),
    )


def _validate_quoting(lines: DataFrame, path: str) -> None:
    """Raise on malformed quoting, since one unmatched quote would flip the quote parity for the rest of the file."""
    balanced_line = concat_ws(
        "", when(lines.starts_quoted, '"'), "line", when(lines.ends_quoted, '"')
    )
    first_invalid_line_no = (
        lines.filter(~is_well_quoted(balanced_line)).agg(F.min("line_no")).first()[0]
    )
    if first_invalid_line_no is not None:
        raise BrokenQuotingError(
            f"{path} cannot be split safely: the quoting is broken in line {first_invalid_line_no + 1}"
        )


def _assemble_records(lines: DataFrame, line_sep: str) -> DataFrame:
    """Assemble lines into records. Most lines are complete records, so only multiline fragments are shuffled."""
    is_fragment = lines.starts_quoted | lines.ends_quoted
    fragments = lines.filter(is_fragment).withColumn(
        "opens_record", (~lines.starts_quoted).cast("int")
    )
    record_text = array_join(
        sort_array(collect_list(struct("line_no", "line")))["line"], line_sep
    )
    grouped_fragments = running_total(
        fragments, ["line_no"], "opens_record", "record"
    ).groupBy("record")
    return (
        grouped_fragments.agg(
            F.min("line_no").alias("record_no"), record_text.alias("record_text")
        )
        .drop("record")
        .union(lines.filter(~is_fragment).select("line_no", "line"))
    )
