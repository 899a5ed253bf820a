"""Audit files delivered as a table of raw records with columns `file_name`, `record_no` and `record_text`.

Record 0 of each file is its header.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    count_if,
    lit,
    ltrim,
    when,
)

from ballast.functions import csv_fields
from ballast.functions.expressions import is_true, or_zero, count_non_null, row_sum
from ballast.operators.joins import broadcast_if_small
from ballast.schema import RETURN_FIELDS
from ballast.sources.releases import RELEASE_PATTERN, cast_fields

_CONVERTED_FIELDS = tuple(
    name for name, dtype in RETURN_FIELDS.items() if dtype != "string"
)


def audit_files(inbox: DataFrame, pattern: str = RELEASE_PATTERN) -> DataFrame:
    """Report each file's schema drift and count the records a load would reject and the cells it would set to null."""
    record_text = col("record_text")
    header_width = col("width")
    populated_cells = row_sum(
        is_true(csv_fields.is_present(col(name))).cast("int")
        for name in _CONVERTED_FIELDS
    )
    records = cast_fields(
        inbox.join(broadcast_if_small(_read_headers(inbox)), "file_name", "left")
        .withColumn("fields", csv_fields.split_fields(record_text))
        .withColumns(csv_fields.bound_fields())
        .withColumn("offered_cells", populated_cells)
    )

    is_data_record = col("record_no") > 0
    is_non_empty = is_data_record & (record_text != "")
    is_accepted = is_non_empty & (array_size("fields") <= header_width)
    cast_failures = col("offered_cells") - count_non_null(_CONVERTED_FIELDS)
    return records.groupBy("file_name").agg(
        col("file_name").rlike(_glob_to_regex(pattern)).alias("matches_pattern"),
        F.max(len(RETURN_FIELDS) - col("known_columns")).alias("missing_columns"),
        F.max(header_width - col("known_columns")).alias("unknown_columns"),
        count_if(is_data_record).alias("record_count"),
        count_if(is_data_record & ~is_non_empty).alias("empty_records"),
        count_if(is_non_empty & ~is_accepted).alias("rejected_records"),
        count_if(is_accepted).alias("accepted_records"),
        count_if(is_non_empty & (array_size("fields") < header_width)).alias(
            "short_records"
        ),
        or_zero(F.sum(when(is_accepted, cast_failures))).alias("bad_cells"),
    )


def _read_headers(inbox: DataFrame) -> DataFrame:
    column_names = csv_fields.split_fields(
        ltrim("record_text", lit(csv_fields.BYTE_ORDER_MARK))
    )
    headers = inbox.filter(col("record_no") == 0).select(
        "file_name",
        array_size(column_names).alias("width"),
        csv_fields.header_positions(column_names).alias("positions"),
    )
    return headers.withColumn(
        "known_columns", array_size(array_remove("positions", -1)).cast("bigint")
    )


def _glob_to_regex(pattern: str) -> str:
    return "(?s)^" + re.escape(pattern).replace(r"\*", ".*").replace(r"\?", ".") + r"\z"
