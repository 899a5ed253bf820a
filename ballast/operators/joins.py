"""Join helpers that check a DataFrame's size before broadcasting it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from ballast.functions.expressions import is_true, or_zero, row_sum
from ballast.session import broadcast_rows, get_max_task_rows
from ballast.sources.scratch import checkpoint

MAX_BROADCAST_BYTES = 128 * 2**20


def fits_broadcast(table: DataFrame, row_bound: int | None = None) -> bool:
    """Return whether a table is within the broadcast row and byte limits.

    Passing `row_bound`, an upper bound on the row count, skips the scan. Only pass it for tables without free text.
    """
    num_rows, size = row_bound, 0
    if row_bound is None:
        num_rows, size = table.agg(
            count("*"), or_zero(F.sum(_estimate_bytes(struct("*"), table.schema)))
        ).first()
    return (
        num_rows <= broadcast_rows(table.sparkSession) and size <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(table: DataFrame, row_bound: int | None = None) -> DataFrame:
    """Hint the smaller side of a join: broadcast if it is within the limits, otherwise sort-merge.

    Without a `row_bound`, the table is checkpointed so that the size check does not cause recomputation. If it grows
    with the data and the other side may be skewed on the join key, use `skew_join_groups` instead.
    """
    if row_bound is None:
        table = checkpoint(table)
    return broadcast(table) if fits_broadcast(table, row_bound) else table.hint("merge")


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in `keys`, avoiding a shuffle for most of them.

    If `keys` is too large to broadcast, it is hashed into a bitmap (a single-hash Bloom filter) that is broadcast
    instead. Only rows whose bit is set can match a key, so only those are shuffled for the exact anti join.
    """
    num_slots = broadcast_rows(df.sparkSession)
    if fits_broadcast(keys):
        return df.join(broadcast(keys), keys.columns, "left_anti")
    if not num_slots:
        return df.join(keys.hint("merge"), keys.columns, "left_anti")

    key_hash = xxhash64(*keys.columns)
    slot = pmod(shiftright(key_hash, 6), lit(num_slots))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(slot.alias("slot")).agg(bit_or(bit_mask).alias("bits"))
    with_bitmap = df.withColumn("slot", slot).join(broadcast(bitmap), "slot", "left")
    might_match = is_true(col("bits").bitwiseAND(bit_mask) != 0)
    false_positives = with_bitmap.filter(might_match).join(
        keys.hint("merge"), keys.columns, "left_anti"
    )
    return (
        with_bitmap.filter(~might_match).unionByName(false_positives).select(df.columns)
    )


def join_results(df: DataFrame, results: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left join the columns of `results` that are not already in `df`. `results` must be unique on `key`.

    This lets sorts and ranks run on a narrow projection, while the wide rows are shuffled at most once. Both sides
    grow with the data, so neither is broadcast.
    """
    new_columns = [name for name in results.columns if name not in df.columns]
    return df.join(
        results.select(*key, *new_columns).hint("merge"), list(key), "left"
    ).select(*df.columns, *new_columns)


def skew_join_groups(
    df: DataFrame,
    groups: DataFrame,
    key: Sequence[str],
    size: str,
    spread: Column,
    how: str = "inner",
) -> DataFrame:
    """Join group-level columns onto `df` on a potentially skewed key. `how` is 'inner' or 'left'.

    `size` names the column of `groups` holding the row count per key. `groups` is broadcast if it is within the limits.
    Otherwise, keys with too many rows for one task are salted using a hash of the `spread` expression.
    """
    key = list(key)
    groups = checkpoint(groups)
    if fits_broadcast(groups):
        return df.join(broadcast(groups), key, how)

    num_salts = greatest(ceil(col(size) / get_max_task_rows(df.sparkSession)), lit(1))
    hot_keys = (
        groups.filter(num_salts > 1)
        .select(*key, num_salts.alias("portions"))
        .distinct()
    )
    salted = df.join(broadcast_if_small(hot_keys), key, "left")
    salted = salted.withColumn(
        "salt", or_zero(pmod(xxhash64(spread), "portions"))
    ).drop("portions")
    replicated_groups = groups.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_groups.hint("merge"), [*key, "salt"], how).drop(
        "salt"
    )


def fan_out_join(
    requests: DataFrame, lookup: DataFrame, key: str, max_rows_per_key: int
) -> DataFrame:
    """Join each request to its matching rows in `lookup`, which has at most `max_rows_per_key` rows for any key.

    The requests are small but the join output is large, so adaptive query execution would not detect a hot key as
    skewed. Requests are therefore salted according to their key's estimated output size.
    """
    output_sizes = requests.groupBy(key).agg(
        (count("*") * max_rows_per_key).alias("answer_rows")
    )
    requested_rows = lookup.join(output_sizes.hint("merge"), key)
    return skew_join_groups(
        requests, requested_rows, [key], "answer_rows", struct(*requests.columns)
    ).drop("answer_rows")


def match_filters(
    df: DataFrame, filters: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return one row per (row, filter) pair that matches on `fields`, with the filter's other columns.

    A null filter value is a wildcard. Filters that set the same fields share a bitmask pattern, and there are at most
    2 ** len(fields) patterns. Each row probes an equi-join once per pattern in use, so the cost does not grow with
    the number of non-matching filters.
    """
    field_bits = {field: 1 << position for position, field in enumerate(fields)}
    filter_columns = {field: f"{field}_choice" for field in fields}
    pattern = row_sum(
        isnotnull(field).cast("int") * bit for field, bit in field_bits.items()
    )
    filters = filters.withColumn("pattern", pattern).withColumnsRenamed(filter_columns)
    pattern_counts = dict(filters.groupBy("pattern").count().collect())

    probes = df.withColumn("probe", explode(lit(sorted(pattern_counts) or [0])))
    probe = col("probe")
    join_conditions = [probe == col("pattern")]
    for field, bit in field_bits.items():
        join_conditions.append(
            when(probe.bitwiseAND(bit) != 0, col(field)).eqNullSafe(
                col(filter_columns[field])
            )
        )
    matches = probes.join(
        broadcast_if_small(filters, sum(pattern_counts.values())), join_conditions
    )
    return matches.drop("pattern", "probe", *filter_columns.values())


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the number of bytes a value occupies in a row."""
    if isinstance(data_type, StructType):
        return row_sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return or_zero(array_size(value)) * 8 + 8
    return (
        or_zero(octet_length(value)) + 8
        if isinstance(data_type, StringType | BinaryType)
        else lit(8)
    )
