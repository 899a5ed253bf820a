"""Column expressions and DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
)

from ballast.functions.expressions import alias_columns
from ballast.session import overriding
from ballast.sources.scratch import materialize

# Spark's default is 64 MiB. The JVM and the Python worker each hold several off-heap copies of a batch.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20)}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(name: str) -> Column:
    """Cast a column to string, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def pack_row(df: DataFrame, /, **temp_columns: Column) -> DataFrame:
    """Pack all input columns into a `row` struct and add `temp_columns` alongside it, avoiding name collisions."""
    return df.select(struct("*").alias("row"), *alias_columns(temp_columns))


def unpack_row(df: DataFrame, /, **result_columns: Column) -> DataFrame:
    """Undo `pack_row` and add `result_columns`, replacing any original columns with the same names."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns.update(
        (name.lower(), column.alias(name)) for name, column in result_columns.items()
    )
    return df.select(*columns.values())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row for use in `body`, avoiding per-element evaluation inside array functions."""
    return transform(array(value), body)[0]


def stage_and_release(df: DataFrame) -> DataFrame:
    """Call `materialize` and let Spark delete the upstream shuffle files as soon as the data is in shared storage."""
    with overriding(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def with_small_batches(df: DataFrame) -> DataFrame:
    """Return `df` with the Arrow batch size from `SMALL_BATCH_CONF` applied to all downstream operations.

    A lazy DataFrame runs with its session's config. Unless the caller has already set a batch size, the DataFrame
    is rebound to a copy of the caller's session, leaving the original session unchanged.
    """
    spark = df.sparkSession
    current_conf = spark.conf.getAll
    if SMALL_BATCH_CONF.keys() <= current_conf.keys():
        return df
    session = spark.newSession()
    for key, value in (
        current_conf | SMALL_BATCH_CONF
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    view = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return session.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)
