"""Helpers for reshaping, aggregating and combining DataFrames."""

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    lit,
    posexplode,
    spark_partition_id,
    struct,
)

from ballast.functions.expressions import alias_columns

GROUP_COLUMNS = ("group_kind", "group_name")
ALL = "all"

MERGE_BUCKETS = 256


def unpivot_metrics_by_index(
    df: DataFrame, metrics: Iterable[str], id_columns: Iterable[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of `metric_no` and `value`, including nulls.

    Unlike `DataFrame.unpivot`, this compiles to one short loop regardless of the number of columns.
    """
    return df.select(
        *id_columns,
        posexplode(array(*metrics).cast("array<double>")).alias("metric_no", "value"),
    )


def unpivot_metrics(
    df: DataFrame, metrics: Iterable[str], id_columns: Iterable[str] = ()
) -> DataFrame:
    """Unpivot like `unpivot_metrics_by_index`, but identify each source column by name in `metric`."""
    metrics = list(metrics)
    unpivoted = unpivot_metrics_by_index(df, metrics, id_columns)
    return unpivoted.withColumn("metric", get(lit(metrics), "metric_no")).drop(
        "metric_no"
    )


def explode_groupings(df: DataFrame, groupings: Iterable[str]) -> DataFrame:
    """Repeat each row per grouping column, adding `group_kind` and `group_name`. Use 'all' for one overall group."""
    group_values = {
        grouping: ALL if grouping == ALL else col(grouping).cast("string")
        for grouping in groupings
    }
    return df.unpivot(df.columns, alias_columns(group_values), *GROUP_COLUMNS)


def profile_metrics(
    df: DataFrame,
    metrics: Iterable[str],
    group_columns: Iterable[str] = (),
    /,
    **aggregations: Callable[[Column], Column],
) -> DataFrame:
    """Apply the same aggregations to several numeric columns in one pass, returning a row per group and `metric`.

    Aggregation runs first, so only the aggregated results are unpivoted.
    """

    def build_profile(metric: str) -> Column:
        value = col(metric).cast("double")
        return struct(
            *alias_columns(
                {
                    "metric": metric,
                    **{
                        name: agg_func(value) for name, agg_func in aggregations.items()
                    },
                }
            )
        )

    group_columns = list(group_columns)
    profiles = df.groupBy(group_columns).agg(
        array(*map(build_profile, metrics)).alias("profiles")
    )
    return profiles.select(*group_columns, inline("profiles"))


def sketch_merge_bucket() -> Column:
    """Return an extra grouping key for partially merging sketches, so no task receives one from every other task."""
    return spark_partition_id() % MERGE_BUCKETS


def sum_by(
    df: DataFrame, group_columns: Iterable[str], value_columns: Iterable[str]
) -> DataFrame:
    """Sum columns per group, preserving their names."""
    return df.groupBy(*group_columns).agg(
        *(F.sum(column).alias(column) for column in value_columns)
    )


def count_by(
    df: DataFrame, group_columns: Iterable[str], count_column: str = "row_count"
) -> DataFrame:
    """Count the rows in each group."""
    return df.groupBy(*group_columns).agg(count("*").alias(count_column))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames with different columns and at most one row each into a single row without a join."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row. Aggregates ignore it, but it gives each unpivoted column a group even on empty input."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
