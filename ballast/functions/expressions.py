"""Building blocks for column expressions. Missing numbers are always null, and nulls propagate."""

import json
import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    from_json,
    inline,
    isnotnull,
    lit,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

ColumnOrName = Column | str


def alias_columns(columns: Mapping[str, Any]) -> list[Column]:
    """Convert a mapping of names to columns or literals into aliased columns for `select` or `agg`."""
    return [lit(column).alias(name) for name, column in columns.items()]


def number(value: float | None) -> Column:
    """Create a nullable double literal."""
    return lit(value).cast("double")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and +/-infinity with null. Spark orders NaN above infinity, so one comparison covers all three."""
    return when(F.abs(value) < math.inf, value)


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clip(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clip a value to the given bounds. Unlike `least` and `greatest`, this preserves nulls."""
    capped = value if high is None else when(value > high, high).otherwise(value)
    return capped if low is None else when(value < low, low).otherwise(capped)


def safe_divide(numerator: ColumnOrName, denominator: Column) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return when(denominator > 0, try_divide(numerator, denominator))


def growth_rate(current_col: str, prior_col: str) -> Column:
    """Compute the change relative to the absolute prior value, so that a shrinking deficit counts as growth."""
    return try_divide(col(current_col) - col(prior_col), F.abs(prior_col))


def row_sum(columns: Iterable[Column]) -> Column:
    """Sum columns row-wise, from left to right."""
    return reduce(operator.add, columns)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def is_true(condition: Column) -> Column:
    """Check whether a condition is true, treating null as false."""
    return condition.eqNullSafe(True)


def count_non_null(column_names: Iterable[str]) -> Column:
    """Count the non-null columns in each row."""
    return row_sum(isnotnull(name).cast("int") for name in column_names)


def row_mean(column_names: Sequence[str]) -> Column:
    """Average columns row-wise, ignoring nulls."""
    return try_divide(row_sum(map(or_zero, column_names)), count_non_null(column_names))


def sample_deviation(value: Column) -> Column:
    """Compute a group's sample standard deviation. Equal values give exactly 0, avoiding floating-point error."""
    return when((count(value) > 1) & (F.min(value) == F.max(value)), 0.0).otherwise(
        stddev_samp(value)
    )


def first_label(conditions: Mapping[Any, Column], default: Any = None) -> Column:
    """Return the first label whose condition is true. Null conditions count as false."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def map_lookup(key: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Look up a key in a small literal map, returning null if it is missing."""
    return try_element_at(
        create_map(*(lit(part) for entry in mapping.items() for part in entry)), key
    )


def explode_rows(variants: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each row into one row per variant. All variants must map the same names to columns or literals."""
    return inline(array(*(struct(*alias_columns(variant)) for variant in variants)))


def explode_constant_rows(records: Sequence[Mapping[str, Any]], schema: str) -> Column:
    """Like `explode_rows`, but for many constant records, which are sent to the JVM as a single JSON literal."""
    return inline(from_json(lit(json.dumps(records)), f"array<struct<{schema}>>"))
