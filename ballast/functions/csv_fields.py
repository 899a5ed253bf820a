"""Column expressions that parse the CSV headers and fields of a release file into typed values."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    rint,
    transform,
    when,
)

from ballast.functions.expressions import finite_or_null
from ballast.schema import RETURN_FIELDS

# Strings that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and avoid stack overflows on fields of any length.
_FIELD = r'("?)((?<=")(?:[^"]++|"")*+|[^,]*+)\1,'
_WELL_QUOTED = r'^(?:(?:"(?:[^"]++|"")*+"\r?|[^",]*+),)++\z'
_DECIMAL = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"


def split_fields(record: Column) -> Column:
    """Split a raw record into an array of fields, stripping outer quotes. Inner quotes stay doubled."""
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD), 2)


def is_well_quoted(record: Column) -> Column:
    """Check that every quote in a raw record either encloses a whole field or is doubled inside a quoted field."""
    return concat(record, lit(",")).rlike(_WELL_QUOTED)


def header_positions(header_names: Column) -> Column:
    """Return the zero-based header position of each field in `RETURN_FIELDS`, or -1 if it is missing.

    Matching ignores case and underscores, so TotalRevenueCY matches total_revenue_cy.
    """
    expected = lit([name.replace("_", "") for name in RETURN_FIELDS])
    actual = transform(header_names, lambda name: replace(lower(name), lit("_")))
    return transform(
        expected, lambda name: (array_position(actual, name) - 1).cast("int")
    )


@cache
def bound_fields() -> Mapping[str, Column]:
    """Extract the raw text of each field in `RETURN_FIELDS` from `fields`, using the header's `positions`."""
    return {
        name: get("fields", get("positions", index))
        for index, name in enumerate(RETURN_FIELDS)
    }


def is_present(text: Column) -> Column:
    """Check that a field is not a null token. Returns null if the field is absent."""
    return ~text.isin(_null_token_literals())


@cache
def typing_steps() -> tuple[Mapping[str, Column], Mapping[str, Column]]:
    """Build two projections that cast a return's text fields to their schema types. Invalid values become null.

    The first parses the text, rejecting values that Spark's casts would accept, such as 1d or 2024-6. The second
    narrows numbers to their target type: amounts must be finite and years must be integers.
    """
    parsed, narrowed = {}, {}
    for name, dtype in RETURN_FIELDS.items():
        field = col(name)
        if dtype == "string":
            parsed[name] = when(is_present(field), field)
        elif dtype == "date":
            parsed[name] = when(field.rlike(_ISO_DATE), field.try_cast("date"))
        else:
            parsed[name] = when(field.rlike(_DECIMAL), field.try_cast("double"))
            narrowed[name] = (
                when(field == rint(field), field.try_cast("int"))
                if dtype == "int"
                else finite_or_null(field)
            )
    return parsed, narrowed


@cache
def _null_token_literals() -> list[Column]:
    return [lit(token) for token in NULL_TOKENS]
