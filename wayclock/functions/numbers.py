"""Exact arithmetic and strict parsing of numeric fields in text files.

Spark's casts accept strings such as ``12d`` and ``inf``. In a sensor log these indicate a corrupt record,
so fields are validated against a plain decimal regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    isnan,
    length,
    lit,
    regexp_extract,
    rtrim,
    substring_index,
    translate,
    trim,
    upper,
    when,
)

_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_SHORT_INTEGER = r"\A[0-9]{1,18}\z"


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def to_wide_decimal(value: Column) -> Column:
    """Cast an integer to a 38-digit decimal, for sums and products that could overflow 64 bits."""
    return value.cast("decimal(38, 0)")


def is_finite(value: Column) -> Column:
    """Check whether a double is neither null, NaN nor infinite."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def nan_as_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return when(~isnan(value), value)


def is_blank(field: Column) -> Column:
    """Check whether a numeric field is empty or ``NaN`` after trimming."""
    return trim(field).isin("", "NaN")


def parse_decimal(field: Column) -> Column:
    """Parse a decimal string as a finite double, returning null for any other input."""
    value = field.try_cast("double")
    return when(field.rlike(_DECIMAL) & is_finite(value), value)


def parse_whole(field: Column) -> Column:
    """Parse a 64-bit integer in any notation (``101``, ``101.0``, ``1.01E2``), returning null for any other input."""
    text = upper(trim(field))
    mantissa = substring_index(text, "E", 1)
    exponent = coalesce(regexp_extract(text, "E(.+)", 1).try_cast("double"), lit(0.0))
    digits = translate(mantissa, "+-.", "")
    significant_digits = rtrim(digits, lit("0"))
    trailing_zeros = length(digits) - length(significant_digits)
    decimal_places = length(regexp_extract(mantissa, r"\.(.*)", 1)) - trailing_zeros
    return (
        when(field.rlike(_SHORT_INTEGER), field.try_cast("bigint"))
        .when(parse_decimal(field).isNull(), None)
        .when(significant_digits == "", 0)
        .when(
            decimal_places <= exponent,
            text.try_cast("decimal(38, 0)").try_cast("bigint"),
        )
    )


def is_malformed(field: Column, parsed: Column) -> Column:
    """Check whether a non-blank field failed to parse."""
    return parsed.isNull() & ~is_blank(field)
