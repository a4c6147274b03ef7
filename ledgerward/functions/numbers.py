"""Numeric parsing, formatting and averaging."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    as_double = number.cast("double")
    return F.when(is_finite(as_double), as_double)


def is_decimal(text: Column, signed: bool = True) -> Column:
    """Check whether `text` is digits with an optional fractional part, ignoring surrounding spaces.

    A cast alone is too permissive: it also accepts `NaN`, `1e5` and `12d`.
    """
    return text.rlike(rf"\A *{'-?' if signed else ''}\d+(?:\.\d+)? *\z")


def parse_decimal(text: Column, signed: bool = True) -> Column:
    """Parse a plain decimal string as a double, returning null if it is invalid."""
    return F.when(is_decimal(text, signed), text.try_cast("double"))


def parse_integer_part(text: Column, integer_type: str) -> Column:
    """Parse the integer part of a plain decimal string, returning null if it is invalid or overflows.

    The string is never cast to double, so 64-bit ids written as `123.0` do not lose precision.
    """
    return F.when(
        is_decimal(text), F.substring_index(text, ".", 1).try_cast(integer_type)
    )


def plain_decimal(number: Column) -> Column:
    """Format a finite double without scientific notation. The result round-trips to the same double."""
    text = number.cast("string")
    digits = F.translate(F.substring_index(text, "E", 1), "-.", "")
    n_integer_digits = F.substring_index(text, "E", -1).try_cast("int") + 1
    small_form = F.concat(F.lit("0."), F.repeat(F.lit("0"), -n_integer_digits), digits)
    fraction = F.substr(digits, n_integer_digits + 1)
    large_form = F.concat(
        F.rpad(digits, n_integer_digits, "0"), F.lit("."), fraction, F.lit("0")
    )
    sign = F.when(number < 0, "-").otherwise("")
    expanded = F.concat(
        sign, F.when(n_integer_digits > 0, large_form).otherwise(small_form)
    )
    return F.when(text.contains("E"), expanded).otherwise(text)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, divisor)


def whole_mean(number: Column) -> Column:
    """Aggregate to an integer mean, truncating both the input values and the result toward zero."""
    return integer_divide(F.sum(number.cast("bigint")), F.count(number))


def divide_to_one_decimal(total: Column, count: Column) -> Column:
    """Divide two integers to one decimal place, rounding half away from zero with exact arithmetic."""
    tenths = integer_divide(F.abs(total).cast("decimal(30,0)") * 20 + count, count * 2)
    return F.when(count > 0, F.when(total < 0, -tenths).otherwise(tenths) / 10)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return F.try_divide(part * 100.0, total)


def log_scale(number: Column, shift: float, factor: float) -> Column:
    """Return `factor * ln(number + shift)`, or null where the sum is not positive."""
    return F.log(number + shift) * factor
