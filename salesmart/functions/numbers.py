"""Exact integer arithmetic that avoids floating-point error in monetary values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER = "decimal(38,0)"


def divide_truncated(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def divide_rounded(dividend: Column, divisor: Column) -> Column:
    """Divide integers, rounding half away from zero. Return null if the divisor is 0."""
    half_divisor = divide_truncated(F.abs(divisor), 2)
    adjusted_dividend = dividend + F.when(dividend < 0, -half_divisor).otherwise(
        half_divisor
    )
    return F.when(divisor != 0, divide_truncated(adjusted_dividend, divisor))


def rounded_ratio(dividend: Column, divisor: Column, places: int) -> Column:
    """Return the ratio of two integers as a decimal, rounded once, half away from zero."""
    scaled_ratio = divide_rounded(dividend.cast(WIDE_INTEGER) * 10**places, divisor)
    return (scaled_ratio.cast("decimal(20,0)") / 10**places).cast(
        f"decimal({20 + places},{places})"
    )


def safe_divide(dividend: Column, divisor: Column, fallback: Column | int) -> Column:
    """Return the quotient as a double, or ``fallback`` if the divisor is 0."""
    return F.when(divisor == 0, fallback).otherwise(dividend / divisor)


def format_percent(part: Column, total: Column) -> Column:
    """Format a percentage with four decimals, like ``9.5000%``. Return null if ``total`` is 0."""
    percent = rounded_ratio(part.cast(WIDE_INTEGER) * 100, total, places=4)
    return F.concat(percent.cast("string"), F.lit("%"))


def null_if_zero(number: Column) -> Column:
    """Replace 0 with null."""
    return F.when(number != 0, number)
