"""Date arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.numbers import divide_truncated


def has_eight_digits(number: Column) -> Column:
    """Check whether an integer has the eight digits of a ``yyyyMMdd`` date."""
    return number.between(10_000_000, 99_999_999)


def parse_int_date(number: Column) -> Column:
    """Parse a ``yyyyMMdd`` integer as a date, returning null for invalid dates.

    This runs for every order line, so it uses arithmetic instead of string parsing.
    """
    year = divide_truncated(number, 10_000)
    month = divide_truncated(number, 100) % 100
    day = number % 100
    is_valid_day = (day <= 28) | (
        day <= F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    )
    is_well_formed = (
        has_eight_digits(number) & (number % 10_000).between(101, 1231) & (day >= 1)
    )
    return F.when(is_well_formed, F.when(is_valid_day, F.make_date(year, month, day)))


def nullify_future_dates(date_col: Column, as_of: date) -> Column:
    """Replace dates after ``as_of`` with null."""
    return F.when(date_col <= F.lit(as_of), date_col)


def month_index(date_col: Column) -> Column:
    """Return a sequential month index, so that subtracting two gives a number of months."""
    return F.year(date_col) * 12 + F.month(date_col)


def complete_months(start: Column, end: Column) -> Column:
    """Count the complete months from ``start`` to ``end``, negative if ``end`` comes first.

    A month is complete once the same day of month is reached. Unlike in ``months_between``, month
    ends get no special treatment: 31 January to 28 February is 0.
    """

    def to_ordinal(date_col: Column) -> Column:
        return month_index(date_col) * 32 + F.dayofmonth(date_col)

    return divide_truncated(to_ordinal(end) - to_ordinal(start), 32).cast("int")


def complete_years(start: Column, end: Column) -> Column:
    """Count the complete years from ``start`` to ``end``, as in a person's age."""
    return divide_truncated(complete_months(start, end), 12).cast("int")
