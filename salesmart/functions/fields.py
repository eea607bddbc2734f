"""Parse the string fields of an input line into typed values.

Spark's casts alone are too lenient: they accept ``2024`` as a date and ignore tabs around a number.
Fields are therefore validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


def split_fields(line: Column) -> Column:
    """Split a line on every comma. The feeds do not use quoting or escaping."""
    return F.split(line, ",")


def field_at(fields: Column, index: int) -> Column:
    """Return the field at a zero-based index, or an empty string if it is missing."""
    return F.coalesce(F.get(fields, index), F.lit(""))


def parse_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if the value is invalid for that type."""
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DateType):
        return F.when(text.rlike(_DATE_PATTERN), text.try_cast(data_type))
    return text
