"""Parse raw feed lines into typed bronze rows. Parsing is permissive and never rejects a line."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, StructField

from salesmart.functions.fields import field_at, parse_field, split_fields
from salesmart.functions.text import is_blank
from salesmart.operators.checks import matching_condition_names
from salesmart.sources.feeds import FEEDS, Feed

WARNINGS_TABLE = "bronze_load_warnings"


def parse_lines(
    lines: DataFrame, feed: Feed, *passthrough_cols: str, keep_nulls: bool = False
) -> DataFrame:
    """Parse ``line_text`` into the feed's schema, matching fields to columns by position.

    Extra fields are ignored and missing fields are treated as empty. Strings are left unchanged.
    Invalid integers become 0 and invalid dates become null.

    Args:
        lines: Data lines from the feed's files.
        feed: The feed whose schema to apply.
        passthrough_cols: Columns of ``lines`` to keep, such as ``drop_date``.
        keep_nulls: Return null for empty strings and for empty or invalid integers.
    """

    def parse_column(position: int, column: StructField) -> Column:
        text = field_at(F.col("fields"), position)
        value = parse_field(text, column.dataType)
        if keep_nulls:
            value = F.when(text != "", value)
        elif isinstance(column.dataType, IntegralType):
            value = F.coalesce(value, F.lit(0))
        return value.alias(column.name)

    fields = lines.select(
        split_fields(F.col("line_text")).alias("fields"), *passthrough_cols
    )
    return fields.select(
        *(parse_column(*entry) for entry in enumerate(feed.raw_schema)),
        *passthrough_cols
    )


def find_load_warnings(archive: DataFrame) -> DataFrame:
    """Return one row per problem for archived lines the load skips, pads, truncates or coerces."""
    fields = F.col("fields")
    is_empty = F.col("line_text") == ""
    widths = (
        F.when(F.col("feed") == feed.name, len(feed.raw_schema)) for feed in FEEDS
    )
    problems = {
        "empty_line": is_empty,
        "too_few_fields": ~is_empty & (F.size(fields) < F.col("width")),
        "too_many_fields": F.size(fields) > F.col("width"),
        "bad_integer": _has_invalid_field(fields, IntegralType),
        "bad_date": _has_invalid_field(fields, DateType),
    }
    problem = F.explode(matching_condition_names(problems)).alias("problem")
    return (
        archive.filter(
            F.col("feed").isin([feed.name for feed in FEEDS]) & (F.col("line_no") > 1)
        )
        .withColumns(
            {"fields": split_fields(F.col("line_text")), "width": F.coalesce(*widths)}
        )
        .select("file_path", "line_no", problem, "feed", "line_text")
        .dropna(subset="problem")
    )


def _has_invalid_field(fields: Column, type_class: type[DataType]) -> Column:
    """Return whether any non-blank field that the feed declares as ``type_class`` fails to parse."""
    feeds_by_field = defaultdict(list)
    for feed in FEEDS:
        for position, column in enumerate(feed.raw_schema):
            if isinstance(column.dataType, type_class):
                feeds_by_field[position, column.dataType].append(feed.name)

    has_invalid = F.lit(False)
    for (position, data_type), feed_names in feeds_by_field.items():
        text = F.get(fields, position)
        is_malformed = parse_field(text, data_type).isNull() & ~is_blank(text)
        has_invalid |= F.col("feed").isin(feed_names) & is_malformed
    return has_invalid
