"""Building blocks for data quality checks. A check returns failing rows and passes if it is empty."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.rows import prepend_labels, union_all


@dataclass(frozen=True)
class Rule:
    """A row-level validation rule.

    Attributes:
        name: The ``check_name`` reported in findings.
        fails: Condition that is true for a failing row. Null counts as a pass.
        evidence: Columns to include in each finding, keyed by output name.
    """

    name: str
    fails: Column
    evidence: Mapping[str, Column]


def find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one finding per row and failed rule in one scan. Rules must share evidence columns."""

    def build_finding(rule: Rule) -> Column:
        evidence = (value.alias(name) for name, value in rule.evidence.items())
        return F.when(
            rule.fails, F.struct(F.lit(rule.name).alias("check_name"), *evidence)
        )

    # Filter first to allow predicate pushdown.
    failed_rows = df.filter(reduce(or_, (rule.fails for rule in rules)))
    return failed_rows.select(F.inline(F.array(*map(build_finding, rules)))).dropna(
        subset="check_name"
    )


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the name of each true condition and null for the others."""
    return F.array(*(F.when(condition, name) for name, condition in conditions.items()))


def find_duplicate_values(
    df: DataFrame, column: str, count: str, *, include_lone_null: bool = False
) -> DataFrame:
    """Return duplicate values as ``key_value``, with row counts in the column named by ``count``."""
    is_violation = F.col(count) > 1
    if include_lone_null:
        is_violation |= F.col(column).isNull()
    duplicates = df.groupBy(column).agg(F.count("*").alias(count)).filter(is_violation)
    key_value = F.col(column).cast("string").alias("key_value")
    return prepend_labels(duplicates.select(key_value, count), check_name=column)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per value, including null, for several string columns in one scan."""
    unpivoted = df.unpivot([], list(columns), "column_name", "raw_value")
    return unpivoted.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("row_count")
    )


def row_counts(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Return each table's row count, including zeros, with its name in the ``label`` column."""
    return union_all(
        prepend_labels(df.agg(F.count("*").alias("row_count")), **{label: name})
        for name, df in tables.items()
    )


def count_findings_by_check(
    findings: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    """Count findings per named check, including checks with no findings."""
    counts = findings.agg(
        *(F.count_if(condition).alias(name) for name, condition in checks.items())
    )
    return counts.unpivot([], list(checks), "check_name", "findings")
