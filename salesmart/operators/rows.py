"""Common DataFrame reshaping helpers shared across plans."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prepend_labels(rows: DataFrame, **labels: str | int) -> DataFrame:
    """Prepend literal columns that identify each input of a union."""
    return rows.select(
        *(F.lit(value).alias(name) for name, value in labels.items()), "*"
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``."""
    return rows.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def grand_total(rows: DataFrame, column: str) -> Column:
    """Return a column's sum as a scalar subquery, avoiding the row shuffle of a global window."""
    return rows.agg(F.sum(column)).scalar()


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records without starting Python workers."""
    parsed = F.from_json(
        F.lit(json.dumps(records, default=str)), f"array<struct<{schema}>>"
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))
