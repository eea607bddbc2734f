"""Row numbers, running totals and top-N queries over a global sort order.

An unpartitioned window would move every row to a single task. Instead, rows are range-partitioned
and sorted, and each partition's local result is offset by the total of the preceding partitions.
Only one summary row per partition is collected to the driver.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.runtime.scratch import materialize

SortOrder = Sequence[Column | str]


def add_row_numbers(
    df: DataFrame, order: SortOrder, output_col: str, *, first: int = 1
) -> DataFrame:
    """Add gapless 64-bit row numbers in ``output_col``. Ties get consecutive numbers.

    The sort is materialized eagerly, so every consumer of the result sees the same numbers.
    """
    sorted_df = _range_partition_and_sort(df, order)
    return sorted_df.select(
        *df.columns, _global_row_number(sorted_df, first).alias(output_col)
    )


def rank_with_running_total(
    df: DataFrame, order: SortOrder, value_col: str, *, rank: str, total: str
) -> DataFrame:
    """Add a 1-based row number and a running total of the non-null integer column ``value_col``."""
    sorted_df = _range_partition_and_sort(df, order)
    offsets, running_total = {}, 0
    for partition_id, subtotal in sorted(
        sorted_df.groupBy("_range").sum(value_col).collect()
    ):
        offsets[partition_id] = running_total
        running_total += subtotal
    local_total = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy("_position")
    )
    return sorted_df.select(
        *df.columns,
        _global_row_number(sorted_df, 1).alias(rank),
        (_lookup_by_partition(offsets) + local_total).alias(total),
    )


def get_top_n(df: DataFrame, order: SortOrder, count: int, rank: str) -> DataFrame:
    """Return the top ``count`` rows with row numbers. Each task emits only its local top rows."""
    top_rows = df.orderBy(*order).limit(count)
    return top_rows.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def _range_partition_and_sort(df: DataFrame, order: SortOrder) -> DataFrame:
    # Break ties by source partition id so that large groups of equal sort keys are also split.
    sorted_df = (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*order, "_source")
        .sortWithinPartitions(*order)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_position"),
        )
    )
    # Materialize because range bounds are sampled and can differ between evaluations.
    return materialize(sorted_df, "ranges")


def _global_row_number(sorted_df: DataFrame, first: int) -> Column:
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_position"), F.count("*")).collect()
    )
    offsets, next_row_number = {}, first
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_position
        next_row_number += row_count
    return F.col("_position") + _lookup_by_partition(offsets)


def _lookup_by_partition(values: Mapping[int, int]) -> Column:
    """Look up a constant by partition id. JSON packs thousands of values into one plan literal."""
    dense = [
        values.get(partition_id, 0)
        for partition_id in range(max(values, default=0) + 1)
    ]
    return F.get(F.from_json(F.lit(json.dumps(dense)), "array<bigint>"), "_range")
