"""Helpers for running operators in materialized stages to limit disk use and survive executor loss."""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.runtime.storage import estimate_size_bytes

BROADCAST_BYTES = 32 * 1024 * 1024

_STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_ROW_GROUP_SETTINGS = {
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


def staging_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable zstd compression and shuffle file cleanup after each action.

    Intended for materialized stages, whose shuffle files are never reused. Also limits the Arrow
    batch size, because both the JVM and Python retain the memory used by their largest batch.
    """
    return _override_conf(spark, _STAGING_SETTINGS)


def small_row_groups(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily write small Parquet row groups, for tables with multi-megabyte rows.

    By default a row group holds at least 100 rows, which a reader decodes together.
    """
    return _override_conf(spark, _ROW_GROUP_SETTINGS)


def allow_integer_overflow(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable ANSI mode so integer overflow wraps around in DataFrames defined in this context."""
    return _override_conf(spark, {"spark.sql.ansi.enabled": "false"})


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is within the limit.

    The columns must be numbers, strings or arrays of either.
    """
    row_bytes = F.lit(8 + 8 * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype.startswith("array"):
            row_bytes += F.zeroifnull(F.array_size(name)).cast("long") * 8 + 16
        if "string" in dtype:
            row_bytes += F.octet_length(F.concat_ws(" " * 8, name))
    return (
        F.broadcast(df)
        if (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes
        else df
    )


def task_count(df: DataFrame, input_bytes_per_task: int) -> int:
    """Return the configured shuffle partition count, or more if the input size requires it."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions, math.ceil(estimate_size_bytes(df) / input_bytes_per_task)
    )
