"""Operators for versioned and effective-dated records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import join_lookup

_SALT_BUCKETS = 256


def keep_latest(
    df: DataFrame, key: str, version_col: str, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest rows per key, ordered by ``version_col`` and then ``tiebreak``.

    Nulls sort lowest and remaining ties are all kept. Uses an aggregate instead of a window, so no
    task has to hold every version of a key.
    """
    ranked = df.withColumn(
        "_rank", F.struct(version_col, *tiebreak) if tiebreak else F.col(version_col)
    )
    latest = ranked.groupBy(key).agg(F.max("_rank").alias("_rank"))
    return join_lookup(ranked, latest, key, "_rank", how="semi", match_nulls=True).drop(
        "_rank"
    )


def drop_stale_changes(
    target: DataFrame, changes: DataFrame, key: str, version: Column
) -> DataFrame:
    """Drop changes for keys that have a newer version in ``target``, and add ``is_new_key``.

    Compares the maximum ``version`` per key on each side. Null is treated as the oldest version.
    """
    incoming = changes.groupBy(key).agg(F.max(version).alias("_offered"))
    existing = target.groupBy(key).agg(
        F.max(version).alias("_held"), F.lit(True).alias("_is_held")
    )
    should_apply = F.coalesce(F.col("_offered") >= F.col("_held"), F.isnull("_held"))
    upsert_keys = incoming.join(existing, key, "left").filter(should_apply)
    is_new = F.isnull("_is_held").alias("is_new_key")
    return join_lookup(changes, upsert_keys.select(key, is_new), key, how="inner")


def derive_end_dates(
    df: DataFrame, key: str, start_col: str, end_col: str, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Set each version's end date to the day before the next version of its key starts.

    Versions are ordered by ``start_col``, then ``tiebreak``, nulls first. The last has no end date.

    Rows are salted so that one task never has to hold a whole hot key. A row followed by another
    with the same start date in its salt bucket gets its end date locally. Only the last row per
    bucket and day enters the per-key window, whose size is therefore bounded by the date range.
    """
    bucket_window = Window.partitionBy(key, start_col, "_lane").orderBy(
        start_col, *tiebreak
    )
    has_next = F.col("_followed")
    salt = F.when(has_next, F.hash(start_col, "_lane"))
    key_window = Window.partitionBy(key, salt).orderBy(start_col, *tiebreak)
    next_start = F.when(has_next, F.col(start_col)).otherwise(
        F.lead(start_col).over(key_window)
    )
    return (
        df.withColumn("_lane", F.pmod(F.spark_partition_id(), F.lit(_SALT_BUCKETS)))
        .withColumn("_followed", F.lead(F.lit(True), default=False).over(bucket_window))
        .withColumn(end_col, F.date_sub(next_start, 1))
        .drop("_lane", "_followed")
    )


def filter_current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Return the current versions, which have a null end date."""
    return df.filter(F.col(end_col).isNull())


def join_as_of(
    df: DataFrame, changes: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` to each row from its key's latest change on or before the row's date.

    Both inputs must have at most one row per ``key`` and ``date_col``, so the date range bounds
    each window partition. The inputs are unioned and the value is forward-filled, which avoids
    joining every date to every change.
    """
    updates = changes.select(key, date_col, F.struct(value_col).alias("_setting"))
    fill_window = (
        Window.partitionBy(key)
        .orderBy(date_col, F.col("_setting").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(updates, allowMissingColumns=True)
        .withColumn(
            value_col, F.last("_setting", ignorenulls=True).over(fill_window)[value_col]
        )
        .filter(F.col("_setting").isNull())
        .drop("_setting")
    )
