"""Skew-tolerant equi-joins that stay parallel on hot keys.

These joins never force a broadcast. Spark broadcasts a side whose measured size is below the
session threshold and shuffles otherwise. In a shuffle join, adaptive query execution (AQE) splits
skewed partitions across tasks. This module handles the cases that AQE misses:

* AQE skips the split to avoid an extra shuffle when a side is already partitioned by the join key
  or the next operator could reuse the join's partitioning. See ``_mask_partitioning``.
* AQE never splits the right side of a left join. See ``skew_safe_left_join``.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.runtime.concurrency import run_concurrently
from salesmart.runtime.scratch import materialize
from salesmart.runtime.storage import estimate_size_bytes, fits_broadcast

HOT_KEY_ROWS = 200_000
MIN_SALT_BUCKETS = 256
# On-disk size; the in-memory hash table is about ten times larger.
HASHED_BYTES_PER_PARTITION = 8 * 1024 * 1024


class ForeignKey(NamedTuple):
    """A foreign key column ``key`` that references ``parent_key`` in ``parent``."""

    key: str
    parent: DataFrame
    parent_key: str


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    *keys: str,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join to a lookup ``table`` with at most one row per join key, such as an aggregate."""
    right_keys = {key: f"_other_{key}" for key in keys}

    def keys_match(key: str) -> Column:
        left_key = F.col(key)
        right_key = _mask_partitioning(right_keys[key])
        return left_key.eqNullSafe(right_key) if match_nulls else left_key == right_key

    joined = rows.join(
        table.withColumnsRenamed(right_keys), [keys_match(key) for key in keys], how
    )
    return joined.drop(*right_keys.values()).withColumns(
        {key: _mask_partitioning(key) for key in keys}
    )


def hint_hash_join(table: DataFrame) -> DataFrame:
    """Hint a shuffled hash join for a table that is too large to broadcast. Assumes no hot keys.

    This avoids sorting the other side, which is slow for string keys with a common prefix and may
    spill. Tables whose partitions might not fit in memory still use a sort-merge join.
    """
    if fits_broadcast(table):
        return table
    num_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fits_memory = (
        0 < estimate_size_bytes(table) <= num_partitions * HASHED_BYTES_PER_PARTITION
    )
    return table.hint("shuffle_hash") if fits_memory else table


def get_distinct_keys(parent: DataFrame, parent_key: str, name: str) -> DataFrame:
    """Return the distinct non-null values of ``parent_key``, aliased as ``name``."""
    return (
        parent.select(F.col(parent_key).alias(name))
        .filter(F.isnotnull(name))
        .distinct()
    )


def find_orphan_rows(
    rows: DataFrame, key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return rows whose ``key`` is non-null and has no match in ``parent``."""
    non_null_rows = rows.filter(F.isnotnull(key))
    return join_lookup(
        non_null_rows, get_distinct_keys(parent, parent_key, key), key, how="anti"
    )


def flag_missing_references(rows: DataFrame, **foreign_keys: ForeignKey) -> DataFrame:
    """Add a flag per foreign key that is true when the key is null or missing from its parent.

    Rows are joined to the small set of missing keys instead of all parent keys. Spark can usually
    broadcast that set, so only distinct keys are shuffled.
    """

    def find_missing_keys(flag: str) -> DataFrame:
        key, parent, parent_key = foreign_keys[flag]
        missing = find_orphan_rows(rows.select(key).distinct(), key, parent, parent_key)
        return materialize(missing, flag).withColumn(flag, F.lit(True))

    jobs = [partial(find_missing_keys, flag) for flag in foreign_keys]
    flagged = rows
    for flag, missing in zip(
        foreign_keys, run_concurrently(rows.sparkSession, jobs), strict=True
    ):
        key = foreign_keys[flag].key
        flagged = join_lookup(flagged, missing, key).withColumn(
            flag, F.isnull(key) | F.isnotnull(flag)
        )
    return flagged


def skew_safe_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left-join on a many-to-many ``key``, salting right-side hot keys. Null keys never match."""
    # Counting avoids shuffling the rows, and fewer than HOT_KEY_ROWS rows cannot contain a hot key.
    if right.count() < HOT_KEY_ROWS or (hot_keys_df := hot_keys(right, key)).isEmpty():
        is_string_key = dict(right.dtypes)[key] == "string"
        joined = left.join(
            hint_hash_join(right) if is_string_key else right, key, "left"
        )
    else:
        joined = _salted_left_join(left, right, key, hot_keys_df)
    return joined.withColumn(key, _mask_partitioning(key))


def hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Materialize keys with at least ``HOT_KEY_ROWS`` rows and their salt count, ``_salts``."""
    counts = (
        rows.select(key)
        .dropna()
        .groupBy(key)
        .count()
        .filter(F.col("count") >= HOT_KEY_ROWS)
    )
    num_salts = F.greatest(
        F.ceil(F.col("count") / HOT_KEY_ROWS), F.lit(MIN_SALT_BUCKETS)
    )
    return materialize(counts.select(key, num_salts.alias("_salts")), "hot_keys")


def _salted_left_join(
    left: DataFrame, right: DataFrame, key: str, hot_keys_df: DataFrame
) -> DataFrame:
    """Left-join by salting each hot key's right rows and replicating its left rows per salt."""
    num_salts = F.coalesce("_salts", F.lit(1))
    # The partition id spreads identical rows and, unlike a random salt, is stable across retries.
    salt = F.pmod(F.hash(*right.columns, F.spark_partition_id()), num_salts)
    salted = join_lookup(right, hot_keys_df, key).withColumns(
        {"_salt": salt, "_met": F.lit(True)}
    )
    # Force a sort-merge join: duplicate rows compress so well that Spark might broadcast them.
    return (
        join_lookup(left, hot_keys_df, key)
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .join(salted.drop("_salts").hint("merge"), [key, "_salt"], "left")
        .filter(F.col("_met") | F.isnull("_salts"))
        .drop("_salt", "_salts", "_met")
    )


def _mask_partitioning(key: str) -> Column:
    """Wrap ``key`` in a no-op expression that hides existing partitioning from the planner."""
    return F.when(F.isnotnull(key), F.col(key))
