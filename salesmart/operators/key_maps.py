"""Map one key to another without shuffling the input rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import skew_safe_left_join
from salesmart.runtime.scratch import materialize
from salesmart.runtime.storage import broadcast_threshold, fits_broadcast

# Spark's broadcast threshold counts compressed bytes. In-memory size may be larger by this factor.
MEMORY_PER_THRESHOLD_BYTE = 16

_PAIRS_PER_BLOCK = 32
_PAIR_BYTES = 16


def left_join_key_map(
    df: DataFrame, key_map: DataFrame, key: str, id_col: str
) -> DataFrame:
    """Left-join a materialized two-column map from ``key`` to the numeric ``id_col``.

    Returns the same rows as ``skew_safe_left_join``. Per-row overhead dominates the broadcast size
    of such a narrow table, so packing pairs into blocks fits several times as many in memory.
    Falls back to a shuffle join if the packed table would still be too large.
    """
    spark = df.sparkSession
    key_type = dict(key_map.dtypes)[key]
    max_bytes = broadcast_threshold(spark) * MEMORY_PER_THRESHOLD_BYTE
    if max_bytes <= 0 or fits_broadcast(key_map) or dict(df.dtypes)[key] != key_type:
        return skew_safe_left_join(df, key_map, key)
    valid_pairs = key_map.filter(F.isnotnull(key))
    text_bytes = (
        F.ceil(F.octet_length(key) / 8) * 8 if key_type == "string" else F.lit(0)
    )
    pair_count, size_bytes = valid_pairs.agg(
        F.count("*"), F.sum(text_bytes + _PAIR_BYTES)
    ).first()
    if not pair_count or size_bytes > max_bytes:
        return skew_safe_left_join(df, key_map, key)

    key_counts = valid_pairs.groupBy(key).agg(
        F.count("*").alias("_copies"), F.max(id_col).alias(id_col)
    )
    duplicate_keys = materialize(
        key_counts.filter("_copies > 1").select(key), "repeated_keys"
    )
    duplicate_pairs = materialize(
        valid_pairs.join(duplicate_keys, key, "semi"), "repeated_pairs"
    )

    block_id = F.pmod(F.hash(key), F.lit(pair_count // _PAIRS_PER_BLOCK + 1))
    blocks = (
        key_counts.filter("_copies = 1")
        .groupBy(block_id.alias("_block"))
        .agg(F.collect_list(F.struct(key, id_col)).alias("_pairs"))
        .select("_block", F.col("_pairs")[key], F.col("_pairs")[id_col])
        .toDF("_block", "_keys", "_numbers")
    )
    blocks = F.broadcast(materialize(blocks, "key_blocks"))
    key_index = F.array_position("_keys", F.col(key)).cast("int") - 1
    mapped = df.join(blocks, block_id == F.col("_block"), "left")
    mapped = mapped.select(*df.columns, F.get("_numbers", key_index).alias("_only"))
    joined = skew_safe_left_join(mapped, duplicate_pairs, key)
    return joined.withColumn(id_col, F.coalesce("_only", id_col)).drop("_only")
