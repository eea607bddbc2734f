"""Bloom filtering to separate out non-matching rows before a shuffle join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.runtime.storage import fits_broadcast

MOST_FILTER_WORDS = 2**21

_KEYS_PER_WORD = 5
# The upper 32 bits of a key's hash select a filter word; the lower 32 select four bits within it.
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))" for n in range(4)
)


def split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, *keys: str, always: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into possible matches in ``build_df`` and non-matches.

    The first DataFrame contains every match, including null keys, with a false positive rate of
    about 1%, so an exact join must follow. Key types must be the same on both sides.

    Only a Bloom filter of at most ``MOST_FILTER_WORDS`` 64-bit words is broadcast. Exceeding its
    capacity just raises the false positive rate. If ``rows`` is small enough to broadcast, all rows
    are returned as possible matches. Set ``always`` to filter anyway when the rows are larger than
    their source files suggest.
    """
    if not always and fits_broadcast(rows):
        return rows, rows.limit(0)
    key_hash = F.xxhash64(*keys)
    distinct_count = build_df.agg(F.approx_count_distinct(key_hash)).first()[0]
    num_words = min(distinct_count // _KEYS_PER_WORD + 1, MOST_FILTER_WORDS)

    def add_bloom_columns(df: DataFrame) -> DataFrame:
        word_sql = f"shiftrightunsigned(_hash, 32) % {num_words} AS _word"
        return df.withColumn("_hash", key_hash).selectExpr(
            "*", word_sql, f"{_BLOOM_MASK_SQL} AS _mask"
        )

    bloom = (
        add_bloom_columns(build_df)
        .groupBy("_word")
        .agg(F.expr("bit_or(_mask) AS _bits"))
    )
    probed = add_bloom_columns(rows).join(F.broadcast(bloom), "_word", "left")
    may_match = F.expr("(coalesce(_bits, 0L) & _mask) <=> _mask")
    return probed.filter(may_match).select(*rows.columns), probed.filter(
        ~may_match
    ).select(*rows.columns)
