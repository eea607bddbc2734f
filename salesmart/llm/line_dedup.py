"""Exact and near-duplicate line removal across a corpus.

Each distinct line gets a MinHash signature of its character shingles. Lines that match in an LSH
band become candidates and are linked if their exact Jaccard similarity meets the threshold. One
occurrence is kept per connected component.

Uses only Spark built-in functions. Lines and shingles are identified by 64-bit hashes.
"""

import random
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.support.documents import IDENTITY_COLUMNS, annotate, select_texts
from salesmart.llm.support.staging import (
    broadcast_if_small,
    staging_conf,
    task_count,
    allow_integer_overflow,
)
from salesmart.operators.components import find_component_roots
from salesmart.operators.joins import join_lookup
from salesmart.runtime.scratch import materialize, materialize_and_clean_up

_WHITESPACE = " \t\x0b\x0c\r"
_ENCODING, _CHARACTER_BYTES = "UTF-16LE", 2
_SHINGLE_SENTINEL = b"\0"
_BLOCK_COLUMNS = [f"hash_{i}" for i in range(32)]
_BITMAP_COLUMNS = [f"word_{i}" for i in range(32)]
_SIGN_BIT = 2**31
_MATES_PER_PART = 20_000
_TEXT_BYTES_PER_TASK = 1024 * 1024


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity settings: lines match if their shingle sets meet the Jaccard ``threshold``.

    ``shingle`` is the shingle length in UTF-16 code units. A shorter line is a single shingle.
    """

    shingle: int = 8
    threshold: float = 0.8
    bands: int = 10
    rows_per_band: int = 4

    def recall(self, similarity: float) -> float:
        """Return the LSH collision probability for two lines (0.995 at the threshold by default)."""
        return 1 - (1 - similarity**self.rows_per_band) ** self.bands

    def is_reached(self, total_size: Column, diff_size: Column) -> Column:
        """Check the Jaccard threshold given the summed set sizes and symmetric difference size."""
        return (total_size - diff_size) / (total_size + diff_size) >= self.threshold

    def unshared_bound(self, total_size: Column) -> Column:
        """Return an upper bound within one of ``most_unshared``, avoiding a per-row division."""
        return F.floor(total_size * ((1 - self.threshold) / (1 + self.threshold)) + 0.5)

    def most_unshared(self, total_size: Column) -> Column:
        """Return the largest symmetric difference size that still meets the threshold."""
        bound = self.unshared_bound(total_size)
        return F.when(self.is_reached(total_size, bound), bound).otherwise(bound - 1)


def remove_duplicate_lines(
    docs: DataFrame, alike: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Rewrite ``text``, keeping only the first line in each cluster of exact or near duplicates.

    Lines are split on LF and compared without surrounding whitespace. Occurrences are ordered by
    ``doc_id`` (nulls last), then line number, so duplicates within a document are also removed.
    Blank lines are always kept.

    Adds ``n_lines`` and ``n_lines_removed``. No documents are dropped: a null text stays null with
    zero lines, and a text with all its lines removed becomes empty.
    """
    spark = docs.sparkSession

    def find_candidate_pairs() -> DataFrame:
        return _pair_with_hubs(
            materialize(_compute_band_keys(_explode_lines(docs), alike), "line_bands")
        )

    def find_duplicates() -> DataFrame:
        spokes = materialize_and_clean_up(spark, find_candidate_pairs, "line_spokes")
        lines = materialize(_keep_candidate_text(_explode_lines(docs), spokes), "lines")
        find_roots = partial(_cluster_similar_lines, lines, spokes, alike)
        return _find_duplicate_line_numbers(
            lines, materialize_and_clean_up(spark, find_roots, "line_roots")
        )

    with staging_conf(spark):
        duplicates = broadcast_if_small(
            materialize_and_clean_up(spark, find_duplicates, "removed_lines")
        )
    lines = F.split("text", "\n")
    return annotate(
        docs,
        duplicates,
        text=F.when(F.isnull("removed"), F.col("text")).otherwise(
            _drop_lines(lines, "removed")
        ),
        n_lines=F.zeroifnull(F.array_size(lines)).cast("long"),
        n_lines_removed=F.zeroifnull(F.array_size("removed")).cast("long"),
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    # Trimming scans the whole line, so only trim when the first or last byte may be whitespace.
    end_bytes = (F.substring(F.col("line").cast("binary"), pos, 1) for pos in (1, -1))
    trimmed = F.when(
        F.least(*end_bytes) <= F.lit(b" "), F.btrim("line", F.lit(_WHITESPACE))
    )
    return (
        select_texts(docs)
        .select(
            *IDENTITY_COLUMNS,
            F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line"),
        )
        .withColumn("line", trimmed.otherwise(F.col("line")))
        .filter(F.col("line") != "")
        .withColumn("line_id", F.xxhash64("line"))
    )


def _keep_candidate_text(lines: DataFrame, spokes: DataFrame) -> DataFrame:
    """Null out the text of lines not in a candidate pair (``spokes``); keep positions and IDs."""
    endpoints = spokes.select(
        F.explode(F.array("line_id", "hub")).alias("line_id")
    ).distinct()
    endpoints = broadcast_if_small(endpoints).withColumn("is_end", F.lit(True))
    line_text = F.when(F.col("is_end"), F.col("line"))
    return (
        join_lookup(lines, endpoints, "line_id")
        .withColumn("line", line_text)
        .drop("is_end")
    )


def _cluster_similar_lines(
    lines: DataFrame, spokes: DataFrame, alike: LineSimilarity
) -> DataFrame:
    """Return the component ``root`` of each ``line_id`` connected to a smaller ID.

    To avoid an all-pairs comparison, each bucket's lines are first compared with one representative
    (the hub), which resolves a cluster of near duplicates in linear time. Only lines that do not
    match the hub are then compared with the rest of their bucket, so no link is missed.
    """
    line_texts = materialize(
        lines["line_id", "line"].dropna().distinct(), "line_wording"
    )
    comparisons = materialize(
        _compare_with_hubs(spokes, line_texts, alike), "line_changes"
    )
    links = (
        comparisons.filter("settled")
        .select("line_id", "hub")
        .union(_link_unmatched_lines(comparisons, alike))
    )
    edges = links.select(F.greatest(*links.columns), F.least(*links.columns)).toDF(
        "high", "low"
    )
    return find_component_roots(edges.distinct(), "line_id", "root")


def _compute_band_keys(lines: DataFrame, alike: LineSimilarity) -> DataFrame:
    """Compute the MinHash band ``keys`` for each distinct line.

    Each MinHash value uses its own permutation (an odd multiplier modulo 2^32), so the values
    select shingles independently even for short lines. Each row holds a block of shingles to
    reduce the number of aggregate updates.

    A permutation is a single wrapping 32-bit multiplication. Flipping a hash's sign bit also flips
    the sign bit of its products, so their signed order matches the unsigned order modulo 2^32.
    """
    num_permutations = alike.rows_per_band * alike.bands
    multipliers = [
        random.Random(seed).getrandbits(32) | 1 for seed in range(num_permutations)
    ]
    signed_multipliers = [(m ^ _SIGN_BIT) - _SIGN_BIT for m in multipliers]
    permuted = [
        ", ".join(f"{name} * {m}" for name in _BLOCK_COLUMNS)
        for m in signed_multipliers
    ]
    hashes = [
        F.hash(shingle).bitwiseXOR(-_SIGN_BIT) for shingle in _shingle_block(alike)
    ]
    blocks = (
        _encode_lines(
            lines.select("line_id", "line").dropDuplicates(["line_id"]), alike
        )
        .withColumn("start", F.explode_outer(_block_starts()))
        .withColumns(dict(zip(_BLOCK_COLUMNS, hashes)))
    )
    with allow_integer_overflow(lines.sparkSession):
        minhashes = [
            F.expr(f"min(least({values})) + {_SIGN_BIT}L") for values in permuted
        ]
        keys = [
            F.xxhash64(*minhashes[band :: alike.bands]) for band in range(alike.bands)
        ]
        return blocks.groupBy("line_id").agg(F.array(*keys).alias("keys"))


def _pair_with_hubs(band_keys: DataFrame) -> DataFrame:
    """Pair each line with the representative (``hub``) of each LSH bucket it shares.

    The hub is the line with the largest total size of shared buckets (``mates``), as the others are
    likely variants of it. ``bands`` is a bitmask of the bands in which the line has this hub, and
    ``crowded`` is true if any of those buckets has more than two lines.
    """
    bands = band_keys.select("line_id", F.posexplode("keys").alias("band", "key"))
    buckets = (
        bands.groupBy("key").agg(F.count("*").alias("size")).filter(F.col("size") > 1)
    )
    buckets = broadcast_if_small(materialize(buckets, "line_buckets"))
    total_bucket_size = F.sum("size").over(Window.partitionBy("line_id"))
    members = join_lookup(bands, buckets, "key", how="inner").withColumn(
        "mates", total_bucket_size
    )
    members = materialize(members, "line_members")
    best_member = F.max(F.struct("mates", F.col("line_id").alias("hub"))).alias("best")
    hubs = members.groupBy("key").agg(best_member).select("key", "best.*")
    return (
        join_lookup(members.drop("mates"), hubs, "key", how="inner")
        .filter(F.col("line_id") != F.col("hub"))
        .groupBy("line_id", "hub", "mates")
        .agg(
            F.expr("bit_or(shiftleft(1L, band)) AS bands"),
            (F.max("size") > 2).alias("crowded"),
        )
    )


def _compare_with_hubs(
    spokes: DataFrame, line_texts: DataFrame, alike: LineSimilarity
) -> DataFrame:
    """Flag lines as ``settled`` if their exact Jaccard similarity to the hub meets the threshold.

    Also adds the line's shingle count (``shingles``) and, for buckets with more than two lines, the
    symmetric difference between its shingles and the hub's (``changes``).
    """
    sides = spokes.withColumn("side", F.explode(F.array("line_id", "hub")))
    sides = join_lookup(sides, line_texts.toDF("side", "line"), "side")
    sides = sides.repartition(task_count(line_texts, _TEXT_BYTES_PER_TASK), "line_id")

    def collect_shingles(id_column: str) -> Column:
        return F.flatten(
            F.collect_list(F.when(F.col("side") == F.col(id_column), F.col("block")))
        )

    # array_union preserves order, so a sentinel separates distinct hub shingles from added ones.
    sentinel = F.xxhash64(F.lit(_SHINGLE_SENTINEL))
    differences = F.struct(
        F.array_union(F.array_append("hubs", sentinel), "own").alias("either"),
        F.array_except("hubs", "own").alias("lost"),
    )
    # The inline_outer generator keeps the optimizer from duplicating the set operations below.
    pairs = (
        _encode_lines(sides, alike)
        .withColumn("start", F.explode_outer(_block_starts()))
        .withColumn("block", F.array(*map(F.xxhash64, _shingle_block(alike))))
        .groupBy(*spokes.columns)
        .agg(
            collect_shingles("line_id").alias("own"),
            collect_shingles("hub").alias("hubs"),
        )
        .select(*spokes.columns, F.inline_outer(F.array(differences)))
        .withColumn("mark", F.array_position("either", sentinel).cast("int"))
        .withColumn("added", F.slice("either", F.col("mark") + 1, F.size("either")))
    )
    num_added = F.size("added")
    num_removed = F.size("lost")
    hub_size = F.col("mark") - 1
    line_size = hub_size + num_added - num_removed
    return pairs.select(
        *spokes.columns,
        line_size.alias("shingles"),
        alike.is_reached(line_size + hub_size, num_added + num_removed).alias(
            "settled"
        ),
        F.when(F.col("crowded"), F.concat("added", "lost")).alias("changes"),
    )


def _link_unmatched_lines(comparisons: DataFrame, alike: LineSimilarity) -> DataFrame:
    """Link lines that do not match their hub to similar lines in the same bucket.

    The symmetric difference of two lines' shingles equals that of their ``changes``. The Hamming
    distance between their bitmaps is a lower bound on its size, which prunes most pairs with no
    false negatives. One match among the ``settled`` lines is enough, since they are all already
    linked to the hub.
    """
    members = materialize(_with_bitmaps(comparisons.filter("crowded")), "line_bitmaps")
    num_salts = F.ceil(F.col("mates") / _MATES_PER_PART)
    unmatched = members.filter(~F.col("settled"))
    unmatched = unmatched.withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    others = members.withColumn("part", F.pmod("line_id", num_salts))
    others = others.toDF(*(f"other_{name}" for name in others.columns))

    total_size = F.col("shingles") + F.col("other_shingles")
    hamming = F.expr(
        " + ".join(f"bit_count({word} ^ other_{word})" for word in _BITMAP_COLUMNS)
    )
    overlap = F.size(F.array_intersect("changes", "other_changes"))
    diff_size = F.size("changes") + F.size("other_changes") - 2 * overlap
    size_gap = F.abs(F.col("shingles") - F.col("other_shingles"))
    bound = alike.unshared_bound(total_size)
    prefilter = (
        F.expr("(bands & other_bands) != 0") & (size_gap <= bound) & (hamming <= bound)
    )
    keys_match = F.expr("hub = other_hub AND part = other_part")

    def build_join_condition(is_eligible: Column) -> Column:
        return keys_match & F.when(
            is_eligible & prefilter, diff_size <= alike.most_unshared(total_size)
        )

    hub_links = unmatched.join(
        others.filter("other_settled"), build_join_condition(F.lit(True)), "semi"
    )
    peer_links = unmatched.join(
        others.filter(~F.col("other_settled")),
        build_join_condition(F.col("line_id") > F.col("other_line_id")),
    )
    return hub_links["line_id", "hub"].union(peer_links["line_id", "other_line_id"])


def _with_bitmaps(comparisons: DataFrame) -> DataFrame:
    """Add a bitmap, stored as 64-bit words, in which each of a line's ``changes`` flips one bit."""
    bit_mask = F.expr("shiftleft(1L, int(change & 63))")
    word_index = F.pmod(F.shiftright("change", 6), F.lit(len(_BITMAP_COLUMNS)))
    word_exprs = (
        f"bit_xor(if(place = {i}, flip, 0L)) AS {word}"
        for i, word in enumerate(_BITMAP_COLUMNS)
    )
    bitmaps = (
        comparisons.select("line_id", "hub", F.explode_outer("changes").alias("change"))
        .withColumns({"flip": bit_mask, "place": word_index})
        .groupBy("line_id", "hub")
        .agg(*map(F.expr, word_exprs))
    )
    return join_lookup(comparisons, bitmaps, "line_id", "hub")


def _encode_lines(rows: DataFrame, alike: LineSimilarity) -> DataFrame:
    """Replace ``line`` with its bytes (``code``) and its last shingle's byte position (``last``).

    The encoding uses fixed-width code units, so any shingle can be extracted in constant time.
    """
    encoded = F.coalesce(F.encode("line", _ENCODING), F.lit(b""))
    last_start = F.greatest(
        F.length("code") - alike.shingle * _CHARACTER_BYTES + 1, F.lit(1)
    )
    return rows.withColumn("code", encoded).withColumn("last", last_start).drop("line")


def _block_starts() -> Column:
    return F.sequence(F.lit(1), "last", F.lit(_CHARACTER_BYTES * len(_BLOCK_COLUMNS)))


def _shingle_block(alike: LineSimilarity) -> list[Column]:
    """Extract the block of shingles at ``start``, padded with the line's last shingle."""
    shingle_bytes = alike.shingle * _CHARACTER_BYTES
    return [
        F.expr(
            f"substring(code, least(start + {offset * _CHARACTER_BYTES}, last), {shingle_bytes})"
        )
        for offset in range(len(_BLOCK_COLUMNS))
    ]


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return join_lookup(rows, roots, "line_id").withColumn(
        "root", F.coalesce("root", "line_id")
    )


def _find_duplicate_line_numbers(lines: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the line numbers to remove per document, keeping each component's first occurrence."""
    occurrences = _with_root(lines.drop("line"), broadcast_if_small(roots)).drop(
        "line_id"
    )
    occurrences = materialize(occurrences, "line_occurrences")
    duplicate_roots = (
        occurrences.groupBy("root").count().filter(F.col("count") > 1).select("root")
    )
    duplicate_roots = broadcast_if_small(materialize(duplicate_roots, "repeated_lines"))
    duplicates = join_lookup(occurrences, duplicate_roots, "root", how="semi")
    sort_key = F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", "line_no", "text_hash"
    )
    first_occurrences = duplicates.groupBy("root").agg(F.min(sort_key).alias("first"))
    return (
        join_lookup(duplicates, first_occurrences, "root", how="inner")
        .filter(sort_key != F.col("first"))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.collect_set("line_no").alias("removed"))
    )


def _drop_lines(lines: Column, numbers: str) -> Column:
    """Drop the lines listed in the ``numbers`` column and rejoin the rest in linear time."""

    def join_remaining(line_array: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(line_array) - 1), numbers
        )
        return F.array_join(
            F.transform(keep_indices, lambda i: F.get(line_array, i)), "\n"
        )

    return F.transform(F.array(lines), join_remaining)[0]
