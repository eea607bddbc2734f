"""License notice detection using MinHash LSH retrieval and exact containment checks.

Documents are split into sliding windows of word shingles with 50% overlap. Templates are split into
chunks short enough to fit within one window. A matching chunk therefore has a known minimum Jaccard
similarity with some window, and its MinHash bands are chosen to reach the target collision
probability at that similarity. Each candidate is then verified against the actual shingles.

Uses only Spark built-in functions. No text is shuffled as long as the templates are small.
"""

import math
import random
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.license_templates import LICENSE_TEMPLATES
from salesmart.llm.support.documents import (
    IDENTITY_COLUMNS,
    annotate,
    positions,
    select_texts,
)
from salesmart.llm.support.staging import broadcast_if_small, staging_conf
from salesmart.operators.rows import create_literal_df, union_all
from salesmart.runtime.scratch import materialize, materialize_and_clean_up

WINDOW = 16
STRIDE = 8
CHUNK = WINDOW - STRIDE + 1

_MAX_BANDS = 64
_MAX_ROWS_PER_BAND = 2
_WORD_PATTERN = r"[\p{L}\p{N}]++(?:\.\p{N}++)*+"


class Banding(NamedTuple):
    """LSH banding parameters: ``bands`` bands of ``rows`` MinHash values each."""

    rows: int
    bands: int

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity match in any band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def min_jaccard_similarity(chunk_size: int, min_containment: float) -> float:
    """Return the minimum Jaccard similarity between a window and a chunk at ``min_containment``."""
    min_overlap = math.ceil(round(min_containment * chunk_size, 9))
    return min_overlap / (WINDOW + chunk_size - min_overlap)


def choose_banding(similarity: float, recall: float) -> Banding:
    """Choose the most selective banding within ``_MAX_BANDS`` that reaches ``recall``.

    Recall is measured at ``similarity``. Falls back to one row per band if nothing fits the limit.
    """
    for rows in range(_MAX_ROWS_PER_BAND, 0, -1):
        bands = math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows)))
        if bands <= _MAX_BANDS:
            break
    return Banding(rows, bands)


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    *,
    min_containment: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Detect licenses in each document. ``templates`` maps each license to its notice texts.

    A template matches if a single document span contains at least ``min_containment`` of its
    distinct two-word shingles, ignoring case and punctuation. It is retrieved with probability at
    least ``recall`` if one of its chunks meets the same threshold.

    Adds ``has_license``, ``licenses`` (sorted and deduplicated) and ``containment`` (the highest
    score among matches, or 0). Null and empty texts have no license. Single-word templates have no
    shingles and never match.
    """
    spark = docs.sparkSession

    def find_matches() -> DataFrame:
        records = [
            {"license": key, "text": text}
            for key in templates
            for text in templates[key]
        ]
        chunks = _chunk_templates(
            create_literal_df(spark, records, "license string, text string")
        )
        bandings = {
            size: choose_banding(min_jaccard_similarity(size, min_containment), recall)
            for size in chunks.agg(F.collect_set("size")).first()[0] or [CHUNK]
        }
        index = broadcast_if_small(
            materialize(_build_lsh_index(chunks, bandings), "license_index")
        )
        windows = _with_shingles(select_texts(docs)).withColumn(
            "start", F.explode_outer(positions(F.size("shingles"), STRIDE))
        )
        candidates = _with_band_keys(windows, list(bandings.values())).join(
            index, "key"
        )
        return _verify_candidates(candidates, min_containment)

    with staging_conf(spark):
        matches = broadcast_if_small(
            materialize_and_clean_up(spark, find_matches, "licenses")
        )
    return annotate(
        docs,
        matches,
        has_license=F.isnotnull("licenses"),
        licenses=F.coalesce("licenses", F.array()),
        containment=F.coalesce("containment", F.lit(0.0)),
    )


def _with_shingles(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its ordered two-word ``shingles`` and their ``hashes``."""
    num_shingles = F.greatest(F.size("words") - 1, F.lit(0))
    shingles = F.zip_with(
        F.slice("words", 1, num_shingles),
        F.slice("words", 2, num_shingles),
        lambda first, second: F.concat(first, F.lit(" "), second),
    )
    return (
        df.withColumn(
            "words", F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
        )
        .withColumn("shingles", shingles)
        .withColumn("hashes", F.transform("shingles", lambda shingle: F.hash(shingle)))
        .drop("text", "words")
    )


def _chunk_templates(templates: DataFrame) -> DataFrame:
    """Split templates into chunks of ``CHUNK`` shingles; the last may overlap the previous one."""
    last_start = F.greatest(F.size("shingles") - CHUNK + 1, F.lit(1))
    chunk = F.slice("hashes", F.least("start", last_start), CHUNK)
    return (
        _with_shingles(templates)
        .withColumn("start", F.explode(positions(F.size("shingles"), CHUNK)))
        .select(
            "license",
            F.array_distinct("shingles").alias("template"),
            F.size("shingles").alias("reach"),
            F.array_distinct(chunk).alias("hashes"),
            F.lit(1).alias("start"),
        )
        .withColumn("size", F.size("hashes"))
    )


def _build_lsh_index(chunks: DataFrame, bandings: Mapping[int, Banding]) -> DataFrame:
    """Index chunks by band key, using the banding chosen for each chunk size."""
    keyed_chunks = union_all(
        _with_band_keys(chunks.filter(F.col("size") == size), [banding])
        for size, banding in bandings.items()
    )
    return keyed_chunks.select("key", "license", "template", "reach").distinct()


def _with_band_keys(windows: DataFrame, bandings: Sequence[Banding]) -> DataFrame:
    """Emit one row per band, with a ``key`` computed from the ``WINDOW`` ``hashes`` at ``start``.

    Storing bands as rows rather than columns keeps the generated code small enough to compile.
    """
    bands = sorted(
        {(rows, band) for rows, num_bands in bandings for band in range(num_bands)}
    )
    multipliers = [
        [
            random.Random(f"{rows} {band} {row}").getrandbits(31) | 1
            for row in range(rows)
        ]
        for rows, band in bands
    ]
    bands_sql = ", ".join(
        f"array({', '.join(f'{m}L' for m in band)})" for band in multipliers
    )
    hash_columns = {
        f"hash_{offset}": F.expr(
            f"coalesce(bigint(get(hashes, least(start + {offset}, size(hashes)) - 1)), 0L)"
        )
        for offset in range(WINDOW)
    }

    def compute_minhash(row: int) -> Column:
        multiplier = F.col(f"multiplier_{row}")
        permuted = [
            (F.col(name) * multiplier).bitwiseAND(2**32 - 1) for name in hash_columns
        ]
        return F.when(multiplier != 0, F.least(*permuted))

    rows = range(_MAX_ROWS_PER_BAND)
    return (
        windows.withColumns(hash_columns)
        .withColumn("band", F.explode(F.expr(f"array({bands_sql})")))
        .withColumns(
            {f"multiplier_{row}": F.zeroifnull(F.get("band", row)) for row in rows}
        )
        .withColumn("key", F.xxhash64("multiplier_0", *map(compute_minhash, rows)))
        .select(*windows.drop("hashes").columns, "key")
    )


def _verify_candidates(candidates: DataFrame, min_containment: float) -> DataFrame:
    """Check exact containment in each window, extended by the template length on both sides."""
    span_start = F.greatest(F.col("start") - F.col("reach"), F.lit(1))
    span = F.slice("shingles", span_start, 2 * F.col("reach") + WINDOW)
    containment = F.size(F.array_intersect("template", span)) / F.size("template")
    return (
        candidates.groupBy(*IDENTITY_COLUMNS, "license")
        .agg(F.max(containment).alias("containment"))
        .filter(F.col("containment") >= min_containment)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.sort_array(F.collect_list("license")).alias("licenses"),
            F.max("containment").alias("containment"),
        )
    )
