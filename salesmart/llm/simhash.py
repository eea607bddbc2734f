"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Searching a single tree of all fingerprints would visit most of its nodes, so the bits are split
into blocks. Two fingerprints within Hamming distance k differ in at most k blocks, and therefore
share a cell (hash bucket) for some combination of blocks. Each cell is indexed by one BK-tree, or
by several if it is oversized. The trees are grouped into shards, which are broadcast for searching.
"""

import math
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesmart.llm.bk_forest import BKForest
from salesmart.llm.support import arrays
from salesmart.llm.support.documents import (
    IDENTITY_COLUMNS,
    annotate,
    select_texts,
    unnest_columns,
    nest_columns,
)
from salesmart.llm.support.shards import SHARD_BROADCAST_BYTES, search_shards
from salesmart.llm.support.staging import broadcast_if_small, staging_conf
from salesmart.llm.support.words import Words, text_slices
from salesmart.operators.components import find_component_roots
from salesmart.operators.joins import join_lookup
from salesmart.runtime.scratch import materialize, materialize_and_clean_up

HASH_SEED = 42
SHARD_SIZE = 100_000

_MEAN_CELL_SIZE = 256
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = SHARD_SIZE,
    broadcast_bytes: int = SHARD_BROADCAST_BYTES,
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Two documents are linked if their fingerprints are within Hamming distance ``max_distance``.

    Adds ``fingerprint`` (see ``simhash``); ``component_id``, the group's smallest ``doc_id``; and
    ``is_representative``, which flags one document per group: the one with that id, with ties
    broken by the smallest text hash.

    Texts with no words have fingerprint 0 and are grouped normally. Null ids sort last, so
    ``component_id`` is null only if every id in the group is null. The search is exact;
    ``shard_size`` and ``broadcast_bytes`` limit memory use and do not affect the result.
    """
    groups = _build_duplicate_groups(
        docs, shingle_words, max_distance, shard_size, broadcast_bytes
    )
    results = {
        name: F.col(name)
        for name in ("fingerprint", "component_id", "is_representative")
    }
    return annotate(docs, groups, **results)


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group: its representative, deduplicated if that row is repeated."""
    groups = _build_duplicate_groups(
        docs, shingle_words, max_distance, SHARD_SIZE, SHARD_BROADCAST_BYTES
    )
    duplicates = groups.filter(~F.col("is_representative") | (F.col("copies") > 1))
    duplicates = broadcast_if_small(
        duplicates.select(*IDENTITY_COLUMNS, "is_representative")
    )
    flagged = annotate(
        nest_columns(docs), duplicates, is_repeated=F.col("is_representative")
    )
    deduplicated = flagged.filter("is_repeated").dropDuplicates(["doc_id", "text"])
    return unnest_columns(
        flagged.filter(F.isnull("is_repeated")).unionByName(deduplicated)
    )


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Only
    ASCII letters are lowercased, shingle words are joined by a single space, and repeated shingles
    count each time. A text shorter than ``shingle_words`` is a single shingle, and a text with no
    words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_fingerprints(texts[rows], shingle_words)
            for rows in text_slices(texts)
        ]
        return pa.array(np.concatenate(chunks))

    return F.arrow_udf(fingerprint_batch, "long")(text)


def cell_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one.

    The number and width of the masks grow with ``num_fingerprints`` to bound the mean cell size.
    """
    required_bits = math.log2(max(num_fingerprints / _MEAN_CELL_SIZE, 1))
    blocks_per_mask = 1
    while 64 * blocks_per_mask / (blocks_per_mask + max_distance) < required_bits:
        blocks_per_mask += 1
    num_blocks = blocks_per_mask + max_distance
    blocks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.uint64([*map(sum, combinations(blocks, blocks_per_mask))])
        .view(np.int64)
        .tolist()
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(pc.ascii_lower(texts))
    shingle_counts = np.maximum(
        words.sizes - shingle_words + 1, np.minimum(words.sizes, 1)
    )
    rows = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = arrays.concat_ranges(words.offsets[:-1], shingle_counts)
    ends = np.minimum(starts + shingle_words, words.offsets[1:][rows])

    text_bytes = (
        Words(words.values, words.offsets[[0, -1]]).joined()[0].as_buffer().to_pybytes()
    )
    byte_offsets = arrays.sizes_to_offsets(
        pc.binary_length(words.values).to_numpy() + 1
    )
    byte_ranges = zip(byte_offsets[starts].tolist(), (byte_offsets[ends] - 1).tolist())
    hashes = np.array(
        [xxh64_intdigest(text_bytes[a:b], HASH_SEED) for a, b in byte_ranges], "<u8"
    )

    # A per-text histogram of each byte is much cheaper than counting all 64 bits individually.
    bit_counts = [
        np.bincount(rows * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def _build_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    shard_size: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Materialize each document's fingerprint, group assignment and row count (``copies``)."""

    def build_groups() -> DataFrame:
        fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
        fingerprints = (
            select_texts(docs)
            .select(*IDENTITY_COLUMNS, fingerprint)
            .groupBy(*IDENTITY_COLUMNS, "fingerprint")
        )
        fingerprints = materialize(
            fingerprints.agg(F.count("*").alias("copies")), "fingerprints"
        )
        edges = _build_edges(fingerprints, max_distance, shard_size, broadcast_bytes)
        roots = find_component_roots(edges, "fingerprint", "root")
        with_roots = join_lookup(fingerprints, roots, "fingerprint").withColumns(
            {
                "root": F.coalesce("root", "fingerprint"),
                "place": F.struct(F.isnull("doc_id").alias("no_id"), *IDENTITY_COLUMNS),
            }
        )
        representatives = with_roots.groupBy("root").agg(F.min("place").alias("first"))
        return join_lookup(with_roots, representatives, "root").select(
            *fingerprints.columns,
            F.col("first.doc_id").alias("component_id"),
            (F.col("place") == F.col("first")).alias("is_representative"),
        )

    with staging_conf(docs.sparkSession):
        return materialize_and_clean_up(
            docs.sparkSession, build_groups, "near_duplicates"
        )


def _build_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int, broadcast_bytes: int
) -> DataFrame:
    """Return fingerprint edges with the same connectivity as all pairs within ``max_distance``."""
    num_fingerprints = fingerprints.count()
    masks = cell_masks(max_distance, num_fingerprints)
    mask = F.explode(F.expr(f"array({', '.join(f'{bitmask}L' for bitmask in masks)})"))
    cell = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
        "cell"
    )
    distinct_fingerprints = fingerprints.select("fingerprint").distinct()
    cells = distinct_fingerprints.withColumn("mask", mask).select("fingerprint", cell)
    shared_cells = cells.groupBy("cell").count().filter(F.col("count") > 1)
    part_counts = shared_cells.select(
        "cell", F.ceil(F.col("count") / shard_size).alias("parts")
    )
    members = join_lookup(cells, part_counts, "cell", how="inner").select(
        "fingerprint", "cell", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part")
    )
    members = materialize(members, "cell_members")

    tree_id = F.xxhash64("cell", "part")
    shard_id = F.pmod(
        tree_id, F.lit(max(1, math.ceil(num_fingerprints * len(masks) / shard_size)))
    )
    columns = (shard_id.alias("shard"), tree_id.alias("tree"), "fingerprint")
    forests = members.select(*columns).groupBy("shard")
    forests = forests.applyInArrow(_build_shard, "shard long, index binary")
    # Hamming distance is symmetric, so a fingerprint can skip the cell partitions after its own.
    probes = members.withColumn("part", F.explode(F.sequence(F.lit(0), "part"))).select(
        *columns
    )
    return search_shards(
        materialize(forests, "bk_forests"),
        probes,
        partial(_find_spanning_edges, radius=max_distance),
        "high long, low long",
        probes_per_task=shard_size,
        broadcast_bytes=broadcast_bytes,
    ).distinct()


def _build_shard(members: pa.Table) -> pa.Table:
    members = members.sort_by([("tree", "ascending"), ("fingerprint", "ascending")])
    fingerprints = members["fingerprint"].to_numpy().view(np.uint64)
    forest = BKForest.build(members["tree"].to_numpy(), fingerprints)
    return pa.table({"shard": members["shard"][:1], "index": [arrays.pack(*forest)]})


def _find_spanning_edges(index: bytes, probes: pa.Table, radius: int) -> dict:
    """Search a shard, incrementally merging matches into at most one edge per fingerprint."""
    forest = BKForest(*arrays.unpack(index))
    queries = probes["fingerprint"].to_numpy()
    all_fingerprints = np.concatenate([queries, forest.fingerprints.view(np.int64)])
    vertices, vertex_ids = np.unique(all_fingerprints, return_inverse=True)
    roots = np.arange(len(vertices))
    for query, node in forest.search(
        probes["tree"].to_numpy(), queries.view(np.uint64), radius
    ):
        roots = _union_sets(roots, vertex_ids[query], vertex_ids[len(queries) + node])
    has_parent = vertices != vertices[roots]
    return {"high": vertices[has_parent], "low": vertices[roots[has_parent]]}


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``(left, right)`` pair using vectorized union-find.

    Both ``roots`` and the result map each element to the smallest member of its set.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
