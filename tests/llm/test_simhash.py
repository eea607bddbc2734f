"""Test SimHash grouping against brute-force fingerprints and Hamming distances."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from salesmart.llm.bk_forest import BKForest
from salesmart.llm.simhash import (
    cell_masks,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_corpus,
    random_text,
    collect_results,
    sliding_windows,
    split_words,
)
from tests.support import reference_connected_components


def reference_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = sliding_windows(words, min(4, len(words)))
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_groups(fingerprints: list[int]) -> dict[int, int]:
    pairs = combinations(set(fingerprints), 2)
    return reference_connected_components(
        fingerprints, (pair for pair in pairs if _hamming_distance(*pair) <= 4)
    )


def _hamming_distance(left: int, right: int) -> int:
    return (left ^ right).bit_count()


@pytest.mark.parametrize("radius", [0, 2, 4, 64])
def test_bk_forest_search_matches_brute_force_per_tree(radius):
    rng = np.random.default_rng(radius)
    tree_ids = np.sort(rng.integers(3, size=300))
    values = rng.integers(2**12, size=300)
    values = values.astype(np.uint64) << np.uint64(52)
    batches = BKForest.build(tree_ids, values).search(tree_ids, values, radius)
    is_match = (np.bitwise_count(values[:, None] ^ values) <= radius) & (
        tree_ids[:, None] == tree_ids
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        *zip(*is_match.nonzero())
    ]


@pytest.mark.parametrize("fingerprints", [10, 10**8, 10**11])
def test_similar_fingerprints_share_a_cell_at_any_scale(fingerprints):
    masks = cell_masks(4, fingerprints)
    rng = random.Random(0)
    assert fingerprints / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 1024
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize(
    ("shard_size", "broadcast_bytes"), [(100_000, 2**26), (8, 3000)]
)
def test_groups_match_brute_force(spark, shard_size, broadcast_bytes):
    rng = random.Random(1)
    rows = [(500, "Two WORDS"), (501, "two\twords"), *EDGE_CASE_ROWS]
    for seed in range(3):
        words = random_text(seed, 300).split()
        for variant in range(40):
            words[rng.randrange(300)] = random_text((seed, variant), 1)
            rows.append((3 * (17 * variant % 40) + seed, " ".join(words)))
    grouped_df = group_near_duplicates(
        make_corpus(spark, rows), shard_size=shard_size, broadcast_bytes=broadcast_bytes
    )

    results = collect_results(grouped_df, rows)
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    assert [row.fingerprint % 2**64 for row in results] == fingerprints
    groups = [*map(reference_groups(fingerprints).get, fingerprints)]
    assert 10 < len(set(groups)) < len(set(fingerprints)) / 2
    for row, group in zip(results, groups):
        ids = {
            doc_id for (doc_id, _), doc_group in zip(rows, groups) if doc_group == group
        } - {None}
        assert row.component_id == min(ids, default=None)
        assert row.is_representative == (row.doc_id == row.component_id)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = make_corpus(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    ids = [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()]
    assert ids == [None, -(2**63), 9001, 9004, 9005, 9006, 9006, 9007]
