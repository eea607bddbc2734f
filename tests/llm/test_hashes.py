"""Tests for optimised word hashing, ranking and partitioning against reference implementations."""

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm.support import arrays, hashes
from salesmart.llm.support.words import Words, word_hashes
from tests.llm.corpora import EDGE_CASE_ROWS


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_rank_distinguishes_hashes_differing_only_in_low_bits(size):
    rng = np.random.default_rng(size)
    base_hashes = rng.choice(rng.integers(2**64, size=50, dtype=np.uint64), size)
    values = base_hashes ^ rng.integers(4, size=size, dtype=np.uint64)

    for actual, expected in zip(
        hashes.rank(values), np.unique(values, return_inverse=True)
    ):
        assert np.array_equal(actual, expected)


@pytest.mark.parametrize("count", [1, 4, 7, 141])
def test_boundary_hashes_are_assigned_to_correct_partition(count):
    boundaries = [
        (partition * 2**32 // count + delta) << 32
        for partition in range(count)
        for delta in (0, 1)
    ]
    values = np.unique(
        np.uint64(
            [
                (boundary + delta) % 2**64
                for boundary in boundaries
                for delta in (-1, 0, 1)
            ]
        )
    )
    expected = [
        values[arrays.hash_range_index(values, count) == partition]
        for partition in range(count)
    ]
    rows = hashes.to_binary_rows(
        values, hashes.offsets(values, count, np.arange(count))
    )

    for partition, partition_hashes in enumerate(expected):
        row = pa.chunked_array([rows[partition : partition + 1]])
        assert np.array_equal(hashes.from_binary_rows(row, np.uint64), partition_hashes)
        assert np.array_equal(
            hashes.within(values, count, range(partition, partition + 1)),
            partition_hashes,
        )
    assert (
        len(hashes.from_binary_rows(pa.chunked_array([], pa.binary()), np.uint64)) == 0
    )


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_in_place_word_hashes_match_copied_word_hashes(kind):
    varied_length_text = " ".join("x" * length for length in range(70))
    texts = pa.array(
        ["left out", varied_length_text, *(text for _, text in EDGE_CASE_ROWS)], kind
    )[1:]
    words, (actual_hashes, offsets) = Words.of(texts), word_hashes(texts)

    assert np.array_equal(actual_hashes, words.hashes())
    assert np.array_equal(offsets, words.offsets)
