"""Test substring deduplication against a brute-force comparison of all sliding windows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.substring_dedup import remove_repeated_passages
from salesmart.llm.suffix_automaton import SuffixAutomaton
from salesmart.llm.support.words import Words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    random_text,
    collect_results,
    sliding_windows,
    split_words,
)

PASSAGES = st.lists(st.text("abc", max_size=12), min_size=1, max_size=5)


def reference_substring_dedup(rows: list[tuple], width: int) -> list[str]:
    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in sliding_windows(split_words(text), width):
            min_doc_ids.setdefault(window, doc_id)
    deduplicated_texts = []
    for doc_id, text in rows:
        words, duplicate_indices = split_words(text), set()
        for start, window in enumerate(sliding_windows(words, width)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                duplicate_indices.update(range(start, start + width))
        deduplicated_texts.append(
            " ".join(
                word
                for index, word in enumerate(words)
                if index not in duplicate_indices
            )
        )
    return deduplicated_texts


@settings(deadline=None, database=None)
@given(PASSAGES, st.text("abcd", max_size=12), st.integers(0, 5))
def test_matching_statistics_equal_brute_force_over_earlier_passages(
    passages, text, doc_id
):
    words = Words.of(pa.array(map(" ".join, passages)))
    original_automaton = SuffixAutomaton.build(words, np.arange(len(passages)))
    automaton = SuffixAutomaton.from_bytes(original_automaton.to_bytes())
    match_lengths = automaton.matching_statistics(
        Words.of(pa.array([" ".join(text)])), np.array([doc_id])
    )
    earlier_text = "|".join(passages[:doc_id])
    assert match_lengths.tolist() == [
        max(
            length
            for length in range(end + 1)
            if text[end - length : end] in earlier_text
        )
        for end in range(1, len(text) + 1)
    ]


def test_removes_only_spans_meeting_minimum_length(spark):
    shared = random_text("shared", 13)
    short = random_text("short", 12)
    rows = [
        (1, f"{shared} x {short}"),
        (2, f"a {shared}\n{short} b"),
        (0, f"{short} y {short}"),
    ]
    first, second, _ = collect_results(
        remove_repeated_passages(make_corpus(spark, rows)), rows
    )
    assert (first.n_words, first.n_removed, first.removed_spans) == (26, 0, [])
    assert (second.n_removed, second.removed_spans) == (13, [(1, 14)])
    assert second.kept_text == f"a {short} b"


@pytest.mark.parametrize(("width", "broadcast_bytes"), [(13, 2**26), (5, 6000)])
def test_deduplication_matches_brute_force(spark, width, broadcast_bytes):
    rng = random.Random(width)
    passages = [random_text(seed, rng.randrange(4, 300)) for seed in range(12)]
    passages += [" ".join(rng.choices("ab", k=60)) for _ in range(12)]
    ids = rng.sample(range(-50, 50), 40)
    rows = [
        (doc_id, "\n".join(rng.choices(passages, k=4))) for doc_id in ids
    ] + EDGE_CASE_ROWS
    rows += [
        (70, f"{passages[0]} " * 9),
        (71, "a " * 700),
        (72, "a " * 900),
        (None, passages[1]),
    ]

    deduplicated_df = remove_repeated_passages(
        make_corpus(spark, rows),
        min_words=width,
        shard_words=1000,
        broadcast_bytes=broadcast_bytes,
    )
    results = collect_results(deduplicated_df, rows)
    assert [row.kept_text for row in results] == reference_substring_dedup(rows, width)
    for row in results:
        assert row.n_words == len(split_words(row.text))
        assert row.n_removed == sum(end - start for start, end in row.removed_spans)
