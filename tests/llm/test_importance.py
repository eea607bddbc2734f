"""Tests for importance weights against a reference model, and for the resampled distribution."""

import math
from collections import Counter
from statistics import mean

import pytest

from salesmart.llm.importance import build_target_from_labels, importance_resample
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    collect_results,
    sliding_windows,
    split_words,
)
from tests.support import make_df


def test_weights_match_reference_likelihood_ratio(spark):
    def count_ngrams(*texts: str) -> Counter:
        return Counter(
            ngram
            for text in texts
            for n in (1, 2)
            for ngram in sliding_windows(text.split(), n)
        )

    rows = [
        (1, "a fine day"),
        (2, "buy now buy now"),
        (3, "a fine fine buy"),
        (4, "day"),
    ]
    target_counts = count_ngrams("a fine day")
    raw_counts = count_ngrams(*(text for _, text in rows))
    sampled_df = importance_resample(
        make_corpus(spark, rows), make_corpus(spark, rows[:1]), 0.5, buckets=4099
    )
    for row in collect_results(sampled_df, rows):
        ratios = [
            (target_counts[ngram] + 5)
            / (raw_counts[ngram] * target_counts.total() / raw_counts.total() + 5)
            for ngram in count_ngrams(row.text).elements()
        ]
        assert row.log_weight == pytest.approx(256 * mean(map(math.log, ratios)))


def test_sample_follows_target_distribution(spark):
    docs_df = make_corpus(
        spark, [(doc_id, "ab"[doc_id % 2]) for doc_id in range(20_000)]
    )
    target_df = make_corpus(spark, [*enumerate("aaab" * 1000)])
    selected_df = importance_resample(
        docs_df, target_df, 0.05, example_features=1
    ).filter("kept")
    counts = dict(selected_df.groupBy("text").count().collect())
    assert counts["a"] + counts["b"] == 1000
    assert counts["a"] == pytest.approx(750, abs=45)


def test_texts_without_words_are_never_selected(spark):
    sampled_df = importance_resample(
        make_corpus(spark, EDGE_CASE_ROWS), make_corpus(spark, []), 1.0
    )
    for row in collect_results(sampled_df, EDGE_CASE_ROWS):
        assert (row.kept, row.log_weight) == (
            (True, 0) if split_words(row.text) else (False, None)
        )


def test_target_uses_worst_label_per_document(spark):
    labels = [
        (1, 1, 0),
        (2, 1, 1),
        (3, 1, 0),
        (3, 0, 0),
        (4, None, 0),
        (5, 1, None),
        (None, 1, 0),
    ]
    target_df, fraction = build_target_from_labels(
        make_corpus(spark, [(doc_id, "text") for doc_id in range(7)]),
        make_df(spark, labels, "doc_id long, quality int, toxic int"),
    )
    assert (sorted(row.doc_id for row in target_df.collect()), fraction) == (
        [1, 5],
        0.75,
    )
