"""Tests for Bloom filter error bounds, and for scoring against a dict-based reference model."""

import cProfile
import math
import pstats
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from salesmart.llm import lm_scoring
from salesmart.llm.bloom import LogFrequencyBloom
from salesmart.llm.lm_scoring import score_documents, train_ngram_model
from salesmart.runtime import scratch
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_corpus,
    random_text,
    collect_results,
    sliding_windows,
    split_words,
)


def reference_tokens(text: str | None) -> list:
    return [*split_words(ascii_lower(text)), None]


def reference_score(text: str | None, counts: Counter, denominator: int) -> float:
    def get_quantised_count(ngram: list) -> float:
        count = counts[tuple(ngram)]
        return 1.5 * 2 ** (count.bit_length() - 1) - 0.5 if count else 0

    tokens, score = reference_tokens(text), 0.0
    for position, token in enumerate(tokens):
        prob = (get_quantised_count([token]) + 1) / denominator
        for start in range(position - 1, max(position - 3, -1), -1):
            if context_count := get_quantised_count(tokens[start:position]):
                prob = (
                    0.8 * prob
                    + 0.2
                    * get_quantised_count(tokens[start : position + 1])
                    / context_count
                )
        score += math.log10(prob)
    return score


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    bloom = LogFrequencyBloom()
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = 1 + rng.zipf(2, len(keys))
    levels = bloom.levels(counts)
    filter_bits = bloom.build(keys, levels)

    assert (np.abs(np.log2(bloom.counts(levels) / counts)) < 0.6).all()
    assert (bloom.probe(filter_bits, keys) >= levels).all()
    assert (bloom.probe(filter_bits, keys) > levels).mean() < 0.006
    assert (bloom.probe(filter_bits, absent_keys) > 0).mean() < 0.006


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    rng = random.Random(0)
    words = ["The", "the", "É", "é", *map(str, range(60))]
    weights = [1 / n for n in range(1, 65)]
    texts = [
        " ".join(rng.choices(words, weights, k=word_count)) for word_count in range(60)
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS[:6]]


@pytest.fixture(scope="module")
def model(spark, training):
    low_error_bloom = LogFrequencyBloom(bits_per_insertion=1000)
    return train_ngram_model(
        make_corpus(spark, training), bloom=low_error_bloom, shard_bytes=20_000
    )


@pytest.mark.parametrize("limits", [{}, {"broadcast_bytes": 0, "broadcast_tokens": 20}])
def test_scores_match_reference_model(spark, training, model, limits):
    counts = Counter(
        ngram
        for _, text in training
        for n in (1, 2, 3)
        for ngram in sliding_windows(reference_tokens(text), n)
    )
    denominator = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )
    rows = training[:60:5] + [(100, "the unseen the 1 0 The"), *EDGE_CASE_ROWS]
    assert model.shards > 1

    for row in collect_results(
        score_documents(make_corpus(spark, rows), model, **limits), rows
    ):
        unigram_counts = [counts[(token,)] for token in reference_tokens(row.text)]
        assert (row.n_tokens, row.n_known) == (
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 1) / denominator) for n in unigram_counts)
        )
        assert row.score == pytest.approx(
            reference_score(row.text, counts, denominator)
        )


def test_singleton_ngrams_contribute_to_score(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_NGRAMS_PER_LANE", 2)
    text = random_text("once", 30)
    rows = [
        (1, text),
        (2, " ".join(reversed(text.split()))),
        (3, random_text("never", 30)),
    ]
    low_error_bloom = LogFrequencyBloom(bits_per_insertion=1000)
    model = train_ngram_model(
        make_corpus(spark, rows[:1]), bloom=low_error_bloom, shard_bytes=200
    )
    counts = Counter(
        ngram for n in (1, 2, 3) for ngram in sliding_windows(reference_tokens(text), n)
    )
    expected = [reference_score(doc_text, counts, 31 + 31 + 1) for _, doc_text in rows]

    for limits in ({}, {"broadcast_bytes": 0}):
        results = collect_results(
            score_documents(make_corpus(spark, rows), model, **limits), rows
        )
        original_score, reversed_score, unseen_score = scores = [
            row.score for row in results
        ]
        assert original_score > reversed_score > unseen_score
        assert scores == pytest.approx(expected)


@pytest.fixture
def shuffled(monkeypatch, capsys) -> dict[str, list[float]]:
    """Record the shuffle size in bytes of each materialized count, build and probe step."""
    bytes_by_step = defaultdict(list)
    original_store = scratch._store
    units = {"B": 1, "KiB": 2**10, "MiB": 2**20}

    def store_spy(df, path):
        if step_match := re.search(r"/(ngram_[a-z]+|model_scores)", path):
            df.collect()
            df.explain("formatted")
            plan = capsys.readouterr().out
            sizes = re.findall(r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w+)", plan)
            bytes_by_step[step_match[1]].append(
                sum(float(size) * units[unit] for size, unit in sizes)
            )
        return original_store(df, path)

    monkeypatch.setattr(scratch, "_store", store_spy)
    return bytes_by_step


def test_each_step_shuffles_less_than_half_of_ngram_key_bytes(spark, shuffled):
    rows = [(doc_id, random_text(doc_id, 1000)) for doc_id in range(24)]
    docs_df = make_corpus(spark, rows)
    key_bytes = 8 * 3 * 1000 * len(rows)
    model = train_ngram_model(make_corpus(spark, rows[:20]), shard_bytes=8000)

    def compute_scores(**limits) -> list[float]:
        return [
            row.score
            for row in collect_results(score_documents(docs_df, model, **limits), rows)
        ]

    expected = compute_scores()
    assert compute_scores(broadcast_bytes=8000 * model.shards // 3) == expected
    assert max(shuffled["ngram_levels"]) == 0
    assert compute_scores(broadcast_bytes=0) == expected
    assert len(shuffled) == 4
    for sizes in shuffled.values():
        assert 0 < max(sizes) < key_bytes / 2


def test_calls_per_batch_do_not_scale_with_bucket_count():
    batch = pa.record_batch({"text": [random_text("dealt", 5000)]})

    def count_calls(buckets: int) -> int:
        with cProfile.Profile() as profile:
            partitioned_batches = [
                *lm_scoring._partition_ngram_counts(
                    [batch], order=3, buckets=buckets, turn=1
                )
            ]
        assert sum(map(len, partitioned_batches)) > buckets / 5
        return pstats.Stats(profile).total_calls

    baseline_calls = min(count_calls(8), count_calls(8))
    assert count_calls(4000) < 2 * baseline_calls


def test_input_is_scanned_once_per_counting_pass_and_once_for_scoring(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = make_corpus(spark, [(1, random_text("read", 50))]).select(
        "doc_id", "text"
    )
    docs_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    model = train_ngram_model(docs_df)
    assert rows_read.value == 4

    for limits in ({}, {"broadcast_bytes": 0}):
        rows_read.value = 0
        score_documents(docs_df, model, **limits)
        assert rows_read.value == 1


def test_collects_most_frequent_tokens_up_to_limit(model):
    counts = sorted((row["count"] for row in model.vocabulary.collect()), reverse=True)
    _, top_counts = lm_scoring._collect_frequent_tokens(model, 20)
    assert 15 < len(top_counts) <= 20
    assert sorted(top_counts, reverse=True) == counts[: len(top_counts)]


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    row = score_documents(
        make_corpus(spark, [(1, "a b")]), train_ngram_model(make_corpus(spark, []))
    ).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)


def test_packed_batches_are_stored_in_small_row_groups(spark, model, monkeypatch):
    row_group_sizes = []
    original_materialize = lm_scoring.materialize

    def materialize_spy(df, purpose):
        materialized_df = original_materialize(df, purpose)
        for metadata in map(pq.read_metadata, materialized_df.inputFiles()):
            row_group_sizes.extend(
                metadata.row_group(n).total_byte_size
                for n in range(metadata.num_row_groups)
            )
        return materialized_df

    monkeypatch.setattr(lm_scoring, "materialize", materialize_spy)
    words_expr = "CAST(sequence(id * 10000, id * 10000 + 9999) AS array<string>)"
    docs_df = spark.range(0, 250, 1, 1).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    score_documents(docs_df, model, broadcast_bytes=0)

    assert max(row_group_sizes) < 16 * 1024 * 1024 < sum(row_group_sizes)
    assert spark.conf.get("parquet.block.size", None) is None
