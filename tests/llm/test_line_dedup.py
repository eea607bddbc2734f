"""Tests for line deduplication against exact pairwise similarity."""

import random
from collections import Counter
from itertools import combinations
from string import ascii_lowercase, digits

import pytest
from pyspark.sql import functions as F

from salesmart.llm import line_dedup
from salesmart.llm.line_dedup import LineSimilarity, remove_duplicate_lines
from salesmart.runtime import scratch
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus,
    random_text,
    sliding_windows,
)
from tests.support import bag, reference_connected_components


def reference_line_dedup(rows: list[tuple]) -> Counter:
    def trim(line: str) -> str:
        return line.strip(" \t\x0b\x0c\r")

    lines = {trim(line) for _, text in rows for line in (text or "").split("\n")}
    shingles = {line: set(sliding_windows(line, 8)) or {line} for line in lines}
    edges = [
        (left, right)
        for left, right in combinations(lines, 2)
        if 9 * len(shingles[left] & shingles[right])
        >= 4 * (len(shingles[left]) + len(shingles[right]))
    ]
    components = reference_connected_components(lines, edges)
    seen = set()
    deduped = {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        retained_lines = []
        for line in (text or "").split("\n"):
            if not trim(line) or components[trim(line)] not in seen:
                retained_lines.append(line)
            seen.add(components[trim(line)])
        deduped[doc_id, text] = doc_id, text and "\n".join(retained_lines)
    return Counter(deduped[row] for row in rows)


def test_default_lsh_banding_has_high_recall():
    similarity = LineSimilarity()
    assert similarity.recall(similarity.threshold) > 0.99
    assert similarity.recall(0.9) > 0.9999


def test_short_lines_meet_expected_lsh_recall(spark):
    # Each synthetic line follows a prefix of itself. Pair similarity is 0.8, 0.83 or 0.9.
    lengths = [(11, 12), (15, 17), (19, 22), (23, 27), (26, 30), (16, 17)]
    pairs_per_length = 1000
    rng, rows = random.Random(3), []
    for prefix_length, line_length in lengths:
        for _ in range(pairs_per_length):
            line = "".join(rng.sample(ascii_lowercase + digits, line_length))
            rows.append((len(rows), f"{line[:prefix_length]}\n{line}"))
    unchanged_df = remove_duplicate_lines(make_corpus(spark, rows)).filter(
        "n_lines_removed = 0"
    )
    false_negatives = Counter(
        lengths[row.doc_id // pairs_per_length] for row in unchanged_df.collect()
    )
    assert max(false_negatives.values(), default=0) <= 0.015 * pairs_per_length
    assert false_negatives.total() <= 0.007 * len(rows)
    assert false_negatives[16, 17] <= 1


def test_keeps_first_occurrence_of_exact_and_near_duplicate_lines(spark):
    line = random_text("line", 30)
    unrelated_line = random_text("unlike", 30)
    rows = [
        (2, f"{line}!\n\nmenu\n{line[:90]}{unrelated_line}"),
        (1, f"menu\r\n{line}\n\n  menu"),
        (3, line),
        (None, "menu\nown"),
        (4, None),
    ]
    assert bag(remove_duplicate_lines(make_corpus(spark, rows))) == Counter(
        [
            (1, f"menu\r\n{line}\n", *COLLIDING_COLUMNS, 4, 1),
            (2, f"\n{line[:90]}{unrelated_line}", *COLLIDING_COLUMNS, 4, 2),
            (3, "", *COLLIDING_COLUMNS, 1, 1),
            (None, "own", *COLLIDING_COLUMNS, 2, 1),
            (4, None, *COLLIDING_COLUMNS, 0, 0),
        ]
    )


def test_connected_components_match_brute_force(spark):
    # Each cluster changes one word at a time, so its first and last lines only match transitively.
    rng, lines = random.Random(2), ["=" * 40, "=" * 400, "ab" * 30, "ba" * 90]
    for cluster in range(6):
        words = random_text(cluster, 20 + 12 * cluster).split()
        for variant in range(30):
            words[rng.randrange(len(words))] = random_text((cluster, variant), 1)
            lines += [" ".join(words)] * rng.randint(1, 2)
    rng.shuffle(lines)
    rows = [
        (doc_id, "\n".join(lines[doc_id::50])) for doc_id in range(50)
    ] + EDGE_CASE_ROWS
    deduped_df = remove_duplicate_lines(make_corpus(spark, rows))
    assert bag(deduped_df.select("doc_id", "text")) == reference_line_dedup(rows)


def test_splitting_near_threshold_cluster_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_MATES_PER_PART", 50)
    rng = random.Random(5)
    base_words = random_text("family", 40).split()
    lines = []
    for variant in range(60):
        words = [*base_words]
        for edit in range(rng.randint(1, 5)):
            words[rng.randrange(len(words))] = random_text((variant, edit), 1)
        lines += [" ".join(words), " ".join(words) + "!"]
    rows = [*enumerate(lines)]
    deduped_df = remove_duplicate_lines(
        make_corpus(spark, rows), LineSimilarity(bands=16, rows_per_band=2)
    )
    expected = reference_line_dedup(rows)
    assert 5 < sum(text != "" for _, text in expected) < 55
    assert bag(deduped_df.select("doc_id", "text")) == expected


def test_minhash_with_integer_overflow_matches_32_bit_modulo(spark, configure, capsys):
    configure({"spark.sql.ansi.enabled": True})
    line = "a line made up for the test, which is longer than one block"
    single_row_df = spark.range(1)
    shingle_exprs = [
        f"hash(encode('{line[n : n + 8]}', 'UTF-16LE'))" for n in range(len(line) - 7)
    ]
    hashes = single_row_df.selectExpr(*shingle_exprs).first()
    multipliers = [random.Random(seed).getrandbits(32) | 1 for seed in range(40)]
    minhashes = [
        f"{min(value * multiplier % 2**32 for value in hashes)}L"
        for multiplier in multipliers
    ]
    expected_df = single_row_df.selectExpr(
        *(f"xxhash64({', '.join(minhashes[band::10])})" for band in range(10))
    )

    lines_df = single_row_df.selectExpr("id AS line_id", f"'{line}' AS line")
    band_keys_df = line_dedup._compute_band_keys(lines_df, LineSimilarity())
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    assert band_keys_df.first()["keys"] == list(expected_df.first())
    band_keys_df.explain()
    assert str(2**32 - 1) not in capsys.readouterr().out


@pytest.mark.parametrize("threshold", [0.5, 0.7, 0.8, 0.9, 1.0])
def test_max_unshared_shingles_matches_similarity_threshold(spark, threshold):
    similarity = LineSimilarity(threshold=threshold)
    total_shingles = F.col("id")
    max_unshared = similarity.most_unshared(total_shingles)
    is_exact = similarity.is_reached(
        total_shingles, max_unshared
    ) & ~similarity.is_reached(total_shingles, max_unshared + 1)
    assert (
        spark.range(2, 50_000)
        .filter(~is_exact | (max_unshared > similarity.unshared_bound(total_shingles)))
        .isEmpty()
    )


def test_duplicate_detection_scans_input_only_twice(spark, monkeypatch):
    line = random_text("twice", 30)
    docs_df = scratch.materialize(
        make_corpus(spark, [(1, line), (2, line + "!")]), "documents"
    )
    input_scans, original_store = [], scratch._store

    def store_spy(df, path: str):
        input_scans.append(set(docs_df.inputFiles()) <= set(df.inputFiles()))
        return original_store(df, path)

    monkeypatch.setattr(scratch, "_store", store_spy)
    assert bag(remove_duplicate_lines(docs_df)["doc_id", "text"]) == Counter(
        [(1, line), (2, "")]
    )
    assert sum(input_scans) == 2
