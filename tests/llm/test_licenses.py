"""Tests for license scanning, using notices embedded in synthetic text."""

import random

import pytest

from salesmart.llm.license_templates import LICENSE_TEMPLATES
from salesmart.llm.licenses import (
    CHUNK,
    choose_banding,
    min_jaccard_similarity,
    scan_licenses,
)
from tests.llm.corpora import (
    LONG_DOC_WORD_COUNT,
    EDGE_CASE_ROWS,
    make_corpus,
    random_text,
    collect_results,
    sliding_windows,
)


@pytest.mark.parametrize("chunk", range(1, CHUNK + 1))
def test_lsh_banding_meets_target_recall(chunk):
    similarity = min_jaccard_similarity(chunk, 0.8)
    assert choose_banding(similarity, 0.999).collision_probability(similarity) >= 0.999


def test_detects_all_builtin_templates_without_false_positives(spark):
    templates = [
        (name, text) for name in LICENSE_TEMPLATES for text in LICENSE_TEMPLATES[name]
    ]
    rows = [
        (i, f"{random_text(i, i)}\n/* {text.upper()} */ {random_text(-i, i % 5)}")
        for i, (_, text) in enumerate(templates)
    ]
    rows += [
        (
            100,
            f"All rights reserved. {random_text(0, LONG_DOC_WORD_COUNT)} Released under the MIT License.",
        )
    ]
    rows += [
        (101, "He reserved all rights under the license that MIT gave."),
        *EDGE_CASE_ROWS,
    ]

    results = collect_results(scan_licenses(make_corpus(spark, rows)), rows)
    expected = [[name] for name, _ in templates] + [["All-Rights-Reserved", "MIT"]]
    assert [row.licenses for row in results] == expected + [[]] * (
        1 + len(EDGE_CASE_ROWS)
    )
    assert all(
        row.containment == row.has_license == bool(row.licenses) for row in results
    )


def test_reports_exact_containment_for_edited_notices(spark):
    rng = random.Random(0)
    notice = random_text("notice", 51).split()
    rows = []
    for i in range(120):
        edit_positions = rng.sample(range(51), i % 9)
        words = [
            "changed" if position in edit_positions else word
            for position, word in enumerate(notice)
        ]
        rows.append(
            (i, f"{random_text(i, i)} {' '.join(words)} {random_text('end', 9)}")
        )

    scanned_df = scan_licenses(
        make_corpus(spark, rows), {"own": [" ".join(notice)], "tiny": ["changed"]}
    )
    for row in collect_results(scanned_df, rows):
        containment = (
            len(
                set(sliding_windows(notice, 2))
                & set(sliding_windows(row.text.split(), 2))
            )
            / 50
        )
        assert (row.licenses, row.containment) == (
            (["own"], containment) if containment >= 0.8 else ([], 0)
        )
