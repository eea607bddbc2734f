"""Tests for quality metrics against reference counts, and for calibrated cutoff error bounds."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.llm.quality_rules import (
    BASE_MEASURES,
    Rule,
    apply_quality_rules,
    binomial_cdf,
    calibrate,
)
from salesmart.llm.support.documents import uniform_hash
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    random_text,
    collect_results,
    sliding_windows,
    split_words,
)
from tests.support import evaluate, make_df

LABELS_SCHEMA = "doc_id long, quality int"


def reference_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    repeat_starts = [
        start
        for start, trigram in enumerate(sliding_windows(words, 3))
        if trigram_counts[trigram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def test_metrics_match_reference_counts(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "é#", "<|>", " ", " ", "\n", "\t", "\r\n"]
    rows = [(i, "".join(rng.choices(fragments, k=i * 9))) for i in range(40)]
    rows += [
        (50, random_text(1, 49)),
        (51, f"{random_text(1, 15)} {random_text(2, 30)} {random_text(1, 15)}"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = make_corpus(
        spark, [(*row, rng.choice([None, "en"])) for row in rows], ", lang string"
    )

    for row in collect_results(
        apply_quality_rules(docs_df, make_df(spark, [], LABELS_SCHEMA)), rows
    ):
        assert tuple(row[name] for name in BASE_MEASURES) == reference_metrics(row.text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed)


def test_binomial_cdf_matches_exact_formula(spark):
    cases = [(0, 0), (0, 59), (3, 200), (10, 10), (40, 1000)]
    actual = evaluate(
        spark, binomial_cdf(F.col("k"), F.col("n"), 0.05), cases, "k long, n long"
    )
    assert actual == pytest.approx(
        [
            sum(math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1))
            for k, n in cases
        ]
    )


def test_only_strata_with_enough_labels_get_cutoffs(spark):
    rows, labels = [], [(None, 1), (0, None)]
    for stratum, good_count in (("many", 100), (None, 100), ("few", 65)):
        for i in range(good_count + 6):
            text = random_text(len(rows), 60)
            labels += [(len(rows), int(i < good_count))] * (i < good_count + 3)
            rows.append(
                (
                    len(rows),
                    text if i < good_count else text.replace(" ", "$$ "),
                    stratum,
                )
            )
    result_df = apply_quality_rules(
        make_corpus(spark, rows, ", lang string"), make_df(spark, labels, LABELS_SCHEMA)
    )

    # 65 positive labels suffice for one stratum, but not with the significance level split across three.
    for row in collect_results(result_df, rows):
        assert row.kept == ("$" not in row.text or row.lang == "few")
        assert row.failed_rules == ([] if row.kept else ["symbols"])


def test_false_rejection_rate_is_within_limit_in_every_stratum(spark):
    # Good documents score uniformly on [0, 1], so cutoff c has a false rejection rate of 1 - c.
    is_good = F.col("doc_id") < 20_000
    uniform_score = uniform_hash("doc_id")
    docs_df = spark.range(30_000).toDF("doc_id")
    metrics_df = docs_df.withColumns(
        {
            "stratum": F.col("doc_id") % 20,
            "base_failed": F.lit(False),
            "defects": F.when(is_good, uniform_score).otherwise(
                0.8 + uniform_score / 5
            ),
            "size": F.lit(1),
        }
    )
    labels_df = docs_df.withColumn("quality", is_good.cast("int"))
    calibrations = calibrate(
        metrics_df, labels_df, [Rule("rate", "defects", "size", 1.0, 0.8)]
    ).collect()
    assert len(calibrations) == 20
    assert all(0.015 < 1 - row.cutoffs.rate <= 0.05 for row in calibrations)
