"""Tests for the classifier components and for language identification on synthetic languages."""

import pickle
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm.ftrl import Ftrl, SparseRows, fit_temperature, softmax
from salesmart.llm.language_id import (
    CharacterNgrams,
    identify_language,
    train_language_model,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    random_text,
    collect_results,
    sliding_windows,
)

SYLLABLES = {
    "ka": ["ka", "ki", "tu", "mo"],
    "ol": ["ol", "om", "ut", "ak"],
    "жу": ["жу", "ри", "на"],
}


def generate_language_sample(language: str, seed: int, word_count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(word_count)
    )


def test_ngrams_are_counted_per_document():
    texts = ["Banana", None, "🙂é🙂é"]
    counts = CharacterNgrams().counts(pa.array(texts))
    for i, text in enumerate(texts):
        expected = Counter(
            ngram
            for n in (1, 2, 3)
            for ngram in sliding_windows(f" {text or ''} ".lower(), n)
        )
        assert sorted(counts.take(np.array([i])).values) == sorted(expected.values())


def test_elastic_net_zeroes_uninformative_features():
    rng = np.random.default_rng(0)
    labels = rng.integers(3, size=600)
    noise = rng.integers(3, 300, size=600)
    features = SparseRows(
        np.arange(0, 1201, 2), np.stack([labels, noise], 1).ravel(), np.ones(1200)
    )
    weights = Ftrl(l1=2.0).fit(features, labels, np.arange(600), (3, 300))
    assert (features.logits(weights).argmax(axis=1) == labels).all()
    assert not weights[:, 3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_identifies_language_of_unseen_and_edge_case_texts(spark):
    class_sizes = {"ka": 400, "ol": 60, "жу": 8}
    train_rows = [
        (n, generate_language_sample(lang, n, 30), lang)
        for lang in class_sizes
        for n in range(class_sizes[lang])
    ]
    train_rows += [(1, None, "none"), (2, "123", "digits"), (3, "unlabelled", None)]
    model = train_language_model(
        make_corpus(spark, train_rows, ", lang string"), max_examples=150
    )
    assert model.languages == [*class_sizes]

    rows = [(1, generate_language_sample(lang, 999, 12)) for lang in class_sizes]
    rows += [
        (
            2,
            f"{generate_language_sample('ka', 0, 20)} {generate_language_sample('ol', 0, 20_000)}",
        ),
        (3, "12 ?! 🙂"),
        *EDGE_CASE_ROWS,
    ]
    predictions = collect_results(
        identify_language(make_corpus(spark, rows), model), rows
    )
    assert [row.lang_pred for row in predictions[:4]] == [*class_sizes, "ol"]
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == (1 / 3 <= row.score <= 1) == has_letter


def test_training_does_not_collect_examples_to_driver(spark, monkeypatch):
    train_rows = [
        (doc_id, random_text(doc_id, 200), "ab"[doc_id % 2]) for doc_id in range(200)
    ]
    docs_df = make_corpus(spark, train_rows, ", lang string")
    collected_bytes = []

    def track_result_size(action):
        def wrapper(df):
            result = action(df)
            collected_bytes.append(len(pickle.dumps(result)))
            return result

        return wrapper

    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(
            type(docs_df), name, track_result_size(getattr(type(docs_df), name))
        )
    model = train_language_model(docs_df, ngrams=CharacterNgrams(bits=10))

    assert model.languages == ["a", "b"]
    assert model.weights.shape == (2, 1024) and model.weights.any()
    assert sum(collected_bytes) < 4 * (model.weights.nbytes + model.idf.nbytes)


def test_model_without_labelled_examples_predicts_undetermined(spark):
    docs_df = make_corpus(spark, [(1, "some text", None)], ", lang string")
    row = identify_language(docs_df, train_language_model(docs_df)).first()
    assert (row.lang_pred, row.score) == ("und", 0)
