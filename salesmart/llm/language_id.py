"""Language identification using logistic regression on TF-IDF character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.ftrl import Ftrl, SparseRows, fit_temperature, softmax
from salesmart.llm.support import arrays
from salesmart.llm.support.documents import uniform_hash, with_struct_fields
from salesmart.llm.support.staging import broadcast_if_small, staging_conf
from salesmart.llm.support.words import split_batches, text_slices
from salesmart.operators.joins import join_lookup
from salesmart.runtime.scratch import materialize, temporary_scratch

UNDETERMINED = "und"

_SLICE_BYTES = 256 * 1024
_CALIBRATION_MODULUS = 5
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharacterNgrams:
    """Lowercase character n-grams of length 1 to ``longest``, hashed to ``bits`` bits."""

    longest: int = 3
    bits: int = 16

    def counts(self, texts: pa.Array) -> SparseRows:
        """Count the n-grams in each full text, padded with a space at both ends."""
        lowered = pc.utf8_lower(texts.fill_null("")).to_pylist()
        lengths = np.fromiter(map(len, lowered), np.int64, len(lowered)) + 2
        code_points = np.frombuffer(
            f" {'  '.join(lowered)} ".encode("utf-32-le"), np.uint32
        )
        key_dtype = np.min_scalar_type(max(len(texts) << self.bits, 2**31))
        row_keys = np.repeat(
            np.arange(len(texts), dtype=key_dtype) << self.bits, lengths
        )
        keys = []
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for shift in range(self.longest):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + code_points[shift:]
            ) * _HASH_MULTIPLIER
            same_row = row_keys[shift:] == row_keys[: len(hashes)]
            keys.append((row_keys[shift:] | hashes >> 32 - self.bits)[same_row])
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        offsets = np.searchsorted(keys >> self.bits, np.arange(len(texts) + 1))
        return SparseRows(offsets, (keys & 2**self.bits - 1).astype(np.int32), counts)

    def tf_idf(self, texts: pa.Array, idf: np.ndarray) -> SparseRows:
        """Return L2-normalized TF-IDF vectors with sublinear term frequency scaling."""
        counts = self.counts(texts)
        values = (1 + np.log(counts.values)) * idf[counts.columns]
        rows = counts.rows
        norms = np.sqrt(np.bincount(rows, values**2))
        return counts._replace(values=(values / norms[rows]).astype(np.float32))


@dataclass(frozen=True)
class LanguageModel:
    """Classifier fitted by ``train_language_model``. ``weights`` has one row per language."""

    languages: list[str]
    ngrams: CharacterNgrams
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def train_language_model(
    docs: DataFrame,
    *,
    label: str = "lang",
    max_examples: int = 8_000,
    ngrams: CharacterNgrams = CharacterNgrams(),
    optimiser: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a classifier on rows with a non-null ``label`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. The classifier is fitted on a sample of at
    most ``max_examples`` full texts, balanced across languages. Every fifth example per language is
    held out for temperature calibration. Model size is independent of corpus size: four bytes per
    language per hashed feature. Only the model is collected to the driver; the examples stay on the
    executors.
    """
    labelled = docs.select("text", F.col(label).cast("string").alias("language"))
    labelled = labelled.filter(F.isnotnull("language") & F.col("text").rlike(r"\p{L}"))
    with staging_conf(docs.sparkSession), temporary_scratch():
        idf = _inverse_document_frequencies(labelled, ngrams)
        sample = _sample_examples(labelled, ngrams, idf, max_examples)
        model_rows = _fit(sample, optimiser, len(idf)).collect()
    if not model_rows:
        return LanguageModel(
            [UNDETERMINED], ngrams, idf, np.zeros((1, len(idf)), np.float32), 1.0
        )
    languages = [row.language for row in model_rows]
    weights = np.stack([np.frombuffer(row.weights, "<f4") for row in model_rows])
    return LanguageModel(languages, ngrams, idf, weights, model_rows[0].temperature)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, based only on ``text``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    had no training data. Ties are broken alphabetically by language.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.idf, model.weights)
    )
    ngrams = model.ngrams
    languages = np.array(model.languages)
    temperature = model.temperature

    def predict(texts: pa.Array) -> pa.Array:
        idf, weights = broadcast_params.value
        slices = text_slices(texts, _SLICE_BYTES)
        logits = np.vstack(
            [ngrams.tf_idf(texts[rows], idf).logits(weights) for rows in slices]
        )
        probs = softmax(logits / temperature)
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        predicted = np.where(has_letter, languages[probs.argmax(axis=1)], UNDETERMINED)
        scores = np.where(predicted == UNDETERMINED, 0.0, probs.max(axis=1))
        return pa.StructArray.from_arrays(
            [predicted.tolist(), scores], ["lang_pred", "score"]
        )

    prediction = F.arrow_udf(predict, "lang_pred string, score double")("text")
    return with_struct_fields(docs, prediction, "lang_pred", "score")


def _inverse_document_frequencies(
    labelled: DataFrame, ngrams: CharacterNgrams
) -> np.ndarray:
    dim = 2**ngrams.bits

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra slot after the feature counts holds the total document count.
        counts = np.zeros(dim + 1, np.int64)
        for batch in split_batches(batches, _SLICE_BYTES):
            counts[:dim] += np.bincount(
                ngrams.counts(batch["text"]).columns, minlength=dim
            )
            counts[dim] += len(batch)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_document_frequencies, "feature long, count long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.bincount(
        totals["feature"].to_numpy(), totals["count"].to_numpy(), dim + 1
    )
    return (np.log((1 + counts[dim]) / (1 + counts[:dim])) + 1).astype(np.float32)


def _sample_examples(
    labelled: DataFrame, ngrams: CharacterNgrams, idf: np.ndarray, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct examples by text hash; return features and labels."""
    language_counts = materialize(
        labelled.groupBy("language").count(), "language_sizes"
    )
    quota = max_examples / max(language_counts.count(), 1)
    sampled = (
        join_lookup(labelled, broadcast_if_small(language_counts), "language")
        .select(
            "language", "text", (uniform_hash("text") * F.col("count")).alias("draw")
        )
        .filter(F.col("draw") < quota)
        .distinct()
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            offsets, *flat_arrays = ngrams.tf_idf(batch["text"], idf)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values) for values in flat_arrays
            ]
            names = ["language", "draw", "columns", "values"]
            yield pa.record_batch(
                [batch["language"], batch["draw"], *list_arrays], names
            )

    schema = "language string, draw double, columns array<int>, values array<float>"
    examples = materialize(
        sampled.mapInArrow(extract_features, schema), "language_examples"
    )
    sample_keys = (
        examples.select("draw", "language")
        .orderBy("draw", "language")
        .limit(max_examples)
    )
    return examples.join(F.broadcast(sample_keys), sample_keys.columns, "semi")


def _fit(sample: DataFrame, optimiser: Ftrl, num_features: int) -> DataFrame:
    """Return per-language ``weights``, sorted by language, and the shared ``temperature``.

    Updates are sequential, so the bounded sample is fitted in a single task.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, raw_labels = _load_examples(batches)
        languages, labels, counts = np.unique(
            raw_labels, return_inverse=True, return_counts=True
        )
        if not len(languages):
            return
        sorted_idx = np.argsort(labels, kind="stable")
        is_holdout = (
            arrays.concat_ranges(np.ones_like(counts), counts) % _CALIBRATION_MODULUS
            == 0
        )
        train_idx = sorted_idx[~is_holdout]
        holdout_idx = sorted_idx[is_holdout]
        weights = optimiser.fit(
            examples, labels, train_idx, (len(languages), num_features)
        )
        temperature = fit_temperature(
            examples.take(holdout_idx).logits(weights), labels[holdout_idx]
        )
        yield pa.record_batch(
            {
                "language": languages.tolist(),
                "weights": [row.astype("<f4").tobytes() for row in weights],
                "temperature": [temperature] * len(languages),
            }
        )

    sorted_sample = sample.repartition(1).sortWithinPartitions("draw", "language")
    return sorted_sample.mapInArrow(
        fit_partition, "language string, weights binary, temperature double"
    )


def _load_examples(batches: Iterator[pa.RecordBatch]) -> tuple[SparseRows, np.ndarray]:
    """Load a sample's features and labels, holding only one Arrow batch at a time."""
    columns = bytearray()
    values = bytearray()
    lengths = []
    labels = []
    for batch in batches:
        columns += batch["columns"].flatten().to_numpy().data
        values += batch["values"].flatten().to_numpy().data
        lengths += batch["columns"].value_lengths().to_pylist()
        labels += batch["language"].to_pylist()
    flat_arrays = np.frombuffer(columns, np.int32), np.frombuffer(values, np.float32)
    return SparseRows(arrays.sizes_to_offsets(lengths), *flat_arrays), np.array(
        labels, object
    )
