"""Select documents that resemble a target corpus using importance resampling.

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
weight is the ratio of its probabilities under the two models. Adding Gumbel noise to the log
weights and taking the top k samples without replacement, in proportion to the weights. This is the
method of Xie et al., "Data Selection for Language Models via Importance Resampling".
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.support import arrays
from salesmart.llm.support.documents import (
    IDENTITY_COLUMNS,
    annotate,
    select_texts,
    uniform_hash,
)
from salesmart.llm.support.staging import broadcast_if_small, staging_conf
from salesmart.llm.support.words import Words, split_batches, text_slices
from salesmart.operators.joins import join_lookup
from salesmart.operators.ordering import add_row_numbers
from salesmart.runtime.scratch import materialize, materialize_and_clean_up


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    fraction: float,
    *,
    buckets: int = 2**16,
    smoothing: float = 5.0,
    example_features: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Sample ``fraction`` of the documents so that they resemble the texts of ``target``.

    Adds ``log_weight``, the natural log of the importance weight; ``sample_rank``, the 1-based rank
    by log weight plus Gumbel noise; and ``kept``. The noise is a hash of the document and ``seed``,
    so the sample is deterministic across retries. Both models are fitted on their full corpus using
    ``buckets`` hash buckets; see ``log_probability_ratios`` for ``smoothing``.

    Log weights are length-normalised to ``example_features`` features. Otherwise a document's
    length would outweigh its content.

    A text with no words has a null weight, ranks last and is never kept. With an empty target all
    weights are equal and the sample is uniform. Ties are broken by ascending id.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction to keep must be from 0 to 1, not {fraction}")
    spark = docs.sparkSession
    log_ratios = spark.sparkContext.broadcast(
        log_probability_ratios(
            count_features(target, buckets), count_features(docs, buckets), smoothing
        )
    )

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        weights = []
        for chunk in text_slices(texts):
            words = Words.of(texts[chunk])
            rows, features = _hash_features(words, buckets)
            sums = np.bincount(rows, log_ratios.value[features], len(words.sizes))
            scaled = sums * example_features / (2 * words.sizes - 1)
            weights.append(pa.array(scaled, mask=words.sizes == 0))
        return pa.concat_arrays(weights)

    def rank_documents() -> DataFrame:
        log_weight = F.arrow_udf(compute_log_weights, "double")("text").alias(
            "log_weight"
        )
        weighted = materialize(
            select_texts(docs).select(*IDENTITY_COLUMNS, log_weight).distinct(),
            "log_weights",
        )
        gumbel = -F.log(-F.log(uniform_hash(*IDENTITY_COLUMNS, F.lit(seed))))
        sort_keys = [
            (F.col("log_weight") + gumbel).desc_nulls_last(),
            *IDENTITY_COLUMNS,
        ]
        return add_row_numbers(weighted, sort_keys, "sample_rank")

    with staging_conf(spark):
        ranked = materialize_and_clean_up(spark, rank_documents, "sample_ranks")
    sample_size = round(fraction * ranked.count())
    return annotate(
        docs,
        ranked,
        log_weight=F.col("log_weight"),
        sample_rank=F.col("sample_rank"),
        kept=(F.col("sample_rank") <= sample_size) & F.isnotnull("log_weight"),
    )


def build_target_from_labels(
    docs: DataFrame, labels: DataFrame
) -> tuple[DataFrame, float]:
    """Return the high-quality, non-toxic documents and the high-quality fraction of labelled ones.

    ``labels`` has ``doc_id`` and the 0/1 columns ``quality`` and ``toxic``. Each document takes its
    worst label, and nulls are ignored. The fraction is 1 if there are no labels.
    """
    worst_label_aggs = F.min("quality").alias("quality"), F.zeroifnull(
        F.max("toxic")
    ).alias("toxic")
    doc_labels = materialize(
        labels.groupBy("doc_id").agg(*worst_label_aggs).dropna(), "label_verdicts"
    )
    quality_fraction = doc_labels.agg(F.avg("quality")).first()[0]
    target_ids = broadcast_if_small(
        doc_labels.filter("quality = 1 AND toxic = 0").select("doc_id")
    )
    target = join_lookup(
        docs.select("doc_id", "text"), target_ids, "doc_id", how="semi"
    )
    return target, 1.0 if quality_fraction is None else quality_fraction


def count_features(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count hashed unigrams and bigrams over all texts. Each task emits one set of partial counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in split_batches(batches):
            _, features = _hash_features(Words.of(batch["text"]), buckets)
            counts += np.bincount(features, minlength=buckets)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_partition, "feature long, count long")
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["feature"].to_numpy(), totals["count"].to_numpy(), buckets
    )


def log_probability_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return each feature's log probability under the target model minus that under the raw model.

    The raw counts are scaled to the target's total before ``smoothing`` is added to both, so
    documents are not penalised for features that are too rare to appear in a small target corpus.
    """
    expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    return np.log((target_counts + smoothing) / (expected_counts + smoothing))


def _hash_features(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram."""
    hashes, rows = words.hashes(), words.rows
    is_same_row = rows[1:] == rows[:-1]
    bigram_hashes = (arrays.mix64(hashes[:-1]) + hashes[1:])[is_same_row]
    features = np.concatenate([hashes, bigram_hashes]) % np.uint64(buckets)
    return np.concatenate([rows, rows[1:][is_same_row]]), features.view(np.int64)
