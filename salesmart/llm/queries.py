"""Predefined queries that run each corpus operator on a directory of Parquet tables.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``) and, for the queries
that need them, ``labels.parquet`` (``doc_id``, ``quality``, ``toxic``) and ``benchmark.parquet``
(``item_id``, ``text``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.decontamination import flag_contamination
from salesmart.llm.importance import build_target_from_labels, importance_resample
from salesmart.llm.language_id import identify_language, train_language_model
from salesmart.llm.licenses import scan_licenses
from salesmart.llm.line_dedup import remove_duplicate_lines
from salesmart.llm.lm_scoring import score_documents, train_ngram_model
from salesmart.llm.packing import pack_pieces
from salesmart.llm.quality_rules import BASE_MEASURES, apply_quality_rules
from salesmart.llm.simhash import group_near_duplicates
from salesmart.llm.substring_dedup import remove_repeated_passages
from salesmart.llm.tokenization import tokenize_into_pieces


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that appear in an earlier document.

    Returns word counts, the removed spans and a SHA-256 digest of the remaining text.
    """
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=13
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, "removed_spans"
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance-resample the corpus, using its clean labelled documents as the target.

    The sampling fraction is the proportion of documents labelled as good.
    """
    docs = read_table(spark, data_dir, "documents")
    target, sample_fraction = build_target_from_labels(
        docs, read_table(spark, data_dir, "labels")
    )
    sampled = importance_resample(docs, target, sample_fraction)
    return sampled.select("doc_id", "kept", "log_weight", "sample_rank")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the benchmark items found in each document, either verbatim or reparameterised."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contamination(docs, items)
    return flagged.select(
        "doc_id", "contaminated", "item_ids", "matched_tokens", "reparameterised"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "has_license", "licenses", "containment")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), capacity=2048
    )
    checksummed = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack_pieces(checksummed, capacity=2048)


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=7)
    )
    model = train_ngram_model(docs.filter(~F.col("held_out")))
    train_tokens = F.lit(model.smoothing.tokens).cast("long").alias("train_tokens")
    count_columns = ("n_tokens", "n_known", train_tokens)
    return score_documents(docs, model).select(
        "doc_id", "held_out", *count_columns, "base_score", "score", "perplexity"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    grouped = group_near_duplicates(docs, shingle_words=4, max_distance=4)
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return grouped.select("doc_id", fingerprint_hex, "component_id")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduplicated = remove_duplicate_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_lines_removed", "text")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and thresholds calibrated per language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    evaluated = apply_quality_rules(docs, labels, stratum="lang")
    return evaluated.select(
        "doc_id", *BASE_MEASURES, "base_failed", "kept", "failed_rules"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, of=5)
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership using the CRC32 of ``doc_id``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
