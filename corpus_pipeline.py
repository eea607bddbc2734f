"""Turn raw documents into packed training sequences in five materialized stages.

Each stage takes the Spark session, the output of the previous stage, and the directory of the
corpus tables. All stages except the last preserve the document columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.decontamination import flag_contamination
from salesmart.llm.language_id import (
    UNDETERMINED,
    identify_language,
    train_language_model,
)
from salesmart.llm.line_dedup import remove_duplicate_lines
from salesmart.llm.packing import pack_pieces
from salesmart.llm.queries import read_table
from salesmart.llm.simhash import drop_near_duplicates
from salesmart.llm.support.documents import unnest_columns, nest_columns
from salesmart.llm.tokenization import tokenize_into_pieces
from salesmart.runtime.scratch import materialize_and_clean_up

MIN_LANGUAGE_SCORE = 0.5
SEQUENCE_TOKENS = 2048


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters, or a score below ``MIN_LANGUAGE_SCORE``."""
    identified_df = identify_language(nest_columns(docs), train_language_model(docs))
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return unnest_columns(identified_df.filter(is_known))


def drop_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and recompute ``n_chars``. Documents that become empty are kept."""
    deduped_df = unnest_columns(remove_duplicate_lines(nest_columns(docs)))
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with different values."""
    flagged_df = flag_contamination(
        nest_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return unnest_columns(flagged_df.filter(~F.col("contaminated")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack_pieces(
        tokenize_into_pieces(docs, capacity=SEQUENCE_TOKENS), capacity=SEQUENCE_TOKENS
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_duplicate_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs
