"""Helpers for keying documents and joining results to them, regardless of their other columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import join_lookup

# doc_id may be null or duplicated, so documents use a composite key of id and text hash.
IDENTITY_COLUMNS = ("doc_id", "text_hash")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``IDENTITY_COLUMNS``, ``text`` (empty if null) and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_columns,
    )


def annotate(
    docs: DataFrame,
    annotations: DataFrame,
    extra_keys: Mapping[str, str] | None = None,
    /,
    **results: Column,
) -> DataFrame:
    """Left-join ``annotations`` to the documents and add or replace the given result columns.

    ``annotations`` must have at most one row per join key. ``extra_keys`` maps additional join key
    columns in ``annotations`` to the corresponding columns in ``docs``.

    Result expressions can reference ``doc_id``, ``text`` and the columns of ``annotations``, which
    are null for unmatched documents. All other document columns are temporarily aliased to avoid
    ambiguous references.
    """
    aliases = {
        name: name if name.lower() in ("doc_id", "text") else f"_column_{index}"
        for index, name in enumerate(docs.columns)
    }
    join_keys = {"text_hash": F.xxhash64("text")}
    join_keys |= {key: F.col(aliases[name]) for key, name in (extra_keys or {}).items()}
    keyed_docs = docs.toDF(*aliases.values()).withColumns(join_keys)
    columns = {
        name.lower(): F.col(alias).alias(name) for name, alias in aliases.items()
    }
    columns |= {name: result.alias(name) for name, result in results.items()}
    return join_lookup(
        keyed_docs, annotations, "doc_id", *join_keys, match_nulls=True
    ).select(*columns.values())


def nest_columns(docs: DataFrame) -> DataFrame:
    """Nest the passthrough columns in a struct so that result columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def unnest_columns(docs: DataFrame) -> DataFrame:
    """Restore the columns nested by ``nest_columns``, keeping the current ``text``."""
    return docs.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def with_struct_fields(
    docs: DataFrame, struct_column: Column, *field_names: str
) -> DataFrame:
    """Add or replace columns using the fields of a struct that is computed once per row."""
    return docs.withColumns({name: struct_column[name] for name in field_names})


def uniform_hash(*columns: Column | str) -> Column:
    """Hash columns to a uniform value strictly between 0 and 1, deterministic across retries."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52


def positions(count: Column, step: int = 1) -> Column:
    """Return the sequence from 1 to ``count`` in increments of ``step``; null if ``count < 1``."""
    return F.when(count >= 1, F.sequence(F.lit(1), count, F.lit(step)))
