"""Tests for the built-in corpus queries and the pipeline, on sample and empty tables."""

import math
import zlib
from pathlib import Path
from statistics import mean

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm import queries, sql
from salesmart.runtime.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, random_text
from tests.llm.test_packing import assert_gapless
from tests.llm.test_simhash import reference_fingerprint, reference_groups
from tests.support import make_df


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def no_rows(small_sample, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no_rows")
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(Path(small_sample, name))[:0], data_dir / name)
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.substring_dedup, sql.SUBSTRING_DEDUP_SQL),
        (queries.quality_rules, sql.BASE_QUALITY_MEASURES_SQL),
    ],
    ids=["substring_dedup", "quality_rules"],
)
def test_query_matches_sql(spark, sample, query, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'"
        )
        expected = connection.sql(statement)
        actual = query(spark, sample).select(expected.columns).collect()
        assert sorted(map(tuple, actual)) == sorted(expected.fetchall())


def test_decontamination_flags_documents_containing_benchmark_items(spark, sample):
    items = read_column_by_id(sample, "benchmark", "text")
    texts = read_column_by_id(sample, "documents", "text")
    flagged_rows = (
        queries.benchmark_decontamination(spark, sample)
        .filter("contaminated")
        .collect()
    )
    exact_match_ids = {
        doc_id
        for doc_id in texts
        if any(item in texts[doc_id] for item in items.values())
    }
    assert exact_match_ids and exact_match_ids <= {row.doc_id for row in flagged_rows}
    assert len(flagged_rows) <= 1.1 * len(exact_match_ids)


def test_packing_is_near_optimal(spark, sample):
    pieces = queries.sequence_packing(spark, sample).collect()
    min_sequences = math.ceil(sum(piece.length for piece in pieces) / 2048)
    assert assert_gapless(pieces, 2048) <= min_sequences + 1


def test_ngram_model_outperforms_unigram_baseline_on_held_out_text(spark, sample):
    rows = queries.lm_scoring(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_simhash_fingerprints_are_formatted_as_hex(spark, small_sample):
    texts = read_column_by_id(small_sample, "documents", "text")
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    groups = reference_groups([*fingerprints.values()])
    min_id_by_group = {
        groups[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    expected = [
        (doc_id, f"{value:016x}", min_id_by_group[groups[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(queries.simhash_near_dedup(spark, small_sample).collect()) == sorted(
        expected
    )


def test_identifies_language_of_held_out_documents(spark, sample):
    languages = read_column_by_id(sample, "documents", "lang")
    rows = queries.language_id(spark, sample).filter("held_out").collect()
    assert {row.doc_id for row in rows} == {
        doc_id for doc_id in languages if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }
    accuracy = mean(row.lang_pred == languages[row.doc_id] for row in rows)
    assert accuracy > 0.98
    assert mean(row.score for row in rows) == pytest.approx(accuracy, abs=0.05)


def test_resampling_ranks_held_out_documents_by_quality(spark, sample, tmp_path):
    labels = pq.read_table(f"{sample}/labels.parquet")
    pq.write_table(labels[:200], tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    rows_by_id = {
        row.doc_id: row
        for row in queries.quality_resampling(spark, str(tmp_path)).collect()
    }
    held_out_labels = labels[200:].to_pylist()
    good_rows, bad_rows = (
        [
            rows_by_id[label["doc_id"]]
            for label in held_out_labels
            if label["quality"] == q
        ]
        for q in (1, 0)
    )
    assert mean(row.kept for row in rows_by_id.values()) == mean(
        labels["quality"][:200].to_pylist()
    )
    assert mean(row.kept for row in good_rows) > 0.95
    assert (
        mean(
            good.sample_rank < bad.sample_rank for good in good_rows for bad in bad_rows
        )
        > 0.95
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.substring_dedup,
        queries.quality_resampling,
        queries.license_scan,
        queries.lm_scoring,
        queries.quality_rules,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    text = random_text("text", 80)
    question = random_text("question", 20)
    make_df(spark, [(1, question)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    rows = [
        (1, text),
        (2, text.replace(" ", "\n")),
        (3, f"{random_text(3, 30)}\n{text}."),
        (4, f"{random_text(4, 30)} {question}"),
        (5, "12345"),
        *EDGE_CASE_ROWS[:-1],
    ]
    extra_ddl = ", lang string, n_chars long, score int"
    docs_df = make_corpus(spark, [(*row, "xx", None, -1) for row in rows], extra_ddl)
    texts_by_stage = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert output_df.dtypes == docs_df.dtypes
        texts_by_stage[name] = dict(
            output_df.filter("doc_id BETWEEN 1 AND 5")["doc_id", "text"].collect()
        )
        docs_df = output_df

    assert [*map(sorted, texts_by_stage.values())] == [
        [1, 2, 3, 4],
        [1, 2, 3, 4],
        [1, 3, 4],
        [1, 3],
    ]
    assert texts_by_stage["line_dedup"][3] == random_text(3, 30)
    assert (
        docs_df.filter(
            (F.col("n_chars") == F.length("text")) & (F.col("score") == -1)
        ).count()
        == 9
    )
    pieces = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)).collect()
    assert (len(pieces), assert_gapless(pieces, 2048)) == (9, 1)
