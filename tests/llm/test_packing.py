"""Tests for sequence packing: the document-to-sequence round trip and plan efficiency."""

import math
import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from tokenizers import Tokenizer

from salesmart.llm.packing import pack_pieces
from salesmart.llm.packing_plan import Plan, best_fit_decreasing, plan_sequences
from salesmart.llm.tokenization import (
    DEFAULT_TOKENIZER,
    CachingEncoder,
    tokenize_into_pieces,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, random_text
from tests.support import make_df

TEXT_FRAGMENTS = [*"ab1'.é日 \n\t\x85\xa0 \x1c", "  ", "'s", "à", "<|endoftext|>"]


def read_tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def assert_gapless(pieces: list[Row], capacity: int) -> int:
    """Assert sequences are contiguous from offset 0 and within capacity; return their count."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request) -> tuple[CachingEncoder, Tokenizer]:
    return CachingEncoder(read_tokenizer_file(request.param)), Tokenizer.from_str(
        read_tokenizer_file(request.param)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_caching_encoder_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


@settings(deadline=None, database=None, max_examples=15)
@given(st.dictionaries(st.integers(1, 30), st.sampled_from([1, 2, 7, 1000, 10**10])))
def test_plan_has_exactly_one_slot_per_piece(histogram):
    slots = Counter()
    for configuration, count in plan_sequences(histogram, 30).items():
        assert (
            count > 0
            and 0 < sum(length * repeats for length, repeats in configuration) <= 30
        )
        slots.update({length: repeats * count for length, repeats in configuration})
    assert slots == histogram


def test_planner_outperforms_best_fit_on_adversarial_input():
    # The optimum has no padding: 6000 sequences of 51 + 26 + 23 and 3000 of 27 + 27 + 23 + 23.
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert (
        best_fit_decreasing(
            Plan(), [histogram.get(length, 0) for length in range(101)]
        ).total()
        == 11_000
    )
    assert plan_sequences(histogram, 100).total() <= 9010


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(i, random_text(i, i)) for i in range(70)] + [(70, " a" * 63)]
    rows += [row for row in EDGE_CASE_ROWS if row[0] not in (None, 9005, 9006)] + [
        (None, "no id")
    ]
    pieces = pack_pieces(
        tokenize_into_pieces(make_corpus(spark, rows), capacity=64), capacity=64
    ).collect()
    min_sequences = math.ceil(sum(piece.length for piece in pieces) / 64)
    assert assert_gapless(pieces, 64) <= min_sequences + 3

    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        assert piece.start == len(tokens_by_doc[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 64
        )
        tokens_by_doc[piece.doc_id] += np.frombuffer(
            piece.token_ids, "<u4", piece.length
        ).tolist()
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text or "").ids, 0] for doc_id, text in rows
    }


def test_packing_handles_duplicate_rows_and_column_collisions(spark):
    schema = (
        "doc_id long, piece int, length long, offset string, rank string, row string"
    )
    input_rows = [(1, 0, 5, "old", "a", "b")] * 3 + [(None, 0, 5, "old", "a", "b")]
    pieces = pack_pieces(make_df(spark, input_rows, schema), capacity=10).collect()
    assert assert_gapless(pieces, 10) == 2
    assert [(piece.rank, piece.row) for piece in pieces] == [("a", "b")] * 4


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = make_df(
        spark, [(1, 0, 11), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, capacity=10)
