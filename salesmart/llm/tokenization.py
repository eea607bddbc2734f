"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from salesmart.llm.support import arrays
from salesmart.llm.support.documents import select_texts
from salesmart.llm.support.words import split_batches, string_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_WORD_CACHE_SIZE = 700_000
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"

# The final UTF-8 byte of every whitespace character.
_WHITESPACE_END_BYTES = [
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
]
_IS_NON_WHITESPACE_END = ~np.isin(np.arange(256), _WHITESPACE_END_BYTES)

_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PUNCTUATION = ".,;:!?"

# Byte-level vocabularies map space and non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    capacity: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Returns one row per piece with
    ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``token_ids`` (little-endian uint32). Other columns are dropped. Input rows are not
    deduplicated, and a null or empty text yields one piece containing only ``eos_id``.

    ``tokenizer_file`` is the path to a ``tokenizers`` JSON file on the driver. It defaults to
    ``DEFAULT_TOKENIZER`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"json": path.read_text(encoding="utf-8")}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers keep their copy of a broadcast, so later tasks reuse the encoder's word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["json"])
        for batch in split_batches(batches):
            ids, offsets = broadcast.value["encoder"].encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id)
            yield _build_piece_batch(
                batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity
            )

    return (
        select_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(tokenize_partition, _PIECE_SCHEMA)
    )


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word when doing so cannot change the output.

    Caching applies to plain byte-level BPE, where no token spans a non-whitespace character and a
    following space, or a letter and following punctuation. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_spaces(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if not self._by_word:
            ids, sizes = self._tokenise(texts)
            return ids, arrays.sizes_to_offsets(sizes)
        words, word_offsets = _split_words(texts)
        encoded = words.dictionary_encode()
        indices = self._remember(encoded.dictionary)[encoded.indices.to_numpy()]
        sizes = self._sizes[indices]
        ids = self._ids[
            arrays.concat_ranges(arrays.sizes_to_offsets(self._sizes)[indices], sizes)
        ]
        return ids, arrays.sizes_to_offsets(sizes)[word_offsets]

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, tokenizing and caching any misses."""
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        indices = np.full(len(words), -1)
        indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(new_words))
        ids, sizes = self._tokenise(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids, self._sizes = np.append(self._ids, ids), np.append(
            self._sizes, sizes
        )
        return indices

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._sizes = np.empty(0, "<u4"), np.empty(0, np.int64)

    def _tokenise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Fast path: plain words need no pre-tokenization and go straight to the BPE merge step.
        is_plain = (
            np.asarray(pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN))
            & self._by_word
        )
        merge = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        ids = [
            (
                [
                    token.id
                    for token in merge(
                        text.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
                    )
                ]
                if plain
                else encode(text, add_special_tokens=False).ids
            )
            for text, plain in zip(
                texts.to_numpy(zero_copy_only=False), is_plain.tolist()
            )
        ]
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(
            map(len, ids), np.int64
        )


def _splits_at_spaces(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            tok["lstrip"] or tok["rstrip"] or tok["single_word"] for tok in added_tokens
        )
        and all(
            set(tok["content"]).isdisjoint(f" {_PUNCTUATION}") for tok in added_tokens
        )
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat word array and return it with each text's offsets into it."""
    data, byte_offsets = string_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[1:] == ord(" "))
    is_boundary[spaces + 1] = _IS_NON_WHITESPACE_END[data[spaces]]
    punctuation = np.flatnonzero(
        np.isin(data[1:], np.uint8([*_PUNCTUATION.encode()]), kind="sort")
    )
    is_boundary[punctuation + 1] = np.strings.isalpha(data[punctuation].view("S1"))
    is_boundary[byte_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
    )
    return words, np.searchsorted(boundaries, byte_offsets)


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = (sizes + capacity - 1) // capacity
    doc_indices = np.repeat(np.arange(len(sizes)), piece_counts)
    piece_indices = arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (sizes - (piece_counts - 1) * capacity)[
        doc_indices
    ] + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    byte_offsets = (ids.itemsize * arrays.sizes_to_offsets(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "token_ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )
