"""Vectorized word splitting and hashing for Arrow text batches on executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from salesmart.llm.support.arrays import mix64, sizes_to_offsets, run_starts

SLICE_BYTES = 2 * 1024 * 1024

_LONG_WORD_BYTES = 32
_LOW_BYTES = np.uint64([2 ** (8 * count) - 1 for count in range(9)])


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a text column into row slices of about ``target_bytes`` to bound memory use."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    starts = np.flatnonzero(
        run_starts(sizes_to_offsets(lengths)[:-1] // target_bytes)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` in its ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], target_bytes):
            yield batch[row_slice]
    # The Python worker outlives the task, so release Arrow's unused buffers.
    pa.default_memory_pool().release_unused()


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of a string array and each string's byte offsets."""
    large_strings = strings.cast(pa.large_string())
    _, offset_buffer, data_buffer = large_strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_strings) + 1, 8 * large_strings.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass
class Words:
    """The flattened words of a batch of texts. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace (space, U+0009 to U+000D). A null text has no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        values = word_lists.flatten()
        is_word = pc.binary_length(values).to_numpy() > 0
        offsets = word_lists.offsets.to_numpy()
        empty_indices = np.flatnonzero(~is_word)
        words = values.filter(is_word) if len(empty_indices) else values
        return cls(words, offsets - np.searchsorted(empty_indices, offsets))

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(self.offsets[-1]) - np.repeat(self.offsets[:-1], self.sizes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        data, byte_offsets = string_bytes(self.values)
        return _hash_words(data, byte_offsets[:-1], np.diff(byte_offsets))

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        word_lists = pa.LargeListArray.from_arrays(self.offsets, self.values)
        return pc.binary_join(word_lists, pa.scalar(" ", self.values.type))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of ``Words.of(texts)`` without building the word array."""
    empty, space = (pa.scalar(literal, texts.type) for literal in ("", " "))
    data, byte_offsets = string_bytes(
        pc.binary_join_element_wise(texts.fill_null(""), empty, space)
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return (
        _hash_words(data, starts, ends - starts),
        np.searchsorted(boundaries, byte_offsets) // 2,
    )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks, vectorized across ranges. Long ranges use xxHash."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[offsets] & _LOW_BYTES[np.minimum(remaining, 8)]

    hashes = mix64(mix64(read_chunks(starts, lengths)) + lengths.view(np.uint64))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending] + read_chunks(starts[pending] + offset, remaining)
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
