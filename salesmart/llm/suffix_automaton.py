"""Suffix automaton for one reference shard, stored as flat arrays for cheap serialization."""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmart.llm.support import arrays
from salesmart.llm.support.words import Words


@dataclass
class SuffixAutomaton:
    """Word-level substring index that tracks the earliest document containing each substring.

    ``edges`` holds the sorted transition keys, encoded as ``state << 32 | word``, and ``targets``
    holds the corresponding destination states. ``links``, ``lengths`` and ``earliest`` are indexed
    by state; state 0 represents the empty sequence.
    """

    vocabulary: pa.Array
    edges: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    earliest: np.ndarray

    @classmethod
    def build(cls, passages: Words, doc_ids: np.ndarray) -> "SuffixAutomaton":
        """Build the automaton online (Blumer et al.). ``doc_ids`` must be in ascending order."""
        encoded = passages.values.dictionary_encode()
        separator = len(encoded.dictionary)
        symbols = np.insert(encoded.indices.to_numpy(), passages.offsets[1:], separator)
        doc_indices = np.repeat(np.arange(len(doc_ids)), passages.sizes + 1)

        transitions = [{}]
        links = [-1]
        lengths = [0]
        first_doc_indices = [0]
        last = 0
        for symbol, doc_idx in zip(symbols.tolist(), doc_indices.tolist()):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            first_doc_indices.append(doc_idx)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = links[state]
            if state < 0:
                continue
            target = links[last] = transitions[state][symbol]
            if lengths[target] > lengths[state] + 1:
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                first_doc_indices.append(first_doc_indices[target])
                links[target] = links[last] = clone
                while state >= 0 and transitions[state][symbol] == target:
                    transitions[state][symbol] = clone
                    state = links[state]

        source_states = np.repeat(np.arange(len(transitions)), [*map(len, transitions)])
        edges = source_states << 32 | np.fromiter(
            chain.from_iterable(transitions), np.int64
        )
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        order = np.argsort(edges)
        state_arrays = np.int32(links), np.int32(lengths), doc_ids[first_doc_indices]
        return cls(encoded.dictionary, edges[order], targets[order], *state_arrays)

    def matching_statistics(self, texts: Words, doc_ids: np.ndarray) -> np.ndarray:
        """Return the length of the longest match with an earlier document ending at each word.

        Traversal is vectorized across all texts. At each step, a text either consumes its next word
        or shortens its match by following a suffix link.
        """
        unknown_symbol = len(self.vocabulary) + 1
        symbols = (
            pc.index_in(texts.values, self.vocabulary)
            .fill_null(unknown_symbol)
            .to_numpy()
        )
        match_lengths = np.zeros(len(symbols), np.int64)
        pos, end = texts.offsets[:-1], texts.offsets[1:]
        state = length = np.zeros(len(pos), np.int64)
        while (active := pos < end).any():
            pos = pos[active]
            end = end[active]
            doc_ids = doc_ids[active]
            state, length = state[active], length[active]
            edge_idx = arrays.find_sorted(self.edges, state << 32 | symbols[pos])
            target = self.targets[edge_idx]
            is_match = (edge_idx >= 0) & (self.earliest[target] < doc_ids)
            should_advance = is_match | (state == 0)
            suffix_link = np.maximum(self.links[state], 0)
            state = np.where(is_match, target, suffix_link).astype(np.int64)
            match_lengths[pos] = length = np.where(
                is_match, length + 1, self.lengths[suffix_link]
            )
            pos = pos + should_advance
        return match_lengths

    def to_bytes(self) -> bytes:
        """Serialize the automaton."""
        vocab = np.frombuffer(" ".join(self.vocabulary.to_pylist()).encode(), np.uint8)
        return arrays.pack(
            vocab, self.edges, self.targets, self.links, self.lengths, self.earliest
        )

    @classmethod
    def from_bytes(cls, packed: bytes) -> "SuffixAutomaton":
        """Deserialize an automaton from the output of ``to_bytes``."""
        vocab, *tables = arrays.unpack(packed)
        return cls(Words.of(pa.array([vocab.tobytes().decode()])).values, *tables)
