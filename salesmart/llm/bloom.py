"""A log-frequency Bloom filter, after Talbot and Osborne, "Smoothed Bloom filter language models".

Each count is quantised to a level, and its key is inserted once per level up to that one. A lookup
probes successive levels until the first miss. Levels are never underestimated and rarely
overestimated.

The filter is blocked: each insertion sets bits in one 64-bit block, so a probe is one memory read.
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from salesmart.llm.support import arrays

# Lookup table from each 16-bit value to a mask with three bits set. An insertion uses two masks.
_THREE_BIT_MASKS = np.uint64(
    [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)]
)
_BIT_PATTERNS = _THREE_BIT_MASKS[np.arange(2**16) * len(_THREE_BIT_MASKS) >> 16]
# Keys are probed in batches of this size so that the working arrays fit in the CPU cache.
_KEY_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class LogFrequencyBloom:
    """Bloom filter encoding for positive counts. Each level is ``base`` times the previous one.

    With 16 ``bits_per_insertion``, the false positive rate is about 1 in 250 probes.
    """

    base: float = 2.0
    bits_per_insertion: int = 16

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Quantise positive counts to 1-based levels."""
        return (1 + np.log2(counts) // math.log2(self.base)).astype(np.uint8)

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Return the mean count that each level represents, or 0 for level 0."""
        lower_bounds = self.base ** np.arange(-1.0, levels.max(initial=0))
        means = np.maximum((lower_bounds * (1 + self.base) - 1) / 2, lower_bounds)
        means[0] = 0
        return means.take(levels)

    def size(self, insertions: int) -> int:
        """Return the filter size in bytes for a number of insertions (the sum of all levels)."""
        return 8 * max(1, math.ceil(insertions * self.bits_per_insertion / 64))

    def build(self, keys: np.ndarray, levels: np.ndarray) -> bytes:
        """Build a serialized filter from unsigned 64-bit keys and their levels."""
        blocks = np.zeros(self.size(int(levels.sum())) // 8, np.uint64)
        for level in range(1, int(levels.max(initial=0)) + 1):
            active = np.flatnonzero(levels >= level)
            keys = keys.take(active)
            levels = levels.take(active)
            np.bitwise_or.at(blocks, *_locate_bits(keys, level, len(blocks)))
        return blocks.tobytes()

    def probe(self, filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
        """Return the level of each key, or 0 if the key is absent."""
        blocks = np.frombuffer(filter_bytes, np.uint64)
        levels = np.zeros(len(keys), np.uint8)
        for start in range(0, len(keys), _KEY_BATCH_SIZE):
            active = np.arange(start, min(start + _KEY_BATCH_SIZE, len(keys)))
            level = 0
            while len(active):
                level += 1
                block_idx, masks = _locate_bits(keys.take(active), level, len(blocks))
                active = active.compress(blocks.take(block_idx) & masks == masks)
                levels[active] = level
        return levels


def _locate_bits(
    keys: np.ndarray, level: int, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and bit mask for each key at the given level."""
    hashes = arrays.mix64(keys + np.uint64(level))
    hash_parts = hashes.view(np.uint16)
    masks = _BIT_PATTERNS.take(hash_parts[::4]) | _BIT_PATTERNS.take(hash_parts[1::4])
    return arrays.hash_range_index(hashes, num_blocks), masks
