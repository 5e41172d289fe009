"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantised to a logarithmic *level*: 1 for a count of 1, 2 for 2-3, 3 for 4-7, and so on. A key is inserted
once per level up to its own, and a lookup probes increasing levels until the first miss. Levels are therefore never
underestimated, and are overestimated by d with a probability of about the false-positive rate to the power of d.

The filter has one independent segment per key bucket, so it can be built in parallel.
"""

import numpy as np

from dictdock.llm.arrays import mix, concat_ranges
from dictdock.llm.parcels import assign_buckets

# Each entry sets three bits in each of two words to limit memory accesses. The false-positive rate is about 1%.
BITS_PER_ENTRY = 10
WORDS_PER_ENTRY = 2
MAX_LEVEL = 63


def quantise(counts: np.ndarray) -> np.ndarray:
    """Convert each count to its logarithmic level."""
    return np.frexp(counts)[1]


def dequantise(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return np.concatenate([[0], 1.5 * 2.0 ** np.arange(64) - 0.5])[levels]


def build_segment(keys: np.ndarray, levels: np.ndarray) -> bytes:
    """Build one bucket's filter segment as serialised 64-bit words, sized to fit its entries."""
    entries = _entries(
        np.repeat(keys, levels), concat_ranges(np.ones(len(keys), np.int64), levels)
    )
    words = np.zeros(len(entries) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for _ in range(WORDS_PER_ENTRY):
        entries = mix(entries)
        np.bitwise_or.at(words, *_probe(entries, np.uint64(len(words))))
    return words.tobytes()


def lookup_levels(
    words: np.ndarray,
    segments: np.ndarray,
    keys: np.ndarray,
    max_levels: np.ndarray,
    num_buckets: int = 1,
) -> np.ndarray:
    """Look up the level of each key, capped at its known upper bound in ``max_levels``.

    ``segments`` holds the word offset and word count of each bucket. It only needs to cover the buckets of ``keys``.
    """
    starts, sizes = segments.T[:, assign_buckets(keys, num_buckets)]
    levels = np.zeros(len(keys), np.int64)
    active_indices = np.flatnonzero(max_levels)
    level = 0
    while len(active_indices):
        level += 1
        entries = _entries(keys[active_indices], np.array([level]))
        for _ in range(WORDS_PER_ENTRY):
            entries = mix(entries)
            word_indices, bitmasks = _probe(
                entries, sizes[active_indices].view(np.uint64)
            )
            hits = np.flatnonzero(
                words[starts[active_indices] + word_indices] & bitmasks == bitmasks
            )
            active_indices = active_indices[hits]
            entries = entries[hits]
        levels[active_indices] = level
        active_indices = active_indices[max_levels[active_indices] > level]
    return levels


def _entries(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return keys ^ mix(levels)


def _probe(
    hashes: np.ndarray, segment_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Derive a word index within the segment from each hash's high half, and a three-bit mask from its low half."""
    one = np.uint64(1)
    bitmasks = (
        one << (hashes & 63) | one << (hashes >> 6 & 63) | one << (hashes >> 12 & 63)
    )
    return ((hashes >> 32) * segment_sizes >> 32).view(np.int64), bitmasks
