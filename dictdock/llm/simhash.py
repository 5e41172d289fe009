"""SimHash fingerprints for windows of weighted features, with exact search by Hamming distance."""

import numpy as np

from dictdock.llm.arrays import (
    HashSet,
    counts_to_offsets,
    mix,
    concat_ranges,
    find_run_offsets,
)

_BLOCKS = 4
_BLOCK_BITS = 16
_MAX_STORED_FLIPS = 2
_PROBES_PER_BATCH = 1 << 17


def compute_fingerprints(
    features: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit SimHash for each window of feature hashes.

    A bit is set when the features with that bit set account for more than half of the window's total weight. Prefix
    sums make the cost per window independent of its length, and are only computed for features covered by a window.
    """
    coverage_deltas = np.bincount(starts, minlength=len(features) + 1) - np.bincount(
        ends, minlength=len(features) + 1
    )
    covered = np.flatnonzero(np.cumsum(coverage_deltas[:-1]))
    lo = np.searchsorted(covered, starts)
    hi = lo + ends - starts
    weight_sums = counts_to_offsets(weights[covered])
    hash_bytes = mix(features[covered]).view(np.uint8).reshape(-1, 8)
    result = np.empty((len(starts), 8), np.uint8)
    bit_sums = np.zeros((len(covered) + 1, 8), np.int64)
    for byte_index in range(8):
        np.cumsum(
            np.unpackbits(hash_bytes[:, byte_index]).reshape(-1, 8)
            * weights[covered, None],
            axis=0,
            out=bit_sums[1:],
        )
        result[:, byte_index] = np.packbits(
            2 * (bit_sums[hi] - bit_sums[lo])
            > (weight_sums[hi] - weight_sums[lo])[:, None]
        )
    return result.view(np.uint64).ravel()


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over grouped fingerprints.

    Two fingerprints within ``radius`` bits differ by at most ``radius // 4`` bits in at least one of their four blocks.
    Some of those bit flips are enumerated at index time and the rest at query time, so there are no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray, radius: int):
        self._prints = fingerprints
        self._groups = groups
        self._radius = radius
        max_flips = radius // _BLOCKS
        stored_flips = min(max_flips - max_flips // 2, _MAX_STORED_FLIPS)
        self._probe_masks = _bit_flip_masks(max_flips - stored_flips)
        keys = _keys(fingerprints, groups, _bit_flip_masks(stored_flips))
        order = np.argsort(keys, axis=None)
        self._bounds = find_run_offsets(keys.ravel()[order])
        self._keys = HashSet(keys.ravel()[order[self._bounds[:-1]]])
        self._entries = (order // keys.shape[1]).astype(np.int32)

    def search(
        self, fingerprints: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all (query, stored) fingerprint pairs in the same group and within the radius."""
        pairs = [np.zeros(0, np.int64)]
        batch_size = _PROBES_PER_BATCH // (_BLOCKS * len(self._probe_masks)) + 1
        for start in range(0, len(fingerprints), batch_size):
            keys = _keys(
                fingerprints[start : start + batch_size],
                groups[start : start + batch_size],
                self._probe_masks,
            )
            hits, key_indices = self._keys.find(keys.ravel())
            sizes = self._bounds[key_indices + 1] - self._bounds[key_indices]
            query_indices = np.repeat(start + hits // keys.shape[1], sizes)
            entry_indices = self._entries[
                concat_ranges(self._bounds[key_indices], sizes)
            ]
            is_match = (
                np.bitwise_count(
                    fingerprints[query_indices] ^ self._prints[entry_indices]
                )
                <= self._radius
            )
            is_match &= groups[query_indices] == self._groups[entry_indices]
            pairs.append(
                np.unique(query_indices[is_match] << 32 | entry_indices[is_match])
            )
        return np.divmod(np.concatenate(pairs), 1 << 32)


def _bit_flip_masks(max_flips: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``max_flips`` bits of a block."""
    return np.flatnonzero(
        np.bitwise_count(np.arange(1 << _BLOCK_BITS)) <= max_flips
    ).astype(np.uint64)


def _keys(
    fingerprints: np.ndarray, groups: np.ndarray, masks: np.ndarray
) -> np.ndarray:
    """Build one hash key per block and mask for each fingerprint."""
    blocks = fingerprints.view(np.uint16).reshape(-1, _BLOCKS).astype(np.uint64)
    table_ids = (groups[:, None] * _BLOCKS + np.arange(_BLOCKS)).astype(np.uint64)
    return mix((table_ids << _BLOCK_BITS | blocks)[:, :, None] ^ masks).reshape(
        len(fingerprints), _BLOCKS * len(masks)
    )
