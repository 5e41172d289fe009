"""Tokenize batches of text into 64-bit word and n-gram hashes, working directly on Arrow buffers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dictdock.llm.arrays import (
    counts_to_offsets,
    mix,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
    find_true_runs,
)

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts: those of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def tokenize_whitespace(texts: pa.Array) -> HashedWords:
    """Lowercase ASCII letters, split on ASCII whitespace, and hash the tokens."""
    data, offsets = _concat_with_newlines(pc.ascii_lower(texts))
    return _hash_words(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def tokenize_alphanumeric(texts: pa.Array) -> HashedWords:
    """Hash runs of letters and digits case-insensitively, ignoring punctuation and markup characters."""
    data, offsets = _concat_with_newlines(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    )
    in_word = (
        (data >= 0x80)
        | ((data >= 0x61) & (data <= 0x7A))
        | ((data >= 0x30) & (data <= 0x39))
    )
    # In UTF-8, Latin-1 symbols begin with C2, and typographic spaces, dashes and quotes with E2 80.
    c2_starts = np.flatnonzero(data == 0xC2)
    e2_starts = np.flatnonzero(data[:-2] == 0xE2)
    in_word[c2_starts[:, None] + np.arange(2)] = False
    in_word[e2_starts[data[e2_starts + 1] == 0x80][:, None] + np.arange(3)] = False
    return _hash_words(data, offsets, in_word)


def extend_ngram_hashes(
    prefix_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Extend each n-gram hash by one word."""
    return (prefix_hashes ^ (prefix_hashes >> 29)) * _HASH_MULTIPLIER + word_hashes


def shingles(words: HashedWords, width: int, padded_width: int = 0) -> HashedWords:
    """Hash every window of ``width`` words, in order. A shorter text has one shingle, or none if it has no words.

    If ``padded_width`` is larger, each window is zero-padded to hash like a text of just its words at that width.
    """
    lengths = np.diff(words.bounds)
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(lengths))
    padded = np.zeros(len(words.hashes) + (width - 1) * (len(lengths) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = words.hashes
    hashes = padded[: len(padded) - width + 1]
    for offset in range(1, width):
        hashes = extend_ngram_hashes(hashes, padded[offset : offset + len(hashes)])
    for _ in range(width, padded_width):
        hashes = extend_ngram_hashes(hashes, np.uint64(0))
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return HashedWords(
        mix(hashes[concat_ranges(starts, counts)]), counts_to_offsets(counts)
    )


def distinct(words: HashedWords) -> HashedWords:
    """Sort and deduplicate the hashes within each text."""
    hashes = words.hashes.copy()
    bounds = words.bounds.tolist()
    for start, end in zip(bounds, bounds[1:]):
        hashes[start:end].sort()
    run_starts = find_run_offsets(hashes, offsets_to_row_indices(words.bounds))[:-1]
    return HashedWords(hashes[run_starts], np.searchsorted(run_starts, words.bounds))


def _concat_with_newlines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, each followed by a newline, and their offsets."""
    empty, newline = (pa.scalar(text, pa.large_string()) for text in ("", "\n"))
    joined = pc.binary_join_element_wise(
        texts.cast(pa.large_string()).fill_null(empty), empty, newline
    )
    if not len(joined):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)
    return np.frombuffer(joined.buffers()[2], np.uint8, offsets[-1]), offsets


def _hash_words(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> HashedWords:
    """Hash each word in 8-byte chunks; most words fit in the first chunk."""
    starts, ends = find_true_runs(in_word)
    lengths = ends - starts
    chunks = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    hashes = (
        mix(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * _HASH_MULTIPLIER
    )

    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, tail_counts)
    byte_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_chunks = (
        chunks[starts[word_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
    )
    hashes[long_words] += row_sums(
        mix(tail_chunks ^ mix(byte_offsets)), counts_to_offsets(tail_counts)
    )
    return HashedWords(hashes, np.searchsorted(starts, offsets))
