"""Attribute a document's tokens to its fields or sections.

Encoding sections separately gives incorrect counts because tokens can cross section boundaries. Instead, each
document is encoded once in full, and the token character spans are joined to the section spans. A document's tokens
and sections are in the same row, so this interval join needs no shuffle.
"""

import base64
import os
import re
from collections.abc import Callable, Mapping
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

from dictdock.functions.columns import let, with_columns_evaluated_once
from dictdock.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
)
from dictdock.llm.batches import Annotator, annotate, to_list_array, text_or_empty
from dictdock.llm.running import prefix_scan

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Standard pre-tokenization pattern for byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

type Rule = Literal["first", "majority", "proportional"]

_SENTENCE_END = re.compile(r"[\n.!?](?:(?<=\n)| +(?=\S))", re.ASCII)

_SECTIONS_SCHEMA = "array<struct<name:string,start:long,end:long>>"
_COUNTS_SCHEMA = (
    "n_tokens long, n_crossing long, n_outside long, section_tokens array<double>"
)


def split_sections(boundary: str = r"\n") -> Column:
    """Split ``text`` after each match of ``boundary`` into sections named by their zero-based index.

    The sections cover the text without gaps. Null or empty text has no sections.
    """
    parts = regexp_extract_all(
        text_or_empty(), lit(rf"(?s)(?=.).*?(?:{boundary}|\z)"), 0
    )
    return _sections_from_lengths(
        transform(parts, lambda part: F.length(part)), lambda i: i.cast("string"), 0
    )


def join_fields(
    fields: Mapping[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated ``fields`` and their sections, treating nulls as empty. Sections exclude separators."""
    values = array(
        *(coalesce(value.cast("string"), lit("")) for value in fields.values())
    )
    lengths = transform(values, lambda value: F.length(value))
    names = lit(list(fields))
    return array_join(values, separator), _sections_from_lengths(
        lengths, lambda i: names[i], len(separator)
    )


def attribute_tokens(
    docs: DataFrame,
    sections: Column,
    vocab_path: str | None = None,
    rule: Rule = "majority",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add ``n_tokens``, ``n_crossing``, ``n_outside`` and the per-section counts ``section_tokens``.

    ``sections`` is an array of (``name``, ``start``, ``end``) with end-exclusive code point offsets. ``vocab_path``
    points to a file of byte-level BPE ranks, by default under ``TOKENIZER_DIR``. A token spans every character it
    contains a byte of. A token that overlaps multiple sections is *crossing* and is allocated according to ``rule``:

    - ``first``: to the section containing its earliest character;
    - ``majority``: to the section containing most of its characters, with ties broken by ``first``;
    - ``proportional``: to every section it overlaps, in proportion to its characters in each.

    Remaining ties only occur with overlapping sections and go to the section listed first. A token that overlaps no
    section is *outside*, so the section counts and ``n_outside`` always sum to ``n_tokens``.

    Null text is treated as empty, and special token strings are encoded as ordinary text. Sections are clipped to the
    text. A section that is null, reversed or has a null offset gets a count of 0, and a null array has no sections.
    Every row is processed independently and retained, regardless of its other columns. Existing columns with the
    four output names are overwritten.
    """
    if rule not in ("first", "majority", "proportional"):
        raise ValueError(f"Unknown rule for crossing tokens: {rule}")
    ranks_broadcast = _broadcast_ranks(docs, vocab_path)

    def make_annotator() -> Annotator:
        encoder = _Encoder(ranks_broadcast.value, pattern)
        return lambda batch: _count(
            encoder, batch["text"].to_pylist(), batch["sections"], rule
        )

    # Spark cannot pass nested array expressions directly to Python, so evaluate them first.
    docs = with_columns_evaluated_once(
        docs.drop("section_tokens"), section_tokens=sections.cast(_SECTIONS_SCHEMA)
    )
    return annotate(
        docs, make_annotator, _COUNTS_SCHEMA, col("section_tokens").alias("sections")
    )


def attribute_to_sentences(
    docs: DataFrame, vocab_path: str | None = None, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Count tokens per sentence with the ``attribute_tokens`` majority rule, and sum them into ``paragraph_tokens``.

    A paragraph ends after a line break. A sentence ends after a line break, or after ``.``, ``!`` or ``?`` and the
    spaces before the next word. That word's first token includes a leading space, so it counts as crossing. Null or
    empty text has no sentences or paragraphs. Sentences are split during encoding because there are too many for
    Spark's interpreted array functions.
    """
    ranks_broadcast = _broadcast_ranks(docs, vocab_path)

    def make_annotator() -> Annotator:
        encoder = _Encoder(ranks_broadcast.value, pattern)
        return lambda batch: _count_sentence_tokens(encoder, batch["text"].to_pylist())

    return annotate(
        docs, make_annotator, f"{_COUNTS_SCHEMA}, paragraph_tokens array<double>"
    )


def _broadcast_ranks(docs: DataFrame, vocab_path: str | None) -> Broadcast:
    lines = (
        Path(vocab_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return docs.sparkSession.sparkContext.broadcast(ranks)


def _sections_from_lengths(
    lengths: Column, name_fn: Callable[[Column], Column], gap: int
) -> Column:
    def build_sections(section_lengths: Column) -> Column:
        ends = prefix_scan(transform(section_lengths, lambda length: length + gap))
        return transform(
            ends,
            lambda end, i: struct(
                name_fn(i), end - gap - section_lengths[i], end - gap
            ),
        )

    return let(lengths, build_sections).cast(_SECTIONS_SCHEMA)


class _Encoder:
    """Encodes texts and maps their tokens back to character offsets."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._ranks, self._pattern = ranks, pattern
        self._encoding = tiktoken.Encoding(
            "texts", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        token_ids = np.fromiter(ranks.values(), np.int64)
        byte_offsets = counts_to_offsets([len(token) for token in ranks])
        is_char_start = np.frombuffer(b"".join(ranks), np.uint8) & 0xC0 != 0x80
        self._characters, self._begins_inside = np.zeros(
            (2, token_ids.max() + 1), np.int64
        )
        self._characters[token_ids] = row_sums(is_char_start, byte_offsets)
        self._begins_inside[token_ids] = ~is_char_start.take(
            byte_offsets[:-1], mode="clip"
        )

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token start and end character offsets in the concatenated texts, and each text's token offsets."""
        encoded = [self._encode(text) for text in texts]
        tokens = np.concatenate(encoded)
        char_offsets = counts_to_offsets(self._characters[tokens])
        return (
            char_offsets[:-1] - self._begins_inside[tokens],
            char_offsets[1:],
            counts_to_offsets([len(ids) for ids in encoded]),
        )

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken fails on a run of a million similar characters. The slower regex module gives the same splits.
            piece_encoding = tiktoken.Encoding(
                "pieces",
                pat_str="(?s).+",
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
            return np.concatenate(
                [
                    piece_encoding.encode_ordinary(piece[0])
                    for piece in regex.finditer(self._pattern, text)
                ]
            )


def _count_sentence_tokens(encoder: _Encoder, texts: list[str]) -> dict:
    sentence_ends = [
        [*(match.end() for match in _SENTENCE_END.finditer(text)), len(text)]
        for text in texts
    ]
    sentence_ends = [
        doc_ends[:-1] if text[-1:] in ("", "\n") else doc_ends
        for text, doc_ends in zip(texts, sentence_ends)
    ]
    offsets = counts_to_offsets([len(doc_ends) for doc_ends in sentence_ends])
    ends = np.array([end for doc_ends in sentence_ends for end in doc_ends], np.int64)
    starts = np.array(
        [start for doc_ends in sentence_ends for start in [0, *doc_ends][:-1]], np.int64
    )
    is_paragraph_end = np.array(
        [
            text[end - 1] == "\n" or end == len(text)
            for text, doc_ends in zip(texts, sentence_ends)
            for end in doc_ends
        ]
    )
    spans = pa.StructArray.from_arrays(
        [pa.nulls(len(ends)), starts, ends], ["name", "start", "end"]
    )
    counts = _count(
        encoder,
        texts,
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
        "majority",
    )
    totals = row_sums(
        counts["section_tokens"].flatten().to_numpy(),
        np.append(0, np.flatnonzero(is_paragraph_end) + 1),
    )
    return counts | {
        "paragraph_tokens": to_list_array(
            totals, counts_to_offsets(is_paragraph_end)[offsets]
        )
    }


def _count(
    encoder: _Encoder, texts: list[str], sections: pa.ListArray, rule: Rule
) -> dict:
    token_starts, token_ends, token_offsets = encoder.spans(texts)
    section_offsets = counts_to_offsets(
        sections.value_lengths().fill_null(0).to_numpy()
    )
    text_offsets = counts_to_offsets([len(text) for text in texts])
    row_indices = offsets_to_row_indices(section_offsets)
    _, starts, ends = sections.flatten().flatten()
    lengths = np.diff(text_offsets)[row_indices]
    starts = text_offsets[row_indices] + np.clip(
        starts.fill_null(text_offsets[-1]).to_numpy(), 0, lengths
    )
    ends = text_offsets[row_indices] + np.clip(ends.fill_null(0).to_numpy(), 0, lengths)

    # Token spans are sorted, so each section overlaps a contiguous range of tokens.
    first_tokens = np.searchsorted(token_ends, starts, side="right")
    tokens_per_section = (np.searchsorted(token_starts, ends) - first_tokens) * (
        ends > starts
    )
    section_indices = np.repeat(np.arange(len(starts)), tokens_per_section)
    token_indices = concat_ranges(first_tokens, tokens_per_section)
    sections_per_token = np.bincount(token_indices, minlength=len(token_starts))

    shares = np.ones(len(token_indices))
    crossing_indices = np.flatnonzero(sections_per_token[token_indices] > 1)
    crossing_sections = section_indices[crossing_indices]
    crossing_tokens = token_indices[crossing_indices]
    overlap_starts = np.maximum(
        token_starts[crossing_tokens], starts[crossing_sections]
    )
    shares[crossing_indices] = _allocate_crossing_tokens(
        crossing_tokens,
        overlap_starts,
        np.minimum(token_ends[crossing_tokens], ends[crossing_sections])
        - overlap_starts,
        rule,
    )
    return {
        "n_tokens": np.diff(token_offsets),
        "n_crossing": row_sums(sections_per_token > 1, token_offsets),
        "n_outside": row_sums(sections_per_token == 0, token_offsets),
        "section_tokens": to_list_array(
            row_sums(shares, counts_to_offsets(tokens_per_section)), section_offsets
        ),
    }


def _allocate_crossing_tokens(
    tokens: np.ndarray,
    overlap_starts: np.ndarray,
    overlap_lengths: np.ndarray,
    rule: Rule,
) -> np.ndarray:
    """Return the fraction of the token allocated to each overlapping (crossing token, section) pair."""
    if rule == "proportional":
        return overlap_lengths / np.bincount(tokens, overlap_lengths)[tokens]
    order = np.lexsort(
        (overlap_starts, -overlap_lengths, tokens)
        if rule == "majority"
        else (overlap_starts, tokens)
    )
    shares = np.zeros(len(tokens))
    shares[order[find_run_offsets(tokens[order])[:-1]]] = 1
    return shares
