"""Test sequence packing against a reference implementation and check that it round-trips exactly."""

import json
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dictdock.llm.packing import (
    OpenWindows,
    Piece,
    fill_windows,
    pack_sequences,
    explode_sequence_pieces,
)
from dictdock.llm.queries import packed_pieces
from dictdock.llm.token_ids import DEFAULT_TOKENIZER, TokenEncoder, _extract_byte_ranks
from tests.llm.support import documents, generate_words, get_executed_plan
from tests.support.compare import collect_rows

TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(TOKENIZER_PATH))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder()


def document(doc_id, length):
    return Piece(doc_id, length, 0, np.arange(length, dtype="<u4").tobytes())


def count_window_tokens(window):
    return sum(piece.length for piece in window)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text()
        | st.sampled_from(
            [" ", "  ", "\n", "'s", "'LL", " ", "\x1c", "<|endoftext|>", "12"]
        )
    )
)
def test_fast_encoder_matches_reference_tokenizer(encoder, ids_of, parts):
    assert encoder.encode("".join(parts)).tolist() == ids_of("".join(parts))


def test_encodes_run_exceeding_fast_encoder_limit(encoder, ids_of):
    text = "\n" * 1_100_000 + "x"
    assert encoder.encode(text).tolist() == ids_of(text)


def test_fast_path_requires_plain_byte_level_vocabulary():
    word_bpe_path = TOKENIZER_PATH.with_name("word_bpe_49k.json")
    text = "Mixed CASE,  and  spaces"
    assert [
        bool(_extract_byte_ranks(json.loads(path.read_bytes())))
        for path in (TOKENIZER_PATH, word_bpe_path)
    ] == [True, False]
    expected = (
        Tokenizer.from_file(str(word_bpe_path))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert TokenEncoder(str(word_bpe_path)).encode(text).tolist() == expected


@pytest.mark.parametrize("size", [1, 2, 7, 20])
def test_piece_placement_minimizes_sum_of_squares(size):
    rng, windows, level_counts = random.Random(size), OpenWindows(size), Counter()

    def simulate_placement(level, length):
        return (
            level_counts
            - Counter([level])
            + Counter([level + length] * (level + length < size))
        )

    for length in (rng.randint(1, size) for _ in range(1000)):
        candidate_levels = sorted(
            (level for level in {0, *level_counts} if level + length <= size),
            reverse=True,
        )
        best_level = min(
            candidate_levels,
            key=lambda level: sum(
                n * n for n in simulate_placement(level, length).values()
            ),
        )
        level_counts, full_window = simulate_placement(
            best_level, length
        ), windows.place(document(0, length))
        assert (full_window is not None) == (best_level + length == size)
        assert (
            Counter(
                count_window_tokens(window)
                for level in windows.levels
                for window in level
            )
            == level_counts
        )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 50), max_size=60),
    st.integers(1, 20),
    st.integers(0, 20),
    st.sampled_from([2, 100]),
)
def test_packs_each_token_once_with_bounded_padding(
    lengths, size, max_padding, max_open
):
    windows = list(
        fill_windows(
            (document(*doc_spec) for doc_spec in enumerate(lengths)),
            size,
            max_padding,
            max_open,
        )
    )
    pieces = sorted(piece for window in windows for piece in window)
    assert all(piece.length for piece in pieces) and all(
        0 < count_window_tokens(window) <= size for window in windows
    )
    assert all(np.frombuffer(piece.ids, "<u4")[0] == piece.start for piece in pieces)
    assert b"".join(piece.ids for piece in pieces) == b"".join(
        document(*doc_spec).ids for doc_spec in enumerate(lengths)
    )
    if max_open > len(lengths):
        assert (
            sum(size - count_window_tokens(window) > max_padding for window in windows)
            <= 1
        )
    if max_padding >= size:
        assert len(pieces) == sum(-(-length // size) for length in lengths)


def test_open_windows_are_bounded_when_no_documents_fit_together():
    consumed_ids = []
    equal_length_docs = (
        consumed_ids.append(i) or document(i, 60) for i in range(10_000)
    )
    assert (
        count_window_tokens(next(fill_windows(equal_length_docs, 100, 0, max_open=50)))
        == 100
    )
    assert len(consumed_ids) == 50


def test_edge_case_documents_round_trip_through_packing(spark, ids_of):
    rng = random.Random(1)
    rows = [(i, " ".join(generate_words(rng, rng.randint(1, 40)))) for i in range(200)]
    rows += [(200, None), (201, ""), (202, "ab " * 50_000), (203, "a<|endoftext|>b 🙂")]
    rows += [(None, "no id"), rows[0], rows[0]]
    sequences_df = pack_sequences(
        documents(spark, rows).repartition(3), window=48, end_id=7, max_padding=4
    )

    actual = Counter()
    for piece in explode_sequence_pieces(sequences_df).collect():
        ids = enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
        actual.update((piece.doc_id, piece.doc_tokens, *token) for token in ids)
    tokenized_docs = [(doc_id, [*ids_of(text), 7]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized_docs
        for token in enumerate(ids)
    )
    packed = collect_rows(sequences_df)
    assert len({sequence_id for sequence_id, *_ in packed}) == len(
        packed
    ) and packed == collect_rows(sequences_df)


@pytest.mark.parametrize(("words", "stored"), [(2, 8), (3, 4), (4, 8), (0, 1)])
def test_pads_sequence_unless_length_is_power_of_two(spark, ids_of, words, stored):
    (sequence,) = pack_sequences(
        documents(spark, [(1, " a" * words)]).coalesce(1), window=8
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == ids_of(" a" * words) + [0] * (
        stored - words
    )


def test_empty_input_produces_no_sequences(spark):
    assert pack_sequences(documents(spark, [])).count() == 0


def test_corpus_packing_is_lossless_dense_and_shuffle_free(
    spark, corpus_dir, corpus, ids_of
):
    result_df = packed_pieces(spark, corpus_dir)
    assert "Exchange" not in get_executed_plan(result_df)
    ids = {row["doc_id"]: np.array([*ids_of(row["text"]), 0], "<u4") for row in corpus}
    pieces = result_df.collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda row: row.start):
        token_ids = ids[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length].tobytes()
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert max(sequence_lengths.values()) == 1024 and sum(
        sequence_lengths.values()
    ) > 0.99 * 1024 * len(sequence_lengths)
    # Each window saved by gap filling requires splitting at least one document; the ratio should stay close to 1.
    baseline_windows = fill_windows(
        (document(doc_id, len(ids[doc_id])) for doc_id in sorted(ids)),
        1024,
        1024,
        len(ids),
    )
    windows_saved = sum(1 for _ in baseline_windows) - len(sequence_lengths)
    assert (
        len({piece.doc_id for piece in pieces if piece.start % 1024})
        <= 1.25 * windows_saved
    )
