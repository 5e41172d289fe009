import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from dictdock.llm import bloom, scratch
from dictdock.llm.language_model import score_documents, train_language_model
from dictdock.llm.queries import language_model_scores
from tests.llm.support import documents, generate_words, split_words

END_TOKEN = " "


class ReferenceModel:
    """Reference n-gram model that uses exact count tables instead of a Bloom filter."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(
            ngram for text in texts for ngrams in self.grams(text) for ngram in ngrams
        )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.mass = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def grams(self, text):
        tokens = (END_TOKEN, *split_words(text), END_TOKEN)
        return [
            [tokens[i - n : i + 1] for n in range(min(self.order, i + 1))]
            for i in range(1, len(tokens))
        ]

    def quantised(self, ngram):
        return self.counts[ngram] and 0.75 * 2 ** self.counts[ngram].bit_length() - 0.5

    def measures(self, text):
        counts = [self.counts[ngrams[0]] for ngrams in self.grams(text)]
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(log10((count + 0.1) / self.mass) for count in counts),
        )

    def score(self, text):
        log_probability = 0.0
        for unigram, *higher_order_ngrams in self.grams(text):
            probability = (self.quantised(unigram) + 0.1) / self.mass
            for ngram in higher_order_ngrams:
                if context_count := self.quantised(ngram[:-1]):
                    probability = (
                        0.75 * probability
                        + 0.25 * self.quantised(ngram) / context_count
                    )
            log_probability += log10(probability)
        return log_probability


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    levels = bloom.quantise(rng.zipf(2, 40_000))
    levels[20_000:] = 0
    segment = np.frombuffer(bloom.build_segment(keys, levels), np.uint64)
    errors = (
        bloom.lookup_levels(
            segment, np.array([[0, len(segment)]]), keys, np.full(len(keys), 63)
        )
        - levels
    )
    assert (
        errors.min() == 0
        and np.mean(errors > 0) < 0.015
        and np.mean(errors > 1) < 0.001
    )


@pytest.mark.parametrize(
    "limits", [{}, {"max_filter_bytes": 3000, "max_common_words": 20}]
)
def test_scores_approximate_reference_with_full_or_partial_broadcast(spark, limits):
    rng = random.Random(0)
    texts = [" ".join(generate_words(rng, rng.randint(0, 150))) for _ in range(300)]
    model = train_language_model(documents(spark, enumerate(texts[:250])), 3, **limits)
    reference = ReferenceModel(texts[:250], 3)
    assert (not model.is_held_whole, model.word_level > 1) == (
        bool(limits),
        bool(limits),
    )
    rows = (
        score_documents(documents(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    )
    for row, text in zip(rows, texts, strict=True):
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            reference.measures(text), rel=1e-11
        )
    errors = [abs(row.score - reference.score(text)) for row, text in zip(rows, texts)]
    assert sum(errors) < 0.01 * sum(row.n_tokens for row in rows)


def test_broadcast_limit_does_not_change_scores_or_shuffle_text(spark, monkeypatch):
    rng = random.Random(1)
    original_write = scratch.write_through
    plans = []
    rows = [(i, " ".join(generate_words(rng, rng.randint(0, 150)))) for i in range(300)]
    rows += [
        (None, "A b"),
        (1, None),
        (2, ""),
        (3, "a É"),
        (3, "a É"),
        (4, "a b c " * 300_000),
    ]
    train_df = documents(spark, rows[50:])
    docs_df = documents(spark, rows)

    def spy_write_through(df, path):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        return original_write(df, path)

    def score_with_limit(max_bytes):
        model = train_language_model(train_df, 3, max_filter_bytes=max_bytes)
        words, segments, _ = model.held.value
        assert (
            words[1:].nbytes + sum(segment.nbytes for segment in segments) <= max_bytes
        )
        assert model.is_held_whole == (max_bytes > 30_000)
        return Counter(score_documents(docs_df, model).collect())

    monkeypatch.setattr(scratch, "write_through", spy_write_through)
    assert score_with_limit(0) == score_with_limit(30_000) == score_with_limit(1 << 20)
    assert not any(
        re.search(r"\) Exchange\nInput [^\n]*\btext#", plan) for plan in plans
    )


def test_word_order_affects_model_score_but_not_unigram_baseline(spark):
    model = train_language_model(
        documents(spark, [(i, "one two three four five") for i in range(9)])
    )
    docs_df = documents(spark, [(1, "one two three"), (2, "three two one")])
    ordered_row, reversed_row = score_documents(docs_df, model).sort("doc_id").collect()
    assert ordered_row.base_score == pytest.approx(reversed_row.base_score)
    assert ordered_row.score > reversed_row.score + 1


def test_scoring_handles_edge_cases_and_long_text(spark):
    rows = [
        (None, "A b"),
        (1, None),
        (2, ""),
        (3, "a É"),
        (3, "a É"),
        (4, "a b c " * 300_000 + "last"),
    ]
    docs_df = documents(spark, rows)
    reference = ReferenceModel([text for _, text in rows], 1)
    result = (
        score_documents(docs_df, train_language_model(docs_df, max_common_words=3))
        .sort("doc_id")
        .collect()
    )
    for row, (doc_id, text) in zip(result, rows, strict=True):
        assert row.doc_id == doc_id and row.score < 0
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            reference.measures(text)
        )


@pytest.mark.parametrize("limits", [{}, {"max_filter_bytes": 0}])
def test_model_trained_on_empty_corpus_has_empty_vocabulary(spark, limits):
    model = train_language_model(documents(spark, []), **limits)
    assert tuple(score_documents(documents(spark, [(1, "a b")]), model).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
    )
    assert score_documents(documents(spark, []), model).count() == 0


def test_report_matches_reference_and_beats_baseline_on_held_out_text(
    spark, corpus_dir, corpus
):
    held_out = {
        doc["doc_id"]
        for doc in corpus
        if zlib.crc32(str(doc["doc_id"]).encode()) % 10 == 0
    }
    reference = ReferenceModel(
        [doc["text"] for doc in corpus if doc["doc_id"] not in held_out], 1
    )
    rows = {
        row.doc_id: row for row in language_model_scores(spark, corpus_dir).collect()
    }
    for doc in corpus:
        row = rows[doc["doc_id"]]
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out,
            reference.tokens,
        )
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            reference.measures(doc["text"]), rel=1e-11
        )
    assert sum(rows[i].score for i in held_out) > sum(
        rows[i].base_score for i in held_out
    )
