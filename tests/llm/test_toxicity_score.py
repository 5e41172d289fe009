"""Test toxicity scores from a handcrafted lexicon against a word-count reference. All texts are synthetic."""

import math
import random

import numpy as np
import pytest
import regex

from dictdock.llm.deobfuscation import Decoder, train_character_model
from dictdock.llm.toxicity import WORD_END, ToxicityModel, drop_toxic, score_toxicity
from tests.llm.support import documents, generate_words

WEIGHTS = {
    "bake": 1.5,
    "bake" + WORD_END: 0.5,
    "lo" + WORD_END: 0.75,
    "zan": 0.25,
    "téso": 2.0,
}
BIAS = -3.0


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    return [
        None,
        "",
        "bake " * 500,
        *(" ".join(generate_words(rng, rng.randint(1, 200))) + "." for _ in range(80)),
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    weights = np.array([[weight] for weight in WEIGHTS.values()], np.float32)
    return ToxicityModel(
        train_character_model(documents(spark, enumerate(texts))),
        list(WEIGHTS),
        weights,
        np.array([BIAS]),
    )


def plain_score(text):
    words = regex.findall(r"\p{L}+", text)
    logit = BIAS
    for term, weight in WEIGHTS.items():
        match_count = sum((word + WORD_END).startswith(term) for word in words)
        logit += weight * min(10 * match_count / math.sqrt(len(text.split()) + 20), 5)
    return 1 / (1 + math.exp(-logit))


def test_scores_match_word_count_reference(spark, texts, model):
    scored_rows = sorted(
        score_toxicity(documents(spark, enumerate(texts)), model)
        .select("doc_id", "toxicity")
        .collect()
    )
    deobfuscated_texts = Decoder(model.character_costs).restore(
        [text or "" for text in texts]
    )
    assert [row.toxicity for row in scored_rows] == pytest.approx(
        [*map(plain_score, deobfuscated_texts)], abs=1e-5
    )


def test_drops_document_with_score_equal_to_threshold(spark, model):
    docs_df = documents(spark, [(0, "mu ni"), (1, "mu bake")])
    threshold = max(row.toxicity for row in score_toxicity(docs_df, model).collect())
    assert [row.doc_id for row in drop_toxic(docs_df, model, threshold).collect()] == [
        0
    ]
