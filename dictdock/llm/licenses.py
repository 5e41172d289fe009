"""Licence notice detection with a trained paragraph classifier.

A one-vs-rest logistic regression scores each paragraph's word unigrams and bigrams for every licence family; a
paragraph with no positive prediction is unknown. Weights are signed, so a negation or the name of a related licence
lowers a family's score. Probabilities are calibrated on templates held out with all their variants. A prediction is
*confirmed* if the paragraph also contains most of one of that family's templates, with bigrams weighted by inverse
family frequency.
"""

import random
from collections.abc import Iterator, Mapping, Sequence
from itertools import cycle, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    get,
    lit,
    pmod,
    size,
    sort_array,
    split,
    xxhash64,
)

from dictdock.llm.arrays import (
    HashSet,
    counts_to_offsets,
    mix,
    offsets_to_row_indices,
    find_run_offsets,
)
from dictdock.llm.batches import Annotator, annotate, to_list_array, text_or_empty
from dictdock.llm.license_templates import (
    BOILERPLATE,
    HARD_NEGATIVES,
    NEGATED_GRANTS,
    LICENSE_ALIASES,
    TEMPLATES,
)
from dictdock.llm.logistic import SparseRows, fit_one_vs_rest, hash_sample, sigmoid
from dictdock.llm.words import extend_ngram_hashes, tokenize_alphanumeric

UNKNOWN = "unknown"

# A line continues a wrapped paragraph if it starts in lower case or follows a long line that ends mid-sentence.
PARAGRAPH_BREAK = (
    r"\n(?![ \t#*/]*+\p{Ll})(?!(?<=[^\n]{30}[\p{L},]\r?\n)[ \t#*/]*+\p{L})"
)

_VARIANTS_PER_FAMILY = 160
_MIN_VARIANTS = 2
_NOTICES_PER_BATCH = 256
_RIDGE, _STEPS = 0.05, 100
_NOTICE_SCHEMA = "struct<paragraph:int, family:string, probability:double, similarity:double, confirmed:boolean>"


class LicenseModel(NamedTuple):
    """Calibrated n-gram weights for each licence family, plus normalised bigram weights for each template."""

    families: list[str]
    ngrams: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    template_shares: np.ndarray
    template_families: np.ndarray


class _Example(NamedTuple):
    """The n-gram features and family labels of a training paragraph."""

    features: frozenset[int]
    families: frozenset[int] = frozenset()

    def beside(self, other: "_Example") -> "_Example":
        return _Example(self.features | other.features, self.families | other.families)


def paragraphs() -> Column:
    """Split ``text`` into paragraphs, keeping empty ones."""
    return split(text_or_empty(), PARAGRAPH_BREAK)


def train_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_examples: int = 2000,
    seed: int = 0,
) -> LicenseModel:
    """Train on augmented ``templates``, with negated grants, hard negatives and corpus text as the unknown class.

    The corpus sample is one untruncated paragraph from each of at most ``max_examples`` hash-sampled documents; only
    its features are collected to the driver. Paragraphs that match a template are excluded. The corpus may be empty.
    """
    families = sorted(templates)
    template_texts = pa.array(
        [text for family in families for text in templates[family]], pa.string()
    )
    template_families = np.repeat(
        np.arange(len(families)), [len(templates[family]) for family in families]
    )
    negated_grants = [
        [
            grant.format(alias)
            for grant, alias in zip(NEGATED_GRANTS * 2, cycle(aliases))
        ]
        for aliases in LICENSE_ALIASES.values()
    ]
    groups = [
        (templates[family], frozenset([family_id]))
        for family_id, family in enumerate(families)
    ]
    groups += [
        (texts, frozenset()) for texts in (*negated_grants, HARD_NEGATIVES, BOILERPLATE)
    ]
    ngrams = HashSet(
        np.unique(
            _hash_ngrams(pa.array([text for texts, _ in groups for text in texts]))[0]
        )
    )
    template_weights = _compute_template_weights(
        template_texts, template_families, ngrams
    )

    sample = _sample_paragraphs(docs, ngrams, max_examples, seed)
    corpus_negatives = [
        _Example(frozenset(features))
        for features in sample
        if template_weights[list(features)].sum(axis=0).max() < 0.5
    ]
    rng = random.Random(seed)
    example_groups = [
        *_generate_variants(groups, corpus_negatives, ngrams, rng),
        *([example] for example in corpus_negatives),
    ]
    rng.shuffle(example_groups)
    weights, bias = _fit_calibrated(
        example_groups, len(ngrams.hashes), len(families), rng
    )
    return LicenseModel(
        families, ngrams.hashes, weights, bias, template_weights, template_families
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.7
) -> DataFrame:
    """Add ``notices`` and ``licenses`` columns by classifying every paragraph of the text, without a shuffle.

    ``notices`` has an entry for each zero-based ``paragraph`` and ``family`` with a ``probability`` above 0.5. Each
    entry includes the ``similarity`` to that family's closest template and is ``confirmed`` if this is at least
    ``min_similarity``. ``licenses`` lists the confirmed families, sorted and deduplicated.

    A paragraph's families are ordered by name, and a probability of exactly 0.5 counts as unknown. Null or empty text
    has no notices. Every row is classified independently and retained, regardless of its other columns. Existing
    ``notices`` and ``licenses`` columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def make_annotator() -> Annotator:
        local_model = LicenseModel(*broadcast_model.value)
        ngrams = HashSet(local_model.ngrams)
        return lambda batch: {
            "notices": _detect_notices(
                batch["paragraphs"], local_model, ngrams, min_similarity
            )
        }

    annotated = annotate(
        docs,
        make_annotator,
        f"notices array<{_NOTICE_SCHEMA}>",
        paragraphs().alias("paragraphs"),
    )
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    return annotated.withColumn(
        "licenses", sort_array(array_distinct(confirmed["family"]))
    )


def _detect_notices(
    doc_paragraphs: pa.ListArray,
    model: LicenseModel,
    ngrams: HashSet,
    min_similarity: float,
) -> pa.Array:
    flat_paragraphs = doc_paragraphs.flatten()
    offsets = counts_to_offsets(doc_paragraphs.value_lengths().to_numpy())
    logits = (
        _extract_features(flat_paragraphs, ngrams).times(model.weights) + model.bias
    )
    paragraph_ids, family_ids = np.nonzero(logits > 0)
    similarity = np.zeros(len(paragraph_ids))
    for start in range(0, len(paragraph_ids), _NOTICES_PER_BATCH):
        batch_slice = slice(start, start + _NOTICES_PER_BATCH)
        coverage = _extract_features(
            flat_paragraphs.take(paragraph_ids[batch_slice]), ngrams
        ).times(model.template_shares)
        similarity[batch_slice] = (
            coverage * (model.template_families == family_ids[batch_slice, None])
        ).max(axis=1)
    similarity = similarity.round(6)
    fields = {
        "paragraph": (
            paragraph_ids - offsets[offsets_to_row_indices(offsets)[paragraph_ids]]
        ).astype(np.int32),
        "family": pa.array(model.families).take(family_ids),
        "probability": sigmoid(
            logits[paragraph_ids, family_ids].astype(np.float64)
        ).round(6),
        "similarity": similarity,
        "confirmed": similarity >= min_similarity,
    }
    return to_list_array(
        pa.record_batch(fields).to_struct_array(),
        np.searchsorted(paragraph_ids, offsets),
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unigram and bigram hashes, their row indices, and a mask marking the bigrams."""
    word_hashes, offsets = tokenize_alphanumeric(texts)
    row_indices = offsets_to_row_indices(offsets)
    is_same_row = row_indices[1:] == row_indices[:-1]
    hashes = np.concatenate(
        [
            word_hashes,
            mix(extend_ngram_hashes(word_hashes[:-1], word_hashes[1:])[is_same_row]),
        ]
    )
    return (
        hashes,
        np.concatenate([row_indices, row_indices[1:][is_same_row]]),
        np.arange(len(hashes)) >= len(word_hashes),
    )


def _extract_features(texts: pa.Array, ngrams: HashSet) -> SparseRows:
    """Encode each text as a sparse binary vector over the n-gram vocabulary."""
    hashes, row_indices, _ = _hash_ngrams(texts)
    in_vocabulary, features = ngrams.find(hashes)
    packed_indices = np.sort(row_indices[in_vocabulary] << 32 | features)
    packed_indices = packed_indices[find_run_offsets(packed_indices)[:-1]]
    offsets = np.searchsorted(packed_indices >> 32, np.arange(len(texts) + 1))
    return SparseRows(
        offsets, packed_indices & 0xFFFFFFFF, np.ones(len(packed_indices), np.float32)
    )


def _compute_template_weights(
    template_texts: pa.Array, template_families: np.ndarray, ngrams: HashSet
) -> np.ndarray:
    """Weight each bigram by inverse family frequency, then normalise the weights within each template."""
    hashes, row_indices, is_bigram = _hash_ngrams(template_texts)
    weights = np.zeros((len(ngrams.hashes), len(template_texts)), np.float32)
    weights[ngrams.find(hashes[is_bigram])[1], row_indices[is_bigram]] = 1
    family_frequency = sum(
        weights[:, template_families == family_id].max(axis=1)
        for family_id in np.unique(template_families)
    )
    weights /= np.maximum(family_frequency, 1)[:, None]
    return weights / np.maximum(weights.sum(axis=0), np.finfo(np.float32).tiny)


def _sample_paragraphs(
    docs: DataFrame, ngrams: HashSet, max_docs: int, seed: int
) -> list[tuple[int, ...]]:
    """Sample one paragraph from each of at most ``max_docs`` documents and return the distinct feature sets."""

    def extract_batch_features(batch: pa.RecordBatch) -> dict:
        matrix = _extract_features(batch["text"], ngrams)
        return {"features": to_list_array(matrix.features, matrix.bounds)}

    hashed_docs = docs.select(
        "text", xxhash64(lit(seed), "doc_id", "text").alias("ticket")
    )
    sample = hash_sample(hashed_docs, col("ticket"), max_docs)
    sample = sample.select(
        get(paragraphs(), pmod("ticket", size(paragraphs())).cast("int")).alias("text")
    )
    sample_features = annotate(
        sample, lambda: extract_batch_features, "features array<long>"
    ).drop("text")
    return sorted({tuple(row.features) for row in sample_features.collect()})


def _generate_variants(
    groups: Sequence[tuple[Sequence[str], frozenset]],
    corpus_negatives: list[_Example],
    ngrams: HashSet,
    rng: random.Random,
) -> Iterator[list[_Example]]:
    """Yield the variants of each text, some with added context. Small groups are oversampled to balance the classes."""

    def to_examples(texts: Sequence[str], families: frozenset[int]) -> list[_Example]:
        offsets, features, _ = _extract_features(pa.array(texts, pa.string()), ngrams)
        return [
            _Example(frozenset(features[start:end].tolist()), families)
            for start, end in pairwise(offsets)
        ]

    def add_context(example: _Example) -> _Example:
        for context_pool in rng.choices(
            [boilerplate, corpus_negatives or boilerplate], k=rng.randint(1, 2)
        ):
            example = example.beside(rng.choice(context_pool))
        return example

    boilerplate = to_examples(BOILERPLATE, frozenset())
    for texts, families in groups:
        for example in to_examples(texts, families):
            variant_count = max(_VARIANTS_PER_FAMILY // len(texts), _MIN_VARIANTS)
            yield [
                add_context(example) if i % 2 else example for i in range(variant_count)
            ]


def _build_training_set(
    example_groups: list[list[_Example]],
    feature_count: int,
    family_count: int,
    rng: random.Random,
) -> list[np.ndarray]:
    """Build the feature and target matrices, adding merged notice pairs so the model learns that families can co-occur."""
    examples = [example for group in example_groups for example in group]
    positives = [example for example in examples if example.families]
    examples += [example.beside(rng.choice(positives)) for example in positives * 2]
    features, targets = (
        np.zeros((len(examples), column_count), np.float32)
        for column_count in (feature_count, family_count)
    )
    for row, example in enumerate(examples):
        features[row, list(example.features)] = targets[row, list(example.families)] = 1
    return [features, targets]


def _fit_calibrated(
    example_groups: list[list[_Example]],
    feature_count: int,
    family_count: int,
    rng: random.Random,
) -> tuple[np.ndarray, np.ndarray]:
    """Tune a logit scale and shift on a held-out quarter of the groups, then apply them to a model fitted on all groups."""

    def fit(groups: list[list[_Example]]) -> tuple[np.ndarray, np.ndarray]:
        return fit_one_vs_rest(
            *_build_training_set(groups, feature_count, family_count, rng),
            _RIDGE,
            _STEPS,
        )

    def log_loss(calibration: tuple[float, float]) -> float:
        return np.logaddexp(
            0, (1 - 2 * holdout_targets) * (logits * calibration[0] + calibration[1])
        ).sum()

    holdout_size = len(example_groups) // 4
    weights, bias = fit(example_groups[holdout_size:])
    holdout_features, holdout_targets = _build_training_set(
        example_groups[:holdout_size], feature_count, family_count, rng
    )
    logits = holdout_features @ weights + bias
    scale, shift = min(
        product(np.linspace(0.5, 2, 7).tolist(), np.linspace(-2, 2, 9).tolist()),
        key=log_loss,
    )
    weights, bias = fit(example_groups)
    return weights * scale, bias * scale + shift
