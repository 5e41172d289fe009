"""Score toxicity on deobfuscated text so that obfuscated words are still detected.

The classifier is a logistic regression over a learned lexicon of words and prefixes. It uses only the text and
supports any language with labelled training examples.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    explode,
    lit,
    regexp_extract_all,
    size,
    sqrt,
    struct,
    substring,
    when,
    xxhash64,
)

from dictdock.llm.arrays import counts_to_offsets, offsets_to_row_indices
from dictdock.llm.batches import (
    Annotator,
    annotate,
    flatten_to_numpy,
    to_list_array,
    text_or_empty,
)
from dictdock.llm.deobfuscation import Decoder, train_character_model, deobfuscate_texts
from dictdock.llm.logistic import SparseRows, fit_logistic, hash_sample, softmax
from dictdock.llm.scratch import scratch_tables

TOXICITY_THRESHOLD = 0.3
WORD_END = "$"

_STEM_LENGTHS = range(3, 13)
_MIN_PRECISION = 0.6
_MIN_USES = 2
_RIDGE, _LASSO = 0.1, 0.1

# A term's evidence (feature value) is its count divided by the square root of the text length. An isolated match in
# a long text is therefore a weak signal, while several matches are a strong signal in both short and padded texts.
# These constants give a value near 1 for one match in 80 words.
_EVIDENCE_SCALE = 10.0
_LENGTH_FLOOR = 20
_MOST_EVIDENCE = 5.0


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for the decoder, plus weighted terms. Terms ending in ``WORD_END`` match whole words only."""

    character_costs: np.ndarray
    terms: list[str]
    weights: np.ndarray
    bias: np.ndarray


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 4000
) -> ToxicityModel:
    """Train the character model on all ``docs`` and fit the classifier to ``labels`` (``doc_id``, ``toxic``).

    The classifier is trained on the full text of at most ``max_examples`` hash-sampled documents per class, and its
    bias is corrected for the sampling rates. All candidate terms in the sample are used as features, and L1
    regularization selects the lexicon.

    Labels other than 0 and 1, and labels with no matching document, are ignored. If an ID has multiple labels, the
    maximum is used. With no toxic examples, the model classifies nothing as toxic.
    """
    costs = train_character_model(docs)
    with scratch_tables(docs.sparkSession) as materialize:
        labelled = labels.where(col("toxic").isin(0, 1)).join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        labelled = materialize(
            labelled.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        )
        class_counts = Counter(dict(labelled.groupBy("toxic").count().collect()))
        clean_rate, toxic_rate = (
            min(1.0, max_examples / max(class_counts[label], 1)) for label in (0, 1)
        )
        class_dfs = (labelled.where(col("toxic") == label) for label in (0, 1))
        clean_sample, toxic_sample = (
            hash_sample(class_df, xxhash64("doc_id"), max_examples)
            for class_df in class_dfs
        )
        texts = docs.select("doc_id", "text").join(
            broadcast(clean_sample.union(toxic_sample)), "doc_id"
        )
        texts = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        examples = materialize(
            deobfuscate_texts(texts, costs).select(
                "doc_id", "toxic", col("restored").alias("text")
            )
        )

        terms = _select_candidate_terms(examples, toxic_rate / clean_rate)
        features, targets = _build_training_matrix(examples, terms)
    weights, bias = fit_logistic(features, targets, (len(terms), 2), _RIDGE, _LASSO)
    selected = np.flatnonzero(weights[:, 0])
    return ToxicityModel(
        costs,
        [terms[i] for i in selected],
        weights[selected],
        bias + np.log(clean_rate / toxic_rate),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability from 0 to 1 that the full deobfuscated ``text`` is toxic, without a shuffle.

    Null or empty text gets the same score as text with no matching terms. Every row is scored independently and
    retained, regardless of its other columns. An existing ``toxicity`` column is overwritten.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.character_costs, model.terms, model.weights, model.bias)
    )

    def make_annotator() -> Annotator:
        costs, terms, weights, bias = model_broadcast.value
        decoder, lexicon = Decoder(costs), _Lexicon(terms)

        def score_batch(batch: pa.RecordBatch) -> dict:
            features = lexicon.evidence(decoder.restore(batch["text"].to_pylist()))
            return {
                "toxicity": softmax(
                    (features.times(weights) + bias).astype(np.float64)
                )[:, 1]
            }

        return score_batch

    return annotate(docs, make_annotator, "toxicity double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows that score below ``threshold`` or contain no words, leaving their columns unchanged."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    has_words = text_or_empty().rlike(r"[^\x20\x09-\x0D]")
    return scored.where((col("toxicity") < threshold) | ~has_words).select("row.*")


def _select_candidate_terms(examples: DataFrame, clean_weight: float) -> list[str]:
    """Select words and prefixes that recur in toxic examples and have a low weighted frequency in clean ones."""
    words = regexp_extract_all("text", lit(r"\p{L}+"), 0)
    occurrences = examples.select("doc_id", "toxic", words.alias("words")).select(
        explode(array_distinct("words")).alias("word"),
        when(col("toxic") == 1, col("doc_id")).alias("toxic_id"),
        (1 / sqrt(size("words") + _LENGTH_FLOOR)).cast("decimal(9,8)").alias("share"),
    )
    word_stats = occurrences.groupBy("word").agg(
        F.sum(when(col("toxic_id").isNotNull(), col("share")).otherwise(0)).alias(
            "toxic"
        ),
        F.sum(when(col("toxic_id").isNull(), col("share")).otherwise(0)).alias("clean"),
        count("toxic_id").alias("uses"),
    )
    prefixes = [
        when(F.length("word") >= length, substring("word", 1, length))
        for length in _STEM_LENGTHS
    ]
    term = explode(array_compact(array(concat("word", lit(WORD_END)), *prefixes)))
    term_stats = word_stats.withColumn("term", term).groupBy("term")
    term_stats = term_stats.agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean", "uses"))
    )
    meets_min_precision = col("toxic") >= _MIN_PRECISION * (
        col("toxic") + col("clean") * clean_weight
    )
    candidates = term_stats.where(meets_min_precision & (col("uses") >= _MIN_USES))
    return sorted(row.term for row in candidates.select("term").collect())


def _build_training_matrix(
    examples: DataFrame, terms: list[str]
) -> tuple[SparseRows, np.ndarray]:
    def make_annotator() -> Annotator:
        lexicon = _Lexicon(terms)

        def extract_features(batch: pa.RecordBatch) -> dict:
            matrix = lexicon.evidence(batch["text"].to_pylist())
            return {
                "features": to_list_array(matrix.features, matrix.bounds),
                "values": to_list_array(matrix.values, matrix.bounds),
            }

        return extract_features

    featurized = annotate(
        examples, make_annotator, "features array<long>, values array<float>"
    ).drop("text")
    table = featurized.toArrow().sort_by("doc_id")
    offsets = counts_to_offsets(pc.list_value_length(table["features"]).to_numpy())
    return (
        SparseRows(
            offsets,
            flatten_to_numpy(table["features"]),
            flatten_to_numpy(table["values"]),
        ),
        table["toxic"].to_numpy(),
    )


class _Lexicon:
    """Matches all terms in a single pass over a text using Aho-Corasick."""

    def __init__(self, terms: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        for term_id, term in enumerate(terms):
            pattern = term.removesuffix(WORD_END)
            entry = term_id, len(pattern), pattern != term
            self._automaton.add_word(
                pattern, [*self._automaton.get(pattern, []), entry]
            )
        self._automaton.make_automaton()

    def evidence(self, texts: Sequence[str]) -> SparseRows:
        term_counts = [self._count(text) for text in texts]
        offsets = counts_to_offsets([len(counts) for counts in term_counts])
        lengths = np.array(
            [
                len(text.split()) if counts else 0
                for text, counts in zip(texts, term_counts)
            ]
        )
        term_ids, frequencies = (
            np.array(
                [pair for counts in term_counts for pair in counts.items()], np.int64
            )
            .reshape(-1, 2)
            .T
        )
        values = (
            frequencies
            * _EVIDENCE_SCALE
            / np.sqrt(lengths[offsets_to_row_indices(offsets)] + _LENGTH_FLOOR)
        )
        return SparseRows(
            offsets,
            term_ids.copy(),
            np.minimum(values, _MOST_EVIDENCE).astype(np.float32),
        )

    def _count(self, text: str) -> Counter:
        counts = Counter()
        for end_index, entries in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            for term_id, length, is_whole_word in entries:
                is_word_start = (
                    end_index < length or not text[end_index - length].isalpha()
                )
                if is_word_start and not (
                    is_whole_word and text[end_index + 1 : end_index + 2].isalpha()
                ):
                    counts[term_id] += 1
        return counts
