"""Undoing leetspeak, spacing and repetition with a noisy-channel decoder.

A disguised word is expanded into a lattice of the readings of its characters. Viterbi decoding picks the path that
best balances the cost of each edit against a character language model counted from the corpus itself.

A word with nothing to undo has only one path, so it is passed over. Doubled letters and spaces are everywhere in
plain text; alone, they count as a disguise only where the model finds the text far likelier without them.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from dictdock.llm.arrays import counts_to_offsets, find_true_runs
from dictdock.llm.batches import Annotator, annotate, slice_text_batches, text_or_empty

# The letters that a sign commonly stands for.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "li",
    "+": "t",
}
# Cyrillic and Greek letters, and the Latin ones that they pass for.
HOMOGLYPHS = dict(zip("аеікорсухѕј", "aeikopcyxsj")) | dict(zip("αικνορυ", "aikvopu"))
# What parts the letters of a word that is spelt out, but whole words elsewhere.
SPACERS = " /\\~"
# What is put between the letters of a word to break it up, visibly or not.
JOINERS = ".-_*\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}\N{WORD JOINER}"

# Edit costs, as negative natural logarithms of rough probabilities.
_SUBSTITUTION = 1.0
_LITERAL_SIGN = 5.0
_CLOSED_GAP = 0.5
_STARRED_VOWEL = 1.5
_UNSTRETCHED = 1.0
_UNDOUBLED = 3.0
# What dropping one doubled letter or one space must save before a word without other marks is suspected.
_STRAY_LETTER, _STRAY_SPACE = 7.0, 10.0
_MAX_GAP_LENGTH = 3

# The model has 32 symbols: the word boundary, a to z, and five classes for all other letters.
_SYMBOL_BITS = 5
_NUM_SYMBOLS = 1 << _SYMBOL_BITS
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _NUM_SYMBOLS ** (_NGRAM_ORDER - 1)
_LETTER = 1
_SIGN = 2
_JOINER = 3
_SPACER = 4
_HOMOGLYPH = 5
_WORD_CACHE_SIZE = 100_000


def train_character_model(docs: DataFrame) -> np.ndarray:
    """The cost of each symbol after any three of the same word, counted over all texts with Witten-Bell smoothing.

    The table has a fixed size of 4 MiB. Without any text, all symbols cost the same.
    """

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol_of = _build_symbol_table()
        counts = np.zeros(_NUM_CONTEXTS * _NUM_SYMBOLS, np.int64)
        for batch in slice_text_batches(batches):
            symbols = symbol_of.take(
                _to_code_points(batch["text"].to_pylist()), mode="clip"
            )
            grams = symbols.astype(np.int32)
            earlier = np.ones_like(symbols)
            for back in range(1, _NGRAM_ORDER):
                earlier = np.roll(symbols, back) * (earlier > 0)
                grams |= earlier.astype(np.int32) << _SYMBOL_BITS * back
            counts += np.bincount(grams, minlength=len(counts))
        seen = np.flatnonzero(counts[1:]) + 1
        yield pa.record_batch({"gram": seen, "count": counts[seen]})

    partial = docs.select(lower(text_or_empty()).alias("text")).mapInArrow(
        count_grams, "gram long, count long"
    )
    totals = partial.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_NUM_CONTEXTS * _NUM_SYMBOLS)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()

    probabilities = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for order in range(1, _NGRAM_ORDER + 1):
        seen = counts.reshape(-1, *[_NUM_SYMBOLS] * order).sum(axis=0)
        variety = np.maximum(np.count_nonzero(seen, axis=-1, keepdims=True), 1)
        probabilities = (seen + variety * probabilities) / (
            seen.sum(axis=-1, keepdims=True) + variety
        )
    return -np.log(probabilities).astype(np.float32).ravel()


def deobfuscate_texts(docs: DataFrame, costs: np.ndarray) -> DataFrame:
    """Add ``restored``: the whole text in lower case, with disguises undone under a ``character_model``.

    A null text gives the empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(costs)

    def prepare() -> Annotator:
        decoder = Decoder(shared.value)
        return lambda batch: {"restored": decoder.restore(batch["text"].to_pylist())}

    return annotate(docs, prepare, "restored string")


class Decoder:
    """Restores texts within one task."""

    def __init__(self, costs: np.ndarray):
        self._costs = costs
        self._symbols = _build_symbol_table()
        self._kinds = np.minimum(self._symbols, _LETTER)
        self._kinds[list(map(ord, LEET_SUBSTITUTIONS))] = _SIGN
        self._kinds[list(map(ord, JOINERS))] = _JOINER
        self._kinds[list(map(ord, SPACERS))] = _SPACER
        self._kinds[list(map(ord, HOMOGLYPHS))] = _HOMOGLYPH
        self._words: dict[str, str] = {}
        self._arcs: dict[tuple[str, int], list] = {}

    def restore(self, texts: Sequence[str]) -> list[str]:
        """The texts in lower case, with each possibly disguised word replaced by its best reading."""
        texts = [text.lower() for text in texts]
        offsets = counts_to_offsets([len(text) + 1 for text in texts])
        starts, ends = self._suspect_spans(_to_code_points(texts))
        rows = np.searchsorted(offsets, starts, side="right") - 1
        spans = zip(
            rows.tolist(),
            (starts - offsets[rows]).tolist(),
            (ends - offsets[rows]).tolist(),
        )
        for row, own in groupby(spans, key=lambda span: span[0]):
            text, pieces, done = texts[row], [], 0
            for _, start, end in own:
                pieces += text[done:start], self._decode_once(text[start:end])
                done = end
            texts[row] = "".join(pieces) + text[done:]
        return texts

    def decode(self, word: str) -> str:
        """The cheapest path through the word's lattice. A state is the last three symbols of the current word."""
        costs, paths = memoryview(self._costs), {0: (0.0, None)}
        for character, same in groupby(word):
            run, advanced = "".join(same), {}
            for written, symbols, edit_cost in self._arcs_of(
                character, min(len(run), 3)
            ):
                for state, (cost, trail) in paths.items():
                    cost += edit_cost
                    for symbol in symbols:
                        if gram := state << _SYMBOL_BITS | symbol:
                            cost += costs[gram]
                        state = gram % _NUM_CONTEXTS if symbol else 0
                    if state not in advanced or cost < advanced[state][0]:
                        advanced[state] = cost, (
                            run if written is None else written,
                            trail,
                        )
            paths = advanced
        last = min(
            paths,
            key=lambda state: paths[state][0]
            + (costs[state << _SYMBOL_BITS] if state else 0.0),
        )
        pieces, trail = [], paths[last][1]
        while trail:
            piece, trail = trail
            pieces.append(piece)
        return "".join(reversed(pieces))

    def _decode_once(self, word: str) -> str:
        if len(word) > 64:
            return self.decode(word)
        if word not in self._words:
            if len(self._words) >= _WORD_CACHE_SIZE:
                self._words.clear()
            self._words[word] = self.decode(word)
        return self._words[word]

    def _arcs_of(
        self, character: str, repeats: int
    ) -> list[tuple[str | None, list[int], float]]:
        if (character, repeats) not in self._arcs:
            self._arcs[character, repeats] = [
                (
                    written,
                    [
                        _encode_symbol(letter)
                        for letter in (
                            character * repeats if written is None else written
                        )
                    ],
                    cost,
                )
                for written, cost in get_candidate_decodings(character, repeats)
            ]
        return self._arcs[character, repeats]

    def _suspect_spans(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words that mix scripts or signs, triple a letter, hold a joiner or a stray, or are spelt out."""
        kinds = self._kinds.take(codes, mode="clip")
        homoglyph = kinds == _HOMOGLYPH
        latin = (codes >= ord("a")) & (codes <= ord("z"))
        letter = (kinds == _LETTER) | homoglyph
        sign = kinds == _SIGN
        solid = letter | sign
        after_letter = np.roll(letter, 1)
        before_letter = np.roll(letter, -1)
        after_solid = np.roll(solid, 1)
        before_solid = np.roll(solid, -1)

        mixed = sign & (before_letter | (after_letter & (codes != ord("!"))))
        mixed |= homoglyph & (np.roll(latin, 1) | np.roll(latin, -1))
        repeated = letter & (codes == np.roll(codes, 1))
        joined = (
            (kinds == _JOINER)
            & after_solid
            & before_solid
            & (after_letter | before_letter)
        )
        space = codes == ord(" ")
        spelt_out = _find_letter_separators(
            solid & ~after_solid & ~before_solid,
            (kinds == _SPACER) | (kinds == _JOINER),
        )

        stray = np.zeros(len(codes), bool)
        places = np.flatnonzero(repeated | (space & after_letter & before_letter))
        stray[places] = self._savings(codes, places) > np.where(
            space[places], _STRAY_SPACE, _STRAY_LETTER
        )

        starts, ends = find_true_runs(
            solid
            | spelt_out
            | stray
            | ((kinds == _JOINER) & after_solid & before_solid)
        )
        signals = (
            mixed
            | (repeated & np.roll(repeated, 1))
            | joined
            | (spelt_out & (after_letter | before_letter))
        )
        suspects = np.unique(
            np.searchsorted(starts, np.flatnonzero(signals | stray), side="right") - 1
        )
        return starts[suspects], ends[suspects]

    def _savings(self, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """For each place, how much less the text costs without its character. Only nearby symbols can matter."""

        def cost(symbols: np.ndarray) -> np.ndarray:
            total = np.zeros(len(places))
            states = np.zeros(len(places), np.int32)
            for symbol in symbols:
                grams = states << _SYMBOL_BITS | symbol
                total += self._costs.take(grams) * (grams > 0)
                states = (grams & _NUM_CONTEXTS - 1) * (symbol > 0)
            return total

        symbols = np.pad(self._symbols.take(codes, mode="clip"), _NGRAM_ORDER - 1)
        nearby = symbols.take(places + np.arange(2 * _NGRAM_ORDER - 1)[:, None])
        return cost(nearby) - cost(np.delete(nearby, _NGRAM_ORDER - 1, axis=0))


def get_candidate_decodings(
    character: str, repeats: int
) -> list[tuple[str | None, float]]:
    """What a run of one character may stand for, and at what cost. None is the run as it is; 3 means 3 or more."""
    lengths = {
        1: {1: 0.0},
        2: {2: 0.0, 1: _UNDOUBLED},
        3: {2: _UNSTRETCHED, 1: _UNSTRETCHED},
    }[repeats]
    letters = LEET_SUBSTITUTIONS.get(character) or HOMOGLYPHS.get(character, "")
    meant = [
        (letter * n, _SUBSTITUTION + cost)
        for letter in letters
        for n, cost in lengths.items()
    ]
    if character in LEET_SUBSTITUTIONS:
        return [(None, _LITERAL_SIGN / repeats), *meant]
    if _encode_symbol(character):
        return [
            (None, 0.0),
            *((character * n, cost) for n, cost in lengths.items() if n < repeats),
            *meant,
        ]
    vowels = [(vowel, _STARRED_VOWEL) for vowel in "aeiou"] if character == "*" else []
    return [(None, 0.0), ("", _CLOSED_GAP), *vowels]


def _find_letter_separators(single: np.ndarray, filler: np.ndarray) -> np.ndarray:
    """Mark the short runs of ``filler`` that part three or more ``single`` characters in a row."""
    places = np.flatnonzero(single)
    gaps = np.zeros(len(single), bool)
    widths = np.diff(places) - 1
    between = places[:-1, None] + np.minimum(
        np.arange(_MAX_GAP_LENGTH) + 1, widths[:, None]
    )
    linked = np.pad((widths <= _MAX_GAP_LENGTH) & filler[between].all(axis=1), 1)
    gaps[between[linked[1:-1] & (linked[:-2] | linked[2:])]] = True
    return gaps


def _encode_symbol(character: str) -> int:
    if not character.isalpha() or character > "￿":
        return 0
    return ord(character) - 96 if "a" <= character <= "z" else 27 + ord(character) % 5


def _build_symbol_table() -> np.ndarray:
    """The symbol of each code point up to U+FFFF. The last one, no letter, also stands for all beyond."""
    codes = np.arange(0x10000, dtype=np.uint32)
    symbols = np.where((codes >= 97) & (codes <= 122), codes - 96, 27 + codes % 5)
    return (symbols * np.strings.isalpha(codes.view("U1"))).astype(np.uint8)


def _to_code_points(texts: Sequence[str]) -> np.ndarray:
    """The code points of all texts, each followed by a line feed."""
    return np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
