"""Detect and redact PII using only built-in expressions, without a shuffle.

Regular expressions find candidate spans, validators such as Luhn and mod-97 confirm them, and context words raise or
lower each span's score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    forall,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from dictdock.functions.columns import let
from dictdock.llm.batches import text_or_empty
from dictdock.llm.running import prefix_scan

CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2

_NEGATIVE_CONTEXT_PATTERN = (
    "example|sample|dummy|fake|placeholder|version|isbn|invoice|serial|checksum|commit"
)
_SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int,score:double>>"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _weighted_sum(digits: Column, term: Callable[[Column, Column], Column]) -> Column:
    """Sum ``term(digit, position)`` over all digits, where position 0 is the rightmost digit."""
    terms = transform(
        split(reverse(digits), ""),
        lambda digit, position: term(F.ascii(digit) - 48, position),
    )
    return aggregate(terms, lit(0), lambda total, value: total + value)


def _is_card(match: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    return length(_extract_digits(match)).between(12, 19) & (
        _weighted_sum(_extract_digits(match), luhn_term) % 10 == 0
    )


def _is_ip(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_iban(match: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        code = F.ascii(char)
        return (
            when(code < 65, remainder * 10 + code - 48).otherwise(
                remainder * 100 + code - 55
            )
            % 97
        )

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return length(rotated).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_mod97) == 1
    )


def _is_snils(match: Column) -> Column:
    total = _weighted_sum(
        substring(_extract_digits(match), 1, 9),
        lambda digit, position: digit * (position + 1),
    )
    return total % 101 % 100 == right(match, lit(2)).try_cast("int")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. ``pattern`` is a Java regex that must not match the empty string.

    ``clue`` is a prefilter regex: other texts are skipped, so it must match whenever ``pattern`` does. ``score`` is the
    base score of a validated match, and ``context`` is a regex alternation of words that boost it.
    """

    kind: str
    pattern: str
    score: float
    context: str
    confirm: Callable[[Column], Column] = lambda match: lit(True)
    clue: str = "[0-9]"


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on arbitrarily long runs.
CONTACT_AND_CARD_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "e-?mail|contact|write|reach",
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        "ip|address|host|server|client|login",
        _is_ip,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        "card|visa|mastercard|amex|credit|debit|payment",
        _is_card,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        "phone|telephone|tel|mobile|call|fax",
        lambda match: length(_extract_digits(match)).between(9, 15),
    ),
)
RECOGNIZERS = (
    *CONTACT_AND_CARD_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        0.8,
        "iban|account|bank|transfer",
        _is_iban,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3,
        "ssn|social security",
        lambda match: ~match.rlike("^(000|666|9)|-00-|0000$"),
    ),
    Recognizer(
        "snils",
        r"(?<![0-9-])[0-9]{3}-[0-9]{3}-[0-9]{3}[ -][0-9]{2}(?![0-9])",
        0.6,
        "snils|снилс",
        _is_snils,
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+",
        0.3,
        "token|secret|password|key|bearer",
        lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``personal_data`` array with the ``kind``, ``start``, ``end`` and ``score`` of every PII span in ``text``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Each recognizer takes its leftmost
    non-overlapping matches, and a match that fails validation is dropped without retrying its substrings. Spans of
    different kinds may overlap; they are sorted by start, then by ``recognizers`` order. With the default
    ``min_score``, negative context never filters out a contact detail, card or account, and numbers without a checksum
    require supporting context.

    Null or empty text has no spans. Every row is processed independently and retained, regardless of its other
    columns. An existing ``personal_data`` column is overwritten.
    """
    text = text_or_empty()
    candidates = concat(
        *(
            _find_scored_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    accepted = sort_array(F.filter(candidates, lambda span: span["score"] >= min_score))
    spans = transform(
        accepted,
        lambda span: struct(span["kind"], span["start"], span["end"], span["score"]),
    )
    prefilter = "|".join(dict.fromkeys(recognizer.clue for recognizer in recognizers))
    empty = array().cast(_SPANS_SCHEMA)
    return docs.withColumn(
        "personal_data",
        when(text.rlike(prefilter), spans.cast(_SPANS_SCHEMA)).otherwise(empty),
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a ``[kind]`` placeholder. Overlapping spans are merged and use the first span's kind."""

    def redact(chars: Column, max_ends: Column) -> Column:
        def gap_before(i: Column, end: Column) -> Column:
            start = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                end >= start, array_join(F.slice(chars, start + 1, end - start), "")
            )

        parts = transform(
            spans,
            lambda s, i: concat(
                gap_before(i, s["start"]), lit("["), s["kind"], lit("]")
            ),
        )
        return concat(array_join(parts, ""), gap_before(size(spans), size(chars)))

    max_ends = prefix_scan(spans["end"], greatest)
    redacted = let(
        split(text, ""), lambda chars: let(max_ends, lambda ends: redact(chars, ends))
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def _find_scored_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's scored spans. Spark exposes no match offsets, so they come from match and gap lengths."""

    def locate_spans(segments: Column) -> Column:
        matches = segments["matches"]
        gaps = segments["gaps"]

        def build_span(end: Column, i: Column) -> Column:
            context_length = lit(CONTEXT_CHARACTERS)
            context = concat_ws(
                " ", right(gaps[i], context_length), left(gaps[i + 1], context_length)
            )
            fields = {
                "start": end - length(matches[i]),
                "rank": lit(rank),
                "end": end,
                "kind": lit(recognizer.kind),
                "score": _score_match(recognizer, context),
            }
            return when(
                recognizer.confirm(matches[i]),
                struct(*(v.alias(name) for name, v in fields.items())),
            )

        ends = prefix_scan(
            transform(matches, lambda match, i: length(gaps[i]) + length(match))
        )
        return F.filter(transform(ends, build_span), lambda span: span.isNotNull())

    prefiltered_text = when(text.rlike(recognizer.clue), text).otherwise("")
    matches = regexp_extract_all(prefiltered_text, lit(recognizer.pattern), 0)

    def with_gaps(match_array: Column) -> Column:
        gaps = when(size(match_array) > 0, split(text, recognizer.pattern))
        return struct(match_array.alias("matches"), gaps.alias("gaps"))

    return let(let(matches, with_gaps), locate_spans)


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def has_keyword(words: str) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    score = (
        recognizer.score
        + CONTEXT_BONUS * has_keyword(recognizer.context)
        - NEGATIVE_CONTEXT_PENALTY * has_keyword(_NEGATIVE_CONTEXT_PATTERN)
    )
    return F.round(least(score, lit(1.0)), 2)
