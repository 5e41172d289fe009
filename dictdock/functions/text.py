"""Whitespace cleanup, identifier normalization and regex matching for source text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    greatest,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_like,
    regexp_replace,
    substring,
    when,
)

from dictdock.functions.columns import as_column, reused

# All 29 whitespace characters. Spark's trim removes only one of them, and its \s matches only six.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_SPACE_CLASS = r"[\p{IsWhite_Space}\x1C-\x1F]"

_literal = reused(lit)


@reused
def stripped(text: Column | str) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, _literal(WHITE_SPACE))


@reused
def non_blank(text: Column | str) -> Column:
    """Return the trimmed text, or null if it is blank. Codes are compared in this form."""
    last_char = substring(text, -1, 1)
    trimmed = stripped(text)
    # Fast path: most codes start and end with visible ASCII, and checking that is three times cheaper than trimming.
    is_trimmed = (least(text, last_char) >= "!") & (greatest(text, last_char) < "\x7f")
    return when(is_trimmed, as_column(text)).when(trimmed != "", trimmed)


def normalize_whitespace(text: Column | str) -> Column:
    """Replace each line break and each run of two or more whitespace characters with one space, without trimming."""
    return regexp_replace(text, rf"{_SPACE_CLASS}(?:{_SPACE_CLASS}++|(?<=[\r\n]))", " ")


def normalize_identifier(text: Column | str) -> Column:
    """Extract the digits of a policy or social insurance number; null if there are none or all are zero."""
    return when(regexp_like(text, lit("[1-9]")), regexp_replace(text, "[^0-9]+", ""))


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and keep only its letters and digits."""
    return regexp_replace(lower(name), r"[^\p{L}\p{Nd}]+", "")


@reused
def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``. Unlike ``$``, this does not ignore a trailing line break."""
    return regexp_like(text, _literal(rf"\A(?:{pattern})\z"))


@reused
def captured(text: Column | str, pattern: str, group: int) -> Column:
    """Extract a capture group from a full match; null if the text does not match or the group is empty."""
    return nullif(regexp_extract(text, rf"\A(?:{pattern})\z", group), lit(""))
