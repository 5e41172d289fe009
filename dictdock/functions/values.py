"""Parse strings into typed values.

Input is trimmed first. Blank, malformed and out-of-range values become null.
Spark's casts are far more lenient (``1.0d``, ``2022-7-4``, ``yes``), so every cast is guarded by a format check.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char,
    coalesce,
    concat,
    date_from_unix_date,
    get,
    greatest,
    instr,
    left,
    lit,
    lpad,
    ltrim,
    pmod,
    regexp_extract,
    regexp_replace,
    right,
    rpad,
    rtrim,
    signum,
    split,
    struct,
    substring,
    trim,
    try_add,
    try_sum,
    unbase64,
    unix_seconds,
    when,
)

from dictdock.functions.columns import as_column, let, reused
from dictdock.functions.text import matches, stripped

INTEGER = "[+-]?[0-9]+"
FIXED_POINT = INTEGER + r"(?:\.[0-9]+)?"
NUMBER = f"{FIXED_POINT}(?:[eE]{INTEGER})?"

ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
COMPACT_DATE = "(?!0000)(?<year>[0-9]{4})(?<month>[0-9]{2})(?<day>[0-9]{2})"
DOTTED_DATE = r"(?<day>[0-9]{2})\.(?<month>[0-9]{2})\.(?!0000)(?<year>[0-9]{4})"

_NUMBER_PARTS = r"\+?(-?)([0-9]+)\.?([0-9]*)[eE]?(.*)"
_BASE64 = "(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"

# Types that need only a pattern check before Spark's built-in cast.
_CAST_PATTERNS = {
    "int": INTEGER,
    "bigint": INTEGER,
    "date": ISO_DATE,
    "timestamp_ntz": ISO_DATE + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?",
}


@reused
def read_as(text: Column | str, data_type: str) -> Column:
    """Read text as a Spark SQL type such as ``int`` or ``decimal(10,2)``. Strings stay as they are."""
    text = as_column(text)
    if data_type == "string":
        return text
    value = stripped(text)
    if data_type == "boolean":
        return _parse_boolean(value, "true|1", "false|0")
    if data_type == "binary":
        return when(matches(value, f"(?=.){_BASE64}"), unbase64(value))
    if data_type == "double":
        number = value.try_cast("double")
        return when(matches(value, NUMBER) & (F.abs(number) < float("inf")), number)
    # Fast path: nearly all values already match their pattern, so trimming can be skipped.
    if data_type.startswith("decimal"):
        fast_path = when(matches(text, f" *{FIXED_POINT}"), text.try_cast(data_type))
        return fast_path.when(
            matches(value, NUMBER), _cast_scientific_notation(value, data_type)
        )
    pattern = _CAST_PATTERNS[data_type]
    return when(matches(text, pattern), text.try_cast(data_type)).when(
        matches(value, pattern), value.try_cast(data_type)
    )


@reused
def read_date(text: Column | str, form: str) -> Column:
    """Parse a valid calendar date in ``COMPACT_DATE`` (YYYYMMDD) or ``DOTTED_DATE`` (DD.MM.YYYY) format."""
    value = stripped(text)
    iso = regexp_replace(value, form, "${year}-${month}-${day}")
    return when(matches(value, form), iso.try_cast("date"))


def parse_logical(text: Column | str) -> Column:
    """Parse a dBASE logical value, stored as a letter or exported as a word."""
    return _parse_boolean(stripped(text), "t|y|true", "f|n|false")


def parse_date_range(start: Column | str, end: Column | str) -> Column:
    """Parse two DD.MM.YYYY dates into a ``struct<first_day, last_day>`` validity range; a blank end means open-ended.

    Return null if the start is blank, either date is unparsable or the end precedes the start.
    """
    first_day = read_date(start, DOTTED_DATE)
    last_day = read_date(end, DOTTED_DATE)
    is_open_ended = coalesce(stripped(end), lit("")) == ""
    is_valid = first_day.isNotNull() & (is_open_ended | (last_day >= first_day))
    return when(
        is_valid, struct(first_day.alias("first_day"), last_day.alias("last_day"))
    )


def format_decimal(text: Column, precision: Column, scale: Column) -> Column:
    """Parse text as a decimal with per-row precision and scale, and format it with exactly that scale.

    Most values are already in that format. The rest are rounded as digit strings, so there is no length limit.
    """

    def format_unscaled(sign: Column, digits: Column) -> Column:
        padded = lpad(digits, greatest(F.length(digits), scale + 1), "0")
        point = when(scale > 0, ".").otherwise("")
        unsigned = concat(
            left(padded, F.length(padded) - scale), point, right(padded, scale)
        )
        return when(
            F.length(digits) <= precision,
            concat(when(digits != "", sign).otherwise(""), unsigned),
        )

    def rescale(number: Column) -> Column:
        sign, int_part, fraction, exponent = (
            regexp_extract(number, _NUMBER_PARTS, group) for group in range(1, 5)
        )
        shift = (
            coalesce(exponent.try_cast("double"), lit(0)) + scale - F.length(fraction)
        )
        digits = ltrim(concat(int_part, fraction), lit("0"))
        unscaled = let(
            digits,
            lambda x: let(
                shift, lambda places: _shift_decimal_point(x, places, precision)
            ),
        )
        return when(
            matches(number, NUMBER), let(unscaled, lambda x: format_unscaled(sign, x))
        )

    def normalize(number: Column) -> Column:
        input_scale = greatest(
            F.length(number) - instr(concat(number, lit(".")), "."), lit(0)
        )
        fits_type = (input_scale == scale) & (
            F.length(number) - signum(scale) <= precision
        )
        is_canonical = fits_type & matches(number, r"(?:0|-?[1-9][0-9]*)(?:\.[0-9]+)?")
        return when(is_canonical, number).otherwise(let(stripped(number), rescale))

    return let(trim(text), normalize)


def exact_decimal_sum(number: Column, scale: int) -> Column:
    """Sum ``format_decimal`` strings with up to ``scale + 30`` decimal places, rounding only the final total."""
    parts = split(number, r"\.")
    carry_base = lit("1" + "0" * 30).cast("decimal(38,0)")
    fraction = rpad(coalesce(get(parts, 1), lit("")), scale + 30, "0")
    sign = when(number.startswith("-"), "-").otherwise("")
    high_sum = try_sum(
        concat(parts[0], substring(fraction, 1, scale)).try_cast("decimal(38,0)")
    )
    low_sum = try_sum(
        concat(sign, substring(fraction, scale + 1, 30)).cast("decimal(38,0)")
    )
    remainder = pmod(low_sum, carry_base)
    floor = try_add(high_sum, ((low_sum - remainder) / carry_base).cast("bigint"))
    rounded = try_add(
        floor,
        (
            (remainder * 2 > carry_base)
            | ((remainder * 2 == carry_base) & (floor >= 0))
        ).cast("int"),
    )
    return concat(rounded.cast("string"), lit(f"e-{scale}")).try_cast(
        f"decimal(38,{scale})"
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(F.floor(unix_seconds(timestamp) / 86_400).cast("int"))


def _shift_decimal_point(digits: Column, places: Column, max_digits: Column) -> Column:
    """Multiply ``digits`` by ``10 ** places``, round half up and strip leading zeros.

    Return null if the integer part has more than ``max_digits`` digits before rounding.
    """
    length = F.length(digits) + places
    truncated = concat(lit("0"), rpad(digits, length.cast("int"), "0"))
    prefix = rtrim(truncated, lit("9"))
    incremented = concat(
        left(prefix, F.length(prefix) - 1), char(F.ascii(right(prefix, lit(1))) + 1)
    )
    rounded = when(
        substring(digits, length.cast("int") + 1, 1) >= "5",
        rpad(incremented, F.length(truncated), "0"),
    )
    return when((digits == "") | (length < 0), "").when(
        length <= max_digits, ltrim(rounded.otherwise(truncated), lit("0"))
    )


def _cast_scientific_notation(value: Column, data_type: str) -> Column:
    # Handle extreme exponents as doubles: a decimal cast rejects 0e999 and fully expands 1e-999999999.
    magnitude = F.abs(value.try_cast("double"))
    return when(magnitude < 1e-40, lit(0).cast(data_type)).when(
        magnitude < 1e39, value.try_cast(data_type)
    )


def _parse_boolean(value: Column, true_pattern: str, false_pattern: str) -> Column:
    return when(matches(value, f"(?i){true_pattern}"), True).when(
        matches(value, f"(?i){false_pattern}"), False
    )
