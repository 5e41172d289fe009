"""Validate text against built-in XML Schema types and facets. Parsing at load time is stricter; see ``values``."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    exists,
    lit,
    regexp_extract,
    regexp_like,
    try_to_binary,
    when,
)

from dictdock.functions.text import matches
from dictdock.sources.xsd_patterns import java_pattern

# The minimum and maximum value of each integer type.
INTEGER_RANGES = {
    "integer": (None, None),
    "nonNegativeInteger": (0, None),
    "positiveInteger": (1, None),
    "nonPositiveInteger": (None, 0),
    "negativeInteger": (None, -1),
}
for _name, _bits in {"byte": 8, "short": 16, "int": 32, "long": 64}.items():
    INTEGER_RANGES[_name] = -(2 ** (_bits - 1)), 2 ** (_bits - 1) - 1
    INTEGER_RANGES[f"unsigned{_name.title()}"] = 0, 2**_bits - 1

_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
_YEAR = "-?(?!0000)(?:[1-9][0-9]{4,}|[0-9]{4})"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_TIME = r"(?:(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?|24:00:00(?:\.0+)?)"
_ZONE = "(?:Z|[+-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00))?"

# The regex for each type's lexical representation.
LEXICAL_PATTERNS = {
    **dict.fromkeys(
        ["anyType", "anySimpleType", "anyURI", "string", "normalizedString", "token"],
        None,
    ),
    **dict.fromkeys(INTEGER_RANGES, "[+-]?[0-9]+"),
    **dict.fromkeys(["float", "double"], f"{_DECIMAL}(?:[eE][+-]?[0-9]+)?|-?INF|NaN"),
    "decimal": _DECIMAL,
    "boolean": "true|false|1|0",
    "date": f"{_YEAR}-{_MONTH}-{_DAY}{_ZONE}",
    "dateTime": f"{_YEAR}-{_MONTH}-{_DAY}T{_TIME}{_ZONE}",
    "time": _TIME + _ZONE,
    "gYear": _YEAR + _ZONE,
    "gYearMonth": f"{_YEAR}-{_MONTH}{_ZONE}",
    "gMonth": f"--{_MONTH}{_ZONE}",
    "gMonthDay": f"--{_MONTH}-{_DAY}{_ZONE}",
    "gDay": f"---{_DAY}{_ZONE}",
    "duration": r"-?P(?=.)(?:\d+Y)?(?:\d+M)?(?:\d+D)?(?:T(?=.)(?:\d+H)?(?:\d+M)?(?:\d+(?:\.\d+)?S)?)?",
    "hexBinary": "(?:[0-9A-Fa-f]{2})*+",
    "base64Binary": r"(?:(?:[A-Za-z0-9+/]\s*+){4})*+(?:(?:[A-Za-z0-9+/]\s*+){2}(?:[A-Za-z0-9+/]|=)\s*=)?",
    "language": "[A-Za-z]{1,8}(?:-[A-Za-z0-9]{1,8})*+",
    "Name": java_pattern(r"\i\c*"),
    "NCName": java_pattern(r"[\i-[:]][\c-[:]]*"),
    "NMTOKEN": java_pattern(r"\c+"),
}
NUMBER_TYPES = [*INTEGER_RANGES, "float", "double", "decimal"]
FACETS = (
    "enumeration pattern length minLength maxLength minInclusive minExclusive maxInclusive maxExclusive "
    "totalDigits fractionDigits"
).split()


def has_type(text: Column, xsd_type: Column, candidate_types: Iterable[str]) -> Column:
    """Check whether text is valid for its row's XSD type, one of ``candidate_types`` from ``LEXICAL_PATTERNS``."""
    is_valid = when(xsd_type.isNull(), None)
    for name in sorted(name for name in candidate_types if LEXICAL_PATTERNS[name]):
        check = matches(text, LEXICAL_PATTERNS[name])
        min_value, max_value = INTEGER_RANGES.get(name, (None, None))
        if min_value is not None:
            check &= _compare_to_limit(text, lit(str(min_value))) >= 0
        if max_value is not None:
            check &= _compare_to_limit(text, lit(str(max_value))) <= 0
        if name in ("date", "dateTime"):
            check &= (
                regexp_extract(text, r"[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
                .try_cast("date")
                .isNotNull()
            )
        is_valid = is_valid.when(xsd_type == name, check)
    return is_valid.otherwise(True)


def satisfies_facet(
    text: Column, xsd_type: Column, facet: Column, limits: Column
) -> Column:
    """Check whether text satisfies a facet from ``FACETS``. A pattern must be one Java regex for the entire text."""
    limit, size = limits[0], limits[0].try_cast("int")
    comparison = _compare_to_limit(text, limit)
    fraction = regexp_extract(text, r"\.([0-9]*[1-9])", 1)
    is_equal_number = xsd_type.isin(NUMBER_TYPES) & exists(
        limits, lambda value: _compare_to_limit(text, value) == 0
    )
    length = (
        when(xsd_type == "hexBinary", F.length(text) / 2)
        .when(xsd_type == "base64Binary", F.length(try_to_binary(text, lit("base64"))))
        .otherwise(F.length(text))
    )
    checks = [
        array_contains(limits, text) | is_equal_number,
        regexp_like(text, limit),
        *(length == size, length >= size, length <= size),
        *(comparison >= 0, comparison > 0, comparison <= 0, comparison < 0),
        F.length(regexp_extract(text, r"\A[+-]?0*([0-9]*)", 1)) + F.length(fraction)
        <= size,
        F.length(fraction) <= size,
    ]
    return coalesce(
        *(
            when(facet == name, check)
            for name, check in zip(FACETS, checks, strict=True)
        )
    )


def _compare_to_limit(text: Column, limit: Column) -> Column:
    """Return -1, 0 or 1 if a value is below, equal to or above a limit. Dates and times compare lexicographically."""

    def compare(left: Column, right: Column) -> Column:
        return when(left < right, -1).when(left > right, 1).when(left == right, 0)

    cast_types = ("decimal(38,18)", "double", "string")
    return coalesce(
        *(
            compare(text.try_cast(cast_type), limit.try_cast(cast_type))
            for cast_type in cast_types
        )
    )
