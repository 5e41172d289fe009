"""Reference helpers for parsing and normalizing text, numbers, dates and release identifiers."""

import base64
import math
import re
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
ISO_DATE_PATTERN = r"(?P<y>....)-(?P<m>..)-(?P<d>..)"
DOTTED_DATE_PATTERN = r"(?P<d>..)\.(?P<m>..)\.(?P<y>....)"
COMPACT_DATE_PATTERN = "(?P<y>....)(?P<m>..)(?P<d>..)"


def strip(text):
    return (text or "").strip()


def clean(text):
    return (
        None
        if text is None
        else re.sub(r"\s\s+", " ", " ".join(re.split(r"\r\n?|\n", text)))
    )


def to_decimal(text, precision, scale):
    if not re.fullmatch(NUMBER_PATTERN, strip(text)) or abs(float(strip(text))) > 1e290:
        return None
    with localcontext(prec=600):
        value = Decimal(strip(text)).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
        return (
            (value if value else abs(value))
            if abs(value) < Decimal(10) ** (precision - scale)
            else None
        )


def to_date(text, pattern=ISO_DATE_PATTERN):
    parts = re.fullmatch(pattern, strip(text))
    if not parts or not re.fullmatch("[0-9]+", "".join(parts.groups())):
        return None
    try:
        return date(int(parts["y"]), int(parts["m"]), int(parts["d"]))
    except ValueError:
        return None


def to_date_range(start, end):
    start_date = to_date(start, DOTTED_DATE_PATTERN)
    end_date = to_date(end, DOTTED_DATE_PATTERN)
    return (
        (start_date, end_date)
        if start_date and (not strip(end) or (end_date and end_date >= start_date))
        else None
    )


def to_type(text, data_type):
    if data_type == "string":
        return text
    text = strip(text)
    if data_type in ("int", "bigint"):
        limit = 2**31 if data_type == "int" else 2**63
        return (
            int(text)
            if re.fullmatch("[+-]?[0-9]+", text) and -limit <= int(text) < limit
            else None
        )
    if data_type.startswith("decimal"):
        return to_decimal(text, *map(int, re.findall(r"\d+", data_type)))
    if data_type == "double":
        return (
            float(text)
            if re.fullmatch(NUMBER_PATTERN, text) and math.isfinite(float(text))
            else None
        )
    if data_type == "date":
        return to_date(text)
    if data_type == "boolean":
        return {"true": True, "1": True, "false": False, "0": False}.get(text.lower())
    if data_type == "logical":
        return {
            "t": True,
            "y": True,
            "true": True,
            "f": False,
            "n": False,
            "false": False,
        }.get(text.lower())
    if data_type == "binary":
        is_base64 = len(text) % 4 == 0 and re.fullmatch("[A-Za-z0-9+/]+={0,2}", text)
        return base64.b64decode(text) if is_base64 else None
    try:
        is_iso_timestamp = re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", text, re.ASCII
        )
        return datetime.fromisoformat(text) if is_iso_timestamp else None
    except ValueError:
        return None


def is_unparsable(text, data_type):
    null_markers = ("", "?") if data_type == "logical" else ("",)
    return strip(text) not in null_markers and to_type(text, data_type) is None


def to_identifier(text):
    digits = re.sub("[^0-9]", "", text or "")
    return digits if digits.strip("0") else None


def release_sort_key(year, month, update):
    """Return a release's sort key, or None if the year, month or update number is malformed."""
    if re.fullmatch(r"\d\d/\d\d/\d{1,3}", f"{year}/{month}/{update}", re.ASCII):
        return year, month, int(update), update
    return None


def group(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def common_supertype(fields):
    """Return the common supertype of a field's definitions, each given as (name, type, length, decimals)."""
    type_codes = {field[1] for field in fields}
    scale = max(field[3] for field in fields)
    precision = scale + max(field[2] - field[3] for field in fields)
    if type_codes == {"N"} and precision <= 38:
        return f"decimal({precision},{scale})"
    return "date" if type_codes == {"D"} else "string"


def field_type(field):
    """Return the data type of a descriptor field under the lenient type mapping."""
    return {
        "N": f"decimal({field[2]},{field[3]})",
        "D": "date",
        "F": "double",
        "L": "logical",
    }.get(field[1], "string")


def is_invalid_value(text, field, data_type):
    return is_unparsable(text, data_type) or (
        field[1] == "C" and len(text or "") > field[2]
    )


def edit_distance(a, b):
    previous_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (x != y))
            )
        previous_row = row
    return previous_row[-1]
