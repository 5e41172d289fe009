"""Expressions for periods (MMYY), release columns (YY, MM, update) and release ordering.

Values are kept as strings because leading zeros matter: updates ``1`` and ``01`` are different releases.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, lpad, substr, substring, when

from dictdock.functions.text import matches

RELEASE_COLUMNS = ["ot_per_y", "ot_per_m", "ot_per_n"]


def stamp(period: str = "nsi_ot_per", update: str = "nsi_number") -> dict[str, Column]:
    """Derive the three release columns from a package's period and update."""
    return dict(
        zip(
            RELEASE_COLUMNS,
            (substr(period, lit(3)), substring(period, 1, 2), col(update)),
        )
    )


def period_number(period: Column | str) -> Column:
    """Convert a period to a sortable YYMM integer; null unless it is exactly four digits."""
    yymm = concat(substring(period, 3, 2), substring(period, 1, 2))
    return when(matches(period, "[0-9]{4}"), yymm.try_cast("int"))


def release_key(
    year: Column | str, month: Column | str, update: Column | str
) -> Column:
    """Build a string key that sorts releases by period, numeric update, then update string; null for invalid input."""
    label = concat(year, lit("-"), month, lit("-"), update)
    key = concat(year, month, lpad(update, 3, "0"), update)
    return when(matches(label, "[0-9]{2}-[0-9]{2}-[0-9]{1,3}"), key)


def release_period(key: Column | str) -> Column:
    """Extract the YYMM period number from a release key."""
    return substring(key, 1, 4).cast("int")


def release_label(key: Column | str) -> Column:
    """Format a release key as a human-readable ``YY-MM-update`` label."""
    dash = lit("-")
    return concat(
        substring(key, 1, 2), dash, substring(key, 3, 2), dash, substring(key, 8, 3)
    )
