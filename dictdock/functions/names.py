"""Parse and build the names of packages, dictionary files and bundles."""

import hashlib
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    length,
    lower,
    regexp_extract,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    url_encode,
    when,
)

from dictdock.functions.columns import reused
from dictdock.functions.text import captured, matches
from dictdock.settings import setting

BUNDLE_PATTERN = "NSI([0-9]{4})([0-9]{1,3})_CONVERTED"
BUNDLE_FORMAT = "NSI%s%s_CONVERTED"
REPORT_FORMAT = "NSI_report_%s_%s.csv"

DATA_EXTENSIONS = ("xml", "dbf")

# File systems limit names to 255 bytes. Names over this length are truncated and get a hash suffix to stay unique.
_MAX_PLAIN_NAME_LENGTH = 150


def name_pattern(kind: str) -> str:
    """Return the file name regex for ``kind``. It captures period and update (package) or table and period (dictionary)."""
    return setting(f"{kind}Pattern")


def is_valid_name(name: Column | str, kind: str) -> Column:
    """Check whether ``name`` is valid for a file of this kind: ``zip``, ``xml`` or ``dbf``."""
    return matches(name, name_pattern(kind))


def extract_dictionary_table(name: Column | str, kind: Column | str) -> Column:
    """The lower-case table of a validly named dictionary file: ``FLK10125.dbf`` gives ``flk1``."""
    return lower(_extract_dictionary_name_part(name, kind, 1))


def extract_dictionary_period(name: Column | str, kind: Column | str) -> Column:
    """The period of a validly named dictionary file: ``FLK10125.dbf`` gives ``0125``."""
    return _extract_dictionary_name_part(name, kind, 2)


@reused
def last_segment(path: Column | str) -> Column:
    """Return the file name at the end of a path."""
    return substring_index(path, "/", -1)


def extension(name: Column | str) -> Column:
    """Return the lowercase extension after the last dot, or an empty string if there is none."""
    return lower(regexp_extract(name, r"\.([^.]*+)\z", 1))


@reused
def basename(name: Column | str) -> Column:
    """Return the lowercase stem without its period suffix. Unlike table extraction, accepts any name: ``V002.xml`` gives ``v002``."""
    stem = lower(regexp_replace(name, r"\.[^.]*+\z", ""))
    return regexp_replace(stem, r"(?:[0-9]{4}|\A[0-9]{1,3})\z", "")


@reused
def bundle_name(period: Column | str, update: Column | str) -> Column:
    """Build the name, without extension, of a package's output bundle."""
    return format_string(BUNDLE_FORMAT, period, update)


def report_name(period: Column | str, update: Column | str) -> Column:
    """Build the manifest file name for a package converted on request."""
    return format_string(REPORT_FORMAT, period, update)


def folder_name(table: str) -> str:
    """Encode any table name as a unique folder name of bounded length."""
    encoded = quote(table, safe="").replace(".", "%2E")
    is_short = len(encoded) <= _MAX_PLAIN_NAME_LENGTH
    return (
        encoded
        if is_short
        else encoded[:_MAX_PLAIN_NAME_LENGTH]
        + hashlib.sha256(table.encode()).hexdigest()
    )


def file_stem(table: Column | str) -> Column:
    """Encode a column of table names as file stems. Like ``folder_name``, but for files that get an extension."""
    encoded = url_encode(table)
    truncated = concat(substring(encoded, 1, _MAX_PLAIN_NAME_LENGTH), sha2(table, 256))
    return when(length(encoded) <= _MAX_PLAIN_NAME_LENGTH, encoded).otherwise(truncated)


def _extract_dictionary_name_part(
    name: Column | str, kind: Column | str, group: int
) -> Column:
    """Extract a capture group from a file name. ``kind`` is ``"xml"``, ``"dbf"`` or a column containing either."""
    if isinstance(kind, str):
        return captured(name, name_pattern(kind), group)
    return coalesce(
        *(
            when(kind == ext, _extract_dictionary_name_part(name, ext, group))
            for ext in DATA_EXTENSIONS
        )
    )
