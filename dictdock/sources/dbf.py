"""Decode dBASE III files of any size using only built-in Spark expressions.

Each file's layout is stored in the ``dbf`` struct that ``with_header`` adds, so one plan reads any mix of
layouts and code pages. Large files are first split into chunks that can be decoded in parallel.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    contains,
    decode,
    exists,
    expr,
    get,
    least,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sequence,
    startswith,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    zip_with,
)

from dictdock.functions.columns import let, with_columns_evaluated_once
from dictdock.functions.text import normalize_whitespace, non_blank, stripped
from dictdock.functions.values import COMPACT_DATE, format_decimal, read_as, read_date
from dictdock.operators.skew import repartition_for_parallelism
from dictdock.settings import setting
from dictdock.sources import large
from dictdock.sources.dbf_blocks import record_pieces
from dictdock.sources.sizes import read_by_file_size, explode_records

FIELD_TYPES = ["C", "N", "F", "D", "L"]
CODE_PAGES = ["cp1251", "cp866"]
CP866_LANGUAGE_BYTES = [0x26, 0x65]
LIVE, DELETED = b" ", b"*"

# The 32-byte fixed header is followed by 32-byte field descriptors, terminated by 0x0D.
_FIELD_LIST_PATTERN = r"(?s)\A.{32}((?:[^\r].{31})*+\r)"
_FIELDS_SCHEMA = (
    "array<struct<name:string, type:string, length:int, decimal:int, offset:int>>"
)
_HIGH_BYTES = bytes(range(128, 256))
_COUNT_BATCH_SIZE = 4096


def with_header(
    files: DataFrame, condition: Column | None = None, code_page: str | None = None
) -> DataFrame:
    """Add a ``dbf`` struct with each file's ``fields``, ``code_page`` and sizes, optionally where ``condition`` holds.

    ``dbf.fields`` is null if the header is incomplete. ``dbf.error`` explains why a file is invalid. The header's
    language byte determines the code page, unless one of ``CODE_PAGES`` is given here or any other in the
    ``codePage`` setting.
    """
    if code_page not in (None, *_code_pages()):
        raise ValueError(f"The code page must be one of {_code_pages()}")
    header = _parse_header(code_page or setting("codePage"), "large" in files.columns)
    return with_columns_evaluated_once(
        files, dbf=header if condition is None else when(condition, header)
    )


@cache
def is_sound() -> Column:
    """Check whether the file passed validation in ``with_header``."""
    return col("dbf.fields").isNotNull() & col("dbf.error").isNull()


@cache
def count_records(flag: bytes = LIVE) -> Column:
    """Count the declared records in ``content`` whose deletion flag is ``flag``. Return null for invalid files."""
    record_count = col("dbf.declared").cast("int")
    record_length = col("dbf.record_length")

    def count(content: Column) -> Column:
        def has_flag(index: Column) -> Column:
            return substring(
                content, col("dbf.header_length") + index * record_length + 1, 1
            ) == lit(flag)

        def add_batch_count(total: Column, start: Column) -> Column:
            indexes = sequence(
                start, least(start + _COUNT_BATCH_SIZE, record_count) - 1
            )
            return total + F.size(F.filter(indexes, has_flag))

        batch_starts = sequence(lit(0), record_count - 1, lit(_COUNT_BATCH_SIZE))
        return when(
            record_count > 0, aggregate(batch_starts, lit(0), add_batch_count)
        ).otherwise(0)

    return when(is_sound(), let(col("content"), count)).cast("bigint")


def count_live_records(files: DataFrame) -> Column:
    """Like ``count_records``, but use the precomputed count for ``large`` files."""
    precomputed_count = (
        when(is_sound(), col("large.live")) if "large" in files.columns else lit(None)
    )
    return coalesce(precomputed_count, count_records())


def count_undecodable_records() -> Column:
    """Count the live records with text that the file's code page cannot decode."""
    text_fields = F.filter("dbf.fields", lambda field: field["type"] == "C")

    def is_undecodable(record: Column) -> Column:
        # 0x98 in cp1251 is the only byte that either code page leaves undefined.
        return (col("dbf.code_page") == "cp1251") & exists(
            text_fields,
            lambda field: contains(_field_bytes(record, field), lit(b"\x98")),
        )

    return array_size(F.filter(_live_records(), is_undecodable)).cast("bigint")


def read_fields(
    files: DataFrame,
    names: Sequence[str],
    keep: Sequence[str],
    keep_empty: bool = False,
    spread: bool | None = None,
) -> DataFrame:
    """Return one row per live record with the raw text of the named fields. Missing fields are null.

    Names are case-insensitive and resolved once per file. Other fields are never decoded. With
    ``keep_empty``, a file without records still produces one row, whose ``row_index`` is null.
    """
    matched_fields = transform(
        lit(list(names)), lambda name: find_field(col("dbf.fields"), name)
    )
    with_offsets = with_columns_evaluated_once(
        files,
        places=transform(
            matched_fields, lambda field: array(field["offset"], field["length"])
        ),
    )
    records = _explode_records(
        with_offsets, [*keep, "places", "dbf.code_page"], keep_empty, spread
    )
    raw_values = (
        expr(f"substring(record, places[{i}][0] + 1, places[{i}][1])")
        for i in range(len(names))
    )
    extracted = records.withColumns(dict(zip(names, map(_strip_padding, raw_values))))
    return extracted.select(
        *keep,
        "row_index",
        *(_decode_field_text(col(name)).alias(name) for name in names),
    )


def read_typed(
    files: DataFrame, columns: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    """Like ``read_fields``, but parse each field as its type in ``columns``, ignoring the declared type."""

    def parse_value(name: str, data_type: str) -> Column:
        if data_type == "string":
            return normalize_whitespace(name)
        return (
            read_date(name, COMPACT_DATE)
            if data_type == "date"
            else read_as(name, data_type)
        )

    values = {name: parse_value(name, data_type) for name, data_type in columns.items()}
    return read_fields(files, list(columns), keep).withColumns(values)


def read_raw_records(
    files: DataFrame,
    keep: Sequence[str],
    keep_empty: bool = False,
    spread: bool | None = None,
) -> DataFrame:
    """Return one row per live record with the file's ``fields`` and their raw text in ``cells``."""
    records = _explode_records(
        files, [*keep, "dbf.fields", "dbf.code_page"], keep_empty, spread
    )
    unpadded = transform(
        "fields", lambda field: _strip_padding(_field_bytes(col("record"), field))
    )
    cells = transform(unpadded, _decode_field_text)
    return records.select(*keep, "fields", "row_index", cells.alias("cells"))


def read_records(
    files: DataFrame,
    keep: Sequence[str],
    keep_empty: bool = False,
    spread: bool | None = None,
) -> DataFrame:
    """Like ``read_raw_records``, but normalize each value in ``cells`` to its canonical text form, or null.

    Text has normalized whitespace, numbers have exactly their declared scale, dates are YYYY-MM-DD and logicals
    are ``True`` or ``False``.
    """
    return read_raw_records(files, keep, keep_empty, spread).withColumn(
        "cells", _normalize_cells()
    )


def find_field(fields: Column, name: Column) -> Column:
    """Return the first field that matches ``name`` case-insensitively, or null."""
    return get(F.filter(fields, lambda field: upper(field["name"]) == upper(name)), 0)


def _explode_records(
    files: DataFrame, keep: Sequence[str], keep_empty: bool, spread: bool | None
) -> DataFrame:
    """Return one row per live ``record``.

    ``spread`` controls whether chunks are repartitioned across tasks. If None, only those of large files are.
    """
    if spread is None:
        return read_by_file_size(
            files, lambda df, is_large: _explode_records(df, keep, keep_empty, is_large)
        )
    if not spread and "large" not in files.columns:
        return explode_records(files, _live_records(), keep, keep_empty, spread=False)
    passthrough_cols = list(dict.fromkeys(name.partition(".")[0] for name in keep))
    chunks = large.cut(
        large.keep_content_if(files, is_sound()), record_pieces, passthrough_cols
    )
    record_count = _read_uint_le(_decode_latin1(substring("content", 1, 8)), 4, 4)
    chunks = (repartition_for_parallelism(chunks) if spread else chunks).withColumn(
        "dbf", col("dbf").withField("declared", record_count)
    )
    records = explode_records(
        chunks, _live_records(), [*keep, "first_row"], keep_empty, spread=False
    )
    return records.withColumn("row_index", col("row_index") + col("first_row")).drop(
        "first_row"
    )


def _code_pages() -> list[str]:
    configured = setting("codePage")
    if configured and any(
        len(bytes([byte, 0xA1]).decode(configured, "replace")) != 2
        for byte in range(256)
    ):
        raise ValueError(f"{configured} is not a single-byte code page")
    return list(dict.fromkeys([*CODE_PAGES, configured or CODE_PAGES[0]]))


@cache
def _parse_header(code_page: str, may_be_large: bool) -> Column:
    content = coalesce("content", "large.head") if may_be_large else col("content")
    file_size = large.size_bytes() if may_be_large else F.length(content)

    def parse_fixed_header(raw_header: Column) -> Column:
        detected_code_page = when(
            _read_uint_le(raw_header, 29, 1).isin(CP866_LANGUAGE_BYTES), "cp866"
        ).otherwise("cp1251")
        return struct(
            _read_uint_le(raw_header, 4, 4).alias("declared"),
            _read_uint_le(raw_header, 8, 2).cast("int").alias("header_length"),
            _read_uint_le(raw_header, 10, 2).cast("int").alias("record_length"),
            (lit(code_page) if code_page else detected_code_page).alias("code_page"),
        )

    def validate_header(header: Column, fields: Column) -> Column:
        expected_record_length = aggregate(
            fields["length"], lit(1), lambda total, length: total + length
        )
        min_file_size = (
            header["header_length"] + header["declared"] * header["record_length"]
        )
        error = (
            when(fields.isNull(), "the header is not whole")
            .when(
                exists(
                    fields["type"], lambda field_type: ~field_type.isin(FIELD_TYPES)
                ),
                "a field type is not supported",
            )
            .when(
                expected_record_length != header["record_length"],
                "the fields do not fill the record",
            )
            .when(file_size < min_file_size, "declared records are missing")
        )
        return header.withField("fields", fields).withField("error", error)

    return let(
        let(_decode_latin1(substring(content, 1, 32)), parse_fixed_header),
        lambda header: let(
            _fields(content, header), lambda fields: validate_header(header, fields)
        ),
    )


def _fields(content: Column, header: Column) -> Column:
    def append_field(fields: Column, entry: Column) -> Column:
        previous = try_element_at(fields, lit(-1))
        field = struct(
            _decoded(
                substring_index(substring(entry, 1, 11), "\0", 1), header["code_page"]
            ).alias("name"),
            substring(entry, 12, 1).alias("type"),
            _read_uint_le(entry, 16, 1).cast("int").alias("length"),
            _read_uint_le(entry, 17, 1).cast("int").alias("decimal"),
            coalesce(previous["offset"] + previous["length"], lit(1)).alias("offset"),
        )
        return concat(fields, array(field))

    def parse_field_list(field_list: Column) -> Column:
        entries = regexp_extract_all(field_list, lit("(?s).{32}"), 0)
        is_complete = (field_list != "") & (
            F.length(content) >= header["header_length"]
        )
        return when(
            is_complete, aggregate(entries, array().cast(_FIELDS_SCHEMA), append_field)
        )

    return let(
        regexp_extract(
            _decode_latin1(substring(content, 1, header["header_length"])),
            _FIELD_LIST_PATTERN,
            1,
        ),
        parse_field_list,
    )


@cache
def _live_records() -> Column:
    """Return the bytes of each declared record that is not deleted."""
    record_count = col("dbf.declared").cast("int")
    record_length = col("dbf.record_length")

    def extract_records(content: Column) -> Column:
        def slice_record(_element: Column, index: Column) -> Column:
            return substring(
                content,
                col("dbf.header_length") + index * record_length + 1,
                record_length,
            )

        records = transform(array_repeat(lit(True), record_count), slice_record)
        return F.filter(records, lambda record: startswith(record, lit(LIVE)))

    # Bind the content once so that Spark does not copy the whole file for every record it extracts.
    return when(is_sound(), let(col("content"), extract_records))


@cache
def _normalize_cells() -> Column:
    def normalize_value(text: Column, field: Column) -> Column:
        field_type = field["type"]
        trimmed = stripped(text)
        return (
            when(field_type == "C", normalize_whitespace(text))
            .when(
                field_type == "N",
                format_decimal(text, field["length"], field["decimal"]),
            )
            .when(field_type == "D", read_date(text, COMPACT_DATE).cast("string"))
            .when(
                field_type == "L",
                when(trimmed.isin(*"TtYy"), "True").when(
                    trimmed.isin(*"FfNn"), "False"
                ),
            )
            .when(read_as(text, "double").isNotNull(), non_blank(text))
        )

    return zip_with("cells", "fields", normalize_value)


def _field_bytes(record: Column, field: Column) -> Column:
    return substring(record, field["offset"] + 1, field["length"])


def _strip_padding(data: Column) -> Column:
    return rtrim(_decode_latin1(data))


def _decode_field_text(unpadded: Column) -> Column:
    is_trimmed_ascii = (
        F.length(unpadded) == octet_length(unpadded)
    ) & ~unpadded.endswith("\0")
    return when(is_trimmed_ascii, unpadded).otherwise(
        _decoded(rtrim(unpadded, lit(" \0")), col("code_page"))
    )


def _decode_latin1(data: Column) -> Column:
    """Decode each byte as one character so that string functions can work on binary data."""
    return decode(data, "ISO-8859-1")


def _decoded(latin1: Column, code_page: Column) -> Column:
    """Decode text by translating its non-ASCII bytes, since Spark's ``decode`` supports very few code pages."""

    def translate_high_bytes(codec: str) -> Column:
        return translate(
            latin1, _HIGH_BYTES.decode("latin-1"), _HIGH_BYTES.decode(codec, "replace")
        )

    return coalesce(
        *(
            when(code_page == codec, translate_high_bytes(codec))
            for codec in _code_pages()
        )
    )


def _read_uint_le(latin1: Column, offset: int, size: int) -> Column:
    """Read a little-endian unsigned integer of ``size`` bytes at ``offset``."""
    return sum(
        F.ascii(substring(latin1, offset + i + 1, 1)).cast("bigint") * 256**i
        for i in range(size)
    )
