"""Parse and format CSV rows of any width as arrays of cells.

Spark's ``from_csv`` and ``to_csv`` require a fixed schema, but here every file has its own header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    concat,
    greatest,
    length,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    translate,
    when,
)

from dictdock.functions.text import matches

# Possessive quantifiers keep matching linear and avoid stack overflows, regardless of cell length.
_QUOTED_BODY = '(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_BODY}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_ROW = rf"(?!\r?\n|\z)({_CELL}(?:,{_CELL})*+)"


def quoted_line(cells: Column | str) -> Column:
    """Format a CSV line with every cell quoted; nulls are written as empty strings."""
    escaped = transform(cells, _escape_quotes)
    return concat(lit('"'), array_join(escaped, '","', ""), lit('"\r\n'))


def minimal_line(cells: Column | str) -> Column:
    """Format a CSV line with minimal quoting. A row of one empty cell is quoted because readers skip empty lines."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = concat(lit('"'), _escape_quotes(cell), lit('"'))
        return when(cell.rlike(r'[",\r\n]'), quoted).otherwise(cell)

    line = concat(array_join(transform(cells, quote_if_needed), ",", ""), lit("\r\n"))
    return when(
        (array_size(cells) == 1) & (array_join(cells, "") == ""), '""\r\n'
    ).otherwise(line)


def split_rows(content: Column) -> Column:
    """Split a UTF-8 CSV file into rows, header first, dropping line terminators and empty lines."""
    return regexp_extract_all(_decoded(content), lit(_ROW), 1)


def count_data_rows(content: Column) -> Column:
    """Count the rows after the header; a quoted line break does not start a new row."""
    row_markers = translate(regexp_replace(_decoded(content), _ROW, "x"), "\r\n", "")
    return greatest(length(row_markers) - 1, lit(0)).cast("bigint")


def parse_header(content: Column) -> Column:
    """Return the cells of a CSV file's first row, or null if it has no rows."""
    return split_cells(nullif(regexp_extract(_decoded(content), _ROW, 1), lit("")))


def split_cells(row: Column) -> Column:
    """Split a row into unquoted cells. Fast paths cover unquoted rows and fully quoted rows without escaped quotes."""
    quoted_pattern = rf'(?s)\A"({_QUOTED_BODY})"?(.*)'

    def unquote(cell: Column) -> Column:
        body = replace(regexp_extract(cell, quoted_pattern, 1), lit('""'), lit('"'))
        return when(
            cell.startswith('"'), concat(body, regexp_extract(cell, quoted_pattern, 2))
        ).otherwise(cell)

    cells = regexp_extract_all(concat(lit(","), row), lit(f",({_CELL})"), 1)
    return (
        when(~row.contains('"'), split(row, ","))
        .when(
            matches(row, '"[^"]*+"(?:,"[^"]*+")*+'),
            split(substring(row, 2, length(row) - 2), '","'),
        )
        .otherwise(transform(cells, unquote))
    )


def _decoded(content: Column) -> Column:
    return regexp_replace(make_valid_utf8(content.cast("string")), r"\A\ufeff", "")


def _escape_quotes(cell: Column) -> Column:
    return replace(cell, lit('"'), lit('""'))
