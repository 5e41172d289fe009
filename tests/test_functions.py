"""Compare column expressions with Python reference implementations on handwritten and generated inputs."""

import csv
import io
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, split, transform

from dictdock.functions import names, periods, text, values
from dictdock.functions.columns import deduplicate_column_names
from dictdock.functions.csv import minimal_line, quoted_line, split_cells, split_rows
from dictdock.operators.frames import create_metadata_df
from tests.naive import values as naive

few_large_examples = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def large_lists(strategy):
    return st.lists(strategy, min_size=100, max_size=150)


def evaluate(spark, column, inputs, data_type="string"):
    df = create_metadata_df(spark, ([value] for value in inputs), f"x {data_type}")
    return [row[0] for row in df.select(column).collect()]


def test_normalize_whitespace_matches_whitespace_constant(spark):
    characters = [chr(code) for code in range(1, 0x3100)]
    normalized = evaluate(
        spark, text.normalize_whitespace("x"), [char * 2 for char in characters]
    )
    assert (
        "".join(char for char, result in zip(characters, normalized) if result == " ")
        == text.WHITE_SPACE
    )
    assert len(text.WHITE_SPACE) == 29


def test_normalize_whitespace_preserves_single_tabs_and_does_not_trim(spark):
    cases = {
        "a\r\nb": "a b",
        "a\n\nb": "a b",
        "a \tb": "a b",
        "a\tb": "a\tb",
        "  a  ": " a ",
        "\na": " a",
        None: None,
    }
    assert evaluate(spark, text.normalize_whitespace("x"), cases) == list(
        cases.values()
    )


@few_large_examples
@given(large_lists(st.text(text.WHITE_SPACE + "\r\n  aя😀~!\x7f", max_size=8)))
def test_whitespace_normalization_and_stripping_match_reference(spark, texts):
    results = evaluate(
        spark,
        array(text.normalize_whitespace("x"), text.stripped("x"), text.non_blank("x")),
        texts,
    )
    assert results == [
        [naive.clean(value), value.strip(), value.strip() or None] for value in texts
    ]


numbers = st.one_of(
    st.from_regex(
        r"\s?[+-]?[0-9]{1,11}(\.[0-9]{1,5})?([eE][+-]?[0-9]{1,2})?\s?", fullmatch=True
    ),
    st.text("0159.-+e, ", max_size=6),
)


@pytest.mark.parametrize(
    "data_type",
    ["int", "bigint", "double", "decimal(10,2)", "decimal(1,0)", "decimal(5,5)"],
)
@few_large_examples
@given(large_lists(numbers))
def test_numeric_parsing_matches_reference(spark, data_type, texts):
    assert evaluate(spark, values.read_as("x", data_type), texts) == [
        naive.to_type(t, data_type) for t in texts
    ]


@pytest.mark.parametrize(
    ("precision", "scale"),
    [(1, 0), (10, 2), (5, 5), (19, 0), (38, 8), (45, 0), (90, 50)],
)
@few_large_examples
@given(large_lists(numbers))
def test_format_decimal_supports_arbitrary_precision(spark, precision, scale, texts):
    formatted = evaluate(
        spark, values.format_decimal(col("x"), lit(precision), lit(scale)), texts
    )
    expected = (naive.to_decimal(value, precision, scale) for value in texts)
    assert formatted == [None if value is None else f"{value:f}" for value in expected]


def test_format_decimal_preserves_digits_beyond_spark_max_precision(spark):
    cases = {
        "+" + "1" * 40: "1" * 40,
        "-" + "9" * 40 + ".5": "-1" + "0" * 40,
        "9" * 45 + ".5": None,
    }
    cases["1e-999999999"] = "0"
    assert evaluate(
        spark, values.format_decimal(col("x"), lit(45), lit(0)), cases
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("texts", "total"),
    [
        (["0.0000000040"] * 1000, "0.000004"),
        (["-1.000000004", "-0.000000001"], "-1.00000001"),
        (["1", "-0.000000005"], "1"),
        (["9" * 29, "0.5", None], "9" * 29 + ".5"),
        (["9" * 38, "9" * 38], None),
    ],
)
def test_totals_are_rounded_only_once(spark, texts, total):
    df = spark.createDataFrame([(text,) for text in texts], "x string")
    assert df.agg(values.exact_decimal_sum(col("x"), 8)).first()[0] == (
        total and Decimal(total)
    )


def test_decimal_parsing_rounds_half_away_from_zero_and_handles_extreme_exponents(
    spark,
):
    cases = {
        "100.005": "100.01",
        "-0.005": "-0.01",
        "0e999": "0",
        "1e-999999999": "0",
        "1e999999999": None,
    }
    expected = [value and Decimal(value) for value in cases.values()]
    assert evaluate(spark, values.read_as("x", "decimal(10,2)"), cases) == expected


def test_date_parsing_accepts_only_valid_iso_dates(spark):
    texts = [
        " 2024-02-29\n",
        "2023-02-29",
        "2024-2-9",
        "2024",
        "2024-02-29T00:00:00",
        "0000-01-01",
        "",
        None,
    ]
    assert evaluate(spark, values.read_as("x", "date"), texts) == [
        date(2024, 2, 29),
        *[None] * 7,
    ]


def test_validates_package_names(spark):
    valid = ["NSI01251.zip", "NSI1224007.zip", "NSI13251.zip", "nsi01251.ZIP"]
    invalid = [
        "NSI0125.zip",
        "NSI01251234.zip",
        "NSI01251.zip\n",
        " NSI01251.zip",
        "NſI01251.zip",
        "NSI٠1251.zip",
    ]
    assert (
        evaluate(spark, names.is_valid_name("x", "zip"), valid + invalid)
        == [True] * 4 + [False] * 6
    )


def test_extracts_table_name_and_basename(spark):
    cases = {
        "FLK10125.dbf": ["flk1", "flk1"],
        "V0020125.XML": ["v002", "v002"],
        "TMU0125.xml": [None, "tmu"],
        "V002.xml": [None, "v002"],
        "125.dbf": [None, ""],
        "V0020125.old.xml": [None, "v0020125.old"],
    }
    table_and_basename = array(
        names.extract_dictionary_table("x", names.extension("x")), names.basename("x")
    )
    assert evaluate(spark, table_and_basename, cases) == list(cases.values())


def test_releases_sort_by_period_then_number_then_text(spark):
    labels = [
        "23-12-10",
        "24-01-0",
        "24-01-00",
        "24-01-001",
        "24-01-01",
        "24-01-1",
        "24-01-9",
        "24-01-10",
        "24-13-1",
    ]
    key = periods.release_key(*(split("x", "-")[i] for i in range(3)))
    keys = evaluate(spark, key, labels)
    assert keys == sorted(set(keys))
    assert evaluate(
        spark, periods.release_label(key), [*labels, "24-1-1", "24-01-1000"]
    ) == [*labels, None, None]


@pytest.mark.parametrize(
    ("line", "quoting"),
    [(quoted_line, csv.QUOTE_ALL), (minimal_line, csv.QUOTE_MINIMAL)],
)
@few_large_examples
@given(
    large_lists(st.lists(st.text('aя", \r\n\\', max_size=4), min_size=1, max_size=3))
)
def test_csv_round_trip(spark, line, quoting, rows):
    expected = io.StringIO()
    csv.writer(expected, quoting=quoting).writerows(rows)
    assert (
        "".join(evaluate(spark, line("x"), rows, "array<string>"))
        == expected.getvalue()
    )
    assert (
        evaluate(spark, split_cells(split_rows(line("x"))[0]), rows, "array<string>")
        == rows
    )


@few_large_examples
@given(
    large_lists(
        st.lists(
            st.sampled_from(["a", "я", '"', '"', ",", " ", "\n", "\r\n", "\\"]),
            max_size=12,
        ).map("".join)
    )
)
def test_csv_parsing_matches_stdlib_on_malformed_input(spark, documents):
    parsed = evaluate(spark, transform(split_rows(col("x")), split_cells), documents)
    assert parsed == [
        [row for row in csv.reader(io.StringIO(document, newline="")) if row]
        for document in documents
    ]


def test_long_csv_cells_are_not_truncated(spark):
    cell = 'я""\n' * 300_000
    rows = evaluate(
        spark, transform(split_rows(col("x")), split_cells), [f'"{cell}",b']
    )
    assert rows == [[[cell.replace('""', '"'), "b"]]]


def test_deduplicates_column_names_case_insensitively():
    assert deduplicate_column_names(["A", "a", "", "sender_id"], ["SENDER_ID"]) == [
        "A",
        "a_2",
        "unnamed",
        "sender_id_2",
    ]
