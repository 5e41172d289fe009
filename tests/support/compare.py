"""Helpers for comparing results as multisets of rows, ignoring order."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from dictdock.sources.tables import TABLE_SCHEMAS


def collect_rows(df: DataFrame) -> list[tuple]:
    return [_normalize_value(row) for row in df.toArrow().to_pylist()]


def assert_same_rows(df: DataFrame, expected) -> None:
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(map(_normalize_value, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    differences = {"unexpected": extra, "lacking": missing}
    message = "\n".join(
        f"{len(rows)} {label}: {sorted(rows, key=repr)[:4]}"
        for label, rows in differences.items()
    )
    assert len(extra) + len(missing) == 0, message


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_files_recursively(folder: Path) -> list[str]:
    return sorted(
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    )


def run_duckdb_sql(sql: str, folder: str):
    """Run a DuckDB query against the landing tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    return value
