"""Shared helpers for claim reports: amount parsing, code normalization and patient lookup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, upper

from dictdock.functions.text import non_blank
from dictdock.functions.values import read_as
from dictdock.operators.skew import last_per_key, skew_safe_join

PATIENT_KEY = ["batch_id", "perscode"]


def amount() -> Column:
    """Parse a line's billed amount, returning null if it is blank or unparsable."""
    return read_as("sum_rub", "decimal(10,2)").alias("amount")


def total(amounts: Column | str) -> Column:
    """Sum the amounts, returning 0 if there are none."""
    return coalesce(F.sum(amounts), lit(0)).cast("decimal(20,2)")


def normalize_diagnosis_code(code: Column | str) -> Column:
    """Trim and uppercase a diagnosis code for comparison, returning null if it is blank."""
    return upper(non_blank(code))


def normalize_codes(df: DataFrame, *column_names: str) -> DataFrame:
    """Trim the given code columns; blank values become null so that they never match."""
    return df.withColumns({name: non_blank(name) for name in column_names})


def with_patient(
    lines: DataFrame, patients: DataFrame, patient_expr: Column
) -> DataFrame:
    """Add ``patient`` by evaluating ``patient_expr`` on the last row with the line's batch and patient number."""
    patient_rows = normalize_codes(patients, "perscode").select(
        *PATIENT_KEY, "row_id", patient_expr.alias("patient")
    )
    latest_patients = last_per_key(
        patient_rows.dropna(subset="perscode"), PATIENT_KEY, ["row_id"]
    ).drop("row_id")
    return skew_safe_join(
        normalize_codes(lines, "perscode"), latest_patients, PATIENT_KEY
    )
