"""Settle the claims registry: accept or reject each line and compute what each insurer owes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from dictdock.functions.text import stripped
from dictdock.operators.claims import amount, total
from dictdock.operators.frames import union
from dictdock.operators.skew import broadcast_if_small, last_per_key, skew_safe_join
from dictdock.plans.claims.checks import (
    find_invalid_code_lines,
    find_invalid_diagnosis_lines,
    price_lines,
    find_duplicate_lines,
)
from dictdock.sinks.stores import publish
from dictdock.sources.tables import read_for_parsing, read_table
from dictdock.workspace import resolve_output_folder, run_concurrently, staged

# Reasons for rejecting a line, in priority order. Only the first match is reported.
REJECTION_REASONS = ["duplicate", "invalid", "mispriced"]
ACCEPTED = "accepted"

_PAYABLE_VERDICTS = ["match", "under"]


def filter_latest_submissions(lines: DataFrame) -> DataFrame:
    """Keep the lines of the latest submission per sender and batch name, breaking ties by highest ``batch_id``."""
    batch_key = ["sender_id", "batch_name"]
    submissions = lines.groupBy(*batch_key, "batch_id").agg(
        F.max("received_at").alias("submitted_at")
    )
    latest = last_per_key(submissions, batch_key, ["submitted_at", "batch_id"])
    return skew_safe_join(
        lines, broadcast_if_small(latest), [*batch_key, "batch_id"], "left_semi"
    )


def with_outcome(
    lines: DataFrame,
    patients: DataFrame,
    tariffs: DataFrame,
    code_lists: DataFrame,
    diagnoses: DataFrame,
) -> DataFrame:
    """Add each line's ``outcome``: its first match in ``REJECTION_REASONS``, or ``accepted``. Preserves the row count."""
    findings = [
        ("duplicate", find_duplicate_lines(lines)),
        ("invalid", find_invalid_code_lines(lines, code_lists)),
        ("invalid", find_invalid_diagnosis_lines(lines, patients, diagnoses)),
        (
            "mispriced",
            price_lines(lines, tariffs).where(~col("verdict").isin(_PAYABLE_VERDICTS)),
        ),
    ]
    rejections = union(
        df.select("line_id", lit(REJECTION_REASONS.index(reason)).alias("fault"))
        for reason, df in findings
    )
    primary_reasons = rejections.groupBy("line_id").agg(
        lit(REJECTION_REASONS)[F.min("fault")].alias("outcome")
    )
    return lines.join(primary_reasons, "line_id", "left").fillna(ACCEPTED, "outcome")


def settlement_totals(adjudicated_lines: DataFrame) -> DataFrame:
    """Count lines by outcome and sum billed, payable and held amounts per sender, period, provider and insurer."""
    group_columns = [
        coalesce(stripped(name), lit("")).alias(name)
        for name in ("ot_per", "code_lpu", "msk_ot")
    ]
    lines = adjudicated_lines.select("sender_id", *group_columns, "outcome", amount())
    is_accepted = col("outcome") == ACCEPTED
    return lines.groupBy(*lines.columns[:-2]).agg(
        count("*").alias("n_lines"),
        *(
            count_if(col("outcome") == outcome).alias(f"n_{outcome}")
            for outcome in [*REJECTION_REASONS, ACCEPTED]
        ),
        total("amount").alias("billed"),
        total(when(is_accepted, col("amount"))).alias("payable"),
        total(when(~is_accepted, col("amount"))).alias("held"),
    )


def settle_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each batch's latest submission, reject failing lines, and return the settlement totals.

    Superseded lines are excluded first, so resubmissions are not flagged as duplicates. The ``accepted``, ``held`` (with
    each line's ``outcome``) and ``totals`` tables are written under ``output``, and a rerun overwrites all three.
    """
    output = resolve_output_folder(spark, "settlement", output)
    lookup_tables = (
        read_table(spark, data_dir, name)
        for name in ("claim_patients", "tariffs", "code_lists", "diagnoses")
    )
    lines = filter_latest_submissions(
        read_for_parsing(spark, data_dir, "claim_services")
    )
    with staged(with_outcome(lines, *lookup_tables), ["outcome"]) as adjudicated_lines:
        is_accepted = col("outcome") == ACCEPTED
        tables = {
            "totals": settlement_totals(adjudicated_lines),
            "accepted": adjudicated_lines.where(is_accepted).drop("outcome"),
            "held": adjudicated_lines.where(~is_accepted),
        }
        return run_concurrently(
            spark,
            (partial(publish, df, f"{output}/{name}") for name, df in tables.items()),
        )[0]
