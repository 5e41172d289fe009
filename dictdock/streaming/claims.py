"""Streaming validation of claim lines against provider and patient data."""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, unix_micros, when

from dictdock.operators.claims import PATIENT_KEY, amount, total, normalize_codes
from dictdock.operators.intervals import match_within_time_window
from dictdock.operators.releases import (
    RELEASE_KEY,
    get_effective_periods,
    with_release,
    with_effective_release,
)
from dictdock.operators.skew import broadcast_if_small, skew_safe_join
from dictdock.sinks.stores import LoadTable, UpsertTable
from dictdock.sources.tables import read_table
from dictdock.streaming.history import (
    HistoryTable,
    expand_days,
    collect_distinct_days,
    is_on_days,
)
from dictdock.streaming.runner import process_available_batches, replay
from dictdock.workspace import materialize

PATIENT_WAIT_HOURS = 24

_WAIT_DAYS = ceil(PATIENT_WAIT_HOURS / 24)


def check_providers(lines: DataFrame, providers: DataFrame, output: str) -> DataFrame:
    """Count the lines per claim batch whose provider is ``listed`` or ``unlisted`` in the effective release.

    Lines are pre-aggregated by provider and period before any join. Each micro-batch appends its partial totals to
    ``<output>/totals`` exactly once, so the query is stateless.
    """
    totals_table = LoadTable(lines.sparkSession, f"{output}/totals")
    effective_periods = get_effective_periods(providers)
    provider_lookup = normalize_codes(with_release(providers), "code_lpu").selectExpr(
        *RELEASE_KEY, "code_lpu", "true AS is_listed"
    )
    provider_lookup = broadcast_if_small(provider_lookup.distinct())
    provider_status = (
        when(col("release").isNull(), "no_release")
        .when(col("is_listed"), "listed")
        .otherwise("unlisted")
    )

    def append_batch_totals(batch: DataFrame, batch_id: int) -> None:
        grouped_lines = normalize_codes(batch, "code_lpu").groupBy(
            "sender_id", "batch_id", "ot_per", "code_lpu"
        )
        batch_totals = grouped_lines.agg(
            count("*").alias("lines"), F.sum(amount()).alias("amount")
        )
        joined = skew_safe_join(
            with_effective_release(batch_totals, effective_periods),
            provider_lookup,
            [*RELEASE_KEY, "code_lpu"],
        )
        totals_table.append(
            joined.select(*batch_totals.columns, provider_status.alias("standing")),
            batch_id,
        )

    process_available_batches(lines, output, append_batch_totals)
    status_counts = (
        F.sum(when(col("standing") == status, col("lines")).otherwise(0)).alias(status)
        for status in ("listed", "unlisted", "no_release")
    )
    unlisted_amount = total(when(col("standing") == "unlisted", col("amount")))
    return (
        totals_table.read()
        .groupBy("sender_id", "batch_id")
        .agg(*status_counts, unlisted_amount.alias("unlisted_amount"))
    )


def stream_claim_provider_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check streamed claim lines against the provider dictionary and sum unlisted providers' amounts per batch."""
    job = partial(check_providers, providers=read_table(spark, data_dir, "providers"))
    columns = ["sender_id", "batch_id", "ot_per", "code_lpu", "sum_rub"]
    return replay(spark, data_dir, {"claim_services": columns}, job, output)


def match_patients(lines: DataFrame, patients: DataFrame, output: str) -> DataFrame:
    """Match each claim line to its patient's rows received within 24 hours before or after it.

    A stream-stream join would emit every pair for a hot patient key and could not update a line when a late row
    arrives. Instead, both sides are buffered in ``<output>/waiting``, and each micro-batch rematches only the lines
    it can affect: those with the same keys and nearby timestamps. Other time partitions are not even listed.
    """
    history_table = HistoryTable(lines.sparkSession, f"{output}/waiting")
    matches_table = UpsertTable(lines.sparkSession, f"{output}/matches", ["line_id"])

    def prepare_join_side(df: DataFrame, id_column: str) -> DataFrame:
        is_line = lit(id_column == "line_id")
        columns = {
            "id": col(id_column),
            "time": unix_micros("received_at"),
            "is_line": is_line,
        }
        return (
            normalize_codes(df, "perscode")
            .withColumns(columns)
            .select(*PATIENT_KEY, *columns)
            .fillna("")
        )

    def update_matches(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        history_table.add(batch, batch_id)
        batch_days = collect_distinct_days(batch)
        history = history_table.read(
            expand_days(batch_days, 2 * _WAIT_DAYS), batch.schema
        )
        key_history = materialize(
            skew_safe_join(
                history, batch.select(*PATIENT_KEY).distinct(), PATIENT_KEY, "left_semi"
            )
        )
        affected_lines = key_history.where(
            col("is_line") & is_on_days(expand_days(batch_days, _WAIT_DAYS))
        )
        candidates = key_history.where("NOT is_line AND perscode != ''")
        matches = match_within_time_window(
            affected_lines, candidates, PATIENT_KEY, PATIENT_WAIT_HOURS
        ).select(
            col("id").alias("line_id"),
            "matches",
            col("best.id").alias("row_id"),
            expr("(best.time - time) div 1000000").alias("lag_seconds"),
        )
        matches_table.upsert(matches)

    process_available_batches(
        prepare_join_side(lines, "line_id").unionByName(
            prepare_join_side(patients, "row_id")
        ),
        output,
        update_matches,
    )
    return matches_table.read()


def stream_claim_patient_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream claim lines and patient rows, and report whether each line has a patient match within 24 hours."""
    shared_columns = [*PATIENT_KEY, "received_at"]
    tables = {
        "claim_services": ["line_id", *shared_columns],
        "claim_patients": ["row_id", *shared_columns],
    }
    return replay(spark, data_dir, tables, match_patients, output)
