"""Build a denormalized claims table for analysis, resolving codes to names with point-in-time lookups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date

from dictdock.functions.columns import with_columns_evaluated_once
from dictdock.functions.text import normalize_whitespace, non_blank
from dictdock.functions.values import read_as, parse_date_range
from dictdock.operators.claims import amount, normalize_diagnosis_code
from dictdock.operators.intervals import min_per_segment
from dictdock.operators.releases import (
    RELEASE_KEY,
    get_effective_periods,
    with_release,
    with_effective_release,
)
from dictdock.operators.skew import broadcast_if_small, hashed_lookups, skew_safe_join
from dictdock.plans.claims.checks import CODE_LISTS
from dictdock.sinks.stores import publish
from dictdock.sources.tables import read_for_parsing, read_table
from dictdock.workspace import resolve_output_folder

# Maps each coded claim field to the output column for its title.
TITLE_COLUMNS = {
    "profil": "specialty",
    "usl_ok": "setting",
    "vid_mp": "care_kind",
    "res_gosp": "result",
    "ish_mov": "outcome",
}


def decode_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every claim line with its provider, diagnosis and care codes resolved to names.

    Provider names come from the sender's effective release for the line's period, and titles from the entries valid on
    its care end date. If several names match, the minimum is used. The published table keeps both codes and names.
    """
    code_columns = ["ot_per", "code_lpu", "mkb1", *TITLE_COLUMNS]
    lines = read_for_parsing(spark, data_dir, "claim_services")
    lines = with_columns_evaluated_once(
        lines, service_date=read_as("date_out", "date"), amount=amount()
    )
    lines = lines.select(
        "line_id", "sender_id", "service_date", "amount", *code_columns
    )

    # The provider table grows with senders and releases, so this join shuffles. Run it before names widen the rows.
    decoded = _with_provider(lines, read_table(spark, data_dir, "providers"))
    decoded = _with_titles(decoded, read_table(spark, data_dir, "code_lists"))
    decoded = _with_diagnosis(decoded, read_table(spark, data_dir, "diagnoses"))
    result = decoded.select(
        *lines.columns, "provider_name", "diagnosis_name", *TITLE_COLUMNS.values()
    )
    with hashed_lookups(spark):
        return publish(
            result, resolve_output_folder(spark, "decoded-claims", output)
        ).drop(*code_columns)


def _with_titles(lines: DataFrame, code_lists: DataFrame) -> DataFrame:
    entries = with_columns_evaluated_once(
        code_lists, span=parse_date_range("datebeg", "dateend")
    )
    entries = entries.select(
        "list_name",
        non_blank("code").alias("code"),
        "span.*",
        _clean_name("title").alias("title"),
    )
    intervals = min_per_segment(
        entries.dropna(subset=["first_day", "title"]), ["list_name", "code"], "title"
    )
    intervals = broadcast_if_small(intervals)
    day = unix_date("service_date")
    for field, title_column in TITLE_COLUMNS.items():
        keyed_lines = lines.withColumns(
            {"list_name": lit(CODE_LISTS[field]), "code": non_blank(field)}
        )
        joined = skew_safe_join(
            keyed_lines,
            intervals,
            ["list_name", "code"],
            when=(col("since") <= day) & (day < col("until")),
        )
        lines = joined.select(*lines.columns, col("title").alias(title_column))
    return lines


def _with_diagnosis(lines: DataFrame, diagnoses: DataFrame) -> DataFrame:
    by_code = diagnoses.groupBy(normalize_diagnosis_code("mkb").alias("diagnosis"))
    names = broadcast_if_small(
        by_code.agg(F.min(_clean_name("diag_name")).alias("diagnosis_name"))
    )
    return skew_safe_join(
        lines.withColumn("diagnosis", normalize_diagnosis_code("mkb1")),
        names,
        ["diagnosis"],
    )


def _with_provider(lines: DataFrame, providers: DataFrame) -> DataFrame:
    by_code = with_release(providers).groupBy(
        *RELEASE_KEY, non_blank("code_lpu").alias("provider")
    )
    names = by_code.agg(F.min(_clean_name("name_lpu")).alias("provider_name"))
    lines_with_release = with_effective_release(lines, get_effective_periods(providers))
    return skew_safe_join(
        lines_with_release.withColumn("provider", non_blank("code_lpu")),
        names,
        [*RELEASE_KEY, "provider"],
    )


def _clean_name(column: str) -> Column:
    return non_blank(normalize_whitespace(column))
