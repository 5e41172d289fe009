"""Validate billed claim lines against the dictionaries and against each other."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    day,
    exists,
    expr,
    floor,
    forall,
    inline,
    lit,
    month,
    struct,
    unix_date,
    when,
    year,
)

from dictdock.functions.columns import with_columns_evaluated_once
from dictdock.functions.periods import release_label
from dictdock.functions.text import normalize_identifier, non_blank
from dictdock.functions.values import read_as, parse_date_range
from dictdock.operators.claims import (
    PATIENT_KEY,
    amount,
    normalize_diagnosis_code,
    normalize_codes,
    with_patient,
)
from dictdock.operators.intervals import (
    MIN_DAY,
    SPAN_COLUMNS,
    compute_coverage_segments,
    min_overlapping_ids,
    count_span_overlaps,
)
from dictdock.operators.releases import (
    RELEASE_KEY,
    get_effective_periods,
    with_effective_release,
)
from dictdock.operators.skew import skew_safe_join
from dictdock.plans.dictionaries.tariffs import CODE_COLUMNS, item_prices
from dictdock.sinks.stores import publish
from dictdock.sources.tables import read_for_parsing, read_table
from dictdock.workspace import materialize, resolve_output_folder

# Maps each coded field of a claim line to the code list it is validated against.
CODE_LISTS = {
    "profil": "v002",
    "usl_ok": "v006",
    "vid_mp": "v008",
    "res_gosp": "v009",
    "ish_mov": "v012",
}
SEXES = ["1", "2"]
INPATIENT_SETTING = "1"

_CODE_PROBLEM_SCHEMA = "struct<field_name:string, code:string, problem:string>"


def price_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each billed amount with price times quantity, using the tariff release effective for its period."""
    return price_lines(
        read_for_parsing(spark, data_dir, "claim_services"),
        read_table(spark, data_dir, "tariffs"),
    )


def price_lines(lines: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Apply the ``price_claims`` check to the given claim lines."""
    lines = normalize_codes(lines, *CODE_COLUMNS).select(
        "line_id",
        "sender_id",
        "ot_per",
        *CODE_COLUMNS,
        read_as("kol_usl", "decimal(6,0)").alias("quantity"),
        amount(),
    )
    priced = skew_safe_join(
        with_effective_release(lines, get_effective_periods(tariffs)),
        item_prices(tariffs),
        [*RELEASE_KEY, *CODE_COLUMNS],
    )
    expected = (col("price") * col("quantity")).cast("decimal(18,2)")
    verdict = (
        when(col("release").isNull(), "no_release")
        .when(col("price").isNull(), "no_tariff")
        .when(col("amount") == expected, "match")
        .when(col("amount") > expected, "over")
        .when(col("amount") < expected, "under")
        .otherwise("unreadable")
    )
    label = release_label("release").alias("release_label")
    return priced.select(
        "line_id",
        label,
        "price",
        expected.alias("expected"),
        "amount",
        verdict.alias("verdict"),
    )


def validate_claim_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report codes that are ``missing``, ``unknown``, or ``not_valid`` on the service end date (``no_date`` if it is null).

    Invalid lines are written to a quarantine table with all their columns and their ``problems``.
    """
    lines = read_for_parsing(spark, data_dir, "claim_services")
    code_lists = read_table(spark, data_dir, "code_lists")
    invalid_lines = publish(
        find_invalid_code_lines(lines, code_lists),
        resolve_output_folder(spark, "quarantine", output),
    )
    return invalid_lines.select("line_id", inline("problems"))


def find_invalid_code_lines(lines: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Return the claim lines that fail ``validate_claim_codes``, with their ``problems``."""
    entries = normalize_codes(code_lists, "code")
    spans = with_columns_evaluated_once(
        entries, span=parse_date_range("datebeg", "dateend")
    ).select("list_name", "code", "span.*")
    validity = materialize(compute_coverage_segments(spans, ["list_name", "code"]))

    validated = lines.withColumn(
        "day", coalesce(unix_date(read_as("date_out", "date")), lit(MIN_DAY))
    )
    problem = (
        when(col("code").isNull(), "missing")
        .when(col("covered").isNull(), "unknown")
        .when(col("day") == MIN_DAY, "no_date")
        .when(~col("covered"), "not_valid")
    )
    for field, list_name in CODE_LISTS.items():
        keyed_lines = validated.withColumns(
            {"list_name": lit(list_name), "code": non_blank(field)}
        )
        joined = skew_safe_join(
            keyed_lines,
            validity,
            ["list_name", "code"],
            when=expr("since <= day AND day < until"),
        )
        validated = joined.select(*validated.columns, problem.alias(f"{field}_problem"))

    problems = (
        when(
            col(f"{field}_problem").isNotNull(),
            struct(lit(field), non_blank(field), f"{field}_problem").cast(
                _CODE_PROBLEM_SCHEMA
            ),
        )
        for field in CODE_LISTS
    )
    invalid_lines = validated.dropna(
        how="all", subset=[f"{field}_problem" for field in CODE_LISTS]
    )
    return invalid_lines.select(
        *lines.columns, array_compact(array(*problems)).alias("problems")
    )


def validate_claim_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with an unknown primary diagnosis, no patient, or a diagnosis invalid for the patient's sex or age."""
    patients, diagnoses = (
        read_table(spark, data_dir, name) for name in ("claim_patients", "diagnoses")
    )
    return find_invalid_diagnosis_lines(
        read_for_parsing(spark, data_dir, "claim_services"), patients, diagnoses
    )


def find_invalid_diagnosis_lines(
    lines: DataFrame, patients: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Apply the ``validate_claim_diagnoses`` check to the given claim lines."""
    sex = when(non_blank("sex").isin(SEXES), non_blank("sex")).alias("sex")
    rules = diagnoses.groupBy(normalize_diagnosis_code("mkb").alias("diagnosis")).agg(
        collect_set(struct(sex, "vozr_in", "vozr_out")).alias("rules")
    )
    lines = lines.select(
        "line_id",
        *PATIENT_KEY,
        normalize_diagnosis_code("mkb1").alias("diagnosis"),
        read_as("date_in", "date").alias("day"),
    )
    patient = struct(sex, read_as("birthday", "date").alias("birthday"))
    lines_with_patient = with_patient(lines, patients, patient)
    lines_with_age = lines_with_patient.withColumn(
        "age", _age_in_years(col("patient.birthday"), col("day"))
    )

    def allows_sex(rule: Column) -> Column:
        return coalesce(rule["sex"] == col("patient.sex"), lit(True))

    def excludes_age(rule: Column) -> Column:
        return (col("age") < rule["vozr_in"]) | (col("age") > rule["vozr_out"])

    problem = (
        when(col("rules").isNull(), "unknown_diagnosis")
        .when(col("patient").isNull(), "no_patient")
        .when(~exists("rules", allows_sex), "sex")
        .when(forall(F.filter("rules", allows_sex), excludes_age), "age")
    )
    validated = skew_safe_join(lines_with_age, rules, ["diagnosis"]).select(
        "line_id", "diagnosis", "age", problem.alias("problem")
    )
    return validated.dropna(subset="problem")


def duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate lines for the same patient, service and dates, each with the ID of the original line."""
    return find_duplicate_lines(read_for_parsing(spark, data_dir, "claim_services"))


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Apply the ``duplicate_claims`` check to the given claim lines."""
    codes = {name: non_blank(name) for name in ("code_lpu", "perscode", "code_usl")}
    dates = {name: read_as(name, "date") for name in ("date_in", "date_out")}
    key_columns = codes | dates
    service_key = struct(
        "sender_id", *(column.alias(name) for name, column in key_columns.items())
    )
    lines = with_columns_evaluated_once(lines, service=service_key)
    keyed_lines = lines.dropna(subset=[f"service.{name}" for name in key_columns])
    service_counts = keyed_lines.groupBy("service").agg(
        F.min(struct("received_at", "line_id", "batch_id")).alias("original"),
        count("*").alias("times"),
    )
    duplicates = skew_safe_join(
        keyed_lines, service_counts.where("times > 1"), ["service"], "inner"
    ).where("line_id != original.line_id")
    return duplicates.select(
        "line_id",
        col("original.line_id").alias("original_line_id"),
        (col("batch_id") == col("original.batch_id")).alias("same_batch"),
        amount(),
    )


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inpatient stays that share at least one night with another stay of the same policyholder, at any site.

    Overlaps are counted with running totals, so a policy number shared by millions of stays causes no pairwise join explosion.
    """
    inpatient = read_for_parsing(spark, data_dir, "claim_services").where(
        non_blank("usl_ok") == INPATIENT_SETTING
    )
    admission_date = read_as("date_in", "date")
    discharge_date = read_as("date_out", "date")
    overnight_stays = with_columns_evaluated_once(
        inpatient, first_day=admission_date, last_day=discharge_date - 1
    ).where("first_day <= last_day")
    stays_with_policy = with_patient(
        overnight_stays,
        read_table(spark, data_dir, "claim_patients"),
        normalize_identifier("enp"),
    )
    site = concat_ws("/", "sender_id", non_blank("code_lpu")).alias("site")
    stays = materialize(
        stays_with_policy.dropna(subset="patient").select(
            "line_id", "patient", site, *SPAN_COLUMNS
        )
    )

    patient_overlaps = materialize(
        count_span_overlaps(stays, ["patient"]).where("touching > 1")
    )
    overlapping = materialize(
        skew_safe_join(stays, patient_overlaps, ["patient", *SPAN_COLUMNS], "inner")
    )
    site_overlaps = count_span_overlaps(
        overlapping, ["patient", "site"]
    ).withColumnRenamed("touching", "on_site")
    min_ids = min_overlapping_ids(overlapping, patient_overlaps, ["patient"], "line_id")
    return skew_safe_join(
        skew_safe_join(overlapping, site_overlaps, ["patient", "site", *SPAN_COLUMNS]),
        min_ids,
        ["patient", *SPAN_COLUMNS],
    ).select(
        "line_id",
        (col("touching") - 1).alias("n_overlaps"),
        (col("touching") - col("on_site")).alias("n_elsewhere"),
        array_min(array_remove("least_ids", col("line_id"))).alias(
            "first_other_line_id"
        ),
    )


def _age_in_years(birth_date: Column, as_of_date: Column) -> Column:
    """Return the age in completed years. A 29 February birthday is treated as 1 March in non-leap years."""

    def to_yyyymmdd(date: Column) -> Column:
        return year(date) * 10_000 + month(date) * 100 + day(date)

    return when(
        birth_date <= as_of_date,
        floor((to_yyyymmdd(as_of_date) - to_yyyymmdd(birth_date)) / 10_000),
    ).cast("int")
