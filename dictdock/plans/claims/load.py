"""Cast the claims registry from raw text to typed columns and store it."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from dictdock.functions.columns import named
from dictdock.operators.casting import (
    CAST_ERRORS,
    cast_columns,
    fits_spark,
    lenient_casts,
)
from dictdock.operators.claims import amount, total
from dictdock.operators.definitions import (
    LONGEST_SIZED_TEXT,
    lenient_definitions,
    write_definitions,
)
from dictdock.operators.frames import split_at_median, create_metadata_df, union
from dictdock.operators.skew import last_per_key, skew_safe_join
from dictdock.sinks.stores import ReplaceTable, UpsertTable, publish
from dictdock.sources.descriptors import Field, parse_descriptor
from dictdock.sources.tables import read_for_parsing, read_table
from dictdock.sources.xsd import collect_schema_texts
from dictdock.workspace import materialize, resolve_output_folder, run_concurrently

# The tables that make up a claims registry, and the source landing tables for two of them.
REGISTRY_TABLES = ["ca", "cb", "d", "g", "i", "k", "m", "n", "p", "u", "x", "y", "z"]
REGISTRY_SOURCES = {"p": "claim_patients", "u": "claim_services"}

_RECEIPT_COLUMNS = ["batch_id", "sender_id", "batch_name", "received_at"]
_BATCH_KEY = ["sender_id", "batch_name"]
_SUBMISSION_KEY = [*_BATCH_KEY, "batch_id"]
_SUBMISSION_ORDER = ["submitted_at", "batch_id"]
_FIELD_STATS_SCHEMA = (
    "table_name string, ordinal int, status string, column_name string, data_type string, "
    "n_rows bigint, n_null bigint, n_errors bigint"
)


def read_registry_descriptors(
    spark: SparkSession, data_dir: str
) -> dict[str, list[Field] | None]:
    """Map each registry table to its fields, or to None if its descriptor is invalid or has types Spark cannot represent."""
    descriptor_texts = collect_schema_texts(
        read_table(spark, data_dir, "schema_files"), r"registry/([^/]+)\.json"
    )
    descriptors = {
        table: parse_descriptor(text) for table, text in descriptor_texts.items()
    }
    return {
        table: fields if all(map(fits_spark, fields or [])) else None
        for table, fields in descriptors.items()
    }


def cast_claim_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every claim line to its descriptor's types; ``_cast_errors`` lists fields that are unparsable or too long."""
    fields = [
        field._replace(name=field.name.lower())
        for field in read_registry_descriptors(spark, data_dir)["u"]
    ]
    lines = read_for_parsing(spark, data_dir, "claim_services")
    return cast_columns(
        lines, lenient_casts(fields, lines.columns, ["line_id"]), before=["line_id"]
    )


def load_registry_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Leniently cast each registry table to its descriptor's types, write it, and return per-field statistics.

    A table whose descriptor is ``missing`` or in ``error`` gets one row with ordinal -1; the other tables still load.
    """
    output = resolve_output_folder(spark, "registry", output)
    descriptors = read_registry_descriptors(spark, data_dir)
    valid_descriptors = {
        table: descriptors[table] for table in REGISTRY_TABLES if descriptors.get(table)
    }

    def load_table(table: str) -> DataFrame:
        if table in REGISTRY_SOURCES:
            raw_df = read_for_parsing(spark, data_dir, REGISTRY_SOURCES[table])
            metadata_columns = [raw_df.columns[0], *_RECEIPT_COLUMNS]
        else:
            raw_df = spark.range(0).select()
            metadata_columns = []
        typed_df = cast_columns(
            raw_df,
            lenient_casts(
                valid_descriptors[table],
                raw_df.columns,
                metadata_columns,
                LONGEST_SIZED_TEXT,
            ),
            after=metadata_columns,
        )
        return _compute_field_stats(
            table,
            valid_descriptors[table],
            publish(typed_df, f"{output}/tables/{table}"),
        )

    field_stats = run_concurrently(
        spark, (partial(load_table, table) for table in valid_descriptors)
    )
    write_definitions(lenient_definitions(spark, valid_descriptors), f"{output}/sql")
    skipped_tables = (
        table for table in REGISTRY_TABLES if descriptors.get(table) is None
    )
    status_rows = (
        (table, -1, "error" if table in descriptors else "missing")
        for table in skipped_tables
    )
    return union(
        [create_metadata_df(spark, status_rows, _FIELD_STATS_SCHEMA), *field_stats]
    )


class ClaimStore:
    """Claim line store where the latest submission per sender and batch name fully replaces earlier ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.lines = ReplaceTable(
            spark, f"{path}/lines", _BATCH_KEY, rank=_SUBMISSION_ORDER
        )
        self.submissions = UpsertTable(spark, f"{path}/submissions", _SUBMISSION_KEY)

    def merge(self, lines: DataFrame) -> None:
        """Merge complete submissions idempotently and in any order. Only metadata is stored for superseded ones."""
        aggregations = F.max("received_at").alias("submitted_at"), count("*").alias(
            "lines"
        )
        submissions = materialize(lines.groupBy(*_SUBMISSION_KEY).agg(*aggregations))
        newer_submissions = materialize(
            self.lines.versions.newer(
                last_per_key(submissions, _BATCH_KEY, _SUBMISSION_ORDER)
            )
        )
        self.submissions.upsert(submissions)
        self.lines.replace(
            skew_safe_join(lines, newer_submissions, _SUBMISSION_KEY, "left_semi"),
            newer_submissions,
        )

    def summary(self) -> DataFrame:
        """Return each current submission's line count and amount, and how many submissions and lines it replaced."""
        by_submission = self.lines.read().groupBy(*_SUBMISSION_KEY)
        current_totals = by_submission.agg(
            count("*").alias("n_lines"), total(amount()).alias("amount")
        )
        replaced_count = (count("*") - 1).alias("replaced_batches")
        batch_totals = (
            self.submissions.read()
            .groupBy(*_BATCH_KEY)
            .agg(replaced_count, F.sum("lines").alias("lines"))
        )
        return (
            current_totals.join(batch_totals, _BATCH_KEY)
            .withColumn("replaced_lines", expr("lines - n_lines"))
            .drop("lines")
        )


def replace_claim_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all submissions into the claim store in two loads, and return a summary of the current ones."""
    store = ClaimStore(spark, resolve_output_folder(spark, "claims", output))
    for submissions in split_at_median(
        read_table(spark, data_dir, "claim_services"), col("batch_id")
    ):
        store.merge(submissions)
    return store.summary()


def _compute_field_stats(
    table: str, fields: Sequence[Field], typed_df: DataFrame
) -> DataFrame:
    field_stats = (
        struct(
            lit(table),
            lit(ordinal),
            lit("ok"),
            lit(field.name),
            lit(data_type),
            count("*"),
            count_if(named(name).isNull()),
            count_if(array_contains(CAST_ERRORS, name)),
        ).cast(f"struct<{_FIELD_STATS_SCHEMA}>")
        for ordinal, (field, (name, data_type)) in enumerate(
            zip(fields, typed_df.dtypes)
        )
    )
    return typed_df.agg(array(*field_stats).alias("figures")).select(inline("figures"))
