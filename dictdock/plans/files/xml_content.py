"""Profile the records in standalone XML dictionaries and track changes between files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    sha2,
    struct,
    unhex,
    when,
)

from dictdock.functions.columns import with_columns_evaluated_once
from dictdock.functions.text import matches
from dictdock.functions.values import DOTTED_DATE, NUMBER, read_date, parse_date_range
from dictdock.operators.deliveries import with_previous_file
from dictdock.operators.export import xml_column_names
from dictdock.operators.intervals import overlapping_pairs
from dictdock.operators.skew import skew_safe_join
from dictdock.plans.files.xml_records import read_candidates
from dictdock.sources import xml
from dictdock.workspace import materialize

VALIDITY_COLUMNS = ["datebeg", "dateend"]


def xml_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column to help choose lengths and data types for fields declared as unbounded strings."""
    files, schemas = read_candidates(spark, data_dir)
    records = xml.read_records(files, schemas, ["table_name"])
    cells = records.select("table_name", posexplode("cells").alias("ordinal", "value"))
    value, frequency = col("value"), col("count")
    is_non_empty = value != ""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, frequency).otherwise(0))

    # Pre-aggregate by value so frequent values collapse to one row and each distinct value is checked only once.
    metrics = {
        "records": F.sum(frequency),
        "n_missing": count_rows_where(value.isNull()),
        "n_empty": count_rows_where(value == ""),
        "n_distinct": count_if(is_non_empty),
        "n_numbers": count_rows_where(matches(value, NUMBER)),
        "n_dates": count_rows_where(read_date(value, DOTTED_DATE).isNotNull()),
        "max_length": coalesce(F.max(length(value)), lit(0)),
        "top_value": F.min(when(is_non_empty, struct(-frequency, value)))["value"],
        "top_count": F.max(when(is_non_empty, frequency).otherwise(0)),
    }
    value_counts = cells.groupBy("table_name", "ordinal", "value").count()
    profiles = value_counts.groupBy("table_name", "ordinal").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return profiles.select(
        "table_name",
        xml_column_names(schemas)[col("ordinal")].alias("column_name"),
        *metrics
    )


def dictionary_record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's unchanged, added and removed records relative to the sender's previous file for that table."""
    files, schemas = read_candidates(spark, data_dir)
    file_columns = ["file_id", "sender_id", "table_name", "arrived_at"]
    records = xml.read_records(files, schemas, file_columns, keep_empty=True)
    # NUL is a safe delimiter because XML text cannot contain it. Hashing avoids shuffling full records.
    digest = unhex(sha2(array_join("cells", "\0", ""), 256)).alias("digest")
    digest_counts = materialize(
        records.groupBy(*file_columns, digest).agg(count("row_index").alias("copies"))
    )

    record_counts = digest_counts.groupBy(*file_columns).agg(
        F.sum("copies").alias("records")
    )
    files_with_previous = with_previous_file(
        record_counts, struct("file_id", "records")
    )
    file_pairs = files_with_previous.select(
        "file_id",
        "table_name",
        col("previous.file_id").alias("previous_file_id"),
        "records",
        coalesce("previous.records", lit(0)).alias("previous_records"),
    )
    old_counts = digest_counts.select(
        col("file_id").alias("previous_file_id"),
        "digest",
        col("copies").alias("old_copies"),
    )
    new_counts = skew_safe_join(
        digest_counts.select("file_id", "digest", "copies"), file_pairs, ["file_id"]
    )
    joined = skew_safe_join(new_counts, old_counts, ["previous_file_id", "digest"])
    matched_count = least("copies", coalesce("old_copies", lit(0)))
    unchanged_counts = joined.groupBy(*file_pairs.columns).agg(
        F.sum(matched_count).alias("kept")
    )
    change_counts = {
        "added": col("records") - col("kept"),
        "removed": col("previous_records") - col("kept"),
    }
    return unchanged_counts.withColumns(change_counts).drop(
        "records", "previous_records"
    )


def code_validity_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record pairs within a file that have the same code (the first column) and overlapping validity periods."""
    files, schemas = read_candidates(spark, data_dir)
    paths = {
        table: [schema.leaves[0].path, *VALIDITY_COLUMNS]
        for table, schema in schemas.items()
        if set(VALIDITY_COLUMNS) <= set(schema.column_names)
    }
    dated_files = files.where(col("table_name").isin(list(paths)))
    records = xml.read_records(dated_files, schemas, ["file_id", "table_name"], paths)
    code, start, end = (get("cells", i) for i in range(3))
    dated_records = with_columns_evaluated_once(
        records.where(code != ""), span=parse_date_range(start, end)
    ).dropna(subset="span")
    intervals = dated_records.select(
        "file_id", "table_name", "row_index", code.alias("code"), "span.*"
    )
    return overlapping_pairs(
        intervals, ["file_id", "table_name", "code"], "row_index"
    ).select(
        "file_id",
        least("a.row_index", "b.row_index").alias("row_a"),
        greatest("a.row_index", "b.row_index").alias("row_b"),
        "table_name",
        "code",
        greatest("a.first_day", "b.first_day").alias("overlap_from"),
        least("a.last_day", "b.last_day").alias("overlap_to"),
    )
