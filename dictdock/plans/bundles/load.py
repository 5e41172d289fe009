"""Load the CSV tables of unpacked bundles as text, or with strict or lenient typing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    coalesce,
    col,
    count_if,
    exists,
    get,
    length,
    lit,
    posexplode,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from dictdock.domain import COEFFICIENT_TABLE, TARIFF_TABLE
from dictdock.functions.columns import with_columns_evaluated_once
from dictdock.functions.text import stripped
from dictdock.functions.values import format_decimal, exact_decimal_sum, read_as
from dictdock.operators.casting import (
    CAST_ERRORS,
    LOGICAL,
    MAX_PRECISION,
    Cast,
    cast_columns,
)
from dictdock.operators.definitions import LONGEST_SIZED_TEXT, strict_type
from dictdock.operators.layouts import (
    united_columns,
    united_layouts,
    upper_names,
    without_repeats,
)
from dictdock.operators.screening import OK
from dictdock.sinks.dictionaries import (
    STAMPED,
    staged_by_table,
    with_stamp,
    write_dictionaries,
)
from dictdock.sources import bundles, csv
from dictdock.sources.bundles import BUNDLE_TABLE_KEY
from dictdock.sources.csv import HEADER_ROW
from dictdock.sources.dbf import find_field
from dictdock.sources.tables import read_table
from dictdock.sources.xsd import read_schemas
from dictdock.workspace import materialize, resolve_output_folder, staged

# The fields of the coefficient dictionary and their lenient types.
COEFFICIENT_COLUMNS = {
    "code": "string",
    "name": "string",
    "usl_ok": "decimal(1,0)",
    "actual": LOGICAL,
    "value": "double",
    "text": "string",
    "rank": "string",
    "basis": "string",
}
_ROW_KEY = ["sender_id", "bundle_name", "row_index"]


def csv_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data rows of all bundled CSV files as raw text ``cells``, with the column names in ``header``."""
    files = csv.with_header(
        bundles.select_table_files(read_table(spark, data_dir, "bundle_files"), "csv")
    )
    return _drop_header_rows(csv.read_rows(files, [*BUNDLE_TABLE_KEY, "header"]))


def load_bundle_text_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load converted XML dictionaries into text tables with audit columns and return their rows (the header is row -1)."""
    files = bundles.text_tables(
        read_table(spark, data_dir, "bundle_files"), list(read_schemas(spark, data_dir))
    )
    parsed = csv.read_rows(
        files.withColumn("names", upper_names(without_repeats("header"))),
        [*BUNDLE_TABLE_KEY, "names"],
    )

    def text_field(name: Column) -> Column:
        zero = lit(0)
        return struct(
            name.alias("name"),
            lit("C").alias("type"),
            zero.alias("length"),
            zero.alias("decimal"),
        )

    with staged_by_table(parsed) as rows:
        headers = rows.where(col("row_index") == HEADER_ROW)
        layouts = united_layouts(
            headers.withColumn(
                "fields", transform(without_repeats("cells"), text_field)
            )
        )
        _write_text_tables(
            rows, layouts, resolve_output_folder(spark, "text-tables", output), STAMPED
        )
        return materialize(rows.select(*BUNDLE_TABLE_KEY, "row_index", "cells"))


def with_strict_status(tables: DataFrame) -> DataFrame:
    """Add a ``status`` to each table with a descriptor: ``bad_descriptor``, ``bad_type``, ``no_data`` or ``ok``."""

    def is_unsupported(field: Column) -> Column:
        return strict_type(field).isNull() | (
            (field["type"] == "N") & (field["length"] > MAX_PRECISION)
        )

    status = (
        when(col("fields").isNull(), "bad_descriptor")
        .when(exists("fields", is_unsupported), "bad_type")
        .when(col("header").isNull(), "no_data")
        .otherwise(OK)
    )
    return tables.withColumn("status", status)


def read_strict_rows(tables: DataFrame) -> DataFrame:
    """Read all ``ok`` tables, including header rows, in one query plan, typing each table by its own descriptor.

    ``cells`` holds a canonical string value for each entry in ``fields``, and ``names`` the upper-cased field names.
    ``failed`` flags values that are unparsable or too long, and ``_cast_errors`` lists their field names.
    """

    def normalize_value(text: Column, field: Column) -> Column:
        return (
            when(
                field["type"] == "N",
                format_decimal(text, field["length"], field["decimal"]),
            )
            .when(field["type"] == "D", read_as(text, "date").cast("string"))
            .otherwise(text)
        )

    def has_cast_error(field: Column, i: Column) -> Column:
        text = get("texts", i)
        is_too_long = (field["type"] == "C") & (length(text) > field["length"])
        return coalesce(
            is_too_long | (get("cells", i).isNull() & (stripped(text) != "")),
            lit(False),
        )

    valid_tables = tables.where(col("status") == OK).withColumns(
        {"names": upper_names("fields.name"), "header": upper_names("header")}
    )
    header_positions = transform(
        "names", lambda name: array_position("header", name).cast("int") - 1
    )
    rows = csv.read_rows(
        with_columns_evaluated_once(valid_tables, places=header_positions),
        [*BUNDLE_TABLE_KEY, "fields", "names", "places"],
    )
    return (
        with_columns_evaluated_once(
            rows, texts=transform("places", lambda position: get("cells", position))
        )
        .withColumn("cells", zip_with("texts", "fields", normalize_value))
        .withColumn("failed", transform("fields", has_cast_error))
        .withColumn(
            CAST_ERRORS, F.filter("fields.name", lambda _name, i: get("failed", i))
        )
        .drop("texts", "places")
    )


def load_bundle_typed_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load converted DBF dictionaries into strictly typed tables with audit columns and return per-field statistics.

    A table that cannot be loaded yields a single row with ordinal -1 and the reason in ``status``.
    """
    validated = with_strict_status(
        bundles.join_descriptors_with_csv(read_table(spark, data_dir, "bundle_files"))
    )
    with staged(validated) as tables, staged_by_table(read_strict_rows(tables)) as rows:
        layouts = united_layouts(tables.where(col("status") == OK))
        _write_text_tables(
            rows,
            layouts,
            resolve_output_folder(spark, "typed-tables", output),
            [*STAMPED, CAST_ERRORS],
        )
        failures = tables.where(col("status") != OK).select(
            *BUNDLE_TABLE_KEY, lit(-1).alias("ordinal"), "status"
        )
        return materialize(
            _compute_field_stats(rows).unionByName(failures, allowMissingColumns=True)
        )


def cast_dbf_strict(
    spark: SparkSession, data_dir: str, table: str = TARIFF_TABLE
) -> DataFrame:
    """Read one converted dictionary from all bundles and cast it using the strict type rules.

    A bundle whose table is rejected (e.g. for a floating-point field) yields a single row -1 with the reason in ``status``.
    """
    tables = with_strict_status(
        bundles.join_descriptors_with_csv(_read_table_files(spark, data_dir, table))
    )
    layout = united_layouts(tables.where(col("status") == OK)).get(table, [])
    columns = united_columns(layout, [*_ROW_KEY, "status", CAST_ERRORS])
    typed = _drop_header_rows(read_strict_rows(tables)).select(
        *_ROW_KEY, lit(OK).alias("status"), *columns, CAST_ERRORS
    )
    rejected = tables.where(col("status") != OK).withColumn(
        "row_index", lit(HEADER_ROW)
    )
    return typed.unionByName(
        rejected.select(*_ROW_KEY, "status"), allowMissingColumns=True
    )


def cast_dbf_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the coefficient dictionary, allowing the logical, floating-point and memo fields that the strict rules reject.

    A column is null if it is missing from the bundle's descriptor or CSV header.
    """

    def header_position(name: Column) -> Column:
        position = array_position(upper_names("header"), upper(name)).cast("int") - 1
        return when(find_field(col("fields"), name).isNotNull(), position)

    def max_length(name: Column) -> Column:
        field = find_field(col("fields"), name)
        return when(
            (field["type"] == "C") & (field["length"] <= LONGEST_SIZED_TEXT),
            field["length"],
        )

    tables = bundles.join_descriptors_with_csv(
        _read_table_files(spark, data_dir, COEFFICIENT_TABLE)
    ).dropna(subset="fields")
    names = lit(list(COEFFICIENT_COLUMNS))
    mapped_tables = with_columns_evaluated_once(
        tables,
        places=transform(names, header_position),
        max_lengths=transform(names, max_length),
    )
    rows = _drop_header_rows(
        csv.read_rows(
            mapped_tables, ["sender_id", "bundle_name", "places", "max_lengths"]
        )
    )
    casts = [
        Cast(name, get("cells", get("places", i)), data_type, get("max_lengths", i))
        for i, (name, data_type) in enumerate(COEFFICIENT_COLUMNS.items())
    ]
    return cast_columns(rows, casts, before=_ROW_KEY)


def _compute_field_stats(rows: DataFrame) -> DataFrame:
    # Header rows are not counted, but are kept so that a table with no data rows still gets statistics for each field.
    is_data = col("row_index") != HEADER_ROW
    exploded = posexplode(arrays_zip("fields", "cells", "failed")).alias(
        "ordinal", "cell"
    )
    cells = rows.select(*BUNDLE_TABLE_KEY, "row_index", exploded)
    value = when(is_data, col("cell.cells"))
    field_type = col("cell.fields.type")
    group_keys = [
        *BUNDLE_TABLE_KEY,
        "ordinal",
        lit(OK).alias("status"),
        col("cell.fields.name").alias("column_name"),
    ]
    return cells.groupBy(*group_keys).agg(
        count_if(is_data).alias("n_rows"),
        count_if(is_data & value.isNull()).alias("n_null"),
        count_if(is_data & col("cell.failed")).alias("n_errors"),
        exact_decimal_sum(when(field_type == "N", value), 8).alias("total"),
        F.max(when(field_type == "D", value.try_cast("date"))).alias("last_date"),
    )


def _read_table_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    paths = [f"csv/{table}.csv", f"json/{table}.json"]
    return read_table(spark, data_dir, "bundle_files").where(col("path").isin(paths))


def _drop_header_rows(rows: DataFrame) -> DataFrame:
    return rows.where(col("row_index") != HEADER_ROW)


def _write_text_tables(
    rows: DataFrame, layouts: dict[str, list], output: str, metadata_columns: list[str]
) -> None:
    def apply_layout(table: str, table_rows: DataFrame) -> DataFrame:
        return table_rows.select(
            *united_columns(layouts[table], metadata_columns, as_spelled=True),
            *metadata_columns,
        )

    enriched = with_stamp(bundles.with_package_key(_drop_header_rows(rows)))
    write_dictionaries(
        enriched.select("table_name", "names", "cells", *metadata_columns),
        output,
        layouts,
        apply_layout,
    )
