"""Convert standalone dictionary files to CSV. Records are shuffled only to parallelize very large files.

Each file is written to ``<output>/files/<file_id>/csv/<table>.csv``; DBF files also get ``json/<table>.json``.
The ``<output>/outcomes`` table records each file's status, with the reason if it was skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, posexplode, when

from dictdock.functions.csv import split_cells, split_rows
from dictdock.functions.names import is_valid_name
from dictdock.operators import export
from dictdock.operators.screening import OK, screen_dbf, screen_xml
from dictdock.operators.skew import repartition_for_parallelism
from dictdock.sinks.files import write_files
from dictdock.sinks.stores import publish
from dictdock.sources import csv, large, xml
from dictdock.sources.folders import read_files, read_inbox
from dictdock.sources.sizes import read_by_file_size
from dictdock.sources.tables import read_for_parsing
from dictdock.sources.xsd import Schemas, read_schema_folder, read_schemas
from dictdock.workspace import resolve_output_folder

_OUTCOME_COLUMNS = ["file_id", "file_name", "table_name", "status", "reason"]
_MANY_ROWS = 100_000


def convert_xml(files: DataFrame, schemas: Schemas, output: str) -> DataFrame:
    """Flatten XML files to fully quoted CSV using their schemas, and return each file's outcome."""

    def build_chunks(file_group: DataFrame, parallelize: bool) -> DataFrame:
        screened = _clear_skipped_content(
            screen_xml(file_group, schemas, flatten=not parallelize)
        )
        records = xml.read_records(
            screened, schemas, _OUTCOME_COLUMNS, keep_empty=True, spread=parallelize
        )
        return export.xml_pieces(records, schemas, _OUTCOME_COLUMNS)

    return _write_conversion_output(files, build_chunks, output)


def convert_dbf(
    files: DataFrame, output: str, code_page: str | None = None
) -> DataFrame:
    """Convert each DBF file to a cleaned CSV and a JSON descriptor, and return each file's outcome."""

    def build_chunks(file_group: DataFrame, parallelize: bool) -> DataFrame:
        return export.dbf_pieces(
            _clear_skipped_content(screen_dbf(file_group, code_page)),
            _OUTCOME_COLUMNS,
            parallelize,
        )

    return _write_conversion_output(files, build_chunks, output)


def convert_xml_folder(
    spark: SparkSession, inbox: str, schema_folder: str, output: str
) -> DataFrame:
    """Run ``convert_xml`` on a folder of XML files using a folder of XSDs. Files with invalid names are not read."""
    files = read_inbox(spark, inbox, "file_id", is_valid_name("file_name", "xml"))
    return convert_xml(files, read_schema_folder(spark, schema_folder), output)


def convert_dbf_folder(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Run ``convert_dbf`` on a folder of DBF files. Files with invalid names are not read."""
    return convert_dbf(
        read_inbox(spark, inbox, "file_id", is_valid_name("file_name", "dbf")), output
    )


def csv_sink_quoted(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write standalone XML files as quoted CSV and return each file's status, path and row count."""
    files = read_for_parsing(spark, data_dir, "xml_files")
    schemas = read_schemas(spark, data_dir)
    return convert_xml(files, schemas, resolve_output_folder(spark, "xml-csv", output))


def csv_sink_minimal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write standalone DBF files as minimally quoted CSV and return each file's status, path and row count."""
    return convert_dbf(
        read_for_parsing(spark, data_dir, "dbf_files"),
        resolve_output_folder(spark, "dbf-csv", output),
    )


def convert_xml_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert standalone XML files and read back the CSV rows, with the header at row index -1."""
    output = resolve_output_folder(spark, "xml-csv", output)
    return read_converted(csv_sink_quoted(spark, data_dir, output), output)


def convert_dbf_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert standalone DBF files and read back the CSV rows, with the header at row index -1."""
    output = resolve_output_folder(spark, "dbf-csv", output)
    return read_converted(csv_sink_minimal(spark, data_dir, output), output)


def read_converted(outcomes: DataFrame, output: str) -> DataFrame:
    """Read the rows of the CSV files listed in the conversion outcomes."""

    def read_csv_rows(written_files: DataFrame, parallelize: bool) -> DataFrame:
        file_columns = ["file_id", "table_name"]
        chunks = large.cut(
            read_files(written_files, f"{output}/files", file_columns),
            csv.written_pieces,
            file_columns,
        )
        lines = posexplode(split_rows(col("content")))
        rows = (repartition_for_parallelism(chunks) if parallelize else chunks).select(
            *file_columns, "first_row", lines
        )
        cells = split_cells(col("col")).alias("cells")
        return rows.select(
            "file_id",
            (col("first_row") + col("pos")).alias("row_index"),
            "table_name",
            cells,
        )

    is_large = col("rows_written") > _MANY_ROWS
    rows = read_csv_rows(outcomes.where(~is_large), False)
    large_files = outcomes.where(is_large)
    return (
        rows
        if large_files.isEmpty()
        else rows.unionByName(read_csv_rows(large_files, True))
    )


def _clear_skipped_content(screened: DataFrame) -> DataFrame:
    """Clear the content of skipped files but keep their rows, so their outcomes are produced in the same pass."""
    return large.keep_content_if(screened, col("status") == OK)


def _write_conversion_output(
    files: DataFrame, build_chunks: Callable[[DataFrame, bool], DataFrame], output: str
) -> DataFrame:
    def build_colocated_chunks(file_group: DataFrame, is_large: bool) -> DataFrame:
        return (
            build_chunks(file_group, True).repartition("file_id")
            if is_large
            else build_chunks(file_group, False)
        )

    is_ok = col("status") == OK
    chunks = read_by_file_size(files, build_colocated_chunks).withColumn(
        "path", when(is_ok, concat_ws("/", "file_id", "entry"))
    )
    csv_files = write_files(chunks, f"{output}/files", colocated=True).where(
        col("entry").startswith("csv/")
    )
    outcomes = csv_files.select(
        *_OUTCOME_COLUMNS, "path", when(is_ok, col("pieces") - 1).alias("rows_written")
    )
    return publish(outcomes, f"{output}/outcomes")
