"""Incrementally update stored dictionaries as packages and standalone files arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from dictdock.domain import TARIFF_TABLE
from dictdock.functions.columns import with_columns_evaluated_once
from dictdock.functions.periods import period_number
from dictdock.operators import screening
from dictdock.operators.export import xml_column_names
from dictdock.operators.layouts import without_repeats
from dictdock.operators.screening import filter_convertible, is_rejected
from dictdock.operators.skew import broadcast_if_small, last_per_key
from dictdock.sinks.dictionary_store import DictionaryStore
from dictdock.sinks.fields import FieldCatalog
from dictdock.sinks.stores import LoadTable, ReplaceTable, UpsertTable
from dictdock.sources import dbf, large, xml
from dictdock.sources.xsd import Schemas, read_schemas
from dictdock.streaming.runner import process_available_batches, replay
from dictdock.workspace import STAGED_SIZE_COLUMN, staged

TARIFF_COLUMNS = {"code_lpu": "string", "code_usl": "string", "tarif": "decimal(10,2)"}

_VERSION_KEY = ["sender_id", "table_name", "sha256"]
_REJECTION_COLUMNS = [
    "delivery_id",
    "sender_id",
    "file_name",
    "member_index",
    "filename",
    "status",
    "reason",
]


def ingest_packages(packages: DataFrame, schemas: Schemas, output: str) -> DataFrame:
    """Load incoming packages into ``<output>/dictionaries`` and return stored record counts per key and table.

    Rejected packages and members are recorded in ``<output>/rejected``.
    """
    store = DictionaryStore(packages.sparkSession, f"{output}/dictionaries")
    rejected_table = LoadTable(packages.sparkSession, f"{output}/rejected")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(screening.select_members_for_load(batch, schemas)) as members:
            store.load(members, schemas)
            rejected_table.append(
                members.where(is_rejected()).select(*_REJECTION_COLUMNS), batch_id
            )

    process_available_batches(packages, output, load_batch)
    return store.counts()


def incremental_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the delivered packages into period-stamped dictionary tables and return stored record counts."""
    job = partial(ingest_packages, schemas=read_schemas(spark, data_dir))
    return replay(spark, data_dir, {"packages": ["*"]}, job, output)


def store_new_versions(files: DataFrame, schemas: Schemas, output: str) -> DataFrame:
    """Flatten incoming XML into ``<output>/records``, deduplicated by *version*: sender, table and content hash.

    ``<output>/files`` logs every file with its status. A micro-batch reads neither table, only the relevant key
    buckets in ``<output>/versions``. Returns the number of stored records and delivered copies per version.
    """
    files_table = LoadTable(files.sparkSession, f"{output}/files")
    versions_table = UpsertTable(files.sparkSession, f"{output}/versions", _VERSION_KEY)
    records_table = LoadTable(
        files.sparkSession, f"{output}/records", partition_by=["table_name"]
    )
    audit_columns = [
        *_VERSION_KEY,
        "file_id",
        "file_name",
        "arrived_at",
        "status",
        "reason",
    ]

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = screening.screen_xml(
            large.ensure_large_column(batch), schemas, flatten=True
        )
        hashed = parsed.withColumns(
            {"sha256": large.checksum(), STAGED_SIZE_COLUMN: large.size_bytes()}
        )
        hashed = large.keep_content_if(hashed, col(xml.FLAT).isNull())
        with staged(
            hashed.drop("xml").withColumn("copy", monotonically_increasing_id())
        ) as screened:
            # Deduplicate using only the key and ID columns to avoid shuffling file content.
            first_copies = (
                filter_convertible(screened)
                .groupBy(*_VERSION_KEY)
                .agg(F.min("copy").alias("copy"))
            )
            new_versions = broadcast_if_small(versions_table.newer(first_copies))
            new_files = screened.join(new_versions.select("copy"), "copy", "left_semi")
            catalog = FieldCatalog(records_table)
            mapped_files = catalog.admit(
                with_columns_evaluated_once(
                    new_files, columns=without_repeats(xml_column_names(schemas))
                )
            )
            records = xml.read_records(
                mapped_files, schemas, [*_VERSION_KEY, "places"]
            ).withColumn("cells", xml.cell_texts())
            # Write records first: a version must not be marked as loaded until its records are stored.
            records_table.append(
                records.select(*_VERSION_KEY, "row_index", *catalog.stored_columns()),
                batch_id,
                catalog.notes,
            )
            files_table.append(screened.select(*audit_columns), batch_id)
            versions_table.upsert(new_versions.select(*_VERSION_KEY))

    process_available_batches(files, output, load_batch)
    files_by_version = filter_convertible(files_table.read()).groupBy(*_VERSION_KEY)
    version_stats = files_by_version.agg(
        count("*").alias("copies"), F.min("arrived_at").alias("first_arrived_at")
    )
    record_counts = (
        records_table.read().groupBy(*_VERSION_KEY).agg(count("*").alias("n_rows"))
    )
    return record_counts.join(version_stats, _VERSION_KEY, "right").fillna(0, "n_rows")


def read_versions(spark: SparkSession, output: str, table_name: str) -> DataFrame:
    """Read one dictionary's records written by ``store_new_versions``, with a string column per field."""
    records_table = LoadTable(spark, f"{output}/records")
    lineage_columns = ["sender_id", "sha256", "row_index"]
    fields = FieldCatalog(records_table).named_columns(table_name, lineage_columns)
    return (
        records_table.read()
        .where(col("table_name") == table_name)
        .select(*lineage_columns, *fields)
    )


def stream_new_xml_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the standalone XML files, converting only content that the sender has not delivered before."""
    job = partial(store_new_versions, schemas=read_schemas(spark, data_dir))
    return replay(spark, data_dir, {"xml_files": ["*"]}, job, output)


def keep_current_tariffs(files: DataFrame, output: str) -> DataFrame:
    """Maintain each sender's latest price list in ``<output>/tariffs``. Late-arriving older files are ignored."""
    order_by = ["period", "arrived_at", "file_id"]
    tariffs_table = ReplaceTable(
        files.sparkSession, f"{output}/tariffs", ["sender_id"], order_by
    )

    def load_batch(batch: DataFrame, _batch_id: int) -> None:
        screened = screening.screen_dbf(batch).withColumn(
            "period", period_number("file_period")
        )
        candidates = filter_convertible(screened, TARIFF_TABLE).drop("records")
        with staged(
            tariffs_table.versions.newer(
                last_per_key(candidates, ["sender_id"], order_by)
            )
        ) as latest_files:
            prices = dbf.read_typed(
                latest_files, TARIFF_COLUMNS, ["sender_id", "file_id", "file_period"]
            )
            tariffs_table.replace(prices, latest_files.select("sender_id", *order_by))

    process_available_batches(files, output, load_batch)
    return tariffs_table.read().select(
        "sender_id", "row_index", "file_id", "file_period", *TARIFF_COLUMNS
    )


def stream_current_tariffs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the standalone DBF files and return each sender's current price list."""
    return replay(spark, data_dir, {"dbf_files": ["*"]}, keep_current_tariffs, output)
