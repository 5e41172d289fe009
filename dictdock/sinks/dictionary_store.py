"""Storage for the records of all dictionaries, updated incrementally by package."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, lower, transform, when

from dictdock.functions.columns import with_columns_evaluated_once
from dictdock.functions.periods import RELEASE_COLUMNS, stamp
from dictdock.operators.deliveries import ARRIVAL_ORDER
from dictdock.operators.export import xml_column_names
from dictdock.operators.layouts import without_repeats
from dictdock.operators.screening import ACCEPTED, OK, filter_convertible
from dictdock.operators.skew import last_per_key, anti_join
from dictdock.sinks.fields import FieldCatalog
from dictdock.sinks.stores import LOAD_COLUMN, ReplaceTable
from dictdock.sources import dbf, xml
from dictdock.sources.xsd import Schemas
from dictdock.workspace import materialize

STORE_KEY = ["sender_id", *RELEASE_COLUMNS]

_LINEAGE_COLUMNS = [*STORE_KEY, "delivery_id", "table_name"]
_PARTITION_COLUMNS = ["table_name", "ot_per_y"]


def stamp_selected_members(members: DataFrame, schemas: Schemas) -> DataFrame:
    """Return the selected XML and DBF members with their release columns and lowercase field names in ``columns``."""
    column_names = when(col("ext") == "xml", xml_column_names(schemas)).otherwise(
        transform("dbf.fields.name", lower)
    )
    with_names = with_columns_evaluated_once(
        filter_convertible(members).withColumns(stamp()), names=column_names
    )
    return with_columns_evaluated_once(
        with_names, columns=without_repeats("names")
    ).drop("names")


def read_stamped_records(
    files: DataFrame, schemas: Schemas, layout_column: str, spread: bool | None = None
) -> DataFrame:
    """Parse the files from ``stamp_selected_members`` into records with text ``cells``.

    Each record keeps its lineage columns and its file's ``layout_column``. Missing XML elements become empty strings.
    """
    keep_columns = [*_LINEAGE_COLUMNS, layout_column]
    is_xml = col("ext") == "xml"
    xml_records = xml.read_records(
        files.where(is_xml), schemas, keep_columns, spread=spread
    ).withColumn("cells", xml.cell_texts())
    dbf_records = dbf.read_records(files.where(~is_xml), keep_columns, spread=spread)
    return xml_records.drop("groups").unionByName(dbf_records.drop("fields"))


class DictionaryStore:
    """Columnar storage for dictionaries, holding the records of the latest package for each package key.

    Records are partitioned by dictionary and year, and sorted by month within partitions. Fields may be added or
    removed between files and loads.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.records = ReplaceTable(
            spark, path, STORE_KEY, ARRIVAL_ORDER, _PARTITION_COLUMNS
        )

    def load(self, members: DataFrame, schemas: Schemas) -> None:
        """Load the staged output of ``select_members_for_load``.

        A package replaces all data under its key, including tables that it does not contain. Packages that are
        rejected, already stored, or older than the stored package are ignored.
        """
        valid_members = members.where(col("status").isin(OK, ACCEPTED))
        by_delivery = valid_members.withColumns(stamp()).groupBy(
            *STORE_KEY, *ARRIVAL_ORDER
        )
        latest_packages = last_per_key(
            by_delivery.agg(collect_set("table_name").alias("tables")),
            STORE_KEY,
            ARRIVAL_ORDER,
        )
        newer_packages = materialize(self.records.versions.newer(latest_packages))
        stale_packages = valid_members.where(col("status") == ACCEPTED).join(
            newer_packages, "delivery_id", "left_anti"
        )
        members_to_load = anti_join(
            valid_members, stale_packages.select("delivery_id"), ["delivery_id"]
        )
        catalog = FieldCatalog(self.records.rows)
        records = read_stamped_records(
            catalog.admit(stamp_selected_members(members_to_load, schemas)),
            schemas,
            "places",
        )
        rows = records.select(*_LINEAGE_COLUMNS, "row_index", *catalog.stored_columns())
        self.records.replace(
            rows.sortWithinPartitions(*_PARTITION_COLUMNS, "ot_per_m"),
            newer_packages,
            catalog.notes,
        )

    def packages(self) -> DataFrame:
        """Return each key's stored package, with its load ID and the ``tables`` it supplied, including empty ones."""
        return self.records.versions.read().select(
            *STORE_KEY, *ARRIVAL_ORDER, "tables", "rows_load"
        )

    def counts(self, packages: DataFrame | None = None) -> DataFrame:
        """Count the stored records per key and table.

        If ``packages`` is given, count their records per ``rows_load`` in a single scan. The packages may come from
        any snapshots taken since the last compaction.
        """
        load_columns = [] if packages is None else [col(LOAD_COLUMN).alias("rows_load")]
        grouped = self.records.read(versions=packages).groupBy(
            *STORE_KEY, "table_name", "delivery_id", *load_columns
        )
        return grouped.agg(count("*").alias("n_rows"))

    def table(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Read one dictionary, with a string column for every field ever loaded, then the sender and release columns.

        Spark prunes the fields and year partitions that a query does not use. If ``keys`` is given, only those
        packages are read.
        """
        rows = self.records.read(keys).where(col("table_name") == name)
        return rows.select(
            *FieldCatalog(self.records.rows).named_columns(name, STORE_KEY), *STORE_KEY
        )
