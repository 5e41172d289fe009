"""Reports on deliveries, their contents and missing updates, computed directly from the raw packages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    lower,
    max_by,
    month,
    sha2,
    struct,
    try_divide,
    when,
    year,
)

from dictdock.functions.names import DATA_EXTENSIONS
from dictdock.functions.periods import period_number, release_key, stamp
from dictdock.functions.values import utc_date
from dictdock.operators import deliveries, screening
from dictdock.operators.deliveries import ARRIVAL_ORDER, PACKAGE_KEY
from dictdock.operators.screening import ACCEPTED, OK, is_package_row, is_rejected
from dictdock.operators.skew import split_by_key_bitmap, with_previous
from dictdock.sinks.stores import publish
from dictdock.sources import archives, large
from dictdock.sources.tables import read_for_parsing, read_table
from dictdock.sources.xsd import read_schemas
from dictdock.workspace import materialize, resolve_output_folder

# The dBASE dictionaries expected in every package, in addition to the XML dictionaries that have a schema.
EXPECTED_DBF_TABLES = ("lpu", "mkb", "smo", "tmu")


def describe_packages(packages: DataFrame) -> DataFrame:
    """Return each package's size, with the period and update number parsed from its name.

    Packages from a file listing are not opened.
    """
    parsed = deliveries.parse_package_names(packages).withColumns(
        stamp() | large.lazy_content_columns(packages)
    )
    columns = [
        "delivery_id",
        "file_name",
        "valid_name",
        "nsi_ot_per",
        "ot_per_y",
        "ot_per_m",
        "nsi_number",
    ]
    return parsed.select(*columns, large.size_bytes())


def package_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every package with the period and update number parsed from its name. Only the name is validated."""
    return describe_packages(read_table(spark, data_dir, "packages"))


def distinct_package_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that a load would replace, each with its delivery count, version count and latest delivery."""
    accepted = deliveries.accepted(read_table(spark, data_dir, "packages"))
    return accepted.groupBy(*PACKAGE_KEY).agg(
        count("*").alias("deliveries"),
        count_distinct(sha2("content", 256)).alias("versions"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        max_by("delivery_id", struct(*ARRIVAL_ORDER)).alias("standing_delivery_id"),
    )


def archive_explode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the members of every readable archive, and store XML and DBF content partitioned by ``kind``.

    Size and checksum are null for unreadable members. Member names are never used as output paths. Large members
    are stored compressed; use ``large.cut`` to read them.
    """
    members = archives.unpack(
        read_for_parsing(spark, data_dir, "packages"), ["delivery_id"]
    ).where(~is_package_row())
    is_data = col("ext").isin(*DATA_EXTENSIONS)
    inventory = members.select(
        "delivery_id",
        "member_index",
        "member_path",
        "filename",
        "ext",
        is_data.alias("is_data"),
        large.size_bytes(),
        large.checksum(),
        "content",
        "large",
        when(is_data & col("error").isNull(), col("ext"))
        .otherwise("other")
        .alias("kind"),
    )
    stored = publish(
        large.keep_content_if(inventory, is_data),
        resolve_output_folder(spark, "members", output),
        ["kind"],
    )
    return stored.drop("content", "large", "kind")


def member_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the XML and DBF members of accepted packages. Other members are skipped without being decompressed."""
    members = screening.unpack_data_members(
        read_for_parsing(spark, data_dir, "packages")
    ).where(~is_package_row())
    readable = col("error").isNull().alias("readable")
    return members.select(
        "delivery_id", "member_index", "filename", "ext", readable, large.size_bytes()
    )


def delivery_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dictionary as ``delivered``, ``empty``, ``failed`` or ``absent`` in the latest package per key."""
    schemas = read_schemas(spark, data_dir)
    expected_tables = sorted({*schemas, *EXPECTED_DBF_TABLES})
    members = screening.screen_packages(
        deliveries.standing(read_table(spark, data_dir, "packages")), schemas
    )
    # Expand the package-level row to every expected table so that absent tables are reported too.
    tables = when(is_package_row(), lit(expected_tables)).otherwise(array("table_name"))
    opened = members.where(col("status") != "bad_archive")
    table_entries = opened.select(
        "delivery_id",
        "member_index",
        "status",
        "records",
        explode(tables).alias("table_name"),
    )
    coverage = (
        table_entries.dropna(subset="table_name")
        .groupBy("delivery_id", "table_name")
        .agg(
            max_by("records", when(col("status") == OK, col("member_index"))).alias(
                "records"
            ),
            bool_or(~is_package_row()).alias("sent"),
        )
    )
    state = (
        when(col("records") > 0, "delivered")
        .when(col("records") == 0, "empty")
        .when(col("sent"), "failed")
        .otherwise("absent")
    )
    is_expected = col("table_name").isin(expected_tables)
    return coverage.select(
        "delivery_id",
        "table_name",
        is_expected.alias("expected"),
        state.alias("state"),
        "records",
    )


def sender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, re-sent and late packages, and unconvertible members, per sender and arrival year."""
    members = screening.screen_packages(
        read_for_parsing(spark, data_dir, "packages"), read_schemas(spark, data_dir)
    )
    arrival_date = utc_date("arrived_at")
    is_accepted = col("status") == ACCEPTED
    is_late = (year(arrival_date) - 2000) * 100 + month(arrival_date) > period_number(
        "nsi_ot_per"
    )
    counts_per_key = members.groupBy(
        *PACKAGE_KEY, year(arrival_date).alias("arrival_year")
    ).agg(
        count_if(is_package_row()).alias("deliveries"),
        count_if(is_accepted).alias("accepted"),
        count_if(is_accepted & is_late).alias("late"),
        count_if(~is_package_row()).alias("data_members"),
        count_if(~is_package_row() & is_rejected()).alias("failed_members"),
    )
    # A key's first accepted package is not a re-send, so subtract it in the year it arrived.
    first_year = F.min(when(col("accepted") > 0, col("arrival_year"))).over(
        Window.partitionBy(*PACKAGE_KEY)
    )
    metrics = counts_per_key.withColumns(
        {
            "rejected": col("deliveries") - col("accepted"),
            "resent": col("accepted")
            - when(col("arrival_year") == first_year, 1).otherwise(0),
        }
    )
    metric_columns = [
        "deliveries",
        "rejected",
        "resent",
        "late",
        "data_members",
        "failed_members",
    ]
    totals = metrics.groupBy("sender_id", "arrival_year").agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )
    return totals.withColumn(
        "failure_rate", try_divide("failed_members", "data_members")
    )


def resend_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each re-sent package with its previous delivery.

    Each file is classified as ``added``, ``removed``, ``changed`` or ``same``.
    """
    packages = deliveries.parse_package_names(read_table(spark, data_dir, "packages"))
    resent_keys = (
        packages.groupBy(*PACKAGE_KEY).count().where("count > 1").drop("count")
    )
    members = screening.unpack_data_members(
        split_by_key_bitmap(packages, resent_keys, PACKAGE_KEY)[0]
    )
    file_info = struct("member_index", large.size_bytes(), large.checksum())
    readable_members = members.where(col("error").isNull())
    digests = materialize(
        readable_members.select(
            *PACKAGE_KEY,
            *ARRIVAL_ORDER,
            lower("filename").alias("filename"),
            file_info.alias("file")
        )
    )

    package_rows = digests.where(col("filename").isNull()).select(
        *PACKAGE_KEY, *ARRIVAL_ORDER
    )
    resends = with_previous(
        package_rows, PACKAGE_KEY, ARRIVAL_ORDER, col("delivery_id")
    ).dropna(subset="previous")
    comparison_sides = resends.select(
        "delivery_id",
        "previous",
        explode(array("delivery_id", "previous")).alias("side"),
    )
    files = digests.dropna(subset="filename").select(
        col("delivery_id").alias("side"), "filename", "file"
    )
    file_pairs = (
        comparison_sides.join(files, "side")
        .groupBy("delivery_id", "filename", "previous")
        .agg(
            F.max(when(col("side") == col("previous"), col("file"))).alias("old"),
            F.max(when(col("side") == col("delivery_id"), col("file"))).alias("new"),
        )
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old.sha256") == col("new.sha256"), "same")
        .otherwise("changed")
    )
    return file_pairs.select(
        "delivery_id",
        "filename",
        col("previous").alias("previous_delivery_id"),
        change_type.alias("change"),
        col("old.size_bytes").alias("old_bytes"),
        col("new.size_bytes").alias("new_bytes"),
    )


def update_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of update numbers to request again: those with no valid delivery although a later update has one."""
    delivered = deliveries.validate_packages(
        read_table(spark, data_dir, "packages")
    ).select(*PACKAGE_KEY, "accepted")
    stored = read_table(spark, data_dir, "manifest_store").select(
        *PACKAGE_KEY, lit(True).alias("accepted")
    )
    observed_keys = delivered.unionByName(stored).where(
        release_key(*stamp().values()).isNotNull()
    )
    updates = (
        observed_keys.groupBy(
            "sender_id", "nsi_ot_per", col("nsi_number").try_cast("int").alias("number")
        )
        .agg(
            bool_or("accepted").alias("received"),
            count_if(~col("accepted")).alias("broken"),
        )
        .where("number > 0")
    )
    # Update numbers have at most three digits, so each window partition holds fewer than 1,000 rows.
    period_window = Window.partitionBy("sender_id", "nsi_ot_per")
    received_number = when(col("received"), col("number"))
    previous_received = F.max(received_number).over(
        period_window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    )
    next_received = F.min(received_number).over(period_window.orderBy(desc("number")))
    return (
        updates.withColumns(
            {
                "first_missing": coalesce(previous_received, lit(0)) + 1,
                "last_missing": next_received - 1,
            }
        )
        .where("first_missing <= last_missing")
        .groupBy("sender_id", "nsi_ot_per", "first_missing", "last_missing")
        .agg(
            F.sum(when(col("received"), 0).otherwise(col("broken"))).alias(
                "broken_deliveries"
            )
        )
    )
