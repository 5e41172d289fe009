"""On-demand conversion of packages by name. Only the requested packages are opened."""

import posixpath
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from dictdock.functions.names import bundle_name, report_name
from dictdock.operators import audit, export
from dictdock.operators.deliveries import ARRIVAL_ORDER
from dictdock.operators.frames import create_metadata_df
from dictdock.operators.screening import ACCEPTED, OK, is_package_row, screen_packages
from dictdock.operators.skew import semi_join
from dictdock.sinks.files import write_archives, write_files
from dictdock.sources.sizes import repartition_small_table
from dictdock.sources.tables import read_table
from dictdock.sources.xsd import Schemas, read_schemas
from dictdock.storage import resolve_filesystem, qualify_path
from dictdock.workspace import (
    STAGED_SIZE_COLUMN,
    materialize,
    resolve_output_folder,
    run_concurrently,
    staged,
    with_max_size_metadata,
)

_REQUEST_KEY = ["sender_id", "package_name"]
_LISTED_PACKAGE_SCHEMA = f"delivery_id long, sender_id long, file_name string, arrived_at timestamp, uri string, {STAGED_SIZE_COLUMN} long"


def convert_requested(
    requests: DataFrame, packages: DataFrame, schemas: Schemas, output: str
) -> DataFrame:
    """Convert the latest package that exactly matches each requested ``sender_id`` and ``package_name``.

    The manifest and bundle are written to ``<output>/<sender_id>/<package_name>/``, so a repeated request overwrites
    only its own two files. Each request gets a ``status``: ``not_found``, ``bad_name``, ``bad_archive`` or ``ok``.
    There is no fallback to an earlier package if the latest is corrupt, and invalid members do not fail a request.
    Output file names and counts are null unless the status is ``ok``.
    """
    grouped_deliveries = packages.groupBy(
        "sender_id", col("file_name").alias("package_name")
    )
    latest_deliveries = grouped_deliveries.agg(
        max_by("delivery_id", struct(*ARRIVAL_ORDER)).alias("delivery_id")
    )
    resolved_requests = materialize(
        requests.select(*_REQUEST_KEY)
        .distinct()
        .join(latest_deliveries, _REQUEST_KEY, "left")
    )
    requested_packages = repartition_small_table(
        semi_join(
            packages, resolved_requests.dropna(subset="delivery_id"), ["delivery_id"]
        )
    )
    output_names = {
        "report_name": report_name("nsi_ot_per", "nsi_number"),
        "bundle_name": concat(bundle_name("nsi_ot_per", "nsi_number"), lit(".zip")),
    }
    with staged(
        screen_packages(
            requested_packages, schemas, with_source=True, flatten=True
        ).withColumns(output_names)
    ) as members:
        keep_columns = ["delivery_id", "path"]
        is_accepted = col("status") == ACCEPTED
        paths = (
            concat_ws("/", "sender_id", "file_name", name) for name in output_names
        )
        report_members, bundle_members = (
            members.withColumn("path", path) for path in paths
        )
        statuses = members.where(is_package_row()).select(
            "delivery_id",
            when(is_accepted, OK).otherwise(col("status")).alias("status"),
            *(when(is_accepted, col(name)).alias(name) for name in output_names),
        )
        chunks = export.bundle_pieces(bundle_members, schemas, keep_columns)
        steps = [
            partial(write_archives, chunks, output, export.schema_entries(schemas)),
            partial(
                write_files,
                audit.build_manifest_lines(report_members, keep_columns),
                output,
            ),
            partial(materialize, statuses),
        ]
        entries, reports, statuses = run_concurrently(packages.sparkSession, steps)

    is_table = col("entry").startswith("csv/")
    data_row_count = col("pieces") - 1
    write_stats = (
        entries.unionByName(reports)
        .groupBy("delivery_id")
        .agg(
            F.max(when(col("entry") == audit.MANIFEST_ENTRY, data_row_count)).alias(
                "manifest_rows"
            ),
            count_if(is_table).cast("int").alias("n_tables"),
            F.sum(when(is_table, data_row_count).otherwise(0)).alias("n_rows"),
        )
    )
    matched = resolved_requests.join(statuses, "delivery_id").join(
        write_stats, "delivery_id", "left"
    )
    unmatched = resolved_requests.where(col("delivery_id").isNull()).withColumn(
        "status", lit("not_found")
    )
    return unmatched.unionByName(matched, allowMissingColumns=True)


def convert_paths(
    spark: SparkSession, paths: Sequence[str], schemas: Schemas, output: str
) -> DataFrame:
    """Run ``convert_requested`` on the ZIP files at ``paths``, without listing any folders.

    The sender ID is the name of the file's parent folder if that name is numeric, and 0 otherwise.
    """
    request_uris, package_rows = {}, []
    for delivery_id, uri in enumerate(qualify_path(spark, path) for path in paths):
        folder, name = posixpath.split(uri)
        sender_id = (
            int(folder_name)
            if (folder_name := posixpath.basename(folder)).isascii()
            and folder_name.isdigit()
            else 0
        )
        if request_uris.setdefault((sender_id, name), uri) != uri:
            raise ValueError(
                f"{uri} and {request_uris[sender_id, name]} would be converted into the same folder"
            )
        filesystem, path = resolve_filesystem(uri)
        if (info := filesystem.get_file_info(path)).is_file:
            package_rows.append(
                (delivery_id, sender_id, name, info.mtime, uri, info.size)
            )
    packages = with_max_size_metadata(
        create_metadata_df(spark, package_rows, _LISTED_PACKAGE_SCHEMA),
        max((size for *_, size in package_rows), default=0),
    )
    requests = create_metadata_df(
        spark, request_uris, "sender_id long, package_name string"
    )
    return convert_requested(requests, packages, schemas, output)


def convert_named_package(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconvert each package listed in the stored manifest, and report success or failure per request."""
    requests, packages = (
        read_table(spark, data_dir, name) for name in ("manifest_store", "packages")
    )
    output = resolve_output_folder(spark, "requested", output)
    return convert_requested(requests, packages, read_schemas(spark, data_dir), output)
