"""Command-line interface: ``python -m dictdock <command>`` or ``spark-submit dictdock/__main__.py <command>``."""

import inspect
import re
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from dictdock.catalog import reports
from dictdock.operators.definitions import (
    lenient_definitions,
    write_definitions,
    xsd_definitions,
)
from dictdock.operators.screening import OK, screen_packages
from dictdock.plans.files.convert import convert_dbf_folder, convert_xml_folder
from dictdock.plans.landing import FILE_KEYS, land_files
from dictdock.plans.packages.convert import (
    convert_folder,
    convert_pending,
    write_manifests,
)
from dictdock.plans.packages.database import load_database as load_into_database
from dictdock.plans.packages.inbox import describe_packages
from dictdock.plans.packages.load import load_tables as load_into_tables
from dictdock.plans.packages.requests import convert_paths
from dictdock.plans.packages.retention import compact_store as compact_and_list_retired
from dictdock.session import build_session
from dictdock.settings import CONF_PREFIX, SETTINGS
from dictdock.sinks.jdbc import Database, private_database
from dictdock.sources.descriptors import parse_descriptor
from dictdock.sources.folders import list_packages
from dictdock.sources.xsd import read_folder_texts, read_schema_folder
from dictdock.streaming.dictionaries import ingest_packages
from dictdock.streaming.runner import stream_inbox

_PATH_ARG_HELP = {
    "packages": "one or more ZIP files, each directly in its sender's numbered folder or else sender 0's",
    "store": "folder of a dictionary store, such as <output>/dictionaries after ingest",
    "inbox": "folder of delivered files, directly or below one numbered folder per sender",
    "schemas": "folder of <table>.xsd files",
    "output": "folder to write to; every executor must reach it",
}


def scan_inbox(spark: SparkSession, inbox: str) -> None:
    """Show the number and total size of ZIP packages per period, parsing only their file names."""
    by_period = describe_packages(list_packages(spark, inbox)).groupBy(
        "ot_per_y", "ot_per_m"
    )
    totals_df = by_period.agg(
        count("*").alias("packages"), F.sum("size_bytes").alias("bytes")
    )
    totals_df.orderBy("ot_per_y", "ot_per_m").show(1000)


def convert_packages(
    spark: SparkSession, inbox: str, schemas: str, output: str
) -> None:
    """Convert ZIP packages to manifests, CSV tables, descriptors and bundles."""
    _show_status_counts(convert_folder(spark, inbox, schemas, output))


def convert_package(
    spark: SparkSession, packages: list[str], schemas: str, output: str
) -> None:
    """Convert only the specified ZIP packages to a manifest and a bundle each. Fails unless every status is ok."""
    results = convert_paths(
        spark, packages, read_schema_folder(spark, schemas), output
    ).collect()
    for result in sorted(results):
        print(result.sender_id, result.package_name, result.status)
    if any(result.status != OK for result in results):
        raise SystemExit(1)


def convert_xml(spark: SparkSession, inbox: str, schemas: str, output: str) -> None:
    """Flatten standalone XML dictionaries to CSV."""
    _show_status_counts(convert_xml_folder(spark, inbox, schemas, output))


def convert_dbf(spark: SparkSession, inbox: str, output: str) -> None:
    """Convert standalone DBF dictionaries to CSV with a descriptor each."""
    _show_status_counts(convert_dbf_folder(spark, inbox, output))


def bundle_pending(spark: SparkSession, inbox: str, schemas: str, output: str) -> None:
    """Bundle the packages that are new or re-sent since the last run."""
    progress_df = convert_pending(
        list_packages(spark, inbox), read_schema_folder(spark, schemas), output
    )
    progress_df.groupBy("converted_in").count().orderBy(
        "converted_in", ascending=False
    ).show()


def load_tables(spark: SparkSession, inbox: str, schemas: str, output: str) -> None:
    """Load the dictionaries in ZIP packages into typed, period-stamped Parquet tables."""
    xml_tables, dbf_tables, _ = load_into_tables(
        list_packages(spark, inbox), read_schema_folder(spark, schemas), output
    )
    print("XML tables:", *xml_tables)
    print("DBF tables:", *dbf_tables)


def load_database(
    spark: SparkSession,
    inbox: str,
    schemas: str,
    output: str,
    database: Database | None = None,
) -> None:
    """Load the dictionaries in ZIP packages into typed, period-stamped tables in a SQL database."""
    packages_df = list_packages(spark, inbox)
    table_schemas = read_schema_folder(spark, schemas)
    stats_df = load_into_database(
        packages_df, table_schemas, database or private_database(spark), output
    )
    stats_df.select("kind", "table_name", "n_rows").distinct().orderBy(
        "kind", "table_name"
    ).show(1000)


def ingest(spark: SparkSession, inbox: str, schemas: str, output: str) -> None:
    """Stream the packages that have arrived since the last run into the dictionary store."""
    packages_df = stream_inbox(spark, inbox, "delivery_id", output)
    counts_df = ingest_packages(packages_df, read_schema_folder(spark, schemas), output)
    counts_df.groupBy("table_name").sum("n_rows").orderBy("table_name").show(1000)


def compact_store(spark: SparkSession, store: str) -> None:
    """Compact a dictionary store, separating live records from superseded ones, and list the removable folders."""
    retired_folders = sorted(compact_and_list_retired(spark, store).collect())
    for row in retired_folders:
        print(row.folder)
    print(
        sum(row.files for row in retired_folders),
        "files and",
        sum(row.bytes for row in retired_folders),
        "bytes can be freed",
    )


def manifests(spark: SparkSession, inbox: str, schemas: str, output: str) -> None:
    """Audit ZIP packages of any size without converting them."""
    manifest_df = write_manifests(
        screen_packages(
            list_packages(spark, inbox), read_schema_folder(spark, schemas)
        ),
        output,
    )
    print(manifest_df.count(), "members listed")


def table_definitions(spark: SparkSession, schemas: str, output: str) -> None:
    """Write a CREATE TABLE statement for each XSD and, using the lenient rules, for each JSON descriptor."""
    descriptors = {
        table: parse_descriptor(text)
        for table, text in read_folder_texts(spark, schemas, "json").items()
    }
    xsd_schemas = {
        t: schema
        for t, schema in read_schema_folder(spark, schemas).items()
        if t not in descriptors
    }
    definitions_df = xsd_definitions(spark, xsd_schemas).unionByName(
        lenient_definitions(spark, descriptors)
    )
    print(write_definitions(definitions_df, output).count(), "definitions written")
    if invalid_tables := [
        table for table, fields in descriptors.items() if fields is None
    ]:
        print("Broken descriptors:", *invalid_tables)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Rejected files don't cause a failure unless they were explicitly requested by name."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, report_fn in reports().items():
            print(
                f"{name:29} {inspect.getdoc(report_fn).splitlines()[0].replace('``', '')}"
            )
        return
    spark = spark or build_session()
    for name in SETTINGS:
        if getattr(args, name) is not None:
            spark.conf.set(CONF_PREFIX + name, getattr(args, name))
    if args.command == "land":
        landing_df = land_files(spark, args.folder, args.data_dir, args.table)
        print(args.table, "now holds", landing_df.count(), "files")
    elif args.command == "report":
        _run_report(spark, args)
    else:
        args.job(
            spark,
            *(getattr(args, name) for name in args.folders),
            **_load_database_kwargs(args.job, args),
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="dictdock",
        description="Convert, audit and load deliveries of dictionaries.",
    )
    for name, (default, help_text) in SETTINGS.items():
        flag = re.sub("[A-Z]", lambda match: f"-{match[0].lower()}", name)
        parser.add_argument(
            f"--{flag}",
            dest=name,
            metavar="VALUE",
            help=f"{help_text} (default: {default or 'none'})",
        )
    parser.add_argument(
        "--database",
        metavar="FILE",
        help="TOML file with a JDBC url and, optionally, [properties]",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    conversions = [
        convert_packages,
        convert_package,
        convert_xml,
        convert_dbf,
        manifests,
        bundle_pending,
    ]
    for job in (
        scan_inbox,
        *conversions,
        load_tables,
        load_database,
        ingest,
        compact_store,
        table_definitions,
    ):
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        path_params = [
            name for name in inspect.signature(job).parameters if name in _PATH_ARG_HELP
        ]
        for name in path_params:
            job_parser.add_argument(
                name,
                nargs="+" if name == "packages" else None,
                help=_PATH_ARG_HELP[name],
            )
        job_parser.set_defaults(job=job, folders=path_params)

    land_parser = subparsers.add_parser(
        "land", help="Add the new files of a folder to a landing table."
    )
    land_parser.add_argument("table", choices=FILE_KEYS)
    land_parser.add_argument(
        "folder",
        help="an inbox, a folder of bundles, or the parent of xsd/ and registry/",
    )
    land_parser.add_argument("data_dir", help="folder of the landing tables")

    subparsers.add_parser(
        "list", help="List the jobs and reports that run on landing tables."
    )
    report_parser = subparsers.add_parser("report", help="Run one of them.")
    report_parser.add_argument(
        "name", choices=reports(), metavar="name", help="a name that 'list' shows"
    )
    report_parser.add_argument("data_dir", help="folder of the landing tables")
    report_parser.add_argument(
        "--output", help="folder for what the job itself writes, if it writes anything"
    )
    report_parser.add_argument(
        "--save",
        help="new folder for the result as Parquet; without it, some rows are shown",
    )
    return parser


def _run_report(spark: SparkSession, args: Namespace) -> None:
    report_fn = reports()[args.name]
    if args.output and "output" not in inspect.signature(report_fn).parameters:
        raise SystemExit(
            f"{args.name} writes nothing itself; use --save to keep its result."
        )
    output_kwargs = {"output": args.output} if args.output else {}
    result_df = report_fn(
        spark, args.data_dir, **output_kwargs, **_load_database_kwargs(report_fn, args)
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


def _load_database_kwargs(job: Callable, args: Namespace) -> dict[str, Database]:
    """Build the job's ``database`` argument. Settings come from a file to keep credentials out of the process list."""
    if not args.database:
        return {}
    if "database" not in inspect.signature(job).parameters:
        raise SystemExit(f"{job.__name__} uses no database.")
    return {
        "database": Database(
            **tomllib.loads(Path(args.database).read_text(encoding="utf-8"))
        )
    }


def _show_status_counts(results_df: DataFrame) -> None:
    results_df.groupBy("status").count().orderBy("status").show()
