"""Validate and deduplicate deliveries, and look up their predecessors.

A package is *accepted* if its name is valid and its ZIP directory is readable. Its *key* is its sender, period and
update number. The latest accepted package for a key, by arrival time and then id, is the key's *standing* package.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, count, desc, max_by, min_by, struct, when

from dictdock.functions.columns import with_columns_evaluated_once
from dictdock.functions.names import is_valid_name, name_pattern
from dictdock.functions.text import captured
from dictdock.operators.skew import (
    first_per_key,
    split_by_key_bitmap,
    with_previous,
    anti_join,
)
from dictdock.sources import archives
from dictdock.sources.expand import limit_arrow_batch_size
from dictdock.sources.large import lazy_content_columns
from dictdock.sources.sizes import get_target_partition_count

PACKAGE_KEY = ["sender_id", "nsi_ot_per", "nsi_number"]
ARRIVAL_ORDER = ["arrived_at", "delivery_id"]


def parse_package_names(packages: DataFrame) -> DataFrame:
    """Add ``valid_name`` and, for valid names, the period ``nsi_ot_per`` and the update number ``nsi_number``."""
    return packages.withColumns(
        {
            "valid_name": is_valid_name("file_name", "zip"),
            "nsi_ot_per": captured("file_name", name_pattern("zip"), 1),
            "nsi_number": captured("file_name", name_pattern("zip"), 2),
        }
    )


def validate_packages(packages: DataFrame) -> DataFrame:
    """Apply ``parse_package_names`` and add an ``accepted`` flag.

    For packages listed by path, only the ZIP directory is read.
    """
    is_readable = archives.is_readable_zip(
        *(
            when(col("valid_name"), column)
            for column in lazy_content_columns(packages).values()
        )
    )
    return with_columns_evaluated_once(
        parse_package_names(limit_arrow_batch_size(packages)), accepted=is_readable
    )


def accepted(packages: DataFrame) -> DataFrame:
    """Return the accepted packages with their key columns."""
    return validate_packages(packages).where("accepted").drop("accepted")


def standing(packages: DataFrame) -> DataFrame:
    """Return the latest accepted package per key. Unreadable packages may remain; unpacking rejects them."""
    return _deduplicate_packages(packages, max_by, desc)


def get_earliest_packages(packages: DataFrame) -> DataFrame:
    """Return the earliest accepted package per key. As with ``standing``, unreadable packages may remain."""
    return _deduplicate_packages(packages, min_by, asc)


def with_previous_file(files: DataFrame, value: Column) -> DataFrame:
    """Add ``previous`` to standalone files: the ``value`` of the sender's preceding file for the same table."""
    return with_previous(
        files, ["sender_id", "table_name"], ["arrived_at", "file_id"], value
    )


def _deduplicate_packages(
    packages: DataFrame,
    agg_func: Callable[..., Column],
    sort_order: Callable[[str], Column],
) -> DataFrame:
    """Keep one accepted package per key, selected by ``agg_func`` on arrival order, with no extra shuffle of archives.

    Duplicate keys are detected from file names alone, and only those packages have their ZIP directories read. An input
    with so few partitions that it needs repartitioning anyway skips those jobs and is ranked by ``sort_order`` instead.
    """
    if num_partitions := get_target_partition_count(packages):
        return first_per_key(
            accepted(packages), PACKAGE_KEY, [*map(sort_order, ARRIVAL_ORDER)]
        ).repartition(num_partitions)
    parsed_packages = parse_package_names(packages).where("valid_name")
    duplicate_keys = parsed_packages.groupBy(*PACKAGE_KEY).count().where("count > 1")
    candidates_by_key = accepted(
        split_by_key_bitmap(parsed_packages, duplicate_keys, PACKAGE_KEY)[0]
    ).groupBy(*PACKAGE_KEY)
    selected_id = agg_func("delivery_id", struct(*ARRIVAL_ORDER))
    selected_deliveries = candidates_by_key.agg(
        selected_id.alias("chosen"), count("*").alias("rivals")
    ).where("rivals > 1")
    return anti_join(
        parsed_packages,
        selected_deliveries,
        PACKAGE_KEY,
        col("delivery_id") != col("chosen"),
    )
