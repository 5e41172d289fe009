"""Track tariff changes across releases. An *item* is a unique (sender, provider, service) combination."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lead,
    max_by,
    struct,
    when,
)

from dictdock.functions.periods import RELEASE_COLUMNS, release_label
from dictdock.operators.claims import normalize_codes
from dictdock.operators.releases import (
    RELEASE_KEY,
    build_release_calendar,
    with_release,
)
from dictdock.operators.skew import skew_safe_join
from dictdock.sinks.stores import publish
from dictdock.sources.tables import read_table
from dictdock.workspace import resolve_output_folder

CODE_COLUMNS = ["code_lpu", "code_usl"]
ITEM_KEY = ["sender_id", *CODE_COLUMNS]

_PRICE_CHANGE_SCHEMA = "struct<release:string, previous_release:string, old_price:decimal(10,2), new_price:decimal(10,2)>"


def item_prices(tariffs: DataFrame) -> DataFrame:
    """Return one ``price`` per item and release, using the maximum non-null tariff."""
    prices = (
        _clean_tariff_codes(tariffs)
        .dropna(subset="tarif")
        .groupBy(*ITEM_KEY, *RELEASE_COLUMNS)
        .agg(F.max("tarif").alias("price"))
    )
    return with_release(prices).drop(*RELEASE_COLUMNS)


def tariff_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate items within a release, labeled ``conflict`` if their prices differ and ``repeat`` otherwise."""
    grouped = _clean_tariff_codes(read_table(spark, data_dir, "tariffs")).groupBy(
        *ITEM_KEY, *RELEASE_COLUMNS
    )
    item_stats = grouped.agg(
        count("*").alias("n_rows"),
        count_distinct("tarif").alias("n_prices"),
        F.min("tarif").alias("lowest"),
        F.max("tarif").alias("highest"),
    )
    return with_release(item_stats.where("n_rows > 1")).select(
        "sender_id",
        release_label("release").alias("release_label"),
        *CODE_COLUMNS,
        "n_rows",
        "n_prices",
        "lowest",
        "highest",
        when(col("n_prices") > 1, "conflict").otherwise("repeat").alias("verdict"),
    )


def tariff_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items ``added``, ``removed`` or ``repriced`` in each release since the sender's previous release."""
    prices = _with_adjacent_prices(read_table(spark, data_dir, "tariffs"))
    # Emit a transition for the current release, plus a removal if the item has no price in the next release.
    current_transition = struct(
        "release", "previous_release", "price_before", "price"
    ).cast(_PRICE_CHANGE_SCHEMA)
    removal = struct("next_release", "release", "price", "price_after").cast(
        _PRICE_CHANGE_SCHEMA
    )
    transitions = array(current_transition, when(col("price_after").isNull(), removal))
    changes = prices.select(*ITEM_KEY, inline(transitions)).dropna(
        subset=["release", "previous_release"]
    )
    change_type = (
        when(isnull("old_price"), "added")
        .when(isnull("new_price"), "removed")
        .otherwise("repriced")
    )
    return changes.where("old_price IS DISTINCT FROM new_price").select(
        "sender_id",
        release_label("release").alias("release_label"),
        *CODE_COLUMNS,
        release_label("previous_release").alias("previous_label"),
        change_type.alias("change"),
        "old_price",
        "new_price",
    )


def tariff_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 price history from full snapshots, with the range of releases each version is valid for."""
    prices = _with_adjacent_prices(read_table(spark, data_dir, "tariffs"))
    version = (
        count_if(~col("price").eqNullSafe(col("price_before")))
        .over(_item_window())
        .cast("int")
    )
    history = (
        prices.withColumn("version", version)
        .groupBy(*ITEM_KEY, "version", "price")
        .agg(
            release_label(F.min("release")).alias("valid_from"),
            release_label(max_by("next_release", "release")).alias("valid_until"),
            count("*").alias("releases"),
        )
    )
    return publish(history, resolve_output_folder(spark, "tariff-history", output))


def _clean_tariff_codes(tariffs: DataFrame) -> DataFrame:
    return normalize_codes(tariffs, *CODE_COLUMNS).dropna(subset=CODE_COLUMNS)


def _item_window() -> WindowSpec:
    """Return a per-item window ordered by release. Each item has at most one price per release."""
    return Window.partitionBy(*ITEM_KEY).orderBy("release")


def _with_adjacent_prices(tariffs: DataFrame) -> DataFrame:
    """Return each item price with its price in the sender's previous and next releases, or null where unlisted."""

    def adjacent_price(release_column: str, offset: int) -> Column:
        release, price = (
            lead(name, offset).over(_item_window()) for name in ("release", "price")
        )
        return when(release == col(release_column), price)

    prices = skew_safe_join(
        item_prices(tariffs), build_release_calendar(tariffs), RELEASE_KEY
    )
    previous_price = adjacent_price("previous_release", -1)
    next_price = adjacent_price("next_release", 1)
    return prices.withColumns(
        {"price_before": previous_price, "price_after": next_price}
    )
