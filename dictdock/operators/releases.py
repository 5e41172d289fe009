"""Releases of versioned dictionaries. A release is a sender's full snapshot for one period and update.

A release stamp has at most seven digits, so the number of releases per sender is bounded regardless of data volume.
Window functions here therefore run over distinct releases, never over dictionary rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead

from dictdock.functions.columns import with_columns_evaluated_once
from dictdock.functions.periods import (
    RELEASE_COLUMNS,
    period_number,
    release_key,
    release_period,
)
from dictdock.operators.skew import broadcast_if_small, skew_safe_join

RELEASE_KEY = ["sender_id", "release"]
_MAX_PERIOD = 9999


def with_release(df: DataFrame) -> DataFrame:
    """Add the sortable ``release`` key and drop rows with an invalid release stamp."""
    return with_columns_evaluated_once(
        df, release=release_key(*RELEASE_COLUMNS)
    ).dropna(subset="release")


def releases(df: DataFrame) -> DataFrame:
    """Return the distinct releases. Release stamps are deduplicated before they are validated."""
    return with_release(df.select("sender_id", *RELEASE_COLUMNS).distinct()).select(
        *RELEASE_KEY
    )


def build_release_calendar(df: DataFrame) -> DataFrame:
    """Return each release with the sender's ``previous_release`` and ``next_release``."""
    window = Window.partitionBy("sender_id").orderBy("release")
    adjacent_releases = {
        "previous_release": lag("release").over(window),
        "next_release": lead("release").over(window),
    }
    return broadcast_if_small(releases(df).withColumns(adjacent_releases))


def filter_latest_release(df: DataFrame) -> DataFrame:
    """Keep only the rows of each sender's latest release."""
    latest_releases = (
        releases(df).groupBy("sender_id").agg(F.max("release").alias("release"))
    )
    return skew_safe_join(
        with_release(df), broadcast_if_small(latest_releases), RELEASE_KEY, "left_semi"
    )


def get_effective_periods(df: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Return the period range in which each release is its sender's latest, exploded to one row per year.

    If ``only`` is given, the result is limited to those releases. An excluded release still ends the previous range.
    """
    releases_by_period = releases(df).groupBy(
        "sender_id", release_period("release").alias("_from")
    )
    until = (
        lead("_from", default=_MAX_PERIOD + 1).over(
            Window.partitionBy("sender_id").orderBy("_from")
        )
        - 1
    )
    spans = releases_by_period.agg(F.max("release").alias("release")).withColumn(
        "_until", until
    )
    if only is not None:
        spans = skew_safe_join(
            spans, only.select(*RELEASE_KEY), RELEASE_KEY, "left_semi"
        )
    return broadcast_if_small(
        spans.selectExpr(
            "*", "explode(sequence(_from div 100, _until div 100)) AS _year"
        )
    )


def with_effective_release(
    facts: DataFrame, effective_periods: DataFrame, period_column: str = "ot_per"
) -> DataFrame:
    """Add the sender's latest ``release`` as of each fact's period, using the output of ``get_effective_periods``.

    This as-of join is an equi-join on sender and year, so each fact is compared with at most a year of candidates,
    of which exactly one matches.
    """
    dated_facts = facts.withColumn("_period", period_number(period_column)).withColumn(
        "_year", expr("_period div 100")
    )
    in_span = col("_period").between(col("_from"), col("_until"))
    return skew_safe_join(
        dated_facts, effective_periods, ["sender_id", "_year"], when=in_span
    ).select(*facts.columns, "release")
