"""Dictionary history reports built from the stored manifests.

Rows are first aggregated to one per dictionary and release, so a window partition holds at most one sender's releases.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    lag,
    lit,
    median,
    when,
    xxhash64,
)

from dictdock.functions.periods import release_label, stamp
from dictdock.operators.releases import with_release
from dictdock.sources.tables import read_table

MIN_RELEASES_FOR_OUTLIERS = 4
OUTLIER_FACTOR = 2

_DICTIONARY_KEY = ["sender_id", "basename"]
_DICTIONARY_VERSION_KEY = [*_DICTIONARY_KEY, "nsi_ot_per", "nsi_number"]


def unchanged_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each dictionary release as ``first``, ``unchanged``, ``changed`` or ``reverted`` using checksums.

    ``same_since`` is the release in which the content last changed, which lets callers skip redundant reloads.
    """
    checksums = (
        read_table(spark, data_dir, "manifest_store")
        .select(*_DICTIONARY_VERSION_KEY, "sha256")
        .distinct()
    )
    # Compute a 128-bit digest of the set of checksums without collecting the set.
    digest_parts = (bit_xor(xxhash64(lit(seed), "sha256")) for seed in range(2))
    versions = _with_release(
        checksums.groupBy(*_DICTIONARY_VERSION_KEY).agg(
            array(*digest_parts).alias("content")
        )
    )

    release_window = Window.partitionBy(*_DICTIONARY_KEY).orderBy("release")
    previous_digest = lag("content").over(release_window)
    first_seen = F.min("release").over(Window.partitionBy(*_DICTIONARY_KEY, "content"))
    state = (
        when(previous_digest.isNull(), "first")
        .when(previous_digest == col("content"), "unchanged")
        .when(first_seen < col("release"), "reverted")
        .otherwise("changed")
    )
    last_changed = F.max(when(col("state") != "unchanged", col("release"))).over(
        release_window
    )
    return versions.withColumn("state", state).select(
        *_DICTIONARY_VERSION_KEY,
        "state",
        release_label(last_changed).alias("same_since")
    )


def record_count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find releases in which a dictionary has less than half or more than twice its median record count.

    Such outliers suggest a truncated or duplicated export.
    """
    valid_counts = read_table(spark, data_dir, "manifest_store").where(
        "records_read >= 0"
    )
    record_counts = _with_release(
        valid_counts.groupBy(*_DICTIONARY_VERSION_KEY).agg(
            F.max("records_read").alias("records")
        )
    )
    dictionary_window = Window.partitionBy(*_DICTIONARY_KEY)
    median_records = median("records").over(dictionary_window)
    release_count = count("*").over(dictionary_window)
    with_stats = record_counts.withColumns(
        {"usual": median_records, "sizes": release_count}
    )
    direction = when(col("records") < col("usual") / OUTLIER_FACTOR, "low").when(
        col("records") > col("usual") * OUTLIER_FACTOR, "high"
    )
    eligible = with_stats.where(col("sizes") >= MIN_RELEASES_FOR_OUTLIERS)
    return eligible.select(
        *_DICTIONARY_VERSION_KEY, "records", "usual", direction.alias("direction")
    ).dropna(subset="direction")


def _with_release(df: DataFrame) -> DataFrame:
    return with_release(df.withColumns(stamp()))
