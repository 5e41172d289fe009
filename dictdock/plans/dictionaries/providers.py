"""Provider dictionary jobs: cleaning, current snapshot, master table across releases and near-duplicate detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    least,
    length,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
)

from dictdock.functions.periods import RELEASE_COLUMNS, release_label
from dictdock.functions.text import non_blank, normalize_name
from dictdock.operators.casting import clean_text_columns
from dictdock.operators.frames import split_at_median
from dictdock.operators.releases import RELEASE_KEY, filter_latest_release, with_release
from dictdock.operators.similarity import find_similar_pairs
from dictdock.operators.skew import skew_safe_join, repartition_for_parallelism
from dictdock.sinks.stores import ReplaceTable, publish
from dictdock.sources.tables import read_for_parsing, read_table
from dictdock.workspace import materialize, resolve_output_folder

MIN_COMPARED_NAME_LENGTH = 8
MASTER_DETAIL_COLUMNS = ["name_lpu", "adres", "level_s"]

_CODES_PER_BLOCK = 300
_PROVIDER_KEY = ["sender_id", "code_lpu"]


def clean_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line breaks and collapse whitespace in every string column of the provider dictionary."""
    return clean_text_columns(read_for_parsing(spark, data_dir, "providers"))


def current_providers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the distinct rows of each sender's latest release, overwriting the previous table."""
    providers = read_table(spark, data_dir, "providers")
    detail_columns = [
        name
        for name in providers.columns
        if name not in ("sender_id", *RELEASE_COLUMNS)
    ]
    latest_providers = filter_latest_release(providers).select(
        "sender_id", release_label("release").alias("release_label"), *detail_columns
    )
    return publish(
        latest_providers.distinct(),
        resolve_output_folder(spark, "current-providers", output),
    )


class ProviderMaster:
    """Master table of providers from all releases, with each provider's latest details and active flag.

    Merges are idempotent and order-independent because the store tracks each sender's merged releases.
    The size of that list is bounded by the fixed width of the release identifier.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = ReplaceTable(spark, path, ["sender_id"])

    def merge(self, providers: DataFrame) -> None:
        """Upsert providers from complete releases and mark withdrawn providers as inactive."""
        listings = materialize(self._new_listings(providers))
        releases = listings.select(*RELEASE_KEY)
        history_columns = {
            "first_release": col("release"),
            "last_release": col("release"),
            "releases": lit(1),
        }
        entries = (
            listings.dropna(subset="code_lpu")
            .withColumns(history_columns)
            .drop("release")
        )
        if self.table.versions.exists():
            senders = listings.select("sender_id").distinct()
            releases = releases.unionByName(
                skew_safe_join(
                    self._merged_releases(), senders, ["sender_id"], "left_semi"
                )
            )
            entries = entries.unionByName(
                skew_safe_join(
                    self.table.read(), senders, ["sender_id"], "left_semi"
                ).drop("active")
            )

        versions = materialize(
            releases.groupBy("sender_id").agg(collect_set("release").alias("merged"))
        )
        master = entries.groupBy(*_PROVIDER_KEY).agg(
            max_by("details", "last_release").alias("details"),
            F.min("first_release").alias("first_release"),
            F.max("last_release").alias("last_release"),
            F.sum("releases").alias("releases"),
        )
        latest_releases = versions.selectExpr(
            "sender_id", "array_max(merged) AS last_release", "true AS active"
        )
        self.table.replace(
            skew_safe_join(
                master, latest_releases, ["sender_id", "last_release"]
            ).fillna(False, "active"),
            versions,
        )

    def read(self) -> DataFrame:
        """Return one row per sender and provider code."""
        labels = (
            release_label(name).alias(name)
            for name in ("first_release", "last_release")
        )
        return self.table.read().select(
            *_PROVIDER_KEY, "details.*", *labels, "releases", "active"
        )

    def _new_listings(self, providers: DataFrame) -> DataFrame:
        """Return one row per unmerged release and code. Blank codes are kept as null so their release is recorded."""
        incoming = with_release(providers).withColumn("code_lpu", non_blank("code_lpu"))
        if self.table.versions.exists():
            incoming = skew_safe_join(
                incoming, self._merged_releases(), RELEASE_KEY, "left_anti"
            )
        return incoming.groupBy(*RELEASE_KEY, "code_lpu").agg(
            F.max(struct(*MASTER_DETAIL_COLUMNS)).alias("details")
        )

    def _merged_releases(self) -> DataFrame:
        return self.table.versions.read().select(
            "sender_id", explode("merged").alias("release")
        )


def merge_provider_master(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge releases into the master table in two loads, split at the median year, and return the table."""
    master = ProviderMaster(
        spark, resolve_output_folder(spark, "provider-master", output)
    )
    for releases in split_at_median(
        read_table(spark, data_dir, "providers"), col("ot_per_y").try_cast("int")
    ):
        master.merge(releases)
    return master.read()


def similar_provider_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of a sender's current provider codes whose normalized alphanumeric names are within edit distance 2."""
    latest_providers = filter_latest_release(
        read_for_parsing(spark, data_dir, "providers")
    )
    normalized = latest_providers.select(
        "sender_id",
        non_blank("code_lpu").alias("code"),
        normalize_name("name_lpu").alias("text"),
    )
    names = materialize(
        normalized.dropna().where(length("text") >= MIN_COMPARED_NAME_LENGTH).distinct()
    )

    # Match each distinct name once, regardless of how many codes share it, then expand only the matches to codes.
    name_counts = names.groupBy("sender_id", "text").count()
    exact_matches = name_counts.where("count > 1").selectExpr(
        "sender_id", "text AS text_a", "text AS text_b", "0 AS distance"
    )
    matches = find_similar_pairs(names, ["sender_id"]).unionByName(exact_matches)

    # Split the codes of very common names into blocks to spread pair generation across tasks and avoid skew.
    block_id = pmod(F.hash("code"), ceil(col("count") / _CODES_PER_BLOCK))
    blocks = skew_safe_join(names, name_counts, ["sender_id", "text"]).groupBy(
        "sender_id", "text", block_id
    )
    blocks = blocks.agg(sort_array(collect_list("code")).alias("codes"))
    for side in "ab":
        codes = blocks.selectExpr(
            "sender_id", f"text AS text_{side}", f"codes AS {side}"
        )
        matches = skew_safe_join(matches, codes, ["sender_id", f"text_{side}"], "inner")
    pairs = (
        repartition_for_parallelism(matches)
        .withColumn("a", explode("a"))
        .withColumn("b", explode("b"))
        .where("a != b")
    )
    by_pair = pairs.groupBy(
        "sender_id", least("a", "b").alias("code_a"), greatest("a", "b").alias("code_b")
    )
    return by_pair.agg(F.min("distance").alias("distance"))
