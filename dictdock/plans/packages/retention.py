"""Dictionary store compaction and reporting of obsolete data left by earlier loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, substring_index

from dictdock.sinks.dictionary_store import DictionaryStore
from dictdock.sources.folders import list_files
from dictdock.storage import qualify_path


def compact_store(spark: SparkSession, store: str) -> DataFrame:
    """Compact a store's live records and list the obsolete folders left by replaced packages and interrupted loads.

    Each ``folder`` is reported with the ``files`` and ``bytes`` that deleting it would free. Readers see the same
    tables before and after, and later loads are unaffected. An interrupted run loses no data and is safe to retry.
    Loads must not run concurrently with compaction. Deleting the folders is left to the site's retention policy,
    since in-flight queries may still read them.
    """
    uri = qualify_path(spark, store)
    records = DictionaryStore(spark, store).records
    records.compact()
    folder = concat(lit(f"{uri}/"), substring_index("path", "/", 2))
    obsolete_files = (
        list_files(spark, uri)
        .withColumn("folder", folder)
        .where(col("folder").isin(records.retired_folders()))
    )
    return obsolete_files.groupBy("folder").agg(
        count("*").alias("files"), F.sum("size").alias("bytes")
    )
