"""Streaming metrics for file arrivals in the inboxes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lag,
    length,
    lit,
    unix_micros,
    unix_seconds,
)

from dictdock.functions.names import is_valid_name
from dictdock.functions.values import utc_date
from dictdock.operators.frames import union
from dictdock.sinks.stores import UpsertTable
from dictdock.streaming.runner import upsert_streaming_totals, replay

BURST_GAP_SECONDS = 30 * 60

_ARRIVAL_COLUMNS = ["sender_id", "file_name", "arrived_at", "content"]


def count_daily_arrivals(
    packages: DataFrame, xml_files: DataFrame, dbf_files: DataFrame, output: str
) -> DataFrame:
    """Upsert file sizes and total, misnamed and empty file counts per inbox and UTC day into ``<output>/days``."""
    daily_table = UpsertTable(
        packages.sparkSession, f"{output}/days", ["kind", "arrival_day"]
    )
    totals = (
        _union_arrivals(zip=packages, xml=xml_files, dbf=dbf_files)
        .groupBy("kind", utc_date("arrived_at").alias("arrival_day"))
        .agg(
            count("*").alias("files"),
            F.sum("bytes").alias("total_bytes"),
            F.max("bytes").alias("largest_bytes"),
            count_if(~col("valid_name")).alias("misnamed"),
            count_if(col("bytes") == 0).alias("empty_files"),
        )
    )
    upsert_streaming_totals(totals, output, daily_table)
    return daily_table.read()


def stream_daily_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all three inboxes and return their daily arrival metrics."""
    inboxes = dict.fromkeys(["packages", "xml_files", "dbf_files"], _ARRIVAL_COLUMNS)
    return replay(spark, data_dir, inboxes, count_daily_arrivals, output)


def find_bursts(xml_files: DataFrame, dbf_files: DataFrame, output: str) -> DataFrame:
    """Sessionize each sender's standalone files into *bursts*, separated by gaps of more than 30 minutes.

    A session window would send all files of a high-volume sender to one task, and without a watermark it rewrites
    every session in every batch. Instead, the stream aggregates by sender and 30-minute slot. Files in one slot
    always belong to the same burst, so bursts are built by merging slots. A late file may extend or merge bursts.
    """
    slots_table = UpsertTable(
        xml_files.sparkSession, f"{output}/half_hours", ["sender_id", "slot"]
    )
    totals = (
        _union_arrivals(xml=xml_files, dbf=dbf_files)
        .groupBy(
            "sender_id",
            floor(unix_seconds("arrived_at") / BURST_GAP_SECONDS).alias("slot"),
        )
        .agg(
            F.min("arrived_at").alias("started_at"),
            F.max("arrived_at").alias("ended_at"),
            count_if(col("kind") == "xml").alias("n_xml"),
            count_if(col("kind") == "dbf").alias("n_dbf"),
            F.sum("bytes").alias("total_bytes"),
        )
    )
    upsert_streaming_totals(totals, output, slots_table)

    sender_window = Window.partitionBy("sender_id").orderBy("slot")
    gap_micros = unix_micros("started_at") - lag(unix_micros("ended_at")).over(
        sender_window
    )
    flagged_slots = slots_table.read().withColumn(
        "is_new", gap_micros > BURST_GAP_SECONDS * 1_000_000
    )
    bursts = flagged_slots.withColumn(
        "burst", count_if("is_new").over(sender_window)
    ).groupBy("sender_id", "burst")
    return bursts.agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in ("n_xml", "n_dbf", "total_bytes")),
    ).drop("burst")


def stream_delivery_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the standalone files, which have no package key, and return their upload bursts."""
    return replay(
        spark,
        data_dir,
        dict.fromkeys(["xml_files", "dbf_files"], _ARRIVAL_COLUMNS),
        find_bursts,
        output,
    )


def _union_arrivals(**inboxes: DataFrame) -> DataFrame:
    return union(
        files.select(
            lit(kind).alias("kind"),
            "sender_id",
            "arrived_at",
            is_valid_name("file_name", kind).alias("valid_name"),
            length("content").cast("bigint").alias("bytes"),
        )
        for kind, files in inboxes.items()
    )
