"""Tests that Arrow batches in Python workers stay within a few MiB, regardless of the number of files per task."""

import pytest

from dictdock.operators import deliveries, screening
from dictdock.plans.files.xml_content import dictionary_record_changes
from dictdock.plans.packages.reload import period_stamp
from dictdock.sources.expand import limit_arrow_batch_size
from dictdock.sources.tables import read_table
from dictdock.sources.xsd import read_schemas
from dictdock.streaming.dictionaries import incremental_ingest
from tests.support.builders import at, write_large_landing
from tests.support.compare import assert_same_rows
from tests.support.watching import track_batch_sizes

NUM_SENDERS = 200
MAX_BATCH_BYTES = 3 << 20


@pytest.fixture(scope="module")
def bulky(tmp_path_factory):
    return write_large_landing(tmp_path_factory.mktemp("bulky"), NUM_SENDERS)


@pytest.fixture
def largest_batch(spark, monkeypatch, tmp_path):
    return track_batch_sizes(spark, monkeypatch, tmp_path / "batches")


@pytest.mark.parametrize(
    ("own", "used"),
    [("64k", "64k"), ("1MB", "1MB"), ("3m", "2097152"), ("1G", "2097152")],
)
def test_session_batch_size_limit_is_never_increased(spark, configure, own, used):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure({config_key: own})
    limit_arrow_batch_size(spark.range(1))
    assert spark.conf.get(config_key) == used


def test_zip_directory_reads_limit_batch_size(spark, bulky, largest_batch):
    assert (
        deliveries.accepted(read_table(spark, bulky, "packages")).count() == NUM_SENDERS
    )
    assert largest_batch() < MAX_BATCH_BYTES


def test_streaming_session_limits_batch_size(spark, bulky, largest_batch):
    assert_same_rows(
        incremental_ingest(spark, bulky),
        [(i, "25", "01", "1", "v002", i, 1) for i in range(NUM_SENDERS)],
    )
    assert largest_batch() < MAX_BATCH_BYTES


def test_deferred_record_reads_limit_batch_size(spark, bulky, largest_batch):
    records_df = period_stamp(spark, bulky).selectExpr(
        "delivery_id", "length(cells[0])", "ot_per_y"
    )
    assert_same_rows(records_df, [(i, 100_000, "25") for i in range(NUM_SENDERS)])
    assert largest_batch() < MAX_BATCH_BYTES


def test_standalone_file_comparison_limits_batch_size(spark, bulky, largest_batch):
    assert_same_rows(
        dictionary_record_changes(spark, bulky),
        [(i, "v002", None, 0, 1, 0) for i in range(NUM_SENDERS)],
    )
    assert largest_batch() < MAX_BATCH_BYTES


def test_standalone_file_screening_limits_batch_size(spark, bulky, largest_batch):
    screened_df = screening.screen_xml(
        read_table(spark, bulky, "xml_files"), read_schemas(spark, bulky)
    )
    assert_same_rows(
        screened_df.select("file_id", "status", "records"),
        [(i, "ok", 1) for i in range(NUM_SENDERS)],
    )
    assert largest_batch() < MAX_BATCH_BYTES
