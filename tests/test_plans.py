"""Test the physical plan properties that performance at scale depends on."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from dictdock.catalog import reports
from dictdock.operators import skew
from dictdock.plans.packages import tariffs
from dictdock.sources import dbf_blocks, large, sizes, xml_pieces
from dictdock.sources.tables import read_table
from dictdock.workspace import get_shared_folder
from tests.naive import discover_reference_implementations
from tests.support.compare import assert_same_rows, get_executed_plan


def shuffles_content(df):
    plan_text = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return bool(re.search(r"\) Exchange\nInput [^\n]*\bcontent#", plan_text))


@pytest.fixture
def plan(spark, awkward, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    return lambda name: get_executed_plan(reports()[name](spark, awkward.folder))


@pytest.mark.parametrize(
    "name",
    [
        "dbf_scan",
        "dbf_record_count",
        "csv_text_scan",
        "cast_claim_services",
        "clean_strings",
        "file_route",
    ],
)
def test_decoding_and_casting_avoid_python_udfs_and_shuffles(plan, name):
    assert not re.search("Python|Arrow|Exchange", plan(name))


@pytest.mark.parametrize("name", ["xml_scan", "cast_xsd_types", "xml_lost_repeats"])
def test_records_are_validated_and_read_in_one_pass_without_a_shuffle(plan, name):
    assert re.findall(r"\w+EvalPython|MapInArrow|ShuffleQueryStage", plan(name)) == [
        "MapInArrow"
    ]


def test_schema_validation_runs_in_one_pass_without_a_shuffle(plan):
    plan_nodes = re.findall(
        r"\w+EvalPython|MapInArrow|ShuffleQueryStage", plan("xml_schema_validation")
    )
    assert plan_nodes == ["MapInArrow"]


@pytest.mark.parametrize("name", ["outline_unknown_xml", "xml_name_fold"])
def test_elements_are_validated_and_read_in_one_pass(plan, name):
    assert re.findall(r"\w+EvalPython|MapInArrow", plan(name)) == ["MapInArrow"]


def test_table_filter_is_applied_before_map_in_arrow(plan):
    plan_text = plan("xml_scan")
    assert "f002" in plan_text[plan_text.index("MapInArrow") :].split("Filter", 1)[1]


def test_dbf_header_is_parsed_once_when_used_in_filter(plan):
    assert plan("dbf_scan").count("declared records are missing") == 1


def test_scans_prune_columns_and_push_down_filters(plan):
    assert "content" not in plan("schema_lookup")
    assert "ReadSchema: struct<code_usl:string,sum_rub:string>" in plan(
        "approx_claim_quantiles"
    )
    assert re.search(
        r"PushedFilters: \[[^\n]*In\(path, \[csv/kdg.csv,json/kdg.json\]\)",
        plan("cast_dbf_lenient"),
    )


@pytest.mark.parametrize(
    "name",
    [
        "price_claims",
        "duplicate_claims",
        "overlapping_stays",
        "validate_claim_diagnoses",
    ],
)
def test_joins_are_equi_joins_that_need_no_broadcast(
    plan, configure, monkeypatch, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 3)
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan(name))


def test_small_aggregate_is_broadcast_to_avoid_shuffling_claim_lines(plan, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert re.findall(r"\w+Join", plan("price_claims")) == [
        "SortMergeJoin",
        "BroadcastHashJoin",
    ]


@pytest.mark.parametrize("most_broadcast", [0, 1000])
@pytest.mark.parametrize(
    "name", ["tariff_totals_by_period", "delivery_coverage", "period_stamp"]
)
def test_package_deduplication_shuffles_content_only_above_broadcast_limit(
    spark, awkward, configure, monkeypatch, name, most_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", most_broadcast or 2)
    report_df = reports()[name](spark, awkward.folder)
    assert_same_rows(report_df, discover_reference_implementations()[name](awkward))
    assert shuffles_content(report_df) == (not most_broadcast)


@pytest.mark.parametrize("name", ["delivery_coverage", "reload_dictionary_tables"])
def test_repartitioning_packages_table_preserves_results(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr(sizes, "_SMALLEST_TASK_BYTES", 1)
    assert sizes.get_target_partition_count(
        read_table(spark, awkward.folder, "packages")
    )
    assert_same_rows(
        reports()[name](spark, awkward.folder),
        discover_reference_implementations()[name](awkward),
    )


def test_reports_run_on_hadoop_only_filesystem(spark, awkward):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.landing.link./in", f"file://{awkward.folder}"
    )
    assert_same_rows(
        reports()["xml_scan"](spark, "viewfs://landing/in"),
        discover_reference_implementations()["xml_scan"](awkward),
    )


@pytest.mark.parametrize(
    "name", ["tariff_totals_by_period", "package_orphan_tariffs", "period_stamp"]
)
def test_splitting_large_packages_across_tasks_preserves_results(
    spark, awkward, monkeypatch, name
):
    package_sizes = sorted(
        len(row.content or b"")
        for row in read_table(spark, awkward.folder, "packages").collect()
    )
    monkeypatch.setattr(
        large, "LARGE_FILE_BYTES", package_sizes[len(package_sizes) // 2]
    )
    for module in (xml_pieces, dbf_blocks):
        monkeypatch.setattr(module, "PIECE_BYTES", 150)
    monkeypatch.setattr(tariffs, "materialize", lambda df: df)
    report_df = reports()[name](spark, awkward.folder)
    assert_same_rows(report_df, discover_reference_implementations()[name](awkward))
    assert shuffles_content(report_df)


@pytest.mark.parametrize("name", ["replace_packages"])
def test_loads_do_not_shuffle_file_content(spark, awkward, monkeypatch, name):
    shuffle_flags = []
    original_write = DataFrameWriter.parquet

    def spy_on_write(writer, *args):
        shuffle_flags.append(shuffles_content(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_write)
    reports()[name](spark, awkward.folder)
    assert len(shuffle_flags) > 2 and not any(shuffle_flags)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
