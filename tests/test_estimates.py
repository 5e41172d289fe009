"""Compare approximate aggregates with exact results and evaluate models on held-out data."""

import math
import re
from statistics import fmean, median

import pytest
from pyspark.ml import PipelineModel

from dictdock.models import claim_costs, file_classifier
from dictdock.models.peer_groups import provider_peer_groups
from dictdock.plans.claims.costs import approx_claim_quantiles
from dictdock.plans.claims.patients import approx_patients_served
from dictdock.plans.files.dbf_records import approx_field_cardinality
from dictdock.sinks.stores import LoadTable
from tests.naive.formats import LandingData, filter_convertible
from tests.naive.values import group, strip, to_decimal, to_identifier
from tests.support.builders import at, flat_xml, write_landing
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def large(data_root):
    return LandingData(data_root / "sf0.1")


@pytest.fixture(params=["awkward", "large"])
def data(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_field_cardinality(spark, data):
    values_by_field = {}
    for file in filter_convertible(data.dbf_files):
        for name in {name.upper() for name in file.header if file.count}:
            values_by_field.setdefault((file.table, name), []).extend(
                filter(None, map(strip, file.dbf.column(name)))
            )
    result = {
        row[:2]: row[2:]
        for row in collect_rows(approx_field_cardinality(spark, data.folder))
    }
    assert result == {
        key: (len(values), approx_count(len(set(values))))
        for key, values in values_by_field.items()
    }


def test_claim_quantiles(spark, data):
    charges = (
        (strip(line.code_usl), to_decimal(line.sum_rub, 10, 2))
        for line in data.rows("claim_services")
    )
    by_service = group(
        sorted(pair for pair in charges if pair[0] and pair[1] is not None),
        lambda pair: pair[0],
    )
    result = collect_rows(approx_claim_quantiles(spark, data.folder))
    assert sorted(row[:2] for row in result) == [
        (service, len(pairs)) for service, pairs in by_service.items()
    ]
    for service, n, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, (_, amount) in enumerate(by_service[service], 1)
                if amount == estimate
            ]
            assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)


def test_patients_served(spark, data):
    rows = [
        row
        for row in data.rows("claim_patients")
        if re.fullmatch(r"(0[1-9]|1[012])\d\d", row.ot_per or "")
    ]
    monthly_rows = group(
        (row for row in rows if to_identifier(row.enp)),
        lambda row: (row.sender_id, row.ot_per),
    )
    policies = {
        key: {to_identifier(row.enp) for row in rows}
        for key, rows in monthly_rows.items()
    }

    def get_trailing_year_policies(sender, period):
        month_indices = (
            int(period[2:]) * 12 + int(period[:2]) - 1 - offset for offset in range(12)
        )
        return set().union(
            *(
                policies.get((sender, f"{n % 12 + 1:02}{n // 12:02}"), ())
                for n in month_indices
            )
        )

    result = {
        row[:2]: row[2:]
        for row in collect_rows(approx_patients_served(spark, data.folder))
    }
    assert result == {
        key: (
            len(monthly_rows[key]),
            approx_count(len(policies[key])),
            approx_count(len(get_trailing_year_policies(*key))),
        )
        for key in monthly_rows
    }


def test_file_classifier_accuracy_on_held_out_files(spark, large):
    result = file_classifier.classify_misnamed_files(spark, large.folder).collect()
    held_out = [
        f
        for f in large.xml_files
        if f.root and not (f.table and f.arrived_at < file_classifier.TRAINED_UNTIL)
    ]
    expected = [
        (file.file_id, "test" if file.table else "misnamed", file.table)
        for file in held_out
    ]
    assert sorted(row[:3] for row in result) == sorted(expected)
    assert (
        fmean(
            row.predicted_table == row.named_table
            for row in result
            if row.role == "test"
        )
        >= 0.9
    )
    assert all(0 <= row.confidence <= 1 for row in result)
    assert_same_rows(
        file_classifier.classify_misnamed_files(spark, large.folder), result
    )


def test_saved_classifier_ignores_labels_after_training_cutoff(spark, table, tmp_path):
    xml_a = flat_xml({"a": 1})
    xml_b = flat_xml({"b": 1})
    files = [
        (1, 1, "AAAA0124.xml", at(year=2024), xml_a),
        (2, 1, "BBBB0124.xml", at(year=2024), xml_b),
    ]
    files += [(i, 1, "BBBB0125.xml", at(), xml_a) for i in range(3, 9)] + [
        (9, 1, "cut.xml", at(), xml_a[:-1])
    ]
    landing = write_landing(tmp_path / "in", xml_files=files)
    model_path = str(tmp_path / "model")
    result_df = file_classifier.classify_misnamed_files(spark, landing, model_path)
    assert_same_rows(result_df.select("predicted_table"), [["aaaa"]] * 6)
    features_df = file_classifier.extract_path_features(
        table("xml_files", [(1, 1, "x.xml", at(), xml_b.upper())])
    )
    assert (
        file_classifier.predict(PipelineModel.load(model_path), features_df)
        .first()
        .predicted_table
        == "bbbb"
    )
    untrained_df = file_classifier.classify_misnamed_files(
        spark, landing, trained_until=at(year=2000)
    )
    assert_same_rows(
        untrained_df.select("predicted_table", "confidence"), [(None, None)] * 8
    )


@pytest.mark.parametrize("size", ["sample", "large"])
def test_cost_model_beats_median_baseline_on_held_out_lines(spark, request, size):
    data = request.getfixturevalue(size)
    lines = [
        (line, amount)
        for line in data.rows("claim_services")
        if (amount := to_decimal(line.sum_rub, 10, 2) or 0) > 0
    ]
    baseline = median(
        amount
        for line, amount in lines
        if line.received_at < claim_costs.TRAINING_CUTOFF
    )
    held_out = {
        line.line_id: amount
        for line, amount in lines
        if line.received_at >= claim_costs.TRAINING_CUTOFF
    }
    result = claim_costs.claim_cost_model(spark, data.folder).collect()
    assert sorted(row[:2] for row in result) == sorted(held_out.items())
    median_abs_error = median(abs(row.predicted - float(row.amount)) for row in result)
    assert (
        median_abs_error
        <= median(abs(amount - baseline) for amount in held_out.values()) / 2
    )
    assert_same_rows(claim_costs.claim_cost_model(spark, data.folder), result)


def test_saved_cost_model_falls_back_for_invalid_and_unseen_inputs(
    spark, table, tmp_path
):
    def make_line(line_id, provider, service, setting, quantity, amount, year=2024):
        inputs = {
            "code_lpu": provider,
            "code_usl": service,
            "usl_ok": setting,
            "kol_usl": quantity,
            "sum_rub": amount,
        }
        return {
            "line_id": line_id,
            "sender_id": 1,
            "received_at": at(year=year),
        } | inputs

    training_lines = [
        make_line(1, "A", "S", "1", "2", "20"),
        make_line(2, "B", "S", "1", "", "40"),
        make_line(3, "A", "T", "2", "0", "900"),
    ]
    landing = write_landing(
        tmp_path / "in",
        claim_services=[
            *training_lines,
            make_line(4, "A", "S", "1", "1", "5000", 2026),
        ],
    )
    claim_costs.claim_cost_model(spark, landing, str(tmp_path / "model"))
    scoring_lines = [
        make_line(1, " A", "S", "", "3", ""),
        make_line(2, "Z", "S", "", "x", ""),
        make_line(3, "A", "U", "2", "-1", ""),
    ]
    lines_df = table(
        "claim_services", [*scoring_lines, make_line(4, None, None, None, None, None)]
    )
    predictions_df = claim_costs.predict(
        LoadTable(spark, tmp_path / "model").read(), lines_df
    ).orderBy("line_id")
    assert [row.predicted for row in predictions_df.collect()] == pytest.approx(
        [30, 20, 900, 40], rel=1e-3
    )
    untrained_df = claim_costs.claim_cost_model(
        spark, landing, trained_until=at(year=2000)
    )
    assert_same_rows(untrained_df.select("predicted"), [[None]] * 4)


@pytest.mark.parametrize("size", ["sample", "large"])
def test_peer_groups_are_compact_and_deterministic(spark, request, size):
    data = request.getfixturevalue(size)
    valid_lines = (
        line
        for line in data.rows("claim_services")
        if strip(line.code_lpu) and strip(line.usl_ok) in set("1234")
    )
    by_provider = group(
        valid_lines, lambda line: (line.sender_id, strip(line.code_lpu))
    )
    settings = {
        key: [strip(line.usl_ok) for line in lines]
        for key, lines in by_provider.items()
        if len(lines) >= 10
    }
    result_df = provider_peer_groups(spark, data.folder)
    expected = [
        (*key, len(codes), [codes.count(s) / len(codes) for s in "1234"])
        for key, codes in settings.items()
    ]
    assert_same_rows(result_df.drop("peer_group"), expected)

    def compute_centroid(members):
        return [fmean(shares) for shares in zip(*(row.mix for row in members))]

    rows = result_df.collect()
    centroids = {
        group_id: compute_centroid(members)
        for group_id, members in group(rows, lambda row: row.peer_group).items()
    }
    global_centroid = compute_centroid(rows)
    assert sorted(centroids) == [0, 1, 2, 3]
    assert (
        fmean(
            min(centroids, key=lambda n: math.dist(row.mix, centroids[n]))
            == row.peer_group
            for row in rows
        )
        >= 0.95
    )
    within_cluster_sse = sum(
        math.dist(row.mix, centroids[row.peer_group]) ** 2 for row in rows
    )
    assert (
        within_cluster_sse
        <= sum(math.dist(row.mix, global_centroid) ** 2 for row in rows) / 2
    )
    assert_same_rows(provider_peer_groups(spark, data.folder), rows)


def test_peer_groups_with_fewer_distinct_vectors_than_clusters(spark, tmp_path):
    provider_settings = (
        [("A", "1")] * 10
        + [("B ", " 1")] * 12
        + [("C", "4")] * 10
        + [("D", "2")] * 9
        + [("", "3"), ("D", "5")] * 10
    )
    lines = [
        {"line_id": i, "sender_id": 1, "code_lpu": code, "usl_ok": setting}
        for i, (code, setting) in enumerate(provider_settings)
    ]
    groups_df = provider_peer_groups(
        spark, write_landing(tmp_path, claim_services=lines)
    )
    assert_same_rows(
        groups_df.select("code_lpu", "peer_group"), [("A", 1), ("B", 1), ("C", 0)]
    )
