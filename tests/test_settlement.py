"""Check claim settlement against each validation's reference SQL, run on the lines of the latest submissions."""

from collections import defaultdict

import pyarrow.parquet as pq

from dictdock.catalog import load_reference_sql
from dictdock.plans.claims.settlement import settle_claims
from dictdock.sinks.stores import LoadTable
from tests.naive.values import strip
from tests.support.builders import write_landing
from tests.support.compare import assert_same_rows, run_duckdb_sql

OUTCOMES = ["duplicate", "invalid", "mispriced", "accepted"]


def report(name, folder):
    return run_duckdb_sql(load_reference_sql()[name], folder).to_pylist()


def test_each_current_line_is_settled_once_by_first_failed_check(
    spark, landing, tmp_path
):
    def get_submission_key(row):
        return row["sender_id"], row["batch_name"], row["batch_id"]

    table_names = [
        "claim_services",
        "claim_patients",
        "tariffs",
        "code_lists",
        "diagnoses",
    ]
    tables = {
        name: pq.read_table(f"{landing.folder}/{name}.parquet").to_pylist()
        for name in table_names
    }
    latest_keys = set(
        map(get_submission_key, report("replace_claim_batches", landing.folder))
    )
    lines = [
        line
        for line in tables["claim_services"]
        if get_submission_key(line) in latest_keys
    ]
    latest_landing = write_landing(
        tmp_path / "survivors", **tables | {"claim_services": lines}
    )

    priced = {row["line_id"]: row for row in report("price_claims", latest_landing)}
    outcomes = {
        key: "accepted" if row["verdict"] in ("match", "under") else "mispriced"
        for key, row in priced.items()
    }
    checks = {
        "validate_claim_codes": "invalid",
        "validate_claim_diagnoses": "invalid",
        "duplicate_claims": "duplicate",
    }
    for name, outcome in checks.items():
        outcomes |= {row["line_id"]: outcome for row in report(name, latest_landing)}
    groups = defaultdict(list)
    for line in lines:
        group_key = line["sender_id"], *(
            strip(line[name] or "") for name in ("ot_per", "code_lpu", "msk_ot")
        )
        groups[group_key].append(
            (outcomes[line["line_id"]], priced[line["line_id"]]["amount"] or 0)
        )

    def compute_totals(rows):
        billed = sum(amount for _, amount in rows)
        payable = sum(amount for kind, amount in rows if kind == "accepted")
        return (
            len(rows),
            *map([kind for kind, _ in rows].count, OUTCOMES),
            billed,
            payable,
            billed - payable,
        )

    totals = settle_claims(spark, landing.folder, str(tmp_path / "out"))
    assert totals.columns[4:] == [
        "n_lines",
        *(f"n_{outcome}" for outcome in OUTCOMES),
        "billed",
        "payable",
        "held",
    ]
    assert [dtype for _, dtype in totals.dtypes[4:]] == ["bigint"] * 5 + [
        "decimal(20,2)"
    ] * 3
    assert_same_rows(
        totals,
        [(*group_key, *compute_totals(rows)) for group_key, rows in groups.items()],
    )
    accepted_df, held_df = (
        LoadTable(spark, tmp_path / "out" / name).read()
        for name in ("accepted", "held")
    )
    written_df = held_df.select("line_id", "outcome").union(
        accepted_df.selectExpr("line_id", "'accepted'")
    )
    assert_same_rows(written_df, outcomes.items())
