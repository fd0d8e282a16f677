"""Tests for repairing rejected batches. All data errors are synthetic."""

import pytest

from batchbook.plans.batches.repair import rejected_batch_repair
from batchbook.sources.books import open_snapshot
from tests.company import (
    JOURNAL_HEADER,
    MASTER_DATA,
    journal,
    journal_job,
    line,
    order_job,
    sheet,
    sheet_row,
)
from tests.support import connect_duckdb, collect_records, values, write_tables

# Each case is (injected errors, expected fixes, rules expected to still fail after repair).
JOURNAL_CASES = {
    "slips": ({1: {"party": " rosaled", "party_type": "customer"}}, "respell", ""),
    "doubled line": ({3: line(3, "C2", 50)}, "drop_repeated_line", ""),
    "copy that the totals count": (
        {0: {"debit": 50}, 3: line(3, "C2", 50)},
        "renumber_line",
        "",
    ),
    "no line number": ({1: {"name": None}}, "renumber_line", ""),
    "reversed line": ({1: line(3, "C2", 0, 50)}, "swap_sides", ""),
    "empty line": ({3: line(5, "C1")}, "drop_empty_line", ""),
    "one wrong total": ({0: {"total_credit": 510}}, "restate_total", ""),
    "header twice": ({1: JOURNAL_HEADER}, "clear_repeated_header", ""),
    "one fault behind another": (
        {0: {"company": None, "series": "JV"}},
        "restore_company,restore_series",
        "",
    ),
    "another number isn't a slip": ({1: {"party": "C3"}}, "", "customer"),
    "lines may be missing": (
        {0: {"total_debit": 160, "total_credit": 160}},
        "",
        "control_total",
    ),
    "only partly repairable": (
        {0: {"series": None, "posting_date": "2023-01-01"}},
        "restore_series",
        "fiscal_year",
    ),
}
SHEET_CASES = {
    "case and slips": ({2: {"currency": "usd", "category": "Flowrs"}}, "respell", ""),
    "warehouse for store": ({2: {"store": "Main - AC"}}, "shorten_store", ""),
    "blank store": ({2: {"store": ""}}, "fill_from_other_rows", ""),
    "number formats": (
        {6: sheet_row("A", {"2025-20": "1,5"}, price=" 2,25", discount="10%")},
        "reformat_number",
        "",
    ),
    "labels": (
        {6: sheet_row("A", {"2026-9": "2", "Total": "2"})},
        "drop_total_column,pad_week",
        "",
    ),
    "doubled row": (
        dict.fromkeys((6, 7), sheet_row("A", {"2025-20": "1"})),
        "drop_repeated_row",
        "",
    ),
    "thousands or decimals": (
        {6: sheet_row("A", {"2025-20": "1,000"})},
        "",
        "bad_quantity",
    ),
    "another dock": ({3: {"shipping_address": "Dock 9"}}, "", "address"),
    "another company's warehouse": ({2: {"store": "Main - OT"}}, "", "store"),
}
CASES = JOURNAL_CASES | SHEET_CASES
BATCH_IDS = {name: batch_id for batch_id, name in enumerate(CASES, 1)}
VALID_BATCH_ID = 99


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    jobs = [
        (journal_job if name in JOURNAL_CASES else order_job)(BATCH_IDS[name])
        for name in CASES
    ]
    lines = [
        row
        for name in JOURNAL_CASES
        for row in journal(BATCH_IDS[name], CASES[name][0])
    ]
    return write_tables(
        tmp_path_factory.mktemp("faulty"),
        import_batches=[*jobs, journal_job(VALID_BATCH_ID)],
        journal_lines=[*lines, *journal(VALID_BATCH_ID)],
        order_sheets=[
            row
            for name in SHEET_CASES
            for row in sheet(BATCH_IDS[name], CASES[name][0])
        ],
        **MASTER_DATA,
    )


@pytest.fixture(scope="module")
def outcomes(spark, data_dir):
    rows = collect_records(rejected_batch_repair(spark, data_dir, f"{data_dir}/books"))
    return {row["batch_id"]: row for row in rows}


@pytest.fixture(scope="module")
def books(spark, data_dir, outcomes):
    return open_snapshot(spark, f"{data_dir}/books")


@pytest.mark.parametrize("name", CASES)
def test_repair_produces_expected_outcome(outcomes, name):
    outcome, (_, expected_fixes, remaining_violations) = (
        outcomes[BATCH_IDS[name]],
        CASES[name],
    )
    assert (outcome["fixes"], outcome["rules_after"]) == (
        expected_fixes,
        remaining_violations,
    )
    assert outcome["outcome"] == (
        "needs_person" if remaining_violations else "repaired"
    )


def test_repairs_only_rejected_batches_in_as_many_passes_as_needed(outcomes):
    assert outcomes.keys() == set(BATCH_IDS.values())
    assert outcomes[BATCH_IDS["one fault behind another"]]["n_passes"] == 2


def test_audit_log_records_every_edit(books):
    edits_df = books.read("journal_lines_edits").where(
        f"batch_id = {BATCH_IDS['slips']}"
    )
    assert values(edits_df, "name", "field", "old_value", "new_value") == [
        (3, "party", " rosaled", "Rosaleda"),
        (3, "party_type", "customer", "Customer"),
    ]
