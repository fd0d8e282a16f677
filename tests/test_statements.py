"""Every job with a reference SQL statement returns exactly the same rows as that statement."""

import random
import re

import pytest

from batchbook.jobs import get_all_jobs
from batchbook.sources.tables import SCHEMAS
from batchbook.statements import statement_files
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    read_table,
    collect_records,
    write_tables,
)

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in statement_files()]

# Series counters are up to date in the sample data and only lag in the dirty data.
EMPTY_ON_SAMPLE = {"lagging_series_counters"}

# Restart jobs rerun imports that are already tested separately on dirty data.
DIRTY_DATA_JOBS = [name for name in JOBS_WITH_SQL if not name.endswith("_restart")]

NON_NULL_COLUMNS = {
    "import_batches": "batch_id import_type status submitted_at submitted_by",
    "import_files": "batch_id file_name content",
    "journal_lines": "batch_id",
    "order_sheets": "batch_id row_no",
    "order_cells": "cell_id batch_id row_no",
    "sales_orders": "name company customer currency is_updated",
    "ledger_entries": "entry_id voucher_no line_idx company posting_date fiscal_year is_opening"
    " is_cancelled creation account debit credit",
    "products": "name",
    "product_prices": "price_id item_code price_list modified",
    "child_rows": "child_id parent parenttype parentfield",
    "party_records": "doctype name",
    "setup_records": "doctype name",
}


def mark_slow_except(always_run: set[str], names) -> list:
    return [
        pytest.param(name, marks=() if name in always_run else pytest.mark.slow)
        for name in names
    ]


@pytest.fixture(scope="module")
def rough_dir(spark, sample_dir, tmp_path_factory):
    """Write the sample tables with injected duplicates, and nulls and malformed strings at every nesting level."""
    rng = random.Random(7)

    def corrupt(value, rate):
        if rng.random() < rate:
            malformed_strings = ["", "None", f"{value} ", f"{value}\n", f"😀{value}"]
            return (
                rng.choice([None, None, *malformed_strings])
                if isinstance(value, str)
                else None
            )
        if isinstance(value, list):
            return [corrupt(element, rate) for element in value]
        if isinstance(value, dict):
            return {name: corrupt(field, rate) for name, field in value.items()}
        return value

    corruption_rates = {
        "journal_lines": 0.0005,
        "order_cells": 0.002,
        "order_sheets": 0.002,
    }
    tables = {}
    for table in SCHEMAS:
        non_null_columns, rate = NON_NULL_COLUMNS[table].split(), corruption_rates.get(
            table, 0.02
        )
        tables[table] = [
            {
                name: value if name in non_null_columns else corrupt(value, rate)
                for name, value in row.items()
            }
            for row in read_table(sample_dir, table)
        ]
    for table in ("journal_lines", "party_records"):
        tables[table] += rng.sample(tables[table], 20)
    return write_tables(tmp_path_factory.mktemp("rough"), **tables)


@pytest.mark.slow
@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_sql_returns_same_rows_with_large_input_settings(
    spark, rough_dir, request, name
):
    expected = collect_records(JOBS[name](spark, rough_dir))
    assert expected
    request.getfixturevalue("as_if_large")
    assert_same_rows(JOBS[name](spark, rough_dir), expected)
