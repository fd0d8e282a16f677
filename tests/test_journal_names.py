"""Name validation on journal lines aggregates only the amounts that a rule depends on."""

from batchbook.operators.journal_checks import find_name_violations
from batchbook.sources.masters import Masters
from batchbook.sources.tables import Tables
from tests.company import MASTER_DATA, journal, journal_job
from tests.support import find_plan_nodes, values, write_tables


def test_party_validation_prunes_amount_columns(spark, tmp_path, as_if_large):
    invalid_values = {
        0: {"party": "C9"},
        1: {"party_type": "Guest", "account": None},
        2: {"debit": 151},
    }
    lines = [*journal(1, invalid_values), *journal(2), *journal(3, invalid_values)]
    staged = {
        "import_batches": [journal_job(1), journal_job(2)],
        "journal_lines": lines,
    }
    tables = Tables(spark, write_tables(tmp_path, **staged, **MASTER_DATA))
    violations_df = find_name_violations(
        tables.import_batches, tables.journal_lines, Masters(tables)
    )
    assert values(violations_df, *violations_df.columns) == [
        (1, "account", None, 1),
        (1, "account_side", "Payable - AC", 1),
        (1, "customer", "C9", 1),
        (1, "party_type", "Guest", 1),
    ]
    scanned_columns = [
        set(scan.schema().names())
        for scan in find_plan_nodes(violations_df, "Scan parquet")
    ]
    assert [names for names in scanned_columns if "party" in names] == [
        {"batch_id", "party_type", "party"}
    ]
