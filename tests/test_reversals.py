"""Tests for reversing duplicate journal postings, using a small synthetic ledger."""

from datetime import date, datetime

from batchbook.plans.ledger.balances import ledger_monthly_balances
from batchbook.plans.ledger.reversals import REVERSALS, double_posting_reversal
from batchbook.sources.books import open_snapshot
from tests.company import MASTER_DATA, ledger
from tests.support import values, write_tables


def voucher(
    voucher_no: str, posting_date: str, *amounts: int, **overrides
) -> list[dict]:
    defaults = {"posting_date": posting_date, "creation": posting_date, "party": None}
    return [
        {
            "voucher_no": voucher_no,
            "line_idx": 2 * i,
            "account": str(amount),
            **defaults,
            **overrides,
        }
        | {"debit": max(amount, 0), "credit": max(-amount, 0)}
        for i, amount in enumerate(amounts, 1)
    ]


ORIGINAL_POSTINGS = [
    *voucher("first", "2024-01-05", 5, 5, -10),
    *voucher("other book", "2024-01-06", 5, 5, -10, finance_book=None),
    # The series counter is behind, so a reversal's number collides with this voucher's.
    *voucher("ACC-JV-2025-00043", "2024-01-07", 5, -10),
    *voucher("cancelled", "2023-01-01", 5, 5, -10, is_cancelled=True),
]
DUPLICATE_POSTINGS = voucher("again", "2024-03-01", -10, 5, 5) + voucher(
    "same day", "2024-01-05", 5, -10, 5
)


def test_duplicate_postings_are_reversed_exactly_once(spark, tmp_path, as_if_large):
    data_dir = write_tables(
        tmp_path / "input",
        ledger_entries=ledger(*ORIGINAL_POSTINGS, *DUPLICATE_POSTINGS),
        **MASTER_DATA
    )
    output_dir = str(tmp_path / "books")
    result_df = double_posting_reversal(spark, data_dir, output_dir)
    assert values(result_df, *result_df.columns) == [
        ("ACC-JV-2025-00043", "ACC-JV-2025-00043", None, 2, 5, 10),
        ("again", "first", "ACC-JV-2025-00043", 6, 20, 20),
        ("first", "first", None, 3, 10, 10),
        ("other book", "other book", None, 3, 10, 10),
        ("same day", "first", "ACC-JV-2025-00042", 6, 20, 20),
    ]
    snapshot = open_snapshot(spark, output_dir)
    reversals_df = snapshot.read("ledger_entries").where("reverses IS NOT NULL")
    assert values(reversals_df, "entry_id") == [
        (entry_id,) for entry_id in range(18, 24)
    ]
    reversal_entry_df = reversals_df.where("entry_id = 21")
    assert values(
        reversal_entry_df, "line_idx", "debit", "posting_date", "creation"
    ) == [(1, 10, date(2024, 3, 1), datetime(2025, 7, 1))]
    assert ("ACC-JV-2025-", 43) in values(
        snapshot.read("series"), "prefix", "last_number"
    )

    def get_changed_balances(ledger_dir: str) -> list[tuple]:
        balances_df = ledger_monthly_balances(spark, ledger_dir).where(
            "closing != opening"
        )
        return values(balances_df, "finance_book", "account", "month", "closing")

    deduplicated_dir = write_tables(
        tmp_path / "clean", ledger_entries=ledger(*ORIGINAL_POSTINGS)
    )
    assert get_changed_balances(output_dir) == get_changed_balances(deduplicated_dir)

    for source_dir, target_dir in (
        (data_dir, output_dir),
        (output_dir, str(tmp_path / "later")),
    ):
        rerun_df = double_posting_reversal(spark, source_dir, target_dir)
        assert values(rerun_df, "reversal_no") == [(None,)] * 3
        snapshot = open_snapshot(spark, target_dir)
        assert (
            snapshot.read("ledger_entries").count(),
            snapshot.read(REVERSALS).count(),
        ) == (23, 2)
