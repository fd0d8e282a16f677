"""Test that sketches stay within their error bounds and models beat baselines on held-out data."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from math import log1p
from statistics import mean

from batchbook.plans.batches.retry_risk import batch_retry_risk
from batchbook.plans.journals.diagnosis import approx_line_amount_quantiles
from batchbook.plans.ledger.account_model import account_suggestion
from batchbook.plans.ledger.balances import approx_active_parties
from batchbook.plans.orders.forecast import order_quantity_forecast
from tests.company import order_job
from tests.support import (
    connect_duckdb,
    read_table,
    collect_records,
    values,
    write_tables,
)

SPLIT_DATE = datetime(2024, 7, 1)


def test_party_counts_are_within_five_percent(spark, sample_dir):
    parties = defaultdict(list)
    for row in read_table(sample_dir, "ledger_entries"):
        party = (row["party_type"], row["party"])
        if not row["is_cancelled"] and None not in party:
            for period in (
                f"{row['posting_date']:%Y-%m}",
                f"{row['posting_date']:%Y}",
                "all",
            ):
                parties[row["company"], period].append(party)
    estimates = approx_active_parties(spark, sample_dir).collect()
    assert len(estimates) == len(parties)
    for company, period, n_entries, n_parties in estimates:
        exact = len(set(parties[company, period]))
        assert n_entries == len(parties[company, period])
        assert abs(n_parties - exact) <= max(2, 0.05 * exact)


def test_quantiles_are_input_values_within_half_percent_rank_error(
    spark, sample_dir, tmp_path
):
    lines = read_table(sample_dir, "journal_lines")
    lines += [{"account": "many", "debit": i, "credit": None} for i in range(40_000)]
    lines += [
        {
            "account": "huge",
            "debit": Decimal("999999999999.999999"),
            "credit": -(10**11),
        }
    ]
    amounts = defaultdict(list)
    for line in lines:
        amounts[line["account"]].append(
            abs((line["debit"] or 0) - (line["credit"] or 0))
        )

    data_dir = write_tables(tmp_path, journal_lines=lines)
    profiles = approx_line_amount_quantiles(spark, data_dir).collect()
    assert {profile.account for profile in profiles} == amounts.keys() - {None}
    for account, n_lines, min_amount, *estimates, max_amount in profiles:
        exact = amounts[account]
        assert (n_lines, min_amount, max_amount) == (len(exact), min(exact), max(exact))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in exact
            assert (
                sum(amount < estimate for amount in exact) / n_lines <= quantile + 0.005
            )
            assert (
                sum(amount <= estimate for amount in exact) / n_lines
                >= quantile - 0.005
            )


def test_forecast_beats_last_value_baseline(spark, sample_dir):
    rows = collect_records(order_quantity_forecast(spark, sample_dir))

    def mean_abs_log_error(column: str) -> float:
        return mean(abs(log1p(row[column]) - log1p(row["actual_qty"])) for row in rows)

    assert len(rows) >= 500
    assert mean_abs_log_error("predicted_qty") <= 0.95 * mean_abs_log_error(
        "previous_qty"
    )


def test_forecast_does_not_leak_held_out_quantity(spark, tmp_path):
    def make_order(day: int, qty: int | None) -> dict:
        items = [{"item_code": "A", "qty": qty}]
        return {"customer": "C1", "delivery_date": f"2024-01-0{day}", "items": items}

    def run_forecast(last_qty: int):
        points = [(1, 4), (2, 0), (3, 3), (3, 3), (4, None), (5, 8), (6, last_qty)]
        orders = [make_order(*point) for point in points]
        data_dir = write_tables(tmp_path / str(last_qty), sales_orders=orders)
        (row,) = order_quantity_forecast(spark, data_dir).collect()
        return row

    typical = run_forecast(5)
    outlier = run_forecast(5000)
    assert (typical.n_history, typical.previous_qty, typical.actual_qty) == (3, 8, 5)
    assert 4 < typical.predicted_qty == outlier.predicted_qty < 8


def test_account_suggestion_beats_majority_baseline_without_leakage(
    spark, sample_dir, tmp_path
):
    n_held_out, baseline = connect_duckdb(sample_dir).execute("""
        WITH lines AS (
            SELECT account, creation < '2024-07-01' AS earlier,
                row(company, party_type, debit > credit) AS setting
            FROM ledger_entries WHERE NOT is_cancelled
        ), commonest AS (
            SELECT setting, first(account ORDER BY n DESC, account) AS guess
            FROM (SELECT setting, account, count(*) AS n FROM lines WHERE earlier GROUP BY ALL)
            GROUP BY setting
        )
        SELECT count(*), avg((account IS NOT DISTINCT FROM guess)::INT)
        FROM lines l LEFT JOIN commonest c ON l.setting IS NOT DISTINCT FROM c.setting
        WHERE NOT earlier
    """).fetchone()
    suggestions = account_suggestion(spark, sample_dir)
    rows = collect_records(suggestions)
    assert len(rows) == n_held_out
    assert (
        mean(row["account"] == row["suggested_account"] for row in rows)
        >= baseline + 0.05
    )
    assert all(0 <= row["confidence"] <= 1 for row in rows)

    ledger = read_table(sample_dir, "ledger_entries")
    masked = [
        row | {"account": "?"} if row["creation"] >= SPLIT_DATE else row
        for row in ledger
    ]
    masked_suggestions = account_suggestion(
        spark, write_tables(tmp_path, ledger_entries=masked)
    )
    columns = ("entry_id", "suggested_account", "confidence")
    assert values(masked_suggestions, *columns) == values(suggestions, *columns)


def test_unseen_features_fall_back_to_most_frequent_company_account(spark, tmp_path):
    def make_entry(entry_id: int, creation: str, **overrides) -> dict:
        defaults = dict(
            company="Acme", account="Bank", debit=5, credit=0, is_cancelled=False
        )
        return {"entry_id": entry_id, "creation": creation, **defaults, **overrides}

    ledger = [
        make_entry(1, "2024-01-01"),
        make_entry(2, "2024-07-01", party_type="Employee", party="New"),
        make_entry(3, "2024-07-01", debit=10**12 - 1, credit=1 - 10**12),
        make_entry(4, "2024-07-01", company="Untrained"),
    ]
    suggestions = account_suggestion(
        spark, write_tables(tmp_path, ledger_entries=ledger)
    )
    assert values(suggestions, "entry_id", "suggested_account") == [
        (2, "Bank"),
        (3, "Bank"),
    ]


def test_retry_risk_ranks_retried_jobs_higher_without_leakage(
    spark, sample_dir, tmp_path
):
    risks = batch_retry_risk(spark, sample_dir)
    positives = [risk for (risk,) in values(risks.where("needed_retry"), "risk")]
    negatives = [risk for (risk,) in values(risks.where("NOT needed_retry"), "risk")]
    assert (
        mean((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        >= 0.65
    )

    jobs = read_table(sample_dir, "import_batches")
    masked = [
        job | {"attempts": None} if job["submitted_at"] >= SPLIT_DATE else job
        for job in jobs
    ]
    masked_risks = batch_retry_risk(
        spark, write_tables(tmp_path, import_batches=masked)
    )
    assert values(masked_risks, "batch_id", "risk") == values(risks, "batch_id", "risk")


def test_retry_risk_without_training_data(spark, tmp_path):
    job = order_job(1, status="Completed", company=None, customer=None)
    risks = batch_retry_risk(spark, write_tables(tmp_path, import_batches=[job]))
    assert values(risks, *risks.columns) == [(1, False, 0.5)]
