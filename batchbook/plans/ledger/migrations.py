"""Ledger migrations: restate fiscal years, or carry balances forward to new books."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    format_string,
    greatest,
    lit,
    regexp_replace,
    when,
    xxhash64,
)

from batchbook.functions.amounts import net_amount, sum_amounts
from batchbook.functions.text import empty_if_null
from batchbook.model import JOURNAL_SERIES, OPENING_ENTRY
from batchbook.operators.joins import lookup
from batchbook.operators.sequences import position, scan
from batchbook.plans.ledger.balances import get_active_postings
from batchbook.sources.books import open_snapshot
from batchbook.sources.journal_csv import write_journal_files
from batchbook.sources.masters import Masters
from batchbook.sources.scratch import materialize, new_scratch_path
from batchbook.sources.tables import Tables

RESTATED_LEDGER = "restated_ledger"
BOOK_KEY = ("company", "finance_book")
HEADER_LINE_NUMBER = 2


def ledger_fiscal_year_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate the ledger under the current fiscal calendar and return totals by old and new year.

    A row dated outside every enabled year keeps its fiscal year; its new year is reported as null.
    """
    tables = Tables(spark, data_dir)
    fiscal_calendar = Masters(tables).fiscal_days.withColumnRenamed(
        "fiscal_year", "new_fiscal_year"
    )
    ledger = lookup(tables.whole("ledger_entries"), fiscal_calendar, ["posting_date"])
    restated = ledger.withColumn(
        "fiscal_year", coalesce("new_fiscal_year", "fiscal_year")
    )
    run = open_snapshot(spark, output_dir).begin()
    run.overwrite(RESTATED_LEDGER, restated.drop("new_fiscal_year"))
    run.publish()

    old_year = col("fiscal_year").alias("old_fiscal_year")
    return ledger.groupBy("company", old_year, "new_fiscal_year").agg(
        count("*").alias("n_entries"),
        count_distinct("voucher_no").alias("n_vouchers"),
        sum_amounts("debit").alias("debit"),
        sum_amounts("credit").alias("credit"),
    )


def build_opening_lines(ledger: DataFrame) -> DataFrame:
    """Build one numbered line per non-zero balance, with each book's totals on its header line."""
    balance_key = ["account", "party_type", "party"]
    net = sum_amounts(net_amount())
    balances = materialize(
        ledger.withColumn("finance_book", empty_if_null("finance_book"))
        .groupBy(*BOOK_KEY, *balance_key)
        .agg(
            greatest(net, lit(0)).alias("debit"), greatest(-net, lit(0)).alias("credit")
        )
        .where(col("debit") != col("credit"))
    )
    totals = balances.groupBy(*BOOK_KEY).agg(
        lit(HEADER_LINE_NUMBER).cast("long").alias("name"),
        sum_amounts("debit").alias("total_debit"),
        sum_amounts("credit").alias("total_credit"),
    )
    return (
        scan(balances, BOOK_KEY, balance_key, {"name": position()})
        .withColumn("name", col("name") + (HEADER_LINE_NUMBER - 1))
        .select(*BOOK_KEY, "name", *balance_key, "debit", "credit")
        .join(totals, [*BOOK_KEY, "name"], "left")
    )


def _to_file_layout(lines: DataFrame, opening_date: date) -> DataFrame:
    is_header = col("name") == HEADER_LINE_NUMBER
    header_fields = {
        "id": lit("1"),
        "finance_book": col("finance_book"),
        "entry_type": lit(OPENING_ENTRY),
        "series": lit(JOURNAL_SERIES),
        "company": col("company"),
        "title": lit(f"Opening balances {opening_date}"),
    }
    # Company and book names may contain any character, so name the directory with a slug and hash.
    slug = regexp_replace(concat_ws(" ", *BOOK_KEY), "[^A-Za-z0-9]+", "-")
    dir_name = format_string("%.80s-%016x", slug, xxhash64(*BOOK_KEY))
    return lines.withColumn("journal", dir_name).withColumns(
        {
            name: when(is_header, value).otherwise("")
            for name, value in header_fields.items()
        }
        | {"posting_date": when(is_header, lit(opening_date))}
    )


def opening_entry_carry_forward(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    opening_date: date = date(2025, 1, 1),
) -> DataFrame:
    """Aggregate the ledger into one opening journal per company and book, ready for import.

    Files are written to ``<output_dir>/opening_journals``, which must not exist yet. No balancing
    line is added, so any imbalance in the ledger carries over to the journal.
    """
    ledger = get_active_postings(Tables(spark, data_dir)).where(
        col("posting_date") < opening_date
    )
    lines = materialize(build_opening_lines(ledger))
    export_dir = output_dir or new_scratch_path(spark, "export")
    write_journal_files(
        _to_file_layout(lines, opening_date), f"{export_dir}/opening_journals"
    )
    return lines
