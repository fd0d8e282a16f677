"""Automatic fixes for rejected journals, derived from each journal's own data.

No fix invents an amount, a date or a name, and each applies only while a rule that it
addresses is failing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    initcap,
    lit,
    lower,
    min_by,
    struct,
    trim,
    try_add,
    when,
)

from batchbook.functions.amounts import (
    MONEY_TYPE,
    round_to_cents,
    net_amount,
    zero_if_null,
)
from batchbook.functions.fingerprints import row_fingerprint
from batchbook.functions.text import null_if_empty, empty_if_null
from batchbook.model import JOURNAL_SERIES
from batchbook.operators.editing import (
    drop,
    edit,
    has_failed_rule,
    find_hot_batches,
    exclude_dropped_rows,
    respell,
    flag_duplicates,
)
from batchbook.operators.joins import lookup
from batchbook.operators.journal_checks import (
    HEADER_FIELDS,
    REFERENCED_DOCTYPES,
    compute_journal_totals,
)
from batchbook.operators.sequences import position, scan
from batchbook.sources.journal_csv import CSV_SCHEMA
from batchbook.sources.masters import Masters
from batchbook.sources.scratch import materialize


def respell_journals(lines: DataFrame, masters: Masters) -> DataFrame:
    """Correct misspelled parties, party types, accounts and finance books."""
    field_doctypes = {
        "party": initcap(trim("party_type")),
        "party_type": lit("Party Type"),
        "account": lit("Account"),
        "finance_book": when(_is_header(), "Finance Book"),
    }
    return respell(
        lines, field_doctypes, [*REFERENCED_DOCTYPES.values(), "Finance Book"], masters
    )


def mend_journals(lines: DataFrame, verdicts: DataFrame, masters: Masters) -> DataFrame:
    """Apply one pass of fixes to editable lines, using the per-batch ``failed_rules`` in ``verdicts``."""
    jobs = lookup(verdicts, masters.companies, ["company"], "left_semi")
    jobs = jobs.select(
        "batch_id", "failed_rules", col("company").alias("batch_company")
    )
    journals = jobs.join(
        compute_journal_totals(exclude_dropped_rows(lines)), "batch_id"
    )
    hot_batches = find_hot_batches(lines)
    rows = flag_duplicates(lines, list(CSV_SCHEMA))
    rows = materialize(lookup(rows, journals, ["batch_id"], hot=hot_batches))
    return (
        lookup(
            rows,
            _compute_batch_stats(exclude_dropped_rows(rows)),
            ["batch_id"],
            hot=hot_batches,
        )
        .transform(
            lookup, _find_misnumbered_lines(exclude_dropped_rows(rows)), ["row_id"]
        )
        .transform(_repair_lines)
        .transform(_repair_amounts)
        .transform(_repair_header)
        .select(*lines.columns)
    )


def _is_header() -> Column:
    """Return whether a line was intended as a header, even if its company is missing or unknown."""
    return col("posting_date").isNotNull() & null_if_empty("entry_type").isNotNull()


def _is_wrong_side() -> Column:
    return net_amount() * 2 == col("debit_sum") - col("credit_sum")


def _has_totals_mismatch() -> Column:
    return has_failed_rule("unbalanced", "control_total")


def _compute_batch_stats(rows: DataFrame) -> DataFrame:
    header_fingerprint = when(
        _is_header(), row_fingerprint(*[col(name) for name in HEADER_FIELDS])
    )
    header_sort_key = when(_is_header(), struct("name", "content", "row_id"))
    return rows.groupBy("batch_id").agg(
        count(header_fingerprint).alias("n_meant_as_header"),
        (F.min(header_fingerprint) == F.max(header_fingerprint)).alias("headers_agree"),
        F.min(header_sort_key)["row_id"].alias("first_header_id"),
        count_if(_is_wrong_side()).alias("n_reversed"),
        bool_or("is_copy").alias("has_copies"),
        coalesce(F.max("name"), lit(1)).alias("last_name"),
    )


def _find_misnumbered_lines(rows: DataFrame) -> DataFrame:
    """Find lines with a null or duplicate line number, and rank them per batch as ``extra_no``."""
    rows = rows.where(has_failed_rule("line_name") & ~_has_totals_mismatch())
    first_occurrences = rows.groupBy("batch_id", "name").agg(
        min_by("row_id", struct("content", "row_id")).alias("row_id")
    )
    misnumbered = materialize(
        lookup(rows, first_occurrences, ["batch_id", "name", "row_id"], "left_anti")
    )
    ranked = scan(
        misnumbered, ["batch_id"], ["content", "row_id"], {"extra_no": position()}
    )
    return ranked.select("row_id", "extra_no")


def _repair_lines(rows: DataFrame) -> DataFrame:
    # If the totals reconcile, a duplicate is a real posting and is renumbered instead of dropped.
    rows = drop(rows, "drop_repeated_line", col("is_copy") & _has_totals_mismatch())
    is_empty = (zero_if_null("debit") == 0) & (zero_if_null("credit") == 0)
    rows = drop(
        rows,
        "drop_empty_line",
        has_failed_rule("equal_sides") & is_empty & ~_is_header(),
    )
    new_name = try_add("last_name", "extra_no")
    rows = edit(rows, "renumber_line", new_name.isNotNull(), name=new_name)
    has_blank_party = (trim("party_type") == "") & null_if_empty("party").isNull()
    return edit(rows, "clear_blank", has_blank_party, party_type=lit(None))


def _repair_amounts(rows: DataFrame) -> DataFrame:
    has_single_reversal = (
        has_failed_rule("unbalanced") & (col("n_reversed") == 1) & ~col("has_copies")
    )
    swapped_amounts = {"debit": col("credit"), "credit": col("debit")}
    rows = edit(
        rows, "swap_sides", has_single_reversal & _is_wrong_side(), **swapped_amounts
    )

    # If one declared total matches the sum of the lines, correct the other total to match.
    line_total = round_to_cents("debit_sum").try_cast(MONEY_TYPE)
    can_restate = (
        has_failed_rule("header_totals") & ~has_failed_rule("unbalanced") & _is_header()
    )
    for reference_col, target_col in (
        ("total_debit", "total_credit"),
        ("total_credit", "total_debit"),
    ):
        rows = edit(
            rows,
            "restate_total",
            can_restate & (round_to_cents(reference_col) == line_total),
            **{target_col: line_total}
        )
    return rows


def _repair_header(rows: DataFrame) -> DataFrame:
    has_header_count_error = has_failed_rule("header_count") & _is_header()
    is_duplicate = col("headers_agree") & (col("row_id") != col("first_header_id"))
    rows = edit(
        rows,
        "clear_repeated_header",
        has_header_count_error & is_duplicate,
        company=lit(""),
    )

    normalized_company = lower(trim(empty_if_null("company")))
    is_blank_or_batch_company = normalized_company.isin(lit(""), lower("batch_company"))
    needs_company = (
        has_header_count_error
        & (col("n_meant_as_header") == 1)
        & is_blank_or_batch_company
    )
    rows = edit(rows, "restore_company", needs_company, company=col("batch_company"))

    is_batch_header = col("company") == col("batch_company")
    has_wrong_series = has_failed_rule("series") & is_batch_header
    rows = edit(rows, "restore_series", has_wrong_series, series=lit(JOURNAL_SERIES))
    has_blank_book = (
        has_failed_rule("finance_book") & is_batch_header & (trim("finance_book") == "")
    )
    return edit(rows, "clear_blank", has_blank_book, finance_book=lit(""))
