"""Validation rules for staged journals.

Every check aggregates the lines before it shuffles or joins them, so one very large journal
is spread over as many tasks as it has input splits.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    first,
    format_string,
    lit,
    stack,
    struct,
    try_add,
    try_subtract,
    when,
    xxhash64,
)

from batchbook.concurrency import run_in_parallel
from batchbook.functions.amounts import (
    round_to_cents,
    net_amount,
    zero_if_null,
    sum_amounts,
)
from batchbook.functions.text import null_if_empty
from batchbook.model import JOURNAL_SERIES
from batchbook.operators.batches import aggregate_batches, prefilter_to_batches
from batchbook.operators.checks import (
    VIOLATION_COLUMNS,
    to_violations,
    explode_failed_rules,
)
from batchbook.operators.joins import lookup, not_null, union_all
from batchbook.sources.masters import Masters
from batchbook.sources.scratch import materialize

HEADER_FIELDS = (
    "finance_book",
    "entry_type",
    "series",
    "company",
    "posting_date",
    "title",
    "total_debit",
    "total_credit",
)

# Line references that must exist in the master data, mapped to their doctypes.
VALIDATED_PARTY_TYPES = {"customer": "Customer", "supplier": "Supplier"}
REFERENCED_DOCTYPES = {
    "party_type": "Party Type",
    **VALIDATED_PARTY_TYPES,
    "account": "Account",
}


def same(left: Column, right: Column) -> Column:
    """Compare two columns for equality, returning false instead of null if either is null."""
    return coalesce(left == right, lit(False))


def _total_aggregates() -> list[Column]:
    return [
        count("*").alias("n_lines"),
        sum_amounts("debit").alias("debit_sum"),
        sum_amounts("credit").alias("credit_sum"),
    ]


def _add_difference(journals: DataFrame) -> DataFrame:
    return journals.withColumn(
        "difference", round_to_cents(col("debit_sum") - col("credit_sum"))
    )


def compute_journal_totals(lines: DataFrame) -> DataFrame:
    """Return n_lines, debit_sum, credit_sum and difference per batch.

    The sums are unrounded; the difference is rounded to cents.
    """
    return _add_difference(lines.groupBy("batch_id").agg(*_total_aggregates()))


def profile_journals(lines: DataFrame, masters: Masters) -> DataFrame:
    """Compute each journal's totals, ``n_headers`` and header fields in a single pass.

    The totals match `compute_journal_totals`. A header is a line that references a known company;
    its fields are null unless the journal has exactly one. ``is_regular`` is true if the lines are
    numbered consecutively and none has equal debit and credit, so there are no `faulty_lines`.
    """

    def hash_range(first_col: str, last_col: str) -> Column:
        # XORing the hashes of consecutive numbers cancels out to the hash of the whole range.
        return xxhash64(first_col).bitwiseXOR(xxhash64(try_add(last_col, lit(1))))

    header_candidate = when(col("company").isNotNull(), struct(*HEADER_FIELDS)).alias(
        "claim"
    )
    partial_aggs = lines.groupBy("batch_id", "company", header_candidate).agg(
        *_total_aggregates(),
        count(when(net_amount() != 0, col("name"))).alias("n_sound"),
        F.min("name").alias("first"),
        F.max("name").alias("last"),
        bit_xor(hash_range("name", "name")).alias("links"),
    )
    companies = masters.companies.withColumn("is_header", lit(True))
    header = col("claim").withField("default_finance_book", col("default_finance_book"))
    n_headers = F.sum(when(col("is_header"), col("n_lines")).otherwise(0))
    single_header = when(n_headers == 1, first(when(col("is_header"), header), True))
    journals = (
        lookup(partial_aggs, companies, ["company"])
        .groupBy("batch_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_lines", "n_sound")],
            *[sum_amounts(name).alias(name) for name in ("debit_sum", "credit_sum")],
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            bit_xor("links").alias("links"),
            n_headers.alias("n_headers"),
            single_header.alias("header"),
        )
    )
    is_regular = (
        (col("n_sound") == col("n_lines"))
        & same(try_subtract("last", "first"), col("n_lines") - 1)
        & (col("links") == hash_range("first", "last"))
    )
    return _add_difference(journals).select(
        "batch_id",
        "n_lines",
        "debit_sum",
        "credit_sum",
        "difference",
        is_regular.alias("is_regular"),
        col("first").alias("first_line"),
        "n_headers",
        "header.*",
    )


def select_job_details(batches: DataFrame) -> DataFrame:
    """Select each batch's submission metadata, aliased to avoid clashing with header columns."""
    return batches.select(
        "batch_id",
        "submitted_at",
        "journal_type",
        col("company").alias("batch_company"),
    )


def resolve_headers(journals: DataFrame, masters: Masters) -> DataFrame:
    """Resolve the finance book and fiscal year of each header, and add validation flags.

    ``journals`` has the columns of `profile_journals` and `select_job_details`. The flags are
    book_ok, series_ok, totals_ok and matches_batch; they are null unless there is exactly one header.
    """
    books = masters.finance_books.withColumn("book_known", lit(True))
    declared_book = null_if_empty("finance_book")
    flags = {
        "book_ok": declared_book.isNull() | col("book_known").isNotNull(),
        "series_ok": same(col("series"), lit(JOURNAL_SERIES)),
        "totals_ok": same(
            round_to_cents("total_debit"), round_to_cents("total_credit")
        ),
        "matches_batch": same(col("company"), col("batch_company"))
        & same(col("entry_type"), col("journal_type")),
    }
    return (
        journals.transform(lookup, books, ["finance_book"])
        .transform(lookup, masters.fiscal_days, ["posting_date"])
        .withColumns(
            {name: when(col("n_headers") == 1, flag) for name, flag in flags.items()}
        )
        .withColumn("finance_book", coalesce(declared_book, "default_finance_book"))
        .drop("book_known", "default_finance_book")
    )


def summarize_journals(
    batches: DataFrame, lines: DataFrame, masters: Masters
) -> DataFrame:
    """Return one row per batch, including empty batches, with its totals and resolved header."""
    journals = select_job_details(batches).join(
        profile_journals(lines, masters), "batch_id", "left"
    )
    counts = {name: zero_if_null(name) for name in ("n_lines", "n_headers")}
    return resolve_headers(journals.withColumns(counts), masters)


def find_invalid_names(
    lines: DataFrame, masters: Masters, fields: Collection[str] = REFERENCED_DOCTYPES
) -> DataFrame:
    """Find invalid master data references in a single pass.

    Returns batch_id, field, value, n_rows, debit, credit and the violated ``rule``. For an unknown
    reference, the rule is the field name. The party is optional but the account is required, so a
    null account counts as unknown. The rule is 'account_side' if an account's net amount
    contradicts its ``balance_must_be``.
    """
    party_type = col("party_type")
    party = col("party")
    field_checks = {
        "party_type": (party_type.isNotNull(), party_type),
        "account": (lit(True), col("account")),
    }
    for field, doctype in VALIDATED_PARTY_TYPES.items():
        field_checks[field] = ((party_type == doctype) & party.isNotNull(), party)
    stack_args = [
        arg
        for name in fields
        for arg in (when(field_checks[name][0], name), field_checks[name][1])
    ]
    references = (
        lines.select("*", stack(lit(len(fields)), *stack_args).alias("field", "value"))
        .transform(not_null, "field")
        .groupBy("batch_id", "field", "value")
        .agg(
            count("*").alias("n_rows"),
            *[sum_amounts(name).alias(name) for name in ("debit", "credit")],
        )
    )

    accounts = masters.accounts.withColumnRenamed("account", "value")
    small_masters = accounts.select(
        lit("account").alias("field"), "value", "balance_must_be"
    ).unionByName(masters.known({"party_type": "Party Type"}), allowMissingColumns=True)
    required_side = col("balance_must_be")
    debit = col("debit")
    credit = col("credit")
    is_wrong_side = ((required_side == "Debit") & (debit < credit)) | (
        (required_side == "Credit") & (debit > credit)
    )
    rule = when(col("known").isNull(), col("field"))
    rule = rule.when(is_wrong_side, "account_side") if "account" in fields else rule
    references = lookup(
        references, small_masters.withColumn("known", lit(True)), ["field", "value"]
    )
    references = not_null(references.withColumn("rule", rule), "rule").drop("known")
    if not VALIDATED_PARTY_TYPES.keys() & fields:
        return references
    # Valid accounts and party types are already filtered out, so they skip the large party join.
    return lookup(
        references,
        masters.known(VALIDATED_PARTY_TYPES),
        ["field", "value"],
        "left_anti",
    )


def find_unknown_names(lines: DataFrame, masters: Masters) -> DataFrame:
    """Return references missing from the master data: batch_id, field, value, n_rows, debit, credit."""
    unknown = find_invalid_names(lines, masters).where(col("rule") == col("field"))
    return unknown.drop("rule", "balance_must_be")


def faulty_lines(lines: DataFrame) -> DataFrame:
    """Find lines with equal debit and credit, or with a null or duplicate line number.

    Returns batch_id, rule, name and n_rows.
    """
    line_counts = lines.groupBy("batch_id", "name").agg(
        count("*").alias("n_lines"), count_if(net_amount() == 0).alias("equal_sides")
    )
    n_lines = col("n_lines")
    is_unnumbered = col("name").isNull()
    rule_counts = [
        col("equal_sides"),
        when(is_unnumbered, n_lines).alias("null_name"),
        when(~is_unnumbered & (n_lines > 1), n_lines).alias("repeated_name"),
    ]
    violations = line_counts.unpivot(
        ["batch_id", "name"], rule_counts, "rule", "n_rows"
    )
    return violations.where(col("n_rows") > 0).select(
        "batch_id", "rule", "name", "n_rows"
    )


def find_summary_violations(journals: DataFrame) -> DataFrame:
    """Return the journal-level violations in the output of `summarize_journals`."""
    has_lines = col("n_lines") > 0
    has_header = col("n_headers") == 1
    declared_debit = round_to_cents("total_debit")
    actual_debit = round_to_cents("debit_sum")
    imbalance_message = format_string(
        "%s (debits %s, credits %s)",
        "difference",
        actual_debit,
        round_to_cents("credit_sum"),
    )
    rules = {
        "no_lines": (~has_lines, None),
        "header_count": (has_lines & ~has_header, col("n_headers")),
        "header_mismatch": (
            ~col("matches_batch"),
            format_string("%s for %s", "entry_type", "company"),
        ),
        "series": (~col("series_ok"), col("series")),
        "finance_book": (~col("book_ok"), col("finance_book")),
        "fiscal_year": (has_header & col("fiscal_year").isNull(), col("posting_date")),
        "header_totals": (
            ~col("totals_ok"),
            format_string(
                "debit %s, credit %s", declared_debit, round_to_cents("total_credit")
            ),
        ),
        "control_total": (
            has_header & ~same(declared_debit, actual_debit),
            format_string("declared %s, lines %s", declared_debit, actual_debit),
        ),
        "unbalanced": (col("difference") != 0, imbalance_message),
    }
    return journals.select("batch_id", explode_failed_rules(rules), "n_lines").toDF(
        *VIOLATION_COLUMNS
    )


def find_name_violations(
    batches: DataFrame, lines: DataFrame, masters: Masters
) -> DataFrame:
    """Return the party and account violations of the given batches."""

    def find_invalid_references(batch_lines: DataFrame) -> DataFrame:
        # Only the account check needs amounts, so checking parties separately avoids summing theirs.
        invalid_parties = find_invalid_names(
            batch_lines, masters, ["party_type", *VALIDATED_PARTY_TYPES]
        )
        return union_all(
            invalid_parties, find_invalid_names(batch_lines, masters, ["account"])
        )

    return to_violations(
        aggregate_batches(lines, batches, find_invalid_references), col("rule"), "value"
    )


def find_line_violations(journals: DataFrame, lines: DataFrame) -> DataFrame:
    """Return line-level violations, which only occur in journals where ``is_regular`` is false."""
    irregular_journals = journals.where(~col("is_regular"))
    rule = when(col("rule") == "equal_sides", "equal_sides").otherwise("line_name")
    return to_violations(
        aggregate_batches(lines, irregular_journals, faulty_lines), rule, "name"
    )


def validate_journals(
    batches: DataFrame, lines: DataFrame, masters: Masters
) -> tuple[DataFrame, DataFrame]:
    """Run all checks and return the output of `summarize_journals` along with all violations."""
    journals, name_violations = run_in_parallel(
        lines.sparkSession,
        lambda: materialize(
            summarize_journals(batches, prefilter_to_batches(lines, batches), masters)
        ),
        lambda: materialize(find_name_violations(batches, lines, masters)),
    )
    line_violations = find_line_violations(journals, lines)
    return journals, union_all(
        find_summary_violations(journals), line_violations, name_violations
    )
