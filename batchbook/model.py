"""Definitions shared by all jobs: import types, statuses, keys and options."""

from dataclasses import dataclass

# Values of import_batches.import_type.
JOURNAL_IMPORT_TYPE = "qp_je"
ORDER_IMPORT_TYPE = "qp_tso"

# File extensions accepted by each import type.
JOURNAL_EXTENSIONS = (".csv",)
WORKBOOK_EXTENSIONS = (".xlsx", ".xls")

# Job statuses: the initial status before any attempt, and the two outcomes of an attempt.
STARTING = "Starting"
COMPLETED = "Completed"
FAILED = "Failed"

# The series required in every journal header, and the entry type of an opening journal.
JOURNAL_SERIES = "ACC-JV-.YYYY.-"
OPENING_ENTRY = "Opening Entry"

# The fallback price list, used when neither a product nor its order has one.
GLOBAL_PRICE_LIST = "Standard"

# Cells in a batch with the same ORDER_KEY form one order. Adding the batch's customer
# gives the key used to look up the stored order.
ORDER_KEY = (
    "company",
    "category",
    "reference_1",
    "year_week",
    "currency",
    "reference_2",
)
BATCH_ORDER_KEY = ("batch_id", *ORDER_KEY)
STORED_ORDER_KEY = ("company", "customer", *ORDER_KEY[1:])

# STORED_ORDER_KEY reordered for joins and grouping. Sorts are faster with a high-cardinality
# leading column, and company has low cardinality.
ORDER_MATCH_KEY = (*STORED_ORDER_KEY[1:], "company")

# Columns that uniquely identify a cell within a batch.
CELL_POSITION_COLUMNS = ("row_no", "cell_id")

# Sort keys for the lines within an order, and for batches.
LINE_SORT_KEY = ("product", *CELL_POSITION_COLUMNS)
SUBMISSION_SORT_KEY = ("submitted_at", "batch_id")


@dataclass(frozen=True)
class ImportOptions:
    """Site-wide configuration that applies to all imports.

    Attributes:
        ledger_currency: Currency of every journal amount. No conversion is applied.
        owner: User recorded on the journal entries.
        global_price_list: Fallback price list.
        default_currency: Currency for sheet rows that have none; if unset, they are rejected.
        iso_weeks: Deliver on the Monday of the ISO week, instead of counting weeks from the
            year's first Monday.
        reject_split_currencies: Reject a batch that contains one order in several currencies.
        reject_currency_changes: Reject a batch that resubmits a stored order in a new currency.
        legacy_workbooks: Decode binary ``.xls`` workbooks, instead of reporting them as
            unsupported.
        backslash_escapes: Treat backslashes in journal files as escape characters, as in database
            exports, instead of as literal text.
        quoted_line_breaks: Allow line breaks in quoted fields of journal files, instead of ending
            a record at each one. A quoted field is then never null.
        lenient_keys: Ignore case, accents and trailing spaces in the names and keys of orders.
        key_collation: Compare those names and keys under this Spark collation instead, such as
            UNICODE_CI_AI_RTRIM, to match the orders' source database.
    """

    ledger_currency: str = "COP"
    owner: str = "Administrator"
    global_price_list: str = GLOBAL_PRICE_LIST
    default_currency: str | None = None
    iso_weeks: bool = False
    reject_split_currencies: bool = False
    reject_currency_changes: bool = False
    legacy_workbooks: bool = False
    backslash_escapes: bool = False
    quoted_line_breaks: bool = False
    lenient_keys: bool = False
    key_collation: str | None = None

    def __post_init__(self) -> None:
        if self.backslash_escapes and self.quoted_line_breaks:
            raise ValueError(
                "a file with backslash escapes writes its line breaks as escapes"
            )


DEFAULT_OPTIONS = ImportOptions()
