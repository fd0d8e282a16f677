"""Synthetic test data for a small company: master data, one journal and one order sheet."""

from batchbook.model import (
    JOURNAL_IMPORT_TYPE,
    JOURNAL_SERIES,
    ORDER_IMPORT_TYPE,
    ORDER_KEY,
)

# A Wednesday in ISO week 11.
SUBMITTED_AT = "2025-03-12 09:00:00"


def _named_records(doctype: str, *names: str) -> list[dict]:
    return [{"doctype": doctype, "name": name} for name in names]


def _fiscal_year(
    name: str, start: str, end: str, disabled: bool | None = False
) -> dict:
    dates = {"year_start_date": start, "year_end_date": end}
    return {"doctype": "Fiscal Year", "name": name, "disabled": disabled, **dates}


def _child(parenttype: str, parentfield: str, parent: str, **fields) -> dict:
    return {
        "parenttype": parenttype,
        "parentfield": parentfield,
        "parent": parent,
        **fields,
    }


def _number_rows(id_column: str, rows: list[dict]) -> list[dict]:
    return [{id_column: row_number, **row} for row_number, row in enumerate(rows, 1)]


RATES = {"Standard": {"A": 10, "C": 30, "D": 40}, "Export": {"A": 11, "B": 20, "C": 33}}

MASTER_DATA = {
    "setup_records": [
        {
            "doctype": "Company",
            "name": "Acme",
            "abbr": "AC",
            "default_finance_book": "Main",
        },
        {"doctype": "Company", "name": "Other", "abbr": "OT"},
        {"doctype": "Account", "name": "Receivable - AC", "balance_must_be": "Debit"},
        {"doctype": "Account", "name": "Payable - AC", "balance_must_be": "Credit"},
        {"doctype": "Warehouse", "name": "Main - AC", "company": "Acme"},
        {"doctype": "Series", "name": "ACC-JV-2025-", "last_number": 41},
        {"doctype": "Series", "name": "SO-AC-2025-13-", "last_number": 1},
        _fiscal_year("FY24", "2024-01-01", "2024-12-31"),
        _fiscal_year("FY24-25", "2024-07-01", "2025-06-30"),
        _fiscal_year("Q4", "2024-10-01", "2024-12-31", disabled=True),
        _fiscal_year("Undecided", "2023-01-01", "2024-12-31", disabled=None),
        _fiscal_year("Backwards", "2024-12-31", "2024-12-01"),
        *_named_records("Finance Book", "Main"),
        *_named_records("Party Type", "Customer", "Supplier", "Employee"),
        *_named_records("Item Group", "Flowers"),
        *_named_records("Currency", "USD", "COP"),
        *_named_records("UOM", "Unit", "Box"),
    ],
    "party_records": [
        *_named_records("Customer", "C1", "C2", "Rosaleda"),
        *_named_records("Supplier", "S1"),
        *_named_records("Address", "Dock 1", "Dock 2", "Dock 3"),
    ],
    "products": [
        dict(name=code, item_name=code.lower(), stock_uom="Unit") for code in "ABCDZ"
    ],
    "product_prices": _number_rows(
        "price_id",
        [
            dict(
                item_code=code,
                price_list=name,
                price_list_rate=rate,
                modified="2025-01-01",
            )
            for name, rates in RATES.items()
            for code, rate in rates.items()
        ],
    ),
    "child_rows": _number_rows(
        "child_id",
        [
            *[_child("Item", "item_defaults", code, company="Acme") for code in "ACD"],
            _child(
                "Item",
                "item_defaults",
                "B",
                company="Acme",
                default_price_list="Export",
            ),
            _child("Item", "item_defaults", "Z", company="Other"),
            _child("Item", "uoms", "B", uom="Box", conversion_factor=10),
            _child("Item", "uoms", "B", uom="Box", conversion_factor=12),
            _child("Customer", "accounts", "C1", company="Acme"),
        ],
    ),
}

STORED_ORDER = {
    "name": "SO-AC-2025-13-0000001",
    "company": "Acme",
    "customer": "C1",
    "category": "Flowers",
    "reference_1": "PO-1",
    "year_week": "2025-13",
    "currency": "USD",
    "reference_2": "",
    "reference_3": "old",
    "delivery_date": "2025-04-02",
    "shipping_address_name": "Dock 2",
    "sync_status": "sent",
    "is_updated": False,
    "origin_process": 900,
    "items": [{"idx": 1, "item_code": "A", "qty": 7, "rate": 10}],
}


def _job(batch_id: int, **fields) -> dict:
    submission = {
        "status": "Starting",
        "submitted_by": "clerk",
        "submitted_at": SUBMITTED_AT,
    }
    return {"batch_id": batch_id, "company": "Acme", **submission, **fields}


def journal_job(batch_id: int, **changes) -> dict:
    defaults = {
        "import_type": JOURNAL_IMPORT_TYPE,
        "journal_type": "Opening Entry",
        "import_file": "a.csv",
    }
    return _job(batch_id, **defaults | changes)


def order_job(batch_id: int, **changes) -> dict:
    defaults = {
        "import_type": ORDER_IMPORT_TYPE,
        "customer": "C1",
        "import_file": "a.xlsx",
    }
    return _job(batch_id, **defaults | changes)


JOURNAL_HEADER = {
    "entry_type": "Opening Entry",
    "series": JOURNAL_SERIES,
    "company": "Acme",
    "posting_date": "2024-12-31",
    "title": "Opening; 2024",
    "total_debit": 150,
    "total_credit": 150,
}


def line(name: int | None, party: str, debit=0, credit=0) -> dict:
    if party.startswith("S"):
        party_fields = {"party_type": "Supplier", "account": "Payable - AC"}
    else:
        party_fields = {"party_type": "Customer", "account": "Receivable - AC"}
    return {
        "name": name,
        "party": party,
        "debit": debit,
        "credit": credit,
        **party_fields,
    }


def journal(batch_id: int, changes: dict[int, dict] | None = None) -> list[dict]:
    """Build a valid three-line journal. ``changes`` overrides or adds lines by index."""
    lines = {
        0: JOURNAL_HEADER | line(2, "C1", 100),
        1: line(3, "C2", 50),
        2: line(4, "S1", 0, 150),
    }
    return _apply_row_overrides(batch_id, lines, changes)


def sheet_row(product: str | None, quantities: dict[str, str | None], **fields) -> dict:
    defaults = {
        "store": "Main",
        "category": "Flowers",
        "currency": "USD",
        "reference_1": "PO-1",
    }
    periods = [{"label": label, "qty": qty} for label, qty in quantities.items()]
    return {**defaults, "product": product, "periods": periods, **fields}


def sheet(batch_id: int, changes: dict[int, dict] | None = None) -> list[dict]:
    """Build a valid five-row order sheet. ``changes`` overrides or adds rows by row number."""

    def make_row(product, quantities, **fields):
        labels = ["2025-12", "2025-13", "2025-11-5"]
        return sheet_row(product, dict(zip(labels, quantities)), **fields)

    rows = {
        1: make_row("D", ["1", "5", "-1"], price="None", reference_3="rd"),
        2: make_row("A", ["1", None, "4"], discount="10", reference_3="ra"),
        3: make_row(
            "B", ["2.5", "0", ""], uom="Box", price="0", shipping_address="Dock 1"
        ),
        4: make_row("C", ["3", "0.5", None], reference_3="rc"),
        5: make_row(None, ["9", "nine", "9"]),
    }
    return _number_rows("row_no", _apply_row_overrides(batch_id, rows, changes))


def cells(*changes: dict) -> list[dict]:
    """Build staged cells for ``STORED_ORDER``, one per dict of overrides."""
    defaults = {name: STORED_ORDER[name] for name in ORDER_KEY} | {
        "store": "Main",
        "product": "A",
    }
    defaults |= {"batch_id": 1, "row_no": 1, "product_qty": 1}
    return _number_rows("cell_id", [defaults | overrides for overrides in changes])


def ledger(*changes: dict) -> list[dict]:
    """Build ledger rows for a customer, one per dict of overrides."""
    defaults = {
        "voucher_no": "V",
        "line_idx": 1,
        "company": "Acme",
        "finance_book": "Main",
    }
    defaults |= {
        "posting_date": "2024-12-31",
        "creation": "2024-12-31",
        "fiscal_year": "FY24",
    }
    defaults |= {"is_opening": "No", "is_cancelled": False, **line(None, "C1")}
    return _number_rows("entry_id", [defaults | overrides for overrides in changes])


def _apply_row_overrides(
    batch_id: int, rows: dict[int, dict], changes: dict[int, dict] | None
) -> list[dict]:
    changes = changes or {}
    indices = sorted(rows | changes)
    return [
        {"batch_id": batch_id, **rows.get(i, {}), **changes.get(i, {})} for i in indices
    ]
