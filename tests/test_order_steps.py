"""Tests for the individual order import steps and their output tables, using small inputs."""

from decimal import Decimal

from batchbook.plans.masters.catalog import child_lookup_tables
from batchbook.plans.orders.hazards import stale_orders_after_zeroing
from batchbook.plans.orders.lines import ORDER_DOCUMENTS, order_assembly
from batchbook.plans.orders.merging import order_revision_diff, order_upsert
from batchbook.plans.orders.sheets import BAD_CELLS, sheet_cell_accounting
from batchbook.sources.books import open_snapshot
from batchbook.streaming.orders import stream_order_latest
from tests.company import MASTER_DATA, STORED_ORDER, cells, order_job, sheet_row
from tests.support import values, write_tables

# Batch 2 was submitted before batch 1, and batch 3 has already been imported.
JOBS = [
    order_job(1),
    order_job(2, submitted_at="2025-03-11"),
    order_job(3, status="Completed"),
]


def stored_order(name: str, **overrides) -> dict:
    return STORED_ORDER | {"name": name, "reference_1": name} | overrides


def test_repeated_upsert_updates_existing_order_and_replaces_all_items(
    spark, tmp_path, as_if_large
):
    for n_items, action in ((5, "inserted"), (3, "updated")):
        staged = cells(*[{}] * n_items)
        data_dir = write_tables(
            tmp_path / action, import_batches=JOBS, order_cells=staged
        )
        merged_df = order_upsert(spark, data_dir, str(tmp_path / "books"))
        assert values(merged_df, "action", "n_items") == [(action, n_items)]


def test_assembly_writes_one_document_per_order(spark, tmp_path, as_if_large):
    staged = cells(
        {"product": "C", "shipping_address": "Dock 1", "reference_3": "last"},
        {"product": "B", "shipping_address": "Dock 2", "row_no": 2, "product_qty": 3},
        {"product": "B", "shipping_address": "", "product_qty": 2},
        {"product": None},
        {"currency": None},
    )
    data_dir = write_tables(tmp_path, order_cells=staged, **MASTER_DATA)
    summary_df = order_assembly(spark, data_dir, str(tmp_path / "books"))
    assert values(summary_df, *summary_df.columns[-6:]) == [
        (None, None, None, 1, 1, "A"),
        ("Dock 2", "last", "Export", 4, 7, "|B|B|C"),
    ]
    documents_df = open_snapshot(spark, str(tmp_path / "books")).read(ORDER_DOCUMENTS)
    items_df = documents_df.select("items.idx", "items.qty")
    assert values(items_df, "idx", "qty") == [([1], [1]), ([1, 2, 3, 4], [1, 2, 3, 1])]


def test_revision_diff_compares_only_latest_upload(spark, tmp_path):
    quantities = {"same": 2, "more": 1, "gone": 4, None: 1}
    order = STORED_ORDER | {
        "items": [{"item_code": k, "qty": v} for k, v in quantities.items()]
    }
    staged = cells(
        {"product": "same"},
        {"product": "same", "item_type": ""},
        {"product": "same", "item_type": "gift", "product_qty": None},
        {"product": "more", "product_qty": 1.5},
        {"product": None},
        {"product": "older", "batch_id": 2},
        {"product": "imported", "batch_id": 3},
    )
    data_dir = write_tables(
        tmp_path, import_batches=JOBS, order_cells=staged, sales_orders=[order]
    )
    diff_df = order_revision_diff(spark, data_dir)
    assert values(diff_df, *diff_df.columns[1:]) == [
        ("gone", "", 1, "removed", 4, None, -4),
        ("more", "", 1, "changed", 1, 1.5, 0.5),
        ("same", "gift", 1, "added", None, 0, 0),
    ]


def test_stream_keeps_latest_batch_regardless_of_arrival_order(spark, tmp_path):
    staged = (
        [{"product_qty": 2}] * 12 + [{"product_qty": None}] + [{"batch_id": 2}] * 20
    )
    staged += [{"batch_id": 9}, {"currency": None}]
    staged += [{"reference_1": "tie", "batch_id": batch_id} for batch_id in (1, 1, 3)]
    data_dir = write_tables(tmp_path, import_batches=JOBS, order_cells=cells(*staged))
    latest_df = stream_order_latest(spark, data_dir)
    assert values(latest_df, "reference_1", *latest_df.columns[-4:]) == [
        ("PO-1", 1, 13, 24, 2),
        ("tie", 3, 1, 1, 2),
    ]


def test_quantity_just_below_one_flags_order_as_stale(spark, tmp_path):
    quantities = ["0.9999995", "1", "001.0", "-3", "1,5", ""]
    rows = [
        sheet_row("A", {"2025-13": qty}, reference_1=f"#{qty}") for qty in quantities
    ]
    data_dir = write_tables(
        tmp_path,
        import_batches=JOBS,
        order_sheets=[
            {"batch_id": 1, "row_no": row_no, **row}
            for row_no, row in enumerate(rows, 1)
        ],
        sales_orders=[stored_order(f"#{qty}") for qty in quantities],
    )
    stale_orders = values(stale_orders_after_zeroing(spark, data_dir), "order_name")
    assert stale_orders == [("#",), ("#-3",), ("#0.9999995",), ("#1,5",)]


def test_cell_counts_reconcile_and_invalid_cells_are_quarantined(spark, tmp_path):
    quantities = dict(
        zip("abcdefg", ["0.9999995", "0.5", "-2", "", "1,5", "None", "2"])
    )
    rows = [sheet_row("None", quantities), sheet_row("", {"a": "x"}), {"product": "A"}]
    sheets = [
        {"batch_id": 1, "row_no": row_no, **row} for row_no, row in enumerate(rows, 1)
    ]
    output_dir = str(tmp_path / "books")
    counts_df = sheet_cell_accounting(
        spark, write_tables(tmp_path, order_sheets=sheets), output_dir
    )
    assert values(counts_df, *counts_df.columns) == [(1, 3, 8, 1, 1, 2, 2, 2, 3)]
    quarantined_df = open_snapshot(spark, output_dir).read(BAD_CELLS)
    assert values(quarantined_df, *quarantined_df.columns) == [
        (1, 1, 5, "e", "1,5"),
        (1, 1, 6, "f", "None"),
    ]


def test_writes_one_lookup_table_per_child_row_type(spark, tmp_path):
    output_dir = str(tmp_path / "books")
    masters_without_z = MASTER_DATA | {"products": MASTER_DATA["products"][:-1]}
    child_lookup_tables(spark, write_tables(tmp_path, **masters_without_z), output_dir)
    snapshot = open_snapshot(spark, output_dir)
    columns = ("parent", "scope", "n_rows", "price_list", "factor", "parent_known")
    lookup_dfs = map(snapshot.read, snapshot.table_names)
    defaults, accounts, conversions = (values(df, *columns) for df in lookup_dfs)
    assert defaults == [
        ("A", "Acme", 1, None, None, True),
        ("B", "Acme", 1, "Export", None, True),
        ("C", "Acme", 1, None, None, True),
        ("D", "Acme", 1, None, None, True),
        ("Z", "Other", 1, None, None, False),
    ]
    assert accounts == [("C1", "Acme", 1, None, None, True)]
    assert conversions == [("B", "Box", 2, None, Decimal(12), True)]
