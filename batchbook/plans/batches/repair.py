"""Repair rejected journals and order sheets until they pass validation or need manual review."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    inline,
    lit,
    sort_array,
    when,
)

from batchbook.concurrency import run_in_parallel
from batchbook.functions.aggregates import array_size_or_zero
from batchbook.functions.text import empty_if_null
from batchbook.operators.batches import (
    distinct_batch_ids,
    filter_to_batches,
    journal_batches,
    exclude_batches,
    order_batches,
    filter_input_to_batches,
    waiting,
)
from batchbook.operators.checks import add_verdicts
from batchbook.operators.editing import (
    add_edit_tracking,
    find_hot_batches,
    exclude_dropped_rows,
)
from batchbook.operators.joins import lookup, union_all
from batchbook.operators.journal_checks import validate_journals
from batchbook.operators.journal_fixes import mend_journals, respell_journals
from batchbook.operators.order_cells import (
    as_order_cells,
    number_violations,
    ordered_cells,
    with_batch_company,
)
from batchbook.operators.order_checks import find_order_violations
from batchbook.operators.sheet_fixes import mend_sheets, respell_sheets
from batchbook.sources.books import Run, open_snapshot
from batchbook.sources.masters import Masters
from batchbook.sources.scratch import materialize
from batchbook.sources.tables import Tables


class RepairSpec(NamedTuple):
    """The table, row number column, and validation and repair functions for one input type."""

    table: str
    row_number: str
    batches: Callable[[DataFrame], DataFrame]
    check: Callable[[DataFrame, DataFrame, Tables], DataFrame]
    respell: Callable[[DataFrame, Masters], DataFrame]
    mend: Callable[[DataFrame, DataFrame, Masters], DataFrame]


def _validate_lines(batches: DataFrame, lines: DataFrame, tables: Tables) -> DataFrame:
    _, violations = validate_journals(batches, lines, Masters(tables))
    return violations


def _validate_sheets(
    batches: DataFrame, sheets: DataFrame, tables: Tables
) -> DataFrame:
    cells = materialize(
        as_order_cells(ordered_cells(with_batch_company(sheets, batches)))
    )
    violations = find_order_violations(
        batches, cells, tables.sales_orders, Masters(tables)
    )
    return violations.unionByName(number_violations(sheets))


REPAIR_SPECS = (
    RepairSpec(
        "journal_lines",
        "name",
        journal_batches,
        _validate_lines,
        respell_journals,
        mend_journals,
    ),
    RepairSpec(
        "order_sheets",
        "row_no",
        order_batches,
        _validate_sheets,
        respell_sheets,
        mend_sheets,
    ),
)


def _repair_until_converged(
    kind: RepairSpec, rejected_batches: DataFrame, rows: DataFrame, tables: Tables
) -> tuple[DataFrame, DataFrame]:
    """Apply fixes until nothing changes, and return the final validation results and edited rows.

    Each pass processes only the batches that the previous pass changed and that still fail.
    Multiple passes are needed because one fix can expose another violation: a journal's series
    can only be validated once its header has been found.
    """
    masters = Masters(tables)
    pending_batches = rejected_batches.withColumns(
        {"n_edits": lit(0).cast("long"), "n_passes": lit(0)}
    )
    rows = materialize(kind.respell(add_edit_tracking(rows), masters))
    results, final_rows = [], []
    while True:
        rows = materialize(kind.mend(rows, pending_batches, masters))
        edit_counts = rows.groupBy("batch_id").agg(
            F.sum(array_size_or_zero("edits")).alias("n_edits_now")
        )
        changed_batches = materialize(
            pending_batches.join(edit_counts, "batch_id")
            .where(col("n_edits_now") > col("n_edits"))
            .withColumns(
                {"n_edits": col("n_edits_now"), "n_passes": col("n_passes") + 1}
            )
            .drop("n_edits_now", "accepted", "failed_rules")
        )
        results.append(exclude_batches(pending_batches, changed_batches))
        if changed_batches.isEmpty():
            return union_all(*results), union_all(rows, *final_rows)

        revalidated = materialize(
            add_verdicts(
                changed_batches,
                kind.check(changed_batches, exclude_dropped_rows(rows), tables),
            )
        )
        results.append(revalidated.where("accepted"))
        pending_batches = revalidated.where(~col("accepted"))
        join_pending = partial(
            lookup,
            rows,
            distinct_batch_ids(pending_batches),
            ["batch_id"],
            hot=find_hot_batches(rows),
        )
        final_rows.append(join_pending("left_anti"))
        rows = join_pending("left_semi")


def repair_batches(run: Run, kind: RepairSpec, tables: Tables) -> DataFrame:
    """Repair the rejected batches of one input type; write the edits and the rows that now pass."""
    rows = getattr(tables, kind.table)
    batches = filter_to_batches(
        waiting(kind.batches(tables.import_batches)), distinct_batch_ids(rows)
    )
    batches = materialize(batches.drop("attempts"))
    rejected_batches = add_verdicts(batches, kind.check(batches, rows, tables)).where(
        ~col("accepted")
    )
    rejected_batches = materialize(
        rejected_batches.withColumn("rules_before", col("failed_rules"))
    )
    rejected_rows = filter_input_to_batches(rows, rejected_batches, kind.row_number)
    results, edited_rows = _repair_until_converged(
        kind, rejected_batches, rejected_rows, tables
    )
    results = materialize(results)

    repaired_rows = filter_input_to_batches(
        exclude_dropped_rows(edited_rows), results.where("accepted"), "row_id"
    )
    run.overwrite(f"repaired_{kind.table}", repaired_rows.select(*rows.columns))
    edits = edited_rows.select("batch_id", kind.row_number, inline("edits"))
    edits = run.overwrite(f"{kind.table}_edits", edits)
    fixes = edits.groupBy("batch_id").agg(sort_array(collect_set("fix")).alias("fixes"))
    return results.join(fixes, "batch_id", "left").select(
        "batch_id",
        "import_type",
        when(col("accepted"), "repaired").otherwise("needs_person").alias("outcome"),
        "rules_before",
        col("failed_rules").alias("rules_after"),
        empty_if_null(array_join("fixes", ",")).alias("fixes"),
        "n_edits",
        "n_passes",
    )


def rejected_batch_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply unambiguous fixes to rejected batches, and return the outcome of each batch.

    Nothing is posted. The corrected input of the batches that now pass is published as
    ``repaired_journal_lines`` and ``repaired_order_sheets``, ready for resubmission. Every change
    is logged in ``journal_lines_edits`` and ``order_sheets_edits``.
    """
    tables = Tables(spark, data_dir)
    run = open_snapshot(spark, output_dir).begin()
    outcomes = run_in_parallel(
        spark, *[partial(repair_batches, run, kind, tables) for kind in REPAIR_SPECS]
    )
    run.publish()
    return union_all(*outcomes)
