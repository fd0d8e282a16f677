"""Export staged journals as upload files in database and spreadsheet CSV formats."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    format_string,
    lit,
    sort_array,
    struct,
)

from batchbook.model import DEFAULT_OPTIONS, ImportOptions
from batchbook.operators.batches import filter_to_batches, journal_batches
from batchbook.operators.joins import salted_lookup
from batchbook.operators.sequences import compute_group_sizes, position, scan
from batchbook.plans.journals.importing import (
    from_uploads,
    parse_uploads,
    post_journals,
    quarantine_lines,
)
from batchbook.plans.runs import finalize_run, read_latest_run_rows, load_pending_jobs
from batchbook.sizing import ensure_min_parallelism
from batchbook.sources.attachments import Attachments
from batchbook.sources.books import open_snapshot
from batchbook.sources.journal_csv import (
    CSV_SCHEMA,
    SEPARATOR,
    parse_journal_lines,
    written_record,
)
from batchbook.sources.scratch import materialize
from batchbook.sources.tables import RUN_LOG, Tables

JOURNAL_FILES = "journal_files"


def export_journals(
    lines: DataFrame, lines_per_file: int = 100_000, backslash_escapes: bool = True
) -> DataFrame:
    """Serialize each batch's lines to upload files with the ``import_files`` schema.

    A journal longer than ``lines_per_file`` is split into numbered files, each with a header row.
    The import reads all files of a batch as one journal. Import them with ``backslash_escapes``,
    or with ``quoted_line_breaks`` if they were written without escapes.
    """
    csv_record = written_record(backslash_escapes).alias("text")
    records = ensure_min_parallelism(lines).select("batch_id", "name", csv_record)
    batch_sizes = compute_group_sizes(lines, ["batch_id"])
    numbered = scan(
        records, ["batch_id"], ["name", "text"], {"place": position()}, batch_sizes
    )
    sorted_records = sort_array(collect_list(struct("place", "text")))["text"]
    content = concat_ws("\n", lit(SEPARATOR.join(CSV_SCHEMA)), sorted_records, lit(""))
    file_no = ceil(col("place") / lines_per_file)
    file_name = format_string("journal-%d-%d.csv", "batch_id", file_no)
    return numbered.groupBy("batch_id", file_name.alias("file_name")).agg(
        content.cast("binary").alias("content")
    )


def journal_escaped_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all staged journals as escaped CSV, then parse the files and return their lines."""
    run = open_snapshot(spark, output_dir).begin()
    files = run.overwrite(
        JOURNAL_FILES, export_journals(Tables(spark, data_dir).journal_lines)
    )
    parsed = materialize(parse_journal_lines(Attachments(files).text_lines(), True))
    quarantine_lines(run, parsed)
    run.publish()
    return parsed.select(
        "batch_id", col("text").alias("line_text"), *CSV_SCHEMA, "problem"
    )


def export_and_import(
    lines: DataFrame,
    tables: Tables,
    output_dir: str | None = None,
    options: ImportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Export journal lines without backslash escapes, then import the files of pending jobs.

    Returns every record parsed from the files, with the ``voucher_no`` of its batch if this run
    posted it.
    """
    options = replace(options, backslash_escapes=False, quoted_line_breaks=True)
    run = open_snapshot(tables.spark, output_dir).begin()
    jobs = journal_batches(load_pending_jobs(run, tables))
    files = run.overwrite(
        JOURNAL_FILES, export_journals(lines, backslash_escapes=False)
    )
    parsed = parse_uploads(Attachments(files), options)
    import_input = from_uploads(
        run, materialize(filter_to_batches(jobs, files)), parsed
    )
    finalize_run(run, tables, [post_journals(run, [import_input], tables, options)])

    vouchers = read_latest_run_rows(run.publish(), RUN_LOG).select(
        "batch_id", "voucher_no"
    )
    records = parsed.select("batch_id", *CSV_SCHEMA, "problem")
    return salted_lookup(records, vouchers, ["batch_id"], "left", ["name"])
