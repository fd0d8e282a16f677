"""The input tables and their declared schemas."""

from copy import copy
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from batchbook.sources.books import Snapshot, TableManifest, Run, open_snapshot
from batchbook.sources.folders import StorageFolder
from batchbook.sources.staging import BatchSelection

# Published tables that override part of an input table: the attempted jobs, with the schema of
# import_batches, and the series counters in setup_records.
IMPORTED_JOBS = "imported_jobs"
SERIES = "series"

# Published tables that every import or posting appends to, so they record a folder's run history.
RUN_LOG = "run_log"
POSTING_TOTALS = "posting_totals"

SCHEMAS = {
    "import_batches": """
        batch_id bigint, import_type string, journal_type string, import_file string,
        company string, customer string, status string, submitted_by string,
        submitted_at timestamp_ntz,
        attempts array<struct<
            status string, start_date timestamp_ntz, finish_date timestamp_ntz,
            result_message string>>""",
    "import_files": "batch_id bigint, file_name string, content binary",
    "journal_lines": """
        batch_id bigint, id string, finance_book string, entry_type string, series string,
        company string, posting_date date, title string, total_debit decimal(18,6),
        total_credit decimal(18,6), name bigint, party_type string, party string,
        account string, debit decimal(18,6), credit decimal(18,6)""",
    "order_sheets": """
        batch_id bigint, row_no bigint, company string, customer string, store string,
        product string, item_type string, description string, category string, uom string,
        price string, discount string, currency string, shipping_address string,
        reference_1 string, reference_2 string, reference_3 string,
        periods array<struct<label string, qty string>>""",
    "order_cells": """
        cell_id bigint, batch_id bigint, row_no bigint, company string, customer string,
        store string, product string, item_type string, category string, uom string,
        price decimal(18,6), discount decimal(18,6), currency string, shipping_address string,
        reference_1 string, reference_2 string, reference_3 string, year_week string,
        product_qty decimal(18,6)""",
    "sales_orders": """
        name string, company string, customer string, category string, reference_1 string,
        year_week string, currency string, reference_2 string, reference_3 string,
        delivery_date date, shipping_address_name string, selling_price_list string,
        sync_status string, is_updated boolean, origin_process bigint,
        items array<struct<
            idx bigint, item_code string, item_type string, qty decimal(18,6), stock_uom string,
            conversion_factor decimal(18,6), price_list_rate decimal(18,6),
            discount_percentage decimal(18,6), rate decimal(28,6), warehouse string>>,
        process_history array<struct<date timestamp_ntz, origin_process bigint>>""",
    "ledger_entries": """
        entry_id bigint, voucher_no string, line_idx bigint, batch_id bigint, company string,
        finance_book string, posting_date date, fiscal_year string, is_opening string,
        is_cancelled boolean, creation timestamp_ntz, account string, party_type string,
        party string, debit decimal(18,6), credit decimal(18,6)""",
    "products": "name string, item_name string, stock_uom string",
    "product_prices": """
        price_id bigint, item_code string, price_list string, price_list_rate decimal(18,6),
        modified timestamp_ntz""",
    "child_rows": """
        child_id bigint, parent string, parenttype string, parentfield string, company string,
        default_price_list string, uom string, conversion_factor decimal(18,6)""",
    "party_records": "name string, doctype string",
    "setup_records": """
        name string, doctype string, company string, abbr string, default_finance_book string,
        parent_account string, account_type string, balance_must_be string,
        year_start_date date, year_end_date date, disabled boolean, last_number bigint""",
}


class Tables:
    """The input tables, exposed as attributes: ``Tables(spark, folder).journal_lines``.

    Each table is loaded lazily from ``<folder>/<name>.parquet``, so a job only requires the
    tables it uses. DataFrames passed as keyword arguments override the files.

    The folder may also be another job's output folder. In that case the tables, job statuses and
    counters published there take precedence, and everything else comes from that job's input.
    """

    def __init__(self, spark: SparkSession, folder: str, **overrides: DataFrame):
        self.spark = spark
        self._folder = folder
        self._given = overrides
        vars(self).update(overrides)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"no input table is called {name}")
        if name in self._books:
            df = _select_schema_columns(name, self._books.read(name))
        else:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
        setattr(self, name, self._brought_up_to_date(name, df))
        return getattr(self, name)

    def __contains__(self, name: str) -> bool:
        input_dir = StorageFolder(self.spark, self._input_folder)
        return (
            name in self._given or name in self._books or f"{name}.parquet" in input_dir
        )

    def replacing(self, **overrides: DataFrame) -> Self:
        """Return a copy with the given tables overridden."""
        tables = copy(self)
        vars(tables).update(overrides, _given=self._given | overrides)
        return tables

    def whole(self, name: str) -> DataFrame:
        """Read a table including columns outside its declared schema, for jobs that rewrite it."""
        if name in self._given:
            return self._given[name]
        if name in self._books:
            return self._books.read(name)
        return self._brought_up_to_date(name, self.spark.read.parquet(self._path(name)))

    def near(self, name: str, selection: BatchSelection) -> DataFrame:
        """Read a table prefiltered to the selected batches. Rows of other batches may remain."""
        if (
            name not in self._given
            and name in self._books
            and self._books.tables[name].fan_out
        ):
            return _select_schema_columns(name, selection.scan(self._books, name))
        return selection.narrow(getattr(self, name))

    def feed(self, run: Run) -> None:
        """Initialize a run from the snapshot published here. Call before the run reads or writes.

        The run's commit marker will reference these tables in place, so nothing is copied or
        modified. Raises `ValueError` if each folder has postings that the other lacks, since
        continuing from either would reissue numbers that the other has already assigned.
        """
        source = self._books
        source_history = _get_run_history(source)
        run_history = _get_run_history(run)
        if source_history - run_history and run_history - source_history:
            raise ValueError(f"{source.folder} and {run.folder} hold different imports")
        run.tables = (
            run.tables | source.tables
            if source_history - run_history
            else source.tables | run.tables
        )
        if source.folder != run.folder:
            run.run_no = max(run.run_no, source.run_no + 1)
        run.input_folder = self._input_folder

    def lend(self, name: str, run: Run) -> None:
        """Seed a table that the run appends to with an input table, without copying its files."""
        if name in self._given:
            run.append(name, self._given[name])
        else:
            run.tables[name] = TableManifest(
                self.whole(name).schema, (self._path(name),)
            )

    @cached_property
    def _books(self) -> Snapshot:
        return open_snapshot(self.spark, self._folder)

    @property
    def _input_folder(self) -> str:
        return self._books.input_folder or self._books.folder

    def _path(self, name: str) -> str:
        return f"{self._input_folder}/{name}.parquet"

    def _brought_up_to_date(self, name: str, df: DataFrame) -> DataFrame:
        if name == "import_batches" and IMPORTED_JOBS in self._books:
            updates_df = self._books.read(IMPORTED_JOBS)
            df = df.join(updates_df, "batch_id", "left_anti")
        elif name == "setup_records" and SERIES in self._books:
            updates_df = self._books.read(SERIES).withColumnRenamed("prefix", "name")
            updates_df = updates_df.withColumn("doctype", lit("Series"))
            df = df.where(col("doctype") != "Series")
        else:
            return df
        return df.unionByName(updates_df, allowMissingColumns=True)


def _select_schema_columns(name: str, df: DataFrame) -> DataFrame:
    return df.select(*StructType.fromDDL(SCHEMAS[name]).names)


def _get_run_history(snapshot: Snapshot) -> set[str]:
    manifests = [
        snapshot.tables[name] for name in (RUN_LOG, POSTING_TOTALS) if name in snapshot
    ]
    return {
        folder.rpartition("/")[2]
        for manifest in manifests
        for folder in manifest.folders
    }
