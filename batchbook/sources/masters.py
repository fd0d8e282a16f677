"""Master data as lookup tables: one row per key, with key columns named to match the join keys."""

from collections.abc import Collection, Mapping
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from batchbook.concurrency import run_in_parallel
from batchbook.functions.naming import store_name
from batchbook.functions.text import null_if_empty
from batchbook.operators.joins import prefilter_by_keys, not_null
from batchbook.sizing import fits_broadcast
from batchbook.sources.scratch import materialize
from batchbook.sources.tables import Tables

PRODUCT_DOCTYPE = "Item"
PARTY_DOCTYPES = ("Customer", "Supplier", "Address")

# The (parenttype, parentfield) of each kind of child row.
CHILD_KINDS = {
    "item_default": ("Item", "item_defaults"),
    "unit_conversion": ("Item", "uoms"),
    "party_account": ("Customer", "accounts"),
}

# Master tables that grow with the business, mapped to the column with the product or party key.
MASTER_KEY_COLUMNS = {
    "products": "name",
    "product_prices": "item_code",
    "child_rows": "parent",
    "party_records": "name",
}


class Masters:
    """Views over the master tables. Duplicate master rows never multiply imported rows."""

    def __init__(self, tables: Tables):
        self._tables = tables

    def excerpt(
        self, keys_df: DataFrame, tables: Collection[str] = MASTER_KEY_COLUMNS
    ) -> Self:
        """Return master data prefiltered to the products and parties in ``keys_df["name"]``.

        Lookups on those keys give the same results as on the full data. Any of ``tables`` that is
        too large to broadcast is scanned once, without a shuffle, and later lookups read only the
        matching rows. Nothing is filtered if the keys are too large to broadcast.
        """
        large_tables = [
            table
            for table in tables
            if not fits_broadcast(getattr(self._tables, table))
        ]
        if not large_tables:
            return self
        keys_df = materialize(not_null(keys_df, "name").select("name").distinct())
        if not fits_broadcast(keys_df):
            return self

        def prefilter_table(table: str) -> DataFrame:
            return materialize(
                prefilter_by_keys(
                    getattr(self._tables, table),
                    keys_df.toDF(MASTER_KEY_COLUMNS[table]),
                )
            )

        filtered_dfs = run_in_parallel(
            keys_df.sparkSession,
            *[partial(prefilter_table, table) for table in large_tables]
        )
        return type(self)(
            self._tables.replacing(**dict(zip(large_tables, filtered_dfs)))
        )

    def _setup(self, doctype: str) -> DataFrame:
        records_df = self._tables.setup_records.where(col("doctype") == doctype)
        # Coalesce small input to one partition so that deduplication needs no shuffle.
        return (
            records_df.coalesce(1) if self._is_setup_small else records_df
        ).distinct()

    @cached_property
    def _is_setup_small(self) -> bool:
        return fits_broadcast(self._tables.setup_records)

    def children(self, kind: str) -> DataFrame:
        """Return the child rows for one of the `CHILD_KINDS`, including duplicates."""
        parenttype, parentfield = CHILD_KINDS[kind]
        return self._tables.child_rows.where(
            (col("parenttype") == parenttype) & (col("parentfield") == parentfield)
        )

    def known(self, doctype_by_field: Mapping[str, str]) -> DataFrame:
        """Return the valid (field, value) pairs of the given fields, for semi and anti joins."""
        doctypes = list(doctype_by_field.values())
        names_df = self._tables.setup_records.select("name", "doctype").where(
            ~col("doctype").isin(PRODUCT_DOCTYPE, *PARTY_DOCTYPES)
        )
        if set(PARTY_DOCTYPES) & set(doctypes):
            parties_df = self._tables.party_records.where(
                col("doctype").isin(*PARTY_DOCTYPES)
            )
            names_df = names_df.unionByName(parties_df.select("name", "doctype"))
        if PRODUCT_DOCTYPE in doctypes:
            products_df = self._tables.products.select(
                "name", lit(PRODUCT_DOCTYPE).alias("doctype")
            )
            names_df = names_df.unionByName(products_df)
        field_col = coalesce(
            *[
                when(col("doctype") == doctype, field)
                for field, doctype in doctype_by_field.items()
            ]
        )
        return names_df.where(col("doctype").isin(doctypes)).select(
            field_col.alias("field"), col("name").alias("value")
        )

    @property
    def companies(self) -> DataFrame:
        """Lookup from company to abbr and default_finance_book."""
        return self._setup("Company").select(
            col("name").alias("company"), "abbr", "default_finance_book"
        )

    @property
    def finance_books(self) -> DataFrame:
        """The valid finance_book values."""
        return self._setup("Finance Book").select(col("name").alias("finance_book"))

    @property
    def accounts(self) -> DataFrame:
        """Lookup from account to parent_account, account_type and balance_must_be."""
        return self._setup("Account").select(
            col("name").alias("account"),
            "parent_account",
            "account_type",
            "balance_must_be",
        )

    @property
    def fiscal_days(self) -> DataFrame:
        """Lookup from posting_date to the enabled fiscal_year that contains it.

        If years overlap, the one with the latest start date is used. Exploding to one row per day
        makes the lookup an equi-join instead of a range join.
        """
        span_days = datediff("year_end_date", "year_start_date")
        return (
            self._setup("Fiscal Year")
            .where(~col("disabled") & (span_days >= 0))
            .select(
                "name",
                "year_start_date",
                explode(sequence(lit(0), span_days)).alias("day"),
            )
            .groupBy(date_add("year_start_date", "day").alias("posting_date"))
            .agg(max_by("name", struct("year_start_date", "name")).alias("fiscal_year"))
        )

    @property
    def series(self) -> DataFrame:
        """Lookup from series prefix to the last_number assigned."""
        return self._setup("Series").select(col("name").alias("prefix"), "last_number")

    @property
    def products(self) -> DataFrame:
        """Lookup from product to item_name and stock_uom."""
        return self._tables.products.select(
            col("name").alias("product"), "item_name", "stock_uom"
        )

    @property
    def owned(self) -> DataFrame:
        """The distinct (field, value) pairs that belong to each company."""

        def select_company_values(
            df: DataFrame, field: str, value_col: str
        ) -> DataFrame:
            return df.select(
                lit(field).alias("field"), col(value_col).alias("value"), "company"
            )

        stores_df = self._setup("Warehouse").withColumn("store", store_name("name"))
        return (
            select_company_values(self.children("item_default"), "product", "parent")
            .unionByName(
                select_company_values(
                    self.children("party_account"), "customer", "parent"
                )
            )
            .unionByName(select_company_values(stores_df, "store", "store"))
            .distinct()
        )

    @property
    def own_price_lists(self) -> DataFrame:
        """Lookup from (product, company) to own_list, the default price list of a known product.

        If there are several, the lexicographically smallest name is used.
        """
        return self._own_lists(self.children("item_default"))

    @property
    def named_price_lists(self) -> DataFrame:
        """The non-null `own_price_lists`, filtered early to avoid sorting the other defaults."""
        return self._own_lists(
            self.children("item_default").where("default_price_list != ''")
        )

    def _own_lists(self, defaults_df: DataFrame) -> DataFrame:
        return (
            defaults_df.where(col("company").isNotNull())
            .groupBy(col("parent").alias("product"), "company")
            .agg(F.min(null_if_empty("default_price_list")).alias("own_list"))
            .join(self.products, "product", "left_semi")
        )

    @property
    def conversion_factors(self) -> DataFrame:
        """Lookup from (product, uom) to the maximum conversion_factor."""
        return (
            self.children("unit_conversion")
            .groupBy(col("parent").alias("product"), "uom")
            .agg(F.max("conversion_factor").alias("conversion_factor"))
        )

    @property
    def current_rates(self) -> DataFrame:
        """Lookup from (product, price_list) to the latest list_rate, which may be null.

        Ties are broken by the highest rate.
        """
        latest = F.max(struct("modified", "price_list_rate"))
        return self._tables.product_prices.groupBy(
            col("item_code").alias("product"), "price_list"
        ).agg(latest["price_list_rate"].alias("list_rate"))
