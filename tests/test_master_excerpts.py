"""A small import scans large master tables once, then uses only the rows it references."""

from hashlib import sha256

import pytest
from batchbook.sources.masters import MASTER_KEY_COLUMNS, Masters
from batchbook.sources.tables import SCHEMAS, Tables
from tests.company import MASTER_DATA
from tests.support import connect_duckdb, read_table, values, write_tables

N_UNREFERENCED_MASTERS = 10_000


def with_unreferenced_masters(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Return the tables with each master table padded with synthetic keys that no upload references."""
    names = [sha256(str(i).encode()).hexdigest() for i in range(N_UNREFERENCED_MASTERS)]
    padded = dict(tables)
    for table, key_column in MASTER_KEY_COLUMNS.items():
        rows = tables[table]
        padded[table] = rows + [
            rows[i % len(rows)]
            | {key_column: name, "price_id": -i - 1, "child_id": -i - 1}
            for i, name in enumerate(names)
        ]
    return padded


@pytest.fixture(autouse=True)
def strangers_outgrow_a_broadcast(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "400k"})


@pytest.fixture(scope="module")
def padded_samples(sample_dir, tmp_path_factory):
    samples = {table: read_table(sample_dir, table) for table in SCHEMAS}
    return write_tables(
        tmp_path_factory.mktemp("padded"), **with_unreferenced_masters(samples)
    )


def create_names_df(spark, *names: str | None):
    return spark.createDataFrame([(name,) for name in names], "name string")


def test_excerpt_contains_all_referenced_rows_and_leaves_masters_unchanged(
    spark, tmp_path
):
    masters = Masters(
        Tables(spark, write_tables(tmp_path, **with_unreferenced_masters(MASTER_DATA)))
    )
    excerpt = masters.excerpt(
        create_names_df(spark, "B", "B", "C1", "Dock 2", "unknown", "", None)
    )

    assert values(excerpt.products, "product", "item_name") == [("B", "b")]
    assert values(excerpt.current_rates, "product", "list_rate") == [("B", 20)]
    assert values(excerpt.own_price_lists, "product", "own_list") == [("B", "Export")]
    assert values(excerpt.conversion_factors, "product", "conversion_factor") == [
        ("B", 12)
    ]
    assert values(excerpt.owned, "value") == [("B",), ("C1",), ("Main",)]
    assert values(excerpt.known({"to": "Address"}), "value") == [("Dock 2",)]
    assert not any(
        str(tmp_path) in file for file in excerpt.own_price_lists.inputFiles()
    )
    assert masters.products.count() == N_UNREFERENCED_MASTERS + len(
        MASTER_DATA["products"]
    )
    assert masters.excerpt(create_names_df(spark)).products.isEmpty()


def test_excerpt_is_noop_for_small_masters_or_too_many_names(spark, tmp_path):
    small_masters = Masters(
        Tables(spark, write_tables(tmp_path / "small", **MASTER_DATA))
    )
    assert small_masters.excerpt(create_names_df(spark, "B")) is small_masters
    tables = Tables(
        spark,
        write_tables(tmp_path / "large", **with_unreferenced_masters(MASTER_DATA)),
    )
    large_masters = Masters(tables)
    assert large_masters.excerpt(tables.products) is large_masters
