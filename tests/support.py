"""Helpers for writing small input datasets and comparing results with their reference SQL."""

from collections import Counter
from collections.abc import Iterator
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from batchbook.sources.tables import SCHEMAS
from batchbook.statements import load_statement


def _coerce_value(value, data_type: pa.DataType):
    """Coerce a value so tests can write decimals as plain numbers and dates or times as strings."""
    if value is None:
        return None
    if pa.types.is_struct(data_type):
        return {
            field.name: _coerce_value(value.get(field.name), field.type)
            for field in data_type
        }
    if pa.types.is_list(data_type):
        return [_coerce_value(element, data_type.value_type) for element in value]
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_temporal(data_type) and isinstance(value, str):
        return pa.scalar(value).cast(data_type).as_py()
    return value


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [_coerce_value(row, pa.struct(schema)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def connect_duckdb(data_dir: str, **overrides: list[dict]) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB over the tables in `data_dir`, replacing those in `overrides`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if name in overrides:
            connection.register(name, to_arrow_table(name, overrides[name]))
        else:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_statement(connection: duckdb.DuckDBPyConnection, name: str) -> list[dict]:
    """Execute the named SQL statement and return its rows as dicts."""
    result = connection.execute(load_statement(name))
    columns = [column[0] for column in result.description]
    return [dict(zip(columns, row)) for row in result.fetchall()]


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(rows: list[dict]) -> Counter:
    """Convert rows to a multiset for comparison regardless of row order.

    Column names and column order are significant. Floats are rounded to 12 significant digits.
    """

    def normalize(value):
        return float(f"{value:.12g}") if isinstance(value, float) else value

    return Counter(
        tuple((name, normalize(value)) for name, value in row.items()) for row in rows
    )


def assert_same_rows(actual_df: DataFrame, expected_rows: list[dict]) -> None:
    actual = to_multiset(collect_records(actual_df))
    expected = to_multiset(expected_rows)
    assert not actual - expected and not expected - actual, {
        "extra": actual - expected,
        "missing": expected - actual,
    }


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, ordered by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def find_plan_nodes(df: DataFrame, prefix: str) -> list:
    """Run the query and return the nodes of its executed plan whose name starts with `prefix`."""

    def walk(node) -> Iterator:
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    df.collect()
    nodes = walk(df._jdf.queryExecution().executedPlan())
    return [node for node in nodes if node.nodeName().startswith(prefix)]


def sum_scan_metric(df: DataFrame, column: str, metric: str) -> int:
    """Run the query and sum `metric` over the Parquet scans that read `column`."""
    scans = find_plan_nodes(df.select("*"), "Scan parquet")
    matching_scans = [scan for scan in scans if column in list(scan.schema().names())]
    return sum(scan.metrics().apply(metric).value() for scan in matching_scans)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under `directory`, in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
