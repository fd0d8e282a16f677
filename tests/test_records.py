"""Tests for splitting files into records by byte range. All malformed files are synthetic."""

import random

import pytest
from batchbook.plans.journals.exporting import export_and_import
from batchbook.sizing import RANGE_BYTES_SETTING
from batchbook.sources.books import open_snapshot
from batchbook.sources.tables import Tables
from tests.company import MASTER_DATA, journal, journal_job
from tests.support import assert_same_rows, collect_records, values, write_tables


def reference_split_records(
    content: bytes, quoted_line_breaks: bool
) -> list[tuple[int, str]]:
    records, in_quotes = [b""], False
    for byte in content:
        records[-1] += bytes([byte])
        in_quotes ^= quoted_line_breaks and byte == ord('"')
        if byte == ord("\n") and not in_quotes:
            records.append(b"")
    stripped = [
        record[:-1].removesuffix(b"\r") if record.endswith(b"\n") else record
        for record in records
    ]
    return [
        (record_no, record.decode(errors="replace"))
        for record_no, record in enumerate(stripped, 1)
        if record
    ]


@pytest.fixture(scope="module")
def contents() -> list[bytes]:
    rng = random.Random(4)
    tokens = [
        "a",
        "bc",
        ";",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "é",
        "€",
        "😀",
        "\x85",
        "\0",
    ]
    byte_tokens = [*map(str.encode, tokens), b"\xe9", b"\xf0\x9f"]
    return [
        b"".join(rng.choices(byte_tokens, k=length))
        for length in [*range(40), 400, 400]
    ]


def test_multiline_journals_are_exported_and_posted_intact(spark, tmp_path, settings):
    settings({RANGE_BYTES_SETTING: "50"})
    overrides = {
        0: {"title": 'a\r\n"b";\\', "id": r"\N"},
        1: {"id": "\n"},
        2: {"id": "\r"},
    }
    staged = [
        row for batch_id in (1, 2, 3) for row in journal(batch_id, overrides)
    ] + journal(3, overrides)
    jobs = [
        journal_job(1),
        journal_job(2, status="Completed"),
        journal_job(3),
        journal_job(4),
    ]
    data_dir = write_tables(
        tmp_path, import_batches=jobs, journal_lines=staged, **MASTER_DATA
    )
    tables = Tables(spark, data_dir)
    output_dir = str(tmp_path / "books")
    imported_df = export_and_import(tables.journal_lines, tables, output_dir)
    assert_same_rows(
        imported_df.drop("problem", "voucher_no"), collect_records(tables.journal_lines)
    )
    vouchers = dict(values(imported_df, "batch_id", "voucher_no"))
    assert vouchers == {1: "ACC-JV-2025-00042", 2: None, 3: None}
    snapshot = open_snapshot(spark, output_dir)
    assert values(snapshot.read("run_log"), "batch_id", "status") == [
        (1, "Completed"),
        (3, "Failed"),
    ]
    assert snapshot.read("ledger_entries").count() == 3
