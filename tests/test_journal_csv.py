"""Tests for reading and writing journal CSV files. All malformed files are synthetic."""

import random
from datetime import date
from pathlib import Path

import pytest
from batchbook.plans.journals.exporting import (
    export_journals,
    journal_escaped_csv_round_trip,
)
from batchbook.sources.tables import Tables
from tests.company import journal
from tests.support import (
    assert_same_rows,
    read_table,
    collect_records,
    values,
    write_tables,
)


def csv_line(date="", name="2", party="", debit="") -> str:
    return f";;;;;{date};;;;{name};;{party};;{debit};"


def test_journal_csv_round_trip_is_lossless(spark, tmp_path):
    titles = ['a "b";\\', "\r\n\t\0 ", r"\N", "", None, " 😀"]
    lines = [
        {"batch_id": 1, "title": title, "debit": -0.5} for title in titles * 2
    ] + journal(2)
    data_dir = write_tables(tmp_path, journal_lines=lines)
    staged_df = Tables(spark, data_dir).journal_lines
    round_trip_df = journal_escaped_csv_round_trip(spark, data_dir)
    assert_same_rows(
        round_trip_df.drop("line_text", "problem"), collect_records(staged_df)
    )
    expected_line = r'\N;\N;\N;\N;\N;\N;"a \"b\";\\";\N;\N;\N;\N;\N;\N;-0.500000;\N'
    assert (expected_line,) in values(round_trip_df, "line_text")

    files = collect_records(export_journals(staged_df, lines_per_file=5))
    assert {file["file_name"]: file["content"].count(b"\n") for file in files} == {
        "journal-1-1.csv": 6,
        "journal-1-2.csv": 6,
        "journal-1-3.csv": 3,
        "journal-2-1.csv": 4,
    }
