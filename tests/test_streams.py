"""Streaming tests for late-arriving data and failures between publishing and checkpointing."""

from datetime import datetime
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from batchbook.sources.books import Run, open_snapshot
from batchbook.sources.tables import SCHEMAS, Tables
from batchbook.streaming.backfill import backfill
from batchbook.streaming.journals import ACCOUNT_BALANCES, follow_ledger
from batchbook.streaming.publishing import upsert_stream_to_table
from batchbook.streaming.uploads import (
    UPLOAD_SLOTS,
    follow_uploads,
    merge_slots_into_sessions,
)
from tests.company import ledger, order_job
from tests.support import to_arrow_table, values, write_tables


class StreamFeeder:
    """Writes rows to a file source and runs the streaming query to completion after each write."""

    def __init__(self, spark, base_dir, table, build_writer):
        self._spark, self._table = spark, table
        self._inbox = base_dir / "inbox"
        self._output = str(base_dir / "books")
        self._inbox.mkdir()
        stream_df = spark.readStream.schema(SCHEMAS[table]).parquet(str(self._inbox))
        self._writer = build_writer(stream_df, self._output).trigger(availableNow=True)

    def deliver(self, *rows):
        pq.write_table(
            to_arrow_table(self._table, list(rows)), self._inbox / f"{uuid4()}.parquet"
        )
        self._writer.start().awaitTermination()
        return open_snapshot(self._spark, self._output)


def posting(line_idx: int, posting_date: str, debit: int) -> dict:
    defaults = dict(
        voucher_no="V", company="Acme", account="Bank", credit=0, is_cancelled=False
    )
    return {
        "line_idx": line_idx,
        "posting_date": posting_date,
        "debit": debit,
        **defaults,
    }


def test_replayed_micro_batch_is_counted_exactly_once(spark, tmp_path, monkeypatch):
    feeder = StreamFeeder(spark, tmp_path, "ledger_entries", follow_ledger)
    feeder.deliver(posting(1, "2024-05-01", 1), posting(1, "2024-05-01", 1))

    original_publish = Run.publish

    def publish_then_fail(run, epoch):
        original_publish(run, epoch)
        raise RuntimeError("stopped before the progress was saved")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Run, "publish", publish_then_fail)
        feeder.deliver(posting(2, "2024-05-02", 10))

    duplicates = [posting(1, "2024-05-01", 1), posting(2, "2024-05-02", 10)]
    balances_df = feeder.deliver(*duplicates, posting(3, "2020-01-01", 100)).read(
        ACCOUNT_BALANCES
    )
    assert values(balances_df, "n_postings", "debit") == [(1, 100), (2, 11)]


def test_late_upload_merges_two_sessions(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "import_batches", follow_uploads)

    def ingest_and_sessionize(*uploads):
        jobs = [
            order_job(batch_id, submitted_at=f"2024-03-10 {time}")
            for batch_id, time in uploads
        ]
        sessions_df = merge_slots_into_sessions(
            feeder.deliver(*jobs).read(UPLOAD_SLOTS)
        )
        return values(sessions_df, "first_at", "n_uploads", "last_batch_id")

    assert (
        len(
            ingest_and_sessionize(
                (5, "01:50:00"), (2, "02:50:00"), (3, "03:20:00.000001")
            )
        )
        == 3
    )
    assert ingest_and_sessionize((4, "02:20:00"), (1, "02:50:00")) == [
        (datetime(2024, 3, 10, 1, 50), 4, 2),
        (datetime(2024, 3, 10, 3, 20, 0, 1), 1, 3),
    ]


def test_backfill_sizes_state_partitions_from_input_and_restores_settings(
    spark, tmp_path, settings
):
    n_cores = spark.sparkContext.defaultParallelism
    settings({"spark.sql.shuffle.partitions": str(3 * n_cores)})
    entries = ledger(posting(1, "2024-05-01", 1), posting(2, "2024-05-02", 10))
    tables = Tables(spark, write_tables(tmp_path, ledger_entries=entries))

    def build_writer(stream_df, output_dir):
        return upsert_stream_to_table(
            stream_df.groupBy("account").count(), output_dir, "counts", ["account"]
        )

    snapshot = backfill(
        tables.ledger_entries, build_writer, str(tmp_path / "books"), n_pieces=1
    )
    assert values(snapshot.read("counts"), "account", "count") == [("Bank", 2)]
    state_dirs = tmp_path.glob("books/progress/state/*/[0-9]*")
    assert {int(state_dir.name) for state_dir in state_dirs} == set(range(n_cores))
    assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * n_cores)
