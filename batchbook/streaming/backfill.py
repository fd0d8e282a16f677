"""Replay stored tables through a stream, simulating periodic runs by a scheduler."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from batchbook.sizing import get_shuffle_partitions, estimate_state_partitions
from batchbook.sources.books import Snapshot, open_snapshot
from batchbook.sources.folders import StorageFolder
from batchbook.sources.scratch import new_scratch_path


def backfill(
    table: DataFrame,
    build_writer: Callable[[DataFrame, str], DataStreamWriter],
    output_dir: str | None = None,
    n_pieces: int = 3,
) -> Snapshot:
    """Replay a table through a stream in unordered chunks and return the published snapshot.

    The stream stops after each chunk and resumes from its checkpoint for the next one.
    The output folder must be new, or the stream would double-count rows.
    """
    return backfill_together([table], build_writer, output_dir, n_pieces)


def backfill_together(
    tables: Sequence[DataFrame],
    build_writer: Callable[..., DataStreamWriter],
    output_dir: str | None = None,
    n_pieces: int = 3,
) -> Snapshot:
    """Run `backfill` with one input stream per table. Each table is chunked independently."""
    spark = tables[0].sparkSession
    snapshot = open_snapshot(spark, output_dir)
    if snapshot.epoch >= 0:
        raise FileExistsError(f"a stream has already published to {snapshot.folder}")

    sources = [
        _ChunkedSource(table, n_pieces, seed) for seed, table in enumerate(tables)
    ]
    writer = build_writer(
        *[source.stream for source in sources], snapshot.folder
    ).trigger(availableNow=True)
    while any(source.waiting for source in sources):
        for source in sources:
            source.deliver()
        _start_stream(
            spark, writer, estimate_state_partitions(*tables)
        ).awaitTermination()
    return open_snapshot(spark, snapshot.folder)


def _start_stream(
    spark: SparkSession, writer: DataStreamWriter, n_partitions: int
) -> StreamingQuery:
    """Start a stream with ``n_partitions`` state partitions, then restore the session config.

    Each state partition writes several files per micro-batch, however few rows it has. A stream
    takes its partition count from a copy of the session config that it makes at startup.
    """
    original_partitions = get_shuffle_partitions(spark)
    spark.conf.set("spark.sql.shuffle.partitions", n_partitions)
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


class _ChunkedSource:
    """A streaming file source that delivers a table one chunk at a time."""

    def __init__(self, table: DataFrame, n_pieces: int, seed: int):
        spark = table.sparkSession
        base_dir = new_scratch_path(spark, "pieces")
        chunk_id = pmod(
            xxhash64(monotonically_increasing_id(), lit(seed)), lit(n_pieces)
        )
        table.withColumn("piece", chunk_id).write.partitionBy("piece").parquet(
            f"{base_dir}/waiting"
        )
        names = StorageFolder(spark, f"{base_dir}/waiting").names()
        self.waiting = sorted(name for name in names if name.startswith("piece="))
        if not self.waiting:
            # Deliver one empty chunk so that the stream still publishes its empty result.
            table.write.parquet(f"{base_dir}/waiting/empty")
            self.waiting = ["empty"]
        self._folder = StorageFolder(spark, base_dir)
        self._folder.make("arrived")
        self.stream = spark.readStream.schema(table.schema).parquet(
            f"{base_dir}/arrived/*"
        )

    def deliver(self) -> None:
        """Move the next pending chunk, if any, into the stream's source folder."""
        if self.waiting:
            self._folder.rename(
                f"waiting/{self.waiting.pop(0)}", f"arrived/{len(self.waiting)}"
            )
