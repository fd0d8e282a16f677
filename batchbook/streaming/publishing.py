"""Exactly-once sink shared by all streams, publishing one run per micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from batchbook.sources.books import Run, open_snapshot
from batchbook.sources.partitions import upsert


def aggregate_with_new_key_flag(
    stream: DataFrame, key: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Aggregate a stream by key, setting ``is_new`` for keys first seen in the current micro-batch.

    Unlike ``dropDuplicates``, this combines duplicate keys before the shuffle. It relies on
    ``current_timestamp`` being constant within a micro-batch and across its replays.
    """
    is_new = F.min("_arrival") == F.max("_arrival")
    timestamped = stream.withColumn("_arrival", current_timestamp())
    return timestamped.groupBy(*key).agg(is_new.alias("is_new"), *aggregations)


def publish_micro_batches(
    updates: DataFrame, folder: str, write_fn: Callable[[Run, DataFrame], object]
) -> DataStreamWriter:
    """Pass each micro-batch of new or updated rows to ``write_fn`` and publish its output.

    The epoch id is published along with the tables. If the stream stops before committing its
    checkpoint, Spark replays the micro-batch, which is then detected and skipped. The checkpoint
    is stored in the output folder, since neither is valid without the other.
    """
    spark = updates.sparkSession

    def publish_micro_batch(micro_batch: DataFrame, epoch_id: int) -> None:
        snapshot = open_snapshot(spark, folder)
        if epoch_id <= snapshot.epoch:
            # Spark commits a micro-batch's state only after all of its rows have been consumed.
            micro_batch.write.format("noop").mode("append").save()
            return
        run = snapshot.begin()
        write_fn(run, micro_batch)
        run.publish(epoch_id)

    return (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/progress")
        .foreachBatch(publish_micro_batch)
    )


def upsert_stream_to_table(
    updates: DataFrame, folder: str, table: str, key: Sequence[str]
) -> DataStreamWriter:
    """Upsert a streaming aggregate into a published table, rewriting only changed partitions."""
    return publish_micro_batches(
        updates, folder, lambda run, df: upsert(run, table, df, key)
    )
