"""Test restricting an aggregation to selected batches."""

import pytest
from pyspark.sql.functions import col, explode, lit

from batchbook.operators.batches import aggregate_batches


@pytest.mark.parametrize(("threshold", "n_aggregated"), [("10MB", 6), ("-1", 12)])
def test_aggregates_only_selected_batches(spark, settings, threshold, n_aggregated):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    df = spark.range(12).select((col("id") % 4).alias("batch_id"))
    batches = spark.range(1).select(explode(lit([1, 3, 3, 9])).alias("batch_id"))
    input_counts = []

    def count_by_batch(input_df):
        input_counts.append(input_df.count())
        return input_df.groupBy("batch_id").count()

    assert sorted(aggregate_batches(df, batches, count_by_batch).collect()) == [
        (1, 3),
        (3, 3),
    ]
    assert input_counts == [n_aggregated]
