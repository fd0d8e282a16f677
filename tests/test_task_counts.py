"""The task count for decoding uploads scales with input size, even with many shuffle partitions."""

import pytest

from batchbook.sizing import BYTES_PER_CPU_BOUND_TASK, estimate_task_count


@pytest.fixture
def n_cores(spark, as_if_large, settings):
    """Return the session's core count and set shuffle partitions to ten times that value."""
    parallelism = spark.sparkContext.defaultParallelism
    settings({"spark.sql.shuffle.partitions": str(10 * parallelism)})
    return parallelism


def test_task_count_scales_with_input_up_to_shuffle_partition_count(spark, n_cores):
    longs_per_wave = n_cores * BYTES_PER_CPU_BOUND_TASK // 8
    task_counts = [
        estimate_task_count(spark.range(n_waves * longs_per_wave))
        for n_waves in (0, 3, 100)
    ]
    assert task_counts == [n_cores, 3 * n_cores, 10 * n_cores]
