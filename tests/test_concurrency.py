"""Test running steps in parallel."""

from functools import partial
from threading import Barrier

from batchbook.concurrency import run_in_parallel


def test_steps_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def run_step(name: str) -> tuple[str, str]:
        sc.setLocalProperty("step", name)
        barrier.wait()
        return sc.getLocalProperty("caller"), sc.getLocalProperty("step")

    sc.setLocalProperty("caller", "import")
    try:
        results = run_in_parallel(
            spark, partial(run_step, "post"), partial(run_step, "restage")
        )
    finally:
        sc.setLocalProperty("caller", None)
    assert results == [("import", "post"), ("import", "restage")]
    assert sc.getLocalProperty("step") is None
