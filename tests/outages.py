"""Fault injection helpers that simulate executor loss in a local Spark session."""

from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import DataFrame, SparkSession

PAUSE_SECONDS = 0.5


@contextmanager
def outages(spark: SparkSession) -> Iterator[Counter]:
    """Periodically kill the running tasks and unregister all shuffle output.

    Each Spark job is interrupted at most once, since Spark aborts a stage after four consecutive
    failures. Yields a counter with running totals of ``outages`` and ``killed`` tasks.
    """
    sc = spark.sparkContext._jsc.sc()
    stop_event = Event()
    counts = Counter()

    def inject_failures() -> None:
        recovering_jobs = set()
        while not stop_event.wait(PAUSE_SECONDS):
            active_jobs = set(spark.sparkContext.statusTracker().getActiveJobsIds())
            if not active_jobs or active_jobs & recovering_jobs:
                continue
            recovering_jobs = active_jobs
            sc.env().mapOutputTracker().removeOutputsOnExecutor(sc.env().executorId())
            next_task_id = sc.taskScheduler().nextTaskId()
            for task_id in range(next_task_id - sc.defaultParallelism(), next_task_id):
                counts["killed"] += sc.killTaskAttempt(task_id, False, "staged outage")
            counts["outages"] += 1

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield counts
        finally:
            stop_event.set()
        future.result()


def assert_survives_outages(
    job: Callable[[SparkSession, str], DataFrame], spark: SparkSession, data_dir: str
) -> None:
    """Assert that the job returns the same rows with and without simulated `outages`."""
    with outages(spark) as counts:
        rows_with_outages = Counter(map(repr, job(spark, data_dir).collect()))
    print(f"{job.__name__} met {dict(counts)}")
    assert counts["outages"] and rows_with_outages
    assert rows_with_outages == Counter(map(repr, job(spark, data_dir).collect()))
