"""Collect DataFrame metrics during a write, avoiding a second scan."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation


def write_with_metrics[T](
    df: DataFrame, write: Callable[[DataFrame], T], **metrics: Column
) -> tuple[T, dict[str, Any]]:
    """Pass ``df`` to ``write``, and return its result and the value of each aggregate metric.

    ``write`` must run one action and add no shuffle. The metrics are then collected in the job's
    final stage, where a retried task is counted only once.
    """
    observation = Observation()
    result = write(
        df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    )
    return result, observation.get
