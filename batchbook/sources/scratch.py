"""Intermediate results on shared storage, where they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subfolder of ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="batchbook-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/batchbook-{sc.applicationId}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch storage and reading it back.

    Like a checkpoint, this truncates the lineage. The Parquet copy also enables column pruning
    downstream and gives the planner accurate size statistics. Pass ``spark`` to read the result
    in another session, for example to move it out of a micro-batch's session.
    """
    spark = spark or rows.sparkSession
    folder = new_scratch_path(spark, "rows")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
