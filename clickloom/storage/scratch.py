"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under the session's ``spark.checkpoint.dir``.

    All paths of one application share a folder named after it, which can be expired once the application has ended.
    """
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/clickloom-{app_id}/{prefix}-{uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so that it is computed only once.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    path = scratch_folder(df.sparkSession, prefix)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickloom-"))
    return sc.getCheckpointDir()
