"""Storage for intermediate results in the shared directory set by ``spark.checkpoint.dir``.

Scratch directories are deleted when the application that created them exits.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from farelake.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, setting it if needed.

    Only local sessions fall back to a temporary directory when none is configured.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and not current_dir.startswith(
        f"{files.qualify_path(spark, configured_dir)}/"
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="farelake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in this application's shared scratch space."""
    scratch_dir = f"{_get_checkpoint_folder(spark)}/scratch-{uuid4().hex}"
    files.create_temp_folder(spark, scratch_dir)
    return f"{scratch_dir}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so it is computed once and survives executor loss."""
    _get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, name: str) -> DataFrame:
    """Like ``materialize``, but write Parquet, which is smaller and supports column pruning."""
    path = new_scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
