"""Intermediate results, kept in the shared folder that the cluster names in `spark.checkpoint.dir`.

Nothing here lives on an executor, so losing one never loses a result whose lineage was cut.
"""

import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from remitlake.sources.files import Files

_SMALL_SIZE_THRESHOLD_BYTES = 32 * 1024**2


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="remitlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a path under the checkpoint directory that is unique across runs."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def scratch_dir(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Create a temporary directory under the checkpoint directory, scoped to a `with` block."""
    return Files(spark).temporary_folder(get_checkpoint_dir(spark), label)


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the tables `df` reads. Spark reports a very large value for unknown sizes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the total input of `df` is small enough for a single task."""
    return input_bytes(df) < _SMALL_SIZE_THRESHOLD_BYTES
