"""Archive replay through a streaming job, for backfills and for testing rule changes.

The archive is split into time slices that are released sequentially. The job is started for each
slice and stops once it has caught up, so no micro-batch is larger than a slice.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from remitlake.sources.bronze import split_files_into_lines, write_lines
from remitlake.sources.files import Files
from remitlake.sources.queue import read_queue_stream
from remitlake.sources.tables import rebalance_for_write
from remitlake.sources.workspace import input_bytes, scratch_dir

# Target on-disk size of the archive data in each slice.
SLICE_BYTES = 256 * 1024**3


def replay_queue(
    archive_df: DataFrame,
    start_job: Callable[[DataFrame], StreamingQuery],
    min_slices: int = 1,
) -> None:
    """Replay archived deliveries in arrival order through the streaming query started by `start_job`."""
    spark = archive_df.sparkSession
    num_slices = _compute_slice_count(archive_df, min_slices)
    sliced_df = archive_df.withColumn(
        "slice", _assign_slice(archive_df, "received_at", num_slices)
    )
    if num_slices > 1:
        # The archive may be unsorted, so without rebalancing each task would write a file to every slice.
        sliced_df = rebalance_for_write(sliced_df, ["slice"])
    with scratch_dir(spark, "queue-replay") as replay_dir:
        staging_dir = f"{replay_dir}/cut"
        queue_dir = f"{replay_dir}/queue"
        sliced_df.write.partitionBy("slice").parquet(staging_dir)
        _replay_slices(
            spark,
            staging_dir,
            queue_dir,
            lambda: start_job(read_queue_stream(spark, queue_dir)),
        )


def replay_files(
    archive_df: DataFrame,
    landing_dir: str,
    start_job: Callable[[], StreamingQuery],
    min_slices: int = 1,
) -> None:
    """Replay the lines of archived Bronze files in write order into `landing_dir`, which the job monitors."""
    spark = archive_df.sparkSession
    num_slices = _compute_slice_count(archive_df, min_slices)
    sliced_df = split_files_into_lines(archive_df).withColumn(
        "slice", _assign_slice(archive_df, "written_at", num_slices)
    )
    with scratch_dir(spark, "files-replay") as staging_dir:
        write_lines(
            rebalance_for_write(sliced_df, ["slice", "folder_date"]),
            staging_dir,
            above=["slice"],
        )
        _replay_slices(spark, staging_dir, landing_dir, start_job)


def _replay_slices(
    spark: SparkSession,
    staging_dir: str,
    landing_dir: str,
    start_job: Callable[[], StreamingQuery],
) -> None:
    """Move slices into the landing directory one at a time, running the job to completion after each."""
    files = Files(spark)
    slice_names = files.find(staging_dir, "slice=*")
    for name in slice_names:
        files.move(f"{staging_dir}/{name}", f"{landing_dir}/{name}")
        start_job().awaitTermination()
    if not slice_names:
        start_job().awaitTermination()


def _compute_slice_count(archive_df: DataFrame, min_slices: int) -> int:
    return max(min_slices, math.ceil(input_bytes(archive_df) / SLICE_BYTES))


def _assign_slice(archive_df: DataFrame, timestamp_col: str, num_slices: int) -> Column:
    """Return a slice ID for each row that sorts chronologically. Rows with equal timestamps share a slice."""
    micros = F.unix_micros(timestamp_col)
    quantiles = [index / num_slices for index in range(1, num_slices)]
    boundaries = (
        archive_df.agg(F.percentile_approx(micros, quantiles)).first()[0]
        if quantiles
        else None
    )
    slice_index = (
        F.size(F.filter(F.lit(boundaries), lambda boundary: boundary < micros))
        if boundaries
        else F.lit(0)
    )
    return F.format_string("%06d", slice_index)
