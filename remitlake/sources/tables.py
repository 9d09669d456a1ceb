"""Parquet table reads and idempotent writes."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from remitlake.session import configure_session
from remitlake.sources.files import Files
from remitlake.sources.workspace import (
    input_bytes,
    is_small,
    make_unique_path,
    scratch_dir,
)

# Typical size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 64 * 1024**2

# Only this library reads working tables, so they can use stronger compression than the session default.
_WORKING_CODEC = "zstd"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with an explicit schema, returning columns in schema order."""
    return (
        configure_session(spark).read.schema(schema).parquet(path).select(schema.names)
    )


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    if Files(spark).exists(path):
        return read_table(spark, path, schema)
    return create_empty_df(spark, schema)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the last full table write completed, based on its `_SUCCESS` marker."""
    return Files(spark).exists(f"{path}/_SUCCESS")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def repartition_for_parallelism(frame: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work, unless the input has a row group per core.

    Hash partitioning on `unique_key` avoids the sort Spark uses to make round-robin partitioning deterministic.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(cores, *unique_key)
        if input_bytes(frame) < cores * _ROW_GROUP_BYTES
        else frame
    )


def rebalance_for_write(frame: DataFrame, partitions: Sequence[str]) -> DataFrame:
    """Rebalance rows to write few files per partition, splitting skewed partitions across tasks."""
    if is_small(frame):
        # Rebalancing is size-based, so a single task would write every file of a small input.
        return frame.repartition(
            frame.sparkSession.sparkContext.defaultParallelism, *partitions
        )
    return frame.hint("rebalance", *partitions)


def create_rebalanced_writer(
    frame: DataFrame, partitions: Sequence[str]
) -> DataFrameWriter:
    """Create a writer, rebalanced and partitioned by the given columns, if any."""
    return (
        rebalance_for_write(frame, partitions).write.partitionBy(*partitions)
        if partitions
        else frame.write
    )


def replace_table(
    frame: DataFrame, path: str, partitions: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire table and read it back."""
    overwrite(frame, path, partitions)
    return read_table(frame.sparkSession, path, frame.schema)


def materialize_working_table(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite a working table and read it back."""
    overwrite(frame, path, compression=_WORKING_CODEC)
    return read_table(frame.sparkSession, path, frame.schema)


def materialize_scratch_table(frame: DataFrame, label: str) -> DataFrame:
    """Materialize `frame` as Parquet in the checkpoint directory. Unlike a checkpoint, this allows column pruning."""
    return materialize_working_table(frame, make_unique_path(frame.sparkSession, label))


@contextmanager
def staged(frame: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize `frame` for a `with` block. Unlike a cache, it can exceed executor storage and survives executor loss."""
    with scratch_dir(frame.sparkSession, label) as staging_dir:
        yield materialize_working_table(frame, f"{staging_dir}/rows")


def overwrite(
    frame: DataFrame,
    path: str,
    partitions: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Overwrite an entire table. Raise if the directory contains unrelated files, so a wrong path causes no data loss."""
    if Files(frame.sparkSession).holds_others(
        path, f"{partitions[0]}=*" if partitions else "part-*.parquet"
    ):
        raise ValueError(
            f"{path} holds files that are no part of this table; choose another folder"
        )
    writer = create_rebalanced_writer(frame, partitions).option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").parquet(path, compression=compression)


def overwrite_partitions(
    frame: DataFrame, path: str, partitions: Sequence[str], rebalance: bool = True
) -> None:
    """Overwrite only the partitions present in `frame`, using dynamic partition overwrite.

    Disable `rebalance` when rows are still clustered by their source partitions. Unless the input is small, it is
    then written without a shuffle, producing roughly as many files as were read.
    """
    writer = (
        create_rebalanced_writer(frame, partitions)
        if rebalance or is_small(frame)
        else frame.write.partitionBy(*partitions)
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def append_rows(frame: DataFrame, path: str) -> None:
    """Append a small DataFrame to a log table as a single file."""
    frame.repartition(1).write.mode("append").parquet(path)


def append_missing_rows(
    frame: DataFrame, path: str, key: str, partitions: Sequence[str] = ()
) -> DataFrame:
    """Idempotently append rows whose key is not yet in the table, and return the table."""
    spark = frame.sparkSession
    existing_df = read_table_or_empty(spark, path, frame.schema)
    missing_df = frame.join(existing_df.select(key), key, "left_anti")
    create_rebalanced_writer(missing_df, partitions).mode("append").parquet(path)
    return read_table(spark, path, frame.schema)


def upsert(frame: DataFrame, path: str, key: str, partition_col: str) -> DataFrame:
    """Upsert rows by key and return the table. Only affected partitions are rewritten."""
    spark = frame.sparkSession
    if not Files(spark).exists(path):
        return replace_table(frame, path, [partition_col])

    def collect_partitions(df: DataFrame) -> set:
        return {row[0] for row in df.select(partition_col).distinct().collect()}

    existing_df = read_table(spark, path, frame.schema)
    with staged(frame.subtract(existing_df), "changed") as changed_df:
        affected_partitions = collect_partitions(
            changed_df.unionByName(existing_df.join(changed_df, key, "left_semi"))
        )
        unchanged_df = existing_df.filter(
            F.col(partition_col).isin(affected_partitions)
        ).join(changed_df, key, "left_anti")
        with staged(unchanged_df.unionByName(changed_df), "upserted") as merged_df:
            overwrite_partitions(merged_df, path, [partition_col])
            for empty_partition in affected_partitions - collect_partitions(merged_df):
                overwrite(
                    merged_df.limit(0).drop(partition_col),
                    f"{path}/{partition_col}={empty_partition}",
                )
    return read_table(spark, path, frame.schema)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for a `with` block. Lineage is preserved, so lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
