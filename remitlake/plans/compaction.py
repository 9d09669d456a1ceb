"""Compaction job that rewrites many small Bronze files into a few large ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.functions.folders import date_in_path
from remitlake.functions.measures import row_count
from remitlake.operators.records import mark_corrupt
from remitlake.sources import tables
from remitlake.sources.bronze import quarantine_corrupt_lines, read_lines, write_lines
from remitlake.sources.files import Files, list_input_paths

# Target uncompressed size of each compacted file.
TARGET_FILE_BYTES = 256 * 1024**2


def compact_bronze(
    spark: SparkSession, bronze_path: str, copy_path: str, quarantine_path: str
) -> DataFrame:
    """Write a compacted copy of `bronze_path`, leaving the source files unchanged; see `compact_lines`.

    `copy_path` must be empty or contain a previous compacted copy, so a wrong path cannot cause data loss.
    """
    storage = Files(spark)
    if storage.overlap(bronze_path, copy_path):
        raise ValueError(
            f"the compacted copy {copy_path} must lie apart from its source {bronze_path}"
        )
    if storage.find(copy_path, "[!_]*") and not storage.exists(_counts_path(copy_path)):
        raise ValueError(
            f"{copy_path} holds files that are no finished compacted copy; choose another folder"
        )
    lines = read_lines(spark, bronze_path)
    # Empty files produce no rows, so take the paths from Spark's input file listing.
    return compact_lines(list_input_paths(lines), lines, copy_path, quarantine_path)


def compact_lines(
    files: DataFrame,
    lines: DataFrame,
    copy_path: str,
    quarantine_path: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Copy the well-formed `lines` of `files` unchanged into large files, preserving their date partitions.

    Corrupt lines are quarantined. The output is read back, and the job fails unless each partition's
    line count and checksum match the source. Returns counts per partition.
    """
    spark = lines.sparkSession
    with tables.staged(
        mark_corrupt(lines.drop("written_at"), "line"), "checked-lines"
    ) as checked:
        quarantine_corrupt_lines(checked, quarantine_path)
        valid_lines = checked.filter(~F.col("is_corrupt"))
        _write_large_files(valid_lines, copy_path, target_bytes)
        report = _verify_compaction(files, checked, read_lines(spark, copy_path))
        counts = tables.replace_table(report, _counts_path(copy_path))

    mismatch = counts.filter(~F.col("is_intact")).first()
    if mismatch:
        raise RuntimeError(f"the compacted copy differs from its source: {mismatch}")
    return counts.drop("is_intact")


def _counts_path(copy_path: str) -> str:
    return f"{copy_path}/_upkeep/counts"


def _write_large_files(lines: DataFrame, copy_path: str, target_bytes: int) -> None:
    """Write files of up to roughly `target_bytes`, keeping each source file's lines together."""
    sizes = lines.groupBy(F.col("folder_date").alias("sized_date")).agg(
        F.sum(F.octet_length("line")).alias("bytes")
    )
    # Staging gives Spark size statistics for this small table, so the join does not shuffle the lines.
    with tables.staged(sizes, "day-sizes") as staged_sizes:
        lines_with_sizes = lines.join(
            staged_sizes, F.col("folder_date").eqNullSafe(F.col("sized_date"))
        )
        file_number = F.pmod(
            F.xxhash64("object_path"), F.ceil(F.col("bytes") / target_bytes)
        )
        write_lines(lines_with_sizes.repartition("folder_date", file_number), copy_path)


def _verify_compaction(
    files: DataFrame, source: DataFrame, copy: DataFrame
) -> DataFrame:
    checksum = F.sum(F.xxhash64("line").cast("decimal(20, 0)"))
    is_valid = ~F.col("is_corrupt")
    summaries = [
        files.groupBy(date_in_path(F.col("object_path")).alias("folder_date")).agg(
            row_count().alias("input_files")
        ),
        source.filter(is_valid)
        .groupBy("folder_date")
        .agg(row_count().alias("expected"), checksum.alias("expected_sum")),
        source.filter(~is_valid)
        .groupBy("folder_date")
        .agg(row_count().alias("corrupt_lines")),
        copy.groupBy("folder_date").agg(
            row_count().alias("records"),
            checksum.alias("found_sum"),
            F.count_distinct("object_path").alias("output_files"),
        ),
    ]
    combined = summaries[0]
    for summary in summaries[1:]:
        combined = combined.unionByName(summary, allowMissingColumns=True)
    agg_exprs = [
        F.coalesce(F.max(name), F.lit(0)).alias(name)
        for name in combined.columns
        if name != "folder_date"
    ]
    is_intact = (F.col("records") == F.col("expected")) & (
        F.col("found_sum") == F.col("expected_sum")
    )
    return (
        combined.groupBy("folder_date")
        .agg(*agg_exprs)
        .select(
            "folder_date",
            "input_files",
            "records",
            "corrupt_lines",
            "output_files",
            is_intact.alias("is_intact"),
        )
    )
