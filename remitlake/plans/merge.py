"""Jobs that update Silver in place: merging new records and compacting the small files that merges create.

Both stage all their output before modifying the table. An interrupted run is completed by the next
one, so a failure at any point cannot lose or duplicate data.
"""

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from remitlake.functions.measures import sum_counts
from remitlake.operators import silver as cleaning
from remitlake.operators.copies import deduplicate_keep_earliest
from remitlake.operators.records import parse_lines, select_well_formed_records
from remitlake.schemas import SILVER_PARTITIONS, STORED_SILVER
from remitlake.session import run_concurrently
from remitlake.sources import tables
from remitlake.sources.bronze import quarantine_corrupt_lines
from remitlake.sources.files import Files
from remitlake.sources.silver import (
    BLOCKED_SCHEMA,
    CHANGES_SCHEMA,
    MergeLog,
    SilverTable,
    collect_partitions,
    encode_partition_bank,
    restore_partition_bank,
)
from remitlake.sources.workspace import checkpoint_df

# A partition is compacted if it has multiple files and their average size is below this threshold.
SMALL_FILE_BYTES = 16 * 1024**2

# Maximum size of the broadcast hash table of incoming IDs, and the per-entry overhead on top of the ID.
MAX_BROADCAST_BYTES = 256 * 1024**2
_BYTES_PER_BROADCAST_ROW = 128


def merge_lines(lines: DataFrame, silver_path: str, quarantine_path: str) -> None:
    """Merge lines from new Bronze files into Silver and quarantine the corrupt ones."""
    corrupt_line = F.when(F.col("is_corrupt"), F.col("line"))
    with tables.cached(parse_lines(lines).withColumn("line", corrupt_line)) as parsed:
        quarantine_corrupt_lines(parsed, quarantine_path)
        merge_records(select_well_formed_records(parsed), silver_path)


def merge_records(incoming: DataFrame, silver_path: str) -> None:
    """Merge new Bronze records into Silver, producing the same result as a full build over all records.

    Only partitions containing an incoming ID are read, and only those with deleted rows are rewritten;
    others get at most one new file. The merge is idempotent.
    """
    table, log = recover_silver(incoming.sparkSession, silver_path)
    log.require_whole()
    ids = _distinct_ids(incoming)
    _merge_changes(
        table,
        log,
        cleaning.compute_merge_changes(
            incoming, table.rows_with(ids), log.blockers(ids)
        ),
    )


def rebuild_payments(ids: DataFrame, bronze: DataFrame, silver_path: str) -> None:
    """Recompute Silver rows for `transaction_id`s whose Bronze records were replaced, matching a full build.

    The record that supplies or blocks an ID may be gone, and any previously dropped duplicate may now be
    the earliest. Unlike a merge, this therefore scans all of Bronze.
    """
    table, log = recover_silver(bronze.sparkSession, silver_path)
    log.require_whole()
    ids = _distinct_ids(ids)
    existing = cleaning.to_bronze_records(table.rows_with(ids))
    with tables.staged(
        deduplicate_keep_earliest(bronze.join(ids, "transaction_id", "left_semi")),
        "first-copies",
    ) as earliest:
        added = earliest.subtract(existing).withColumn("change", F.lit("added"))
        _merge_changes(
            table,
            log,
            added.union(
                existing.subtract(earliest).withColumn("change", F.lit("removed"))
            ),
        )
        log.lift(log.blockers(ids).exceptAll(earliest.select(BLOCKED_SCHEMA.names)))


def compact_silver(
    spark: SparkSession, silver_path: str, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Compact partitions that merges have left with many small files, without changing any rows.

    Returns each partition's row count and its file counts before and after compaction.
    """
    table, log = recover_silver(spark, silver_path)
    log.require_whole()
    stats_before = checkpoint_df(table.file_counts())
    file_count = F.col("files")
    fragmented = collect_partitions(
        stats_before.filter(
            (file_count > 1) & (F.col("bytes") < file_count * small_file_bytes)
        )
    )
    if fragmented:
        merge_id = log.new_merge()
        tables.overwrite(
            tables.create_empty_df(spark, CHANGES_SCHEMA), log.changes_path(merge_id)
        )
        _commit_merge(
            table,
            log,
            merge_id,
            table.read_partitions(fragmented),
            fragmented,
            regroup=True,
        )

    files_before = stats_before.select(
        *SILVER_PARTITIONS, "sender_bank_code", file_count.alias("files_before")
    )
    combined = table.file_counts().unionByName(files_before, allowMissingColumns=True)
    return (
        restore_partition_bank(combined, combined.columns)
        .groupBy(*SILVER_PARTITIONS)
        .agg(
            F.max("row_count").alias("row_count"),
            F.max("files_before").alias("files_before"),
            F.max(file_count).alias("files_after"),
        )
    )


def recover_silver(
    spark: SparkSession, silver_path: str
) -> tuple[SilverTable, MergeLog]:
    """Complete any interrupted merge, then return the Silver table and its merge log."""
    Files(spark).make_folder(silver_path)
    table = SilverTable(spark, silver_path)
    log = MergeLog(spark, silver_path)
    for merge_id in log.interrupted():
        _apply_merge(
            table,
            log,
            merge_id,
            collect_partitions(_changed_rows(log, merge_id, "removed")),
            resuming=True,
        )
    return table, log


def _fits_broadcast(records: DataFrame) -> bool:
    (estimated_bytes,) = records.agg(
        sum_counts(F.octet_length("transaction_id") + _BYTES_PER_BROADCAST_ROW)
    ).first()
    return estimated_bytes <= MAX_BROADCAST_BYTES


def _distinct_ids(records: DataFrame) -> DataFrame:
    """Return the distinct IDs of stored or cached records, with a broadcast hint if they are small enough."""
    ids = records.select("transaction_id").distinct()
    return F.broadcast(ids) if _fits_broadcast(records) else ids


def _merge_changes(table: SilverTable, log: MergeLog, changes: DataFrame) -> None:
    merge_id = log.new_merge()
    tables.overwrite(changes, log.changes_path(merge_id))
    removed = _changed_rows(log, merge_id, "removed")
    partitions = collect_partitions(removed)
    ids = removed.select("transaction_id").distinct()
    # Only a broadcast join keeps each partition's rows co-located.
    can_broadcast = _fits_broadcast(removed)
    retained = table.read_partitions(partitions).join(
        F.broadcast(ids) if can_broadcast else ids, "transaction_id", "left_anti"
    )
    _commit_merge(table, log, merge_id, retained, partitions, regroup=not can_broadcast)


def _commit_merge(
    table: SilverTable,
    log: MergeLog,
    merge_id: str,
    retained: DataFrame,
    partitions: list[Row],
    regroup: bool,
) -> None:
    """Stage the `retained` rows of the `partitions` being rewritten, then apply the merge."""
    tables.overwrite(retained, log.remainder_path)
    log.mark(merge_id, "staged")
    _apply_merge(table, log, merge_id, partitions, resuming=False, regroup=regroup)


def _apply_merge(
    table: SilverTable,
    log: MergeLog,
    merge_id: str,
    partitions: list[Row],
    resuming: bool,
    regroup: bool = True,
) -> None:
    if partitions or resuming:
        table.replace_partitions(
            tables.read_table(table.spark, log.remainder_path, STORED_SILVER),
            partitions,
            regroup,
        )
    added = _changed_rows(log, merge_id, "added")
    if resuming:
        added = added.join(
            table.read().select("transaction_id"), "transaction_id", "left_anti"
        )
    # Appending is safe: duplicate or superseded blockers do not affect later results.
    blockers_writer = cleaning.blockers(log.changes([merge_id])).write.mode("append")
    run_concurrently(
        table.spark,
        partial(table.append, added),
        partial(blockers_writer.parquet, log.blocked_path),
    )
    log.mark(merge_id, "applied")


def _changed_rows(log: MergeLog, merge_id: str, change: str) -> DataFrame:
    return encode_partition_bank(
        cleaning.clean_to_silver(
            log.changes([merge_id]).filter(F.col("change") == change), origin="merged"
        )
    )
