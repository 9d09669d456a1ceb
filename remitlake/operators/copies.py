"""Deduplicate payments, keeping the earliest record and breaking ties on the remaining columns in ascending order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlake.functions.values import event_time
from remitlake.operators.ranking import first_per_key
from remitlake.operators.sieve import (
    hash_ids,
    build_bloom_filter,
    build_duplicate_bloom_filter,
    split_by_bloom_filter,
)
from remitlake.schemas import BRONZE
from remitlake.sources.tables import materialize_scratch_table

# Deduplication keeps the first record per payment when sorted by these columns, ascending with nulls last.
_DEDUP_ORDER = ("event_ts", *BRONZE.names[1:])


def with_event_time(records: DataFrame) -> DataFrame:
    """Add `event_ts` parsed from `txn_timestamp`, or null if it cannot be parsed."""
    return records.withColumn("event_ts", event_time(F.col("txn_timestamp")))


def deduplicate_keep_earliest(bronze: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the earliest record per `transaction_id`, with `event_ts`, in a single pass that sorts all records."""
    return first_per_key(
        with_event_time(bronze),
        ["transaction_id"],
        [*_precedence_order(), *tie_breakers],
    )


def find_duplicate_ids(bronze: DataFrame) -> DataFrame:
    """Return each duplicated `transaction_id`, including null, with its record count in `copies`."""
    return (
        bronze.groupBy("transaction_id")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )


def deduplicate_records(
    bronze: DataFrame, duplicate_ids: DataFrame | None = None
) -> DataFrame:
    """Deduplicate like `deduplicate_keep_earliest`, for Bronze that is cheap to rescan by column (Parquet or cached).

    Most payments have no duplicates. These bypass the sort, so downstream filters and
    column pruning are pushed down to the scan.
    """
    unique, candidates = split_duplicate_candidates(bronze, duplicate_ids)
    return with_event_time(unique).unionByName(deduplicate_keep_earliest(candidates))


def flag_duplicates(bronze: DataFrame) -> DataFrame:
    """Add `is_defeated`, true for records that deduplication would drop. Exactly one is kept even among identical records.

    Duplicates are first ranked within their input partition. Only the top record from each is then ranked
    globally, so a hot key never sends all of its records to one task.
    """
    unique, candidates = split_duplicate_candidates(bronze)
    row_number = F.row_number().over(
        Window.partitionBy("transaction_id", "heat").orderBy(*_precedence_order())
    )
    locally_ranked = (
        with_event_time(candidates)
        .withColumn("heat", F.spark_partition_id())
        .withColumn("place", row_number)
    )
    duplicate_partition_id = F.when(F.col("place") > 1, F.col("heat"))
    globally_ranked = locally_ranked.withColumn(
        "heat", duplicate_partition_id
    ).withColumn("place", row_number)

    is_duplicate = F.col("heat").isNotNull() | (F.col("place") > 1)
    flagged = globally_ranked.select(*bronze.columns, is_duplicate.alias("is_defeated"))
    return flagged.unionByName(unique.withColumn("is_defeated", F.lit(False)))


def build_ranked_struct(*tie_breakers: str) -> Column:
    """Pack a record and its `event_ts` into a struct that sorts in deduplication order, then by `tie_breakers`."""
    fields = [f"{name} IS NULL AS no_{name}, {name}" for name in _DEDUP_ORDER]
    return F.expr(f"struct({', '.join([*fields, *tie_breakers])})")


def unpack_ranked_struct(struct_col: str) -> list[str]:
    """Return `transaction_id` followed by the record's field paths in a `build_ranked_struct` column."""
    return ["transaction_id", *(f"{struct_col}.{name}" for name in _DEDUP_ORDER)]


def _precedence_order() -> list[Column]:
    return [F.asc_nulls_last(name) for name in _DEDUP_ORDER]


def split_duplicate_candidates(
    bronze: DataFrame, duplicate_ids: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split records into those known to have a unique id and possible duplicates.

    Pass `duplicate_ids` if the result of `find_duplicate_ids` is already stored. Otherwise duplicates are found by
    aggregating 8-byte id hashes, and their Bloom filter is materialised for reuse. The split does not shuffle
    either output. A false positive only adds a unique record to the duplicate candidates.
    """
    if duplicate_ids is not None:
        return split_by_bloom_filter(
            bronze, build_bloom_filter(hash_ids(duplicate_ids))
        )
    return split_by_bloom_filter(
        bronze,
        materialize_scratch_table(build_duplicate_bloom_filter(bronze), "repeated-ids"),
    )
