"""Silver write jobs: full rebuild, monthly backfill, and the strict and enriched variants."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.operators import silver as cleaning
from remitlake.operators.copies import find_duplicate_ids
from remitlake.operators.gold import MONTH_KEYS
from remitlake.operators.lookups import enrich
from remitlake.operators.sieve import prefilter_by_ids
from remitlake.plans.merge import recover_silver
from remitlake.schemas import SILVER_PARTITIONS
from remitlake.session import run_concurrently
from remitlake.sources import tables
from remitlake.sources.audit import record_run
from remitlake.sources.bronze import parsed_bronze
from remitlake.sources.silver import (
    BLOCKED_SCHEMA,
    MergeLog,
    SilverTable,
    collect_partitions,
    encode_partition_bank,
)


def bronze_to_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    audit_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Build Silver from the Bronze JSON files, quarantine corrupt lines, and return the run's audit row."""
    with parsed_bronze(spark, bronze_path, quarantine_path) as (records, corrupt_lines):
        return build_silver(records, silver_path, audit_path, corrupt_lines.count())


def build_silver(
    bronze: DataFrame, silver_path: str, audit_path: str, corrupt_line_count: int = 0
) -> DataFrame:
    """Overwrite Silver, reconcile all Bronze lines against the written rows, and return the audit row.

    Duplicate IDs are computed once and reused for both deduplication and the audit.
    """
    with tables.staged(find_duplicate_ids(bronze), "repeated-ids") as duplicate_ids:
        metrics = cleaning.compute_run_metrics(
            bronze,
            duplicate_ids,
            write_silver(bronze, silver_path, duplicate_ids).read(),
        )
        return record_run(
            metrics.withColumn(
                "corrupt_lines", F.lit(corrupt_line_count).cast("bigint")
            ),
            audit_path,
        )


def write_silver(
    bronze: DataFrame, silver_path: str, duplicate_ids: DataFrame | None = None
) -> SilverTable:
    """Overwrite Silver with the cleaned Bronze records and initialize the state for incremental merges."""
    table = SilverTable(bronze.sparkSession, silver_path)
    merge_log = MergeLog(bronze.sparkSession, silver_path)
    table.replace(cleaning.stored_rows(bronze, duplicate_ids))
    tables.overwrite(cleaning.blockers(bronze), merge_log.blocked_path)
    merge_log.note_build()
    return table


def replay_month(bronze: DataFrame, silver_path: str, year: int, month: int) -> None:
    """Rebuild one month of Silver from all Bronze records, leaving other months unchanged.

    Fails without changes if a payment now belongs to this month but is still stored in another.
    That other month must be replayed first.
    """
    table, merge_log = recover_silver(bronze.sparkSession, silver_path)
    with tables.staged(cleaning.build_month_rows(bronze, year, month), "month") as rows:
        in_month = F.col("partition_year").eqNullSafe(year) & F.col(
            "partition_month"
        ).eqNullSafe(month)
        conflicts = prefilter_by_ids(table.read().filter(~in_month), rows).join(
            rows, "transaction_id", "left_semi"
        )
        if conflicting_months := collect_partitions(conflicts, MONTH_KEYS):
            labels = sorted(
                "undated" if key[0] is None else "{}-{:02d}".format(*key)
                for key in conflicting_months
            )
            raise RuntimeError(
                f"payments of this month still lie in {labels}; replay those first, or rebuild Silver"
            )
        table.replace_month(rows, year, month)

    # Skip IDs still in Silver: their blocking records have yet to be merged, which will delete those rows.
    with tables.staged(cleaning.blockers(bronze), "failing") as candidates:
        blockers = candidates.join(
            prefilter_by_ids(table.read(), candidates), "transaction_id", "left_anti"
        )
        blockers.select(BLOCKED_SCHEMA.names).subtract(merge_log.blockers()).write.mode(
            "append"
        ).parquet(merge_log.blocked_path)
    merge_log.note_replay(year, month)


def quarantine_rejects(bronze: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine the Bronze records excluded from Silver, partitioned by reason, and return the written table."""
    return tables.replace_table(
        cleaning.rejected_records(bronze), quarantine_path, ["reason"]
    )


def build_strict_silver(
    silver: DataFrame, banks: DataFrame, strict_path: str, quarantine_path: str
) -> DataFrame:
    """Write the Silver rows with a known bank, INR currency and a valid timestamp; quarantine the rest."""
    spark = silver.sparkSession
    reason = F.col("reason")
    with tables.staged(
        cleaning.with_strict_rejection_reason(silver, banks), "judged-silver"
    ) as validated:
        valid_rows = encode_partition_bank(
            validated.filter(reason.isNull()).drop("reason")
        )
        strict_table, _ = run_concurrently(
            spark,
            partial(tables.replace_table, valid_rows, strict_path, SILVER_PARTITIONS),
            partial(
                tables.overwrite,
                validated.filter(reason.isNotNull()),
                quarantine_path,
                ["reason"],
            ),
        )
    return strict_table


def build_enriched_silver(
    silver: DataFrame, banks: DataFrame, categories: DataFrame, path: str
) -> DataFrame:
    """Write Silver enriched with official bank and category names, and return the written table."""
    return tables.replace_table(
        encode_partition_bank(enrich(silver, banks, categories)),
        path,
        SILVER_PARTITIONS,
    )
