"""Queries that build, merge into and report on Silver."""

from pyspark.sql import DataFrame, SparkSession

from remitlake.operators.records import parse_lines, select_well_formed_records
from remitlake.plans import silver as jobs
from remitlake.plans.bank_history import apply_bank_list, with_payment_totals
from remitlake.plans.merge import compact_silver, merge_lines
from remitlake.plans.warehouse import load_star
from remitlake.queries.staging import create_lake_with_silver, new_lake, derive_silver
from remitlake.reports import business, consistency, quality
from remitlake.sources.bronze import restore_bronze
from remitlake.sources.extracts import Extracts
from remitlake.sources.layout import Lake
from remitlake.sources.silver import SilverTable, restore_partition_bank
from remitlake.sources.tables import staged
from remitlake.sources.workspace import checkpoint_df
from remitlake.streaming.replay import replay_files
from remitlake.streaming.silver_upsert import start_silver_upsert

_CORE_COLUMNS = (
    "transaction_id",
    "event_ts",
    "sender_bank_code",
    "sender_upi_id",
    "merchant_upi_id",
    "amount",
    "status",
    "is_fraud",
    "amount_bucket",
    "data_quality_flag",
    "partition_year",
    "partition_month",
    "partition_bank",
)


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Build Silver from Bronze JSON partitioned by day, and return the stored table."""
    lake = new_lake(spark)
    restore_bronze(Extracts(spark, folder).bronze(), lake.bronze)
    jobs.bronze_to_silver(
        spark, lake.bronze, lake.silver, lake.audit("silver"), lake.corrupt_lines
    )
    return restore_partition_bank(SilverTable(spark, lake.silver).read())


def silver_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Build Silver and return the run's audit metrics, which account for every Bronze record."""
    lake = new_lake(spark)
    return jobs.build_silver(
        Extracts(spark, folder).bronze(), lake.silver, lake.audit("silver")
    ).drop("corrupt_lines")


def silver_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the Bronze records excluded from Silver and return them with their rejection reason."""
    rejects = jobs.quarantine_rejects(
        Extracts(spark, folder).bronze(), new_lake(spark).quarantine("rejects")
    )
    return rejects.select(
        "transaction_id",
        "txn_timestamp",
        "sender_bank_code",
        "amount",
        "folder_date",
        "reason",
    )


def silver_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Build Silver, excluding rows with unknown banks, foreign currencies or unparseable timestamps."""
    lake = new_lake(spark)
    banks = Extracts(spark, folder).banks()
    strict_df = jobs.build_strict_silver(
        derive_silver(spark, folder),
        banks,
        lake.table("strict"),
        lake.quarantine("strict"),
    )
    return restore_partition_bank(strict_df, _CORE_COLUMNS)


def silver_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Write Silver enriched with bank and merchant category names from the dimension tables."""
    extracts = Extracts(spark, folder)
    path = new_lake(spark).table("enriched")
    enriched = jobs.build_enriched_silver(
        derive_silver(spark, folder), extracts.banks(), extracts.categories(), path
    )
    bank_columns = ("sender_bank_code", "bank_name", "upi_handle", "bank_known")
    category_columns = (
        "merchant_category_code",
        "category_name",
        "category_tier",
        "category_known",
    )
    return enriched.select(
        "transaction_id", "transaction_date", "amount", *bank_columns, *category_columns
    )


def silver_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build Silver, merge newly arrived files into it, and return it with each row's `origin`."""
    extracts = Extracts(spark, folder)
    lake = new_lake(spark)
    table = jobs.write_silver(extracts.bronze(), lake.silver)
    merge_lines(extracts.bronze_lines(), lake.silver, lake.quarantine("bronze_lines"))
    return restore_partition_bank(table.read(), [*_CORE_COLUMNS, "origin"])


def _stream_into_silver(spark: SparkSession, folder: str, merges: int = 1) -> Lake:
    """Create a lake and stream the raw files into its Silver table in at least `merges` micro-batches."""
    files = Extracts(spark, folder).bronze_files()
    lake = new_lake(spark)
    replay_files(
        files, lake.bronze, lambda: start_silver_upsert(spark, lake), min_slices=merges
    )
    return lake


def stream_silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream of Bronze files into an empty Silver table and return the result."""
    return restore_partition_bank(
        SilverTable(spark, _stream_into_silver(spark, folder).silver).read(),
        _CORE_COLUMNS,
    )


def silver_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact a Silver table written by a stream, and return row and file counts per partition."""
    return compact_silver(spark, _stream_into_silver(spark, folder, merges=2).silver)


def silver_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report which months of stored Silver are stale against Bronze, including files that arrived after the build."""
    extracts = Extracts(spark, folder)
    table = SilverTable(spark, create_lake_with_silver(spark, folder).silver)
    with staged(
        select_well_formed_records(parse_lines(extracts.bronze_lines())), "arrived"
    ) as new_records:
        return checkpoint_df(
            consistency.silver_drift(
                extracts.bronze().unionByName(new_records), table.read()
            )
        )


def silver_month_report(
    spark: SparkSession, folder: str, year: int = 2024, month: int = 12
) -> DataFrame:
    """Return the daily statement per bank for one month, reading only that month's partitions."""
    table = SilverTable(spark, create_lake_with_silver(spark, folder).silver)
    return business.daily_statement(table.read_month(year, month))


def dimension_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find names and tiers in payments that do not match the dimension tables."""
    extracts = Extracts(spark, folder)
    return quality.dimension_mismatches(
        derive_silver(spark, folder), extracts.banks(), extracts.categories()
    )


def warehouse_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema and return the fact table joined to its three dimensions."""
    extracts = Extracts(spark, folder)
    star = load_star(
        derive_silver(spark, folder),
        extracts.banks(),
        extracts.categories(),
        new_lake(spark).warehouse,
    )
    return star.joined().select(
        "transaction_id",
        *("date_key", "calendar_date", "quarter", "weekday", "is_weekend"),
        *("bank_key", "bank_code", "bank_name", "bank_is_inferred"),
        *(
            "merchant_key",
            "mcc_code",
            "category_name",
            "merchant_tier",
            "merchant_is_inferred",
        ),
        *("status", "amount", "is_fraud"),
    )


def warehouse_bank_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load two bank snapshots as SCD Type 2 and return each version with payment totals for its validity period."""
    extracts = Extracts(spark, folder)
    path = new_lake(spark).bank_history
    apply_bank_list(extracts.banks(), path)
    return with_payment_totals(
        apply_bank_list(extracts.next_banks(), path), derive_silver(spark, folder)
    )


def category_gmv_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily and rolling 7-day GMV per merchant category."""
    return business.category_value_by_day(derive_silver(spark, folder))


def failure_reasons_by_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate failed payments by bank and failure reason."""
    return business.failure_reasons(derive_silver(spark, folder))


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate payments, failures and fraud by hour of day and device type."""
    return business.hourly_traffic(derive_silver(spark, folder))
