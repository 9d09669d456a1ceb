"""Bronze-to-Silver transformation: deduplicate payments, validate them and derive columns.

Deduplication runs before validation, so a payment whose earliest record is invalid is excluded from Silver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake import rules
from remitlake.functions.measures import fraud_count, row_count, sum_counts
from remitlake.functions.values import (
    amount_value,
    first_match,
    is_allowed_amount_string,
    is_true,
)
from remitlake.operators import copies
from remitlake.operators.copies import with_event_time
from remitlake.operators.lookups import with_bank
from remitlake.schemas import BRONZE, SILVER, STORED_SILVER


def rejection_reason() -> Column:
    """Return the first row-level check that a Bronze record fails, or null if it passes them all."""
    amount = amount_value(F.col("amount"))
    return first_match(
        (F.col("transaction_id").isNull(), "missing_id"),
        (F.col("amount").isNull(), "missing_amount"),
        (amount.isNull(), "amount_not_numeric"),
        (amount <= 0, "amount_not_positive"),
        (amount > rules.MAX_AMOUNT, "amount_over_limit"),
        (F.col("sender_bank_code").isNull(), "missing_bank"),
        (F.col("txn_timestamp").isNull(), "missing_timestamp"),
    )


def passes_checks() -> Column:
    """Return whether a Bronze record passes Silver validation."""
    is_complete = F.expr(
        "transaction_id IS NOT NULL AND sender_bank_code IS NOT NULL AND txn_timestamp IS NOT NULL"
    )
    return is_complete & is_true(is_allowed_amount_string(F.col("amount")))


def amount_bucket(amount: Column) -> Column:
    """Return the bucket label for an amount."""
    buckets = [
        (amount <= upper_bound, name) for name, upper_bound in rules.AMOUNT_BUCKETS
    ]
    return first_match(*buckets, otherwise=rules.TOP_AMOUNT_BUCKET)


def risk_tier(score: Column) -> Column:
    """Return the risk tier for a fraud score. A null score maps to the lowest tier."""
    tiers = [(score > threshold, name) for name, threshold in rules.RISK_TIERS]
    return first_match(*tiers, otherwise=rules.LOWEST_RISK_TIER)


def has_time_separator() -> Column:
    """Return whether `txn_timestamp` contains a `T` separator. Without one, a default hour is used."""
    return F.col("txn_timestamp").contains("T")


def clean_to_silver(records: DataFrame, origin: str = "existing") -> DataFrame:
    """Convert deduplicated records to the stored Silver schema, dropping those that fail validation."""
    amount = F.col("amount")
    event_ts = F.col("event_ts")
    typed = records.filter(passes_checks()).withColumns(
        {"amount_text": amount, "amount": amount.cast("double")}
    )
    derived_cols = {
        "processed_timestamp": F.current_timestamp(),
        "transaction_date": event_ts.cast("date"),
        "transaction_hour": F.when(has_time_separator(), F.hour(event_ts)).otherwise(
            rules.ASSUMED_HOUR
        ),
        "is_high_value": amount > rules.HIGH_VALUE_AMOUNT,
        "amount_bucket": amount_bucket(amount),
        "data_quality_flag": risk_tier(F.col("fraud_score")),
        "partition_year": F.year(event_ts),
        "partition_month": F.month(event_ts),
        "partition_bank": F.col("sender_bank_code"),
        "origin": F.lit(origin),
    }
    return typed.withColumns(derived_cols).select(STORED_SILVER.names)


def blockers(records: DataFrame) -> DataFrame:
    """Return the earliest invalid record for each id, which blocks later duplicates from entering Silver."""
    invalid = records.filter(F.col("transaction_id").isNotNull() & ~passes_checks())
    return copies.deduplicate_keep_earliest(invalid.select(BRONZE.names))


def to_bronze_records(stored_silver: DataFrame) -> DataFrame:
    """Reconstruct the source Bronze records, with `event_ts`, from stored Silver rows."""
    return stored_silver.withColumn("amount", F.col("amount_text")).select(
        *BRONZE.names, "event_ts"
    )


def stored_rows(bronze: DataFrame, duplicate_ids: DataFrame | None = None) -> DataFrame:
    """Build stored Silver rows from Parquet-backed or cached Bronze, reusing `find_duplicate_ids` output if given."""
    return clean_to_silver(copies.deduplicate_records(bronze, duplicate_ids))


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Build Silver rows without the columns that are only needed for merges."""
    return stored_rows(bronze).select(SILVER.names)


def compute_run_metrics(
    bronze: DataFrame, duplicate_ids: DataFrame, silver: DataFrame
) -> DataFrame:
    """Return one row reconciling the Bronze and Silver record counts, given the output of `find_duplicate_ids`."""
    bronze_counts = bronze.agg(
        F.struct(
            row_count().alias("records"), F.count("transaction_id").alias("with_id")
        )
    )
    duplicate_count = duplicate_ids.filter(F.col("transaction_id").isNotNull()).agg(
        sum_counts(F.col("copies") - 1)
    )
    silver_counts = silver.agg(
        row_count().alias("silver_rows"),
        fraud_count().alias("fraud_rows"),
        F.count_if(F.isnull("partition_year")).alias("undated_rows"),
    )
    return silver_counts.withColumns(
        {"read": bronze_counts.scalar(), "surplus": duplicate_count.scalar()}
    ).selectExpr(
        "read.records AS records_read",
        "read.records - read.with_id AS missing_id",
        "surplus AS duplicates_removed",
        "read.with_id - surplus - silver_rows AS rejected",
        *silver_counts.columns,
    )


def rejected_records(bronze: DataFrame) -> DataFrame:
    """Return every Bronze record excluded from Silver, with all its columns and the rejection `reason`."""
    is_duplicate = F.col("is_defeated") & F.col("transaction_id").isNotNull()
    rejected = copies.flag_duplicates(bronze).filter(is_duplicate | ~passes_checks())
    reason = F.when(is_duplicate, "duplicate").otherwise(rejection_reason())
    return rejected.select(*BRONZE.names, reason.alias("reason"))


def with_strict_rejection_reason(silver: DataFrame, banks: DataFrame) -> DataFrame:
    """Add `reason`: the first strict validation rule that a Silver row fails, or null."""
    reason = first_match(
        (~F.col("bank_known"), "unknown_bank"),
        (~F.col("currency").eqNullSafe(rules.CURRENCY), "foreign_currency"),
        (F.col("event_ts").isNull(), "unreadable_time"),
    )
    return with_bank(silver, banks).select(*silver.columns, reason.alias("reason"))


def compute_merge_changes(
    incoming: DataFrame, stored_silver: DataFrame, blocked: DataFrame
) -> DataFrame:
    """Compute the changes from merging `incoming` Bronze records with the existing records for their ids.

    The existing record is either a `stored_silver` row or a `blocked` record that failed validation. An
    incoming record that strictly precedes it is `added`, even if it fails validation itself, and
    the Silver row that it supersedes is `removed`.
    """
    source_silver = 0
    source_blocked = 1
    source_incoming = 2
    candidates = (
        to_bronze_records(stored_silver)
        .withColumn("source", F.lit(source_silver))
        .unionByName(blocked.withColumn("source", F.lit(source_blocked)))
        .unionByName(
            with_event_time(incoming).withColumn("source", F.lit(source_incoming))
        )
    )
    ranked = candidates.select(
        "transaction_id", "source", copies.build_ranked_struct("source").alias("record")
    )
    earliest_per_id = (
        ranked.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.min("record").alias("added"),
            F.min(F.when(F.col("source") == source_silver, F.col("record"))).alias(
                "removed"
            ),
        )
    )
    upserts = earliest_per_id.filter(F.col("added.source") == source_incoming)
    changes = upserts.unpivot(
        "transaction_id", ["added", "removed"], "change", "record"
    )
    return changes.filter(F.col("record").isNotNull()).select(
        *copies.unpack_ranked_struct("record"), "change"
    )


def build_month_rows(bronze: DataFrame, year: int, month: int) -> DataFrame:
    """Build the stored Silver rows for one month, more cheaply than a full build.

    Later and undated duplicates cannot supersede a record from this month, so they are filtered out. Earlier
    records are only needed for deduplication, so only their id and timestamp are shuffled.
    """
    start = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    candidates = with_event_time(bronze).filter(
        F.col("event_ts") < F.add_months(start, 1)
    )
    payload_cols = [
        name for name in BRONZE.names if name not in ("transaction_id", "txn_timestamp")
    ]
    pruned = candidates.withColumns(
        {name: F.when(F.col("event_ts") >= start, F.col(name)) for name in payload_cols}
    )
    return clean_to_silver(copies.deduplicate_keep_earliest(pruned))
