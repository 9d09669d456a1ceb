"""Data quality reports: schema drift, rule violations, duplicates, late arrivals and dimension mismatches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitlake import rules
from remitlake.functions.exact import rounded_sum
from remitlake.functions.json_text import member_types
from remitlake.functions.measures import row_count
from remitlake.functions.values import amount_value, event_time, is_allowed_amount
from remitlake.operators.copies import (
    build_ranked_struct,
    split_duplicate_candidates,
    with_event_time,
)
from remitlake.operators.lookups import enrich
from remitlake.operators.records import mark_corrupt, with_numeric_amount
from remitlake.operators.silver import passes_checks
from remitlake.schemas import JSON_FIELD_TO_COLUMN, PAYMENT
from remitlake.sources.workspace import checkpoint_df


def crawl_schema(lines: DataFrame) -> DataFrame:
    """Return the frequency of each top-level field and JSON type in the well-formed lines of Bronze files."""
    valid_lines = mark_corrupt(lines, "line").filter(~F.col("is_corrupt"))
    # Append a sentinel member with a null name to each line, to count lines in the same pass.
    members = F.array_append(
        member_types(F.col("line")),
        F.expr("named_struct('name', NULL, 'type', 'line')"),
    )
    exploded = valid_lines.select(
        "object_path", "written_at", F.inline(members).alias("field_name", "json_type")
    )
    field_stats = exploded.groupBy("field_name", "json_type").agg(
        row_count().alias("records"),
        F.count_distinct("object_path").alias("files"),
        F.min("written_at").alias("first_seen"),
    )
    checkpointed = checkpoint_df(field_stats)
    line_count = (
        checkpointed.filter(F.col("field_name").isNull()).select("records").scalar()
    )
    return checkpointed.filter(F.col("field_name").isNotNull()).withColumn(
        "record_share", F.col("records") / line_count
    )


def quality_checks(
    bronze: DataFrame, banks: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count the records that fail each completeness, type, range, lookup and uniqueness check."""
    amount = amount_value(F.col("amount"))
    raw_timestamp = F.col("txn_timestamp")
    failure_conditions = {
        **{
            f"null_{JSON_FIELD_TO_COLUMN[field]}": F.isnull(JSON_FIELD_TO_COLUMN[field])
            for field in rules.REQUIRED_FIELDS
        },
        "amount_not_numeric": F.col("amount").isNotNull() & amount.isNull(),
        "amount_out_of_range": ~is_allowed_amount(amount),
        "time_unreadable": raw_timestamp.isNotNull()
        & event_time(raw_timestamp).isNull(),
        "unknown_bank": F.col("sender_bank_code").isNotNull() & ~F.col("bank_known"),
        "unknown_category": F.col("merchant_category_code").isNotNull()
        & ~F.col("category_known"),
        "foreign_currency": F.col("currency") != rules.CURRENCY,
    }
    counts = enrich(bronze, banks, categories).agg(
        row_count().alias("records"),
        *[F.count_if(fails).alias(name) for name, fails in failure_conditions.items()],
    )
    # Count duplicates separately, so that the shuffle by ID does not carry all the other counters.
    duplicate_count = bronze.agg(
        F.count("transaction_id") - F.count_distinct("transaction_id")
    ).scalar()
    checks = counts.withColumn("duplicate_id", duplicate_count).unpivot(
        "records", None, "check_name", "failed"
    )
    return checks.select(
        "check_name",
        "failed",
        "records",
        F.try_divide("failed", "records").alias("failed_share"),
    )


def duplicate_audit(bronze: DataFrame) -> DataFrame:
    """Report how each payment's duplicates differ, and whether deduplication keeps an invalid one over a valid one."""
    # Both aggregations combine map-side. A join on the duplicate IDs would send a hot key to a single task.
    _, candidates = split_duplicate_candidates(
        bronze.filter(F.col("transaction_id").isNotNull())
    )
    versions = candidates.groupBy(PAYMENT.names).agg(
        row_count().alias("copies"),
        F.min("folder_date").alias("folder_date"),
        F.max("folder_date").alias("last_folder"),
    )

    amount = amount_value(F.col("amount"))
    payments = (
        with_event_time(versions)
        .withColumn("passes", passes_checks())
        .groupBy("transaction_id")
        .agg(
            F.sum("copies").alias("copies"),
            row_count().alias("versions"),
            F.min("folder_date").alias("first_folder"),
            F.max("last_folder").alias("last_folder"),
            F.coalesce(F.min(amount) < F.max(amount), F.lit(False)).alias(
                "amount_conflict"
            ),
            F.min(build_ranked_struct("passes"))["passes"].alias("in_silver"),
            F.bool_or("passes").alias("has_good_copy"),
        )
    )
    duplicates = payments.filter(F.col("copies") > 1)
    return duplicates.withColumn(
        "good_copy_lost", F.col("has_good_copy") & ~F.col("in_silver")
    ).drop("has_good_copy")


def landing_delay(bronze: DataFrame) -> DataFrame:
    """Return the distribution of days from event time to landing per source, for sizing the lookback window."""
    delay = F.datediff("folder_date", event_time(F.col("txn_timestamp"))).alias(
        "delay_days"
    )
    delays = bronze.groupBy("data_source", delay).agg(row_count().alias("records"))

    # Each source's window partition has only one row per distinct delay.
    dated_count = F.when(F.col("delay_days").isNotNull(), F.col("records"))
    source_window = Window.partitionBy("data_source")
    running_total = F.sum(dated_count).over(source_window.orderBy("delay_days"))
    return delays.withColumn(
        "cumulative_share", running_total / F.sum(dated_count).over(source_window)
    )


def unknown_banks(bronze: DataFrame, banks: DataFrame) -> DataFrame:
    """Return the sender bank codes missing from the bank dimension, with traffic metrics for each."""
    with_bank_code = bronze.filter(F.col("sender_bank_code").isNotNull())
    unmatched = with_bank_code.join(
        banks, F.col("sender_bank_code") == F.col("bank_code"), "left_anti"
    )
    return (
        with_numeric_amount(unmatched)
        .groupBy("sender_bank_code")
        .agg(
            row_count().alias("records"),
            F.count_distinct("transaction_id").alias("transactions"),
            F.count_distinct("sender_upi_id").alias("senders"),
            F.min("folder_date").alias("first_folder"),
            F.max("folder_date").alias("last_folder"),
            rounded_sum(F.col("amount")).alias("total_amount_inr"),
        )
    )


def dimension_mismatches(
    silver: DataFrame, banks: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the bank names, category names and tiers in payments that differ from the dimension tables."""
    comparisons = [
        F.struct(
            F.lit(recorded_column).alias("attribute"),
            F.col(key_column).alias("code"),
            F.col(recorded_column).alias("recorded_value"),
            F.col(reference_column).alias("reference_value"),
        )
        for recorded_column, key_column, reference_column in (
            ("sender_bank_name", "sender_bank_code", "bank_name"),
            ("merchant_category_name", "merchant_category_code", "category_name"),
            ("merchant_tier", "merchant_category_code", "category_tier"),
        )
    ]
    compared = enrich(silver, banks, categories).select(
        F.inline(F.array(*comparisons)), "transaction_date"
    )
    mismatches = compared.filter(F.col("recorded_value") != F.col("reference_value"))
    return mismatches.groupBy(
        "attribute", "code", "recorded_value", "reference_value"
    ).agg(
        row_count().alias("transactions"), F.max("transaction_date").alias("last_seen")
    )
