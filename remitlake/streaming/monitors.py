"""Incremental aggregates over the live queue: bank failures, app shares and rejections.

Each micro-batch merges its partial aggregates into the running totals of the affected days or months
and overwrites those partitions. Only exact distinct sender counts need extra state: each month's senders.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from remitlake.functions.exact import ExactSum, rounded_percent
from remitlake.functions.measures import (
    amount_if,
    failed_count,
    fraud_count,
    has_failed,
    row_count,
)
from remitlake.operators.deliveries import failed_rule_name, is_valid, validate
from remitlake.operators.gold import MONTH_KEYS
from remitlake.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, build_schema
from remitlake.sources.layout import Lake
from remitlake.sources.tables import overwrite_partitions, read_table_or_empty
from remitlake.streaming import runtime
from remitlake.streaming.payments import start_deduplicated_payment_stream

BANK_FAILURES_SCHEMA = build_schema(
    sender_bank_code=STRING,
    hour_start=TIMESTAMP,
    payments=LONG,
    failed_count=LONG,
    failure_rate_pct=DOUBLE,
    failed_amount_inr=DOUBLE,
)
APP_SHARE_SCHEMA = build_schema(
    upi_app=STRING,
    partition_year=INT,
    partition_month=INT,
    total_transactions=LONG,
    total_value_inr=DOUBLE,
    fraud_count=LONG,
    unique_senders=LONG,
)
REJECT_NOTICES_SCHEMA = build_schema(
    hour_start=TIMESTAMP,
    broken_rule=STRING,
    deliveries=LONG,
    first_attempts=LONG,
    example_delivery_id=LONG,
)
_SENDERS_SCHEMA = build_schema(
    upi_app=STRING, partition_year=INT, partition_month=INT, sender_upi_id=STRING
)


def _get_day_and_hour_columns() -> tuple[Column, Column]:
    day = F.date_format("received_at", "yyyy-MM-dd")
    return day.alias("period"), F.date_trunc("hour", "received_at").alias("hour_start")


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def start_bank_failures(
    deliveries: DataFrame, banks: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start aggregating payments and failures by bank and arrival hour."""
    state_path = lake.state("bank_failures")
    journal = runtime.Journal(deliveries.sparkSession, f"{state_path}/journal")
    group_keys = ["period", "sender_bank_code", "hour_start"]
    count_aggs = _sum_columns("payments", "failed_count")
    failed_amount = ExactSum.of_subtotals("failed_amount")

    def merge_subtotals(subtotals_df: DataFrame) -> DataFrame:
        return subtotals_df.groupBy(group_keys).agg(
            *count_aggs, *failed_amount.subtotal("failed_amount")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        subtotals_df = batch_df.groupBy(
            *_get_day_and_hour_columns(), "sender_bank_code"
        ).agg(
            row_count().alias("payments"),
            failed_count().alias("failed_count"),
            *ExactSum.of(amount_if(has_failed())).subtotal("failed_amount"),
        )
        hourly_df = (
            journal.add_up(subtotals_df, batch_id, merge_subtotals)
            .groupBy(group_keys)
            .agg(
                *count_aggs,
                rounded_percent(F.sum("failed_count"), F.sum("payments")).alias(
                    "failure_rate_pct"
                ),
                failed_amount.total(places=None).alias("failed_amount_inr"),
            )
        )
        overwrite_partitions(hourly_df, lake.table("bank_failures"), ["period"])

    return start_deduplicated_payment_stream(
        deliveries,
        banks,
        ["sender_bank_code", "status", "amount"],
        process_batch,
        state_path,
        interval,
    )


def read_bank_failures(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the current hourly bank failure metrics."""
    return read_table_or_empty(spark, lake.table("bank_failures"), BANK_FAILURES_SCHEMA)


def start_app_share(
    deliveries: DataFrame, banks: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start aggregating payments by app and event-time month, with no cutoff for late data.

    Distinct sender counts are exact: a sender is counted for an app and month only if a second journal
    has not already recorded that combination.
    """
    spark = deliveries.sparkSession
    state_path = lake.state("app_share")
    working_copy = runtime.WorkingCopy(spark, f"{state_path}/senders_of_batch")
    sender_journal = runtime.Journal(spark, f"{state_path}/senders")
    totals_journal = runtime.Journal(spark, f"{state_path}/journal")
    group_keys = ["period", "upi_app", *MONTH_KEYS]
    join_keys = ["period", "upi_app", "sender_upi_id"]
    count_columns = ("total_transactions", "fraud_count")
    value_sum = ExactSum.of_subtotals("value")

    def merge_subtotals(subtotals_df: DataFrame) -> DataFrame:
        return subtotals_df.groupBy(group_keys).agg(
            *_sum_columns(*count_columns, "unique_senders"),
            *value_sum.subtotal("value"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_sender_df = working_copy.store(
            _aggregate_monthly_sender_totals(batch_df), batch_id
        )
        periods = [
            row.period for row in by_sender_df.select("period").distinct().collect()
        ]
        # Spark can broadcast the batch in a semi-join, so the stored senders are scanned but not shuffled.
        seen_df = sender_journal.appended(periods, batch_id - 1, _SENDERS_SCHEMA).join(
            by_sender_df, join_keys, "left_semi"
        )
        sender_journal.append(
            by_sender_df.select("period", *_SENDERS_SCHEMA.names).join(
                seen_df, join_keys, "left_anti"
            ),
            batch_id,
            periods,
        )

        new_senders_df = sender_journal.appended(
            periods, batch_id, _SENDERS_SCHEMA
        ).filter(F.col("added_in") == batch_id)
        subtotals_df = by_sender_df.groupBy(group_keys).agg(
            *_sum_columns(*count_columns), *value_sum.subtotal("value")
        )
        sender_counts_df = new_senders_df.groupBy(group_keys).agg(
            row_count().alias("unique_senders")
        )
        totals_df = totals_journal.add_up(
            subtotals_df.unionByName(sender_counts_df, allowMissingColumns=True),
            batch_id,
            merge_subtotals,
        )
        monthly_df = totals_df.groupBy(group_keys).agg(
            *_sum_columns(*count_columns, "unique_senders"),
            value_sum.total().alias("total_value_inr"),
        )
        overwrite_partitions(monthly_df, lake.table("app_share"), ["period"])

    columns = ["event_ts", "upi_app", "sender_upi_id", "amount", "is_fraud"]
    return start_deduplicated_payment_stream(
        deliveries, banks, columns, process_batch, state_path, interval
    )


def _aggregate_monthly_sender_totals(payments: DataFrame) -> DataFrame:
    return payments.groupBy(
        F.coalesce(F.date_format("event_ts", "yyyy-MM"), F.lit("undated")).alias(
            "period"
        ),
        F.year("event_ts").alias("partition_year"),
        F.month("event_ts").alias("partition_month"),
        "upi_app",
        "sender_upi_id",
    ).agg(
        row_count().alias("total_transactions"),
        *ExactSum.of(F.col("amount")).subtotal("value"),
        fraud_count().alias("fraud_count"),
    )


def read_app_share(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the current monthly app share metrics."""
    return read_table_or_empty(spark, lake.table("app_share"), APP_SHARE_SCHEMA)


def start_reject_monitor(
    deliveries: DataFrame, banks: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start maintaining one operations notice in the outbox per arrival hour and failed validation rule.

    Each batch's counts are merged into the hourly totals, so the result is independent of delivery order.
    """
    state_path = lake.state("reject_monitor")
    journal = runtime.Journal(deliveries.sparkSession, f"{state_path}/journal")

    def merge_subtotals(subtotals_df: DataFrame) -> DataFrame:
        example_id = F.min("example_delivery_id").alias("example_delivery_id")
        grouped = subtotals_df.groupBy("period", "hour_start", "broken_rule")
        return grouped.agg(*_sum_columns("deliveries", "first_attempts"), example_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = validate(batch_df, banks).filter(~is_valid())
        subtotals_df = rejected_df.groupBy(
            *_get_day_and_hour_columns(), failed_rule_name().alias("broken_rule")
        ).agg(
            row_count().alias("deliveries"),
            F.count_if(F.col("receive_count") == 1).alias("first_attempts"),
            F.min("delivery_id").alias("example_delivery_id"),
        )
        overwrite_partitions(
            journal.add_up(subtotals_df, batch_id, merge_subtotals),
            lake.outbox("reject_notices"),
            ["period"],
        )

    return runtime.start(deliveries, process_batch, state_path, interval)


def read_reject_notices(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the current rejection notices."""
    return read_table_or_empty(
        spark, lake.outbox("reject_notices"), REJECT_NOTICES_SCHEMA
    )
