"""Reports that apply the velocity rule to stored payments by event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitlake.functions.measures import failed_count, fraud_count, row_count
from remitlake.functions.values import MICROS_PER_SECOND
from remitlake.operators.velocity import fraud_reason, with_velocity, with_window_counts
from remitlake.rules import VELOCITY_RULE, VelocityRule
from remitlake.sources.workspace import checkpoint_df

_TIMELINE_COLUMNS = ("transaction_id", "sender_upi_id", "event_ts", "is_fraud")


def _select_sender_events(silver: DataFrame, *columns: str) -> DataFrame:
    return silver.dropna(subset=["sender_upi_id", "event_ts"]).select(
        *_TIMELINE_COLUMNS, *columns
    )


def _with_velocity(payments: DataFrame, rule: VelocityRule) -> DataFrame:
    return with_velocity(payments, F.col("event_ts"), "transaction_id", rule)


def backfill(silver: DataFrame, rule: VelocityRule = VELOCITY_RULE) -> DataFrame:
    """Compute the velocity count and fraud reason for every payment with a sender and an event time."""
    return (
        _with_velocity(_select_sender_events(silver), rule)
        .withColumn("fraud_reason", fraud_reason(rule))
        .drop("is_fraud")
    )


def detect_bursts(silver: DataFrame, rule: VelocityRule = VELOCITY_RULE) -> DataFrame:
    """Sessionize each sender's flagged payments into one row per burst, splitting on gaps of a full window or more.

    Payments in the same window-sized time bucket always belong to the same burst, so buckets are merged
    instead of payments. A hot sender's window partition therefore has at most one row per bucket.
    """
    window_micros = rule.window_s * MICROS_PER_SECOND
    event_micros = F.unix_micros("event_ts")
    flagged = _with_velocity(
        _select_sender_events(silver, "amount", "merchant_upi_id"), rule
    ).filter("is_velocity")
    payments = checkpoint_df(
        flagged.withColumn(
            "cell", event_micros - F.pmod(event_micros, F.lit(window_micros))
        )
    )

    buckets = payments.groupBy("sender_upi_id", "cell").agg(
        F.min(event_micros).alias("first"), F.max(event_micros).alias("last")
    )
    sender_window = Window.partitionBy("sender_upi_id").orderBy("cell")
    starts_burst = F.col("first") - F.lag("last").over(sender_window) >= window_micros
    burst_ids = buckets.withColumn("starts", starts_burst).withColumn(
        "burst", F.count_if("starts").over(sender_window)
    )

    bursts = payments.join(burst_ids, ["sender_upi_id", "cell"]).groupBy(
        "sender_upi_id", "burst"
    )
    return bursts.agg(
        F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("ended_at"),
        row_count().alias("flagged_payments"),
        F.max("velocity_count").alias("peak_count"),
        F.sum("amount").alias("amount_inr"),
        F.count_distinct("merchant_upi_id").alias("merchants"),
        fraud_count().alias("labelled_frauds"),
    ).drop("burst")


def backtest(
    silver: DataFrame,
    windows_s: Sequence[int] = (60, 300, 900, 3600),
    thresholds: Sequence[int] = (3, 5, 8),
) -> DataFrame:
    """Compute precision and recall against the fraud labels for each window and threshold, in one pass."""
    windows = {f"count_{seconds}": seconds for seconds in windows_s}
    window_counts = with_window_counts(
        _select_sender_events(silver), windows, F.col("event_ts"), "transaction_id"
    )
    outcomes = [
        F.struct(
            F.lit(seconds).alias("window_s"),
            F.lit(threshold).alias("threshold"),
            F.count_if(F.col(name) >= threshold).alias("flagged"),
            F.count_if((F.col(name) >= threshold) & F.col("is_fraud")).alias(
                "true_positives"
            ),
        )
        for name, seconds in windows.items()
        for threshold in thresholds
    ]
    totals = window_counts.agg(
        F.array(*outcomes).alias("outcomes"), fraud_count().alias("frauds")
    )
    return (
        totals.select(F.inline("outcomes"), "frauds")
        .withColumns(
            {
                "missed": F.col("frauds") - F.col("true_positives"),
                "precision_rate": F.try_divide("true_positives", "flagged"),
                "recall_rate": F.try_divide("true_positives", "frauds"),
            }
        )
        .drop("frauds")
    )


def sender_profiles(silver: DataFrame, rule: VelocityRule = VELOCITY_RULE) -> DataFrame:
    """Build one risk profile per sender: activity, failures, fraud labels and velocity history.

    Payments with equal timestamps get the same set of counts in any order, so a short ID hash suffices as tiebreaker.
    """
    profile_columns = ("amount", "merchant_upi_id", "city", "status", "is_high_value")
    payments = silver.filter(F.col("sender_upi_id").isNotNull()).select(
        *_TIMELINE_COLUMNS, *profile_columns
    )
    hashed = payments.withColumn("transaction_id", F.hash("transaction_id"))
    return (
        _with_velocity(hashed, rule)
        .groupBy("sender_upi_id")
        .agg(
            row_count().alias("transactions"),
            F.sum("amount").alias("total_amount_inr"),
            F.max("amount").alias("max_amount"),
            F.count_distinct("merchant_upi_id").alias("merchants"),
            F.count_distinct("city").alias("cities"),
            failed_count().alias("failed_count"),
            fraud_count().alias("fraud_count"),
            F.count_if("is_high_value").alias("high_value_count"),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
            F.count_if("is_velocity").alias("velocity_flags"),
            F.max("velocity_count").alias("peak_velocity"),
        )
    )
