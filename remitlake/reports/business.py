"""Dashboards and statements over Silver and Gold. Failed payments are included unless stated otherwise."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlake.functions.exact import rounded_sum
from remitlake.functions.measures import (
    amount_if,
    failed_count,
    fraud_count,
    has_failed,
    row_count,
)
from remitlake.operators.gold import (
    BANK_PERFORMANCE,
    DAILY_GMV,
    MONTH_KEYS,
    UPI_MARKET_SHARE,
)
from remitlake.operators.ranking import with_row_number
from remitlake.operators.silver import has_time_separator
from remitlake.sources.gold import GoldTables
from remitlake.sources.workspace import checkpoint_df


def daily_statement(silver: DataFrame) -> DataFrame:
    """Return payment counts by outcome and the total successful amount per bank and day."""
    is_success = F.col("status") == "success"
    return silver.groupBy("sender_bank_code", "transaction_date").agg(
        row_count().alias("transactions"),
        F.count_if(is_success).alias("success_count"),
        failed_count().alias("failed_count"),
        F.sum(amount_if(is_success)).alias("success_amount_inr"),
        F.count_if("is_high_value").alias("high_value_count"),
    )


def partition_totals(
    silver: DataFrame, replayed_year: int, replayed_month: int
) -> DataFrame:
    """Return row counts and total amounts per month and bank, flagging the `replayed` month to verify a repair."""
    totals = silver.groupBy(*MONTH_KEYS, "sender_bank_code").agg(
        row_count().alias("row_count"), F.sum("amount").alias("total_amount_inr")
    )
    year, month = map(F.col, MONTH_KEYS)
    is_replayed = year.eqNullSafe(replayed_year) & month.eqNullSafe(replayed_month)
    return totals.withColumn("replayed", is_replayed)


def category_value_by_day(silver: DataFrame) -> DataFrame:
    """Compute daily GMV per merchant category and a rolling total over that day and the previous six calendar days."""
    dated_payments = silver.filter(F.col("transaction_date").isNotNull())
    daily_totals = dated_payments.groupBy(
        "merchant_category_name", "transaction_date"
    ).agg(
        row_count().alias("transactions"),
        F.sum("amount").alias("gmv_inr"),
        F.sum(amount_if(F.col("is_fraud"))).alias("fraud_amount_inr"),
    )
    window_7d = (
        Window.partitionBy("merchant_category_name")
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(-6, 0)
    )
    return daily_totals.withColumn("gmv_7d_inr", F.sum("gmv_inr").over(window_7d))


def failure_reasons(silver: DataFrame) -> DataFrame:
    """Aggregate failed payments by bank and reason, with each reason's share of the bank's failures."""
    reason_totals = checkpoint_df(
        silver.filter(has_failed())
        .groupBy("sender_bank_code", "failure_reason")
        .agg(
            row_count().alias("failed_count"),
            F.sum("amount").alias("failed_amount_inr"),
        )
    )
    # Reasons can be unique stack traces, so their cardinality is too high for a window partitioned by bank.
    bank_totals = reason_totals.groupBy("sender_bank_code").agg(
        F.sum("failed_count").alias("of_bank")
    )
    share_pct = 100 * F.col("failed_count") / F.col("of_bank")
    return (
        reason_totals.join(bank_totals, "sender_bank_code")
        .withColumn("share_pct", share_pct)
        .drop("of_bank")
    )


def hourly_traffic(silver: DataFrame) -> DataFrame:
    """Aggregate payments, failures and fraud by hour of day and device type, and count rows with an imputed hour."""
    return silver.groupBy("transaction_hour", "device_type").agg(
        row_count().alias("transactions"),
        F.sum("amount").alias("total_amount_inr"),
        failed_count().alias("failed_count"),
        fraud_count().alias("fraud_count"),
        F.count_if(~has_time_separator()).alias("assumed_hour_count"),
    )


def app_ranking(gold: GoldTables) -> DataFrame:
    """Rank the (app, month) rows of the market share table by transaction count."""
    columns = [
        "upi_app",
        *MONTH_KEYS,
        "total_transactions",
        "total_value_inr",
        "fraud_count",
    ]
    sort_order = [
        F.desc("total_transactions"),
        *map(F.asc_nulls_last, UPI_MARKET_SHARE.keys),
    ]
    ranked = with_row_number(gold.read(UPI_MARKET_SHARE).select(columns), sort_order)
    return ranked.select(F.col("place").cast("int"), *columns)


def monthly_scorecard(gold: GoldTables) -> DataFrame:
    """Return one row per month with totals, the top category and app, and the bank with the most failures."""
    category_stats = (
        gold.read(DAILY_GMV)
        .groupBy(*MONTH_KEYS)
        .agg(
            F.sum("total_transactions").alias("transactions"),
            rounded_sum(F.col("total_gmv_inr")).alias("gmv_inr"),
            F.sum("fraud_count").alias("fraud_count"),
            _top_by_measure("merchant_category_name", "total_gmv_inr").alias(
                "category"
            ),
        )
    )
    bank_stats = (
        gold.read(BANK_PERFORMANCE)
        .groupBy(*MONTH_KEYS)
        .agg(
            F.sum("failed_count").alias("failed_count"),
            _top_by_measure("sender_bank_code", "failed_count").alias("bank"),
        )
    )
    app_stats = (
        gold.read(UPI_MARKET_SHARE)
        .groupBy(*MONTH_KEYS)
        .agg(_top_by_measure("upi_app", "total_transactions").alias("app"))
    )
    return (
        category_stats.join(bank_stats, list(MONTH_KEYS))
        .join(app_stats, list(MONTH_KEYS))
        .select(
            *MONTH_KEYS,
            "transactions",
            "gmv_inr",
            "fraud_count",
            "failed_count",
            F.col("category.name").alias("top_category"),
            F.col("app.name").alias("top_app"),
            (-100 * F.col("app.negated") / F.col("transactions")).alias(
                "top_app_share_pct"
            ),
            F.col("bank.name").alias("most_failing_bank"),
        )
    )


def _top_by_measure(name_column: str, measure_column: str) -> Column:
    """Return a struct of the non-null `name` with the largest measure and its `negated` measure.

    Ties are broken by the smallest name.
    """
    candidate = F.struct(
        (-F.col(measure_column)).alias("negated"), F.col(name_column).alias("name")
    )
    return F.min(F.when(F.col(name_column).isNotNull(), candidate))
