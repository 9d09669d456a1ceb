"""Approximate aggregations using bounded-size sketches, for metrics too expensive to compute exactly."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlake.functions.measures import row_count
from remitlake.operators.gold import UPI_MARKET_SHARE

# 2**14 HyperLogLog registers: at most 8 KB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# Tracking this many accounts keeps the frequent-items sketch's count error below 0.05% of all records.
_MAX_TRACKED_ACCOUNTS = 8_192
_MERGE_BUCKETS = 32


def _sender_sketch() -> Column:
    # Hash first so that an empty UPI ID is counted; the sketch ignores empty strings.
    sender_hash = F.when(
        F.col("sender_upi_id").isNotNull(), F.xxhash64("sender_upi_id")
    )
    return F.hll_sketch_agg(sender_hash, _HLL_LG_CONFIG_K)


def monthly_senders(silver: DataFrame) -> DataFrame:
    """Return the payment count and approximate distinct sender count per app and month."""
    return silver.groupBy(*UPI_MARKET_SHARE.keys).agg(
        row_count().alias("total_transactions"),
        F.hll_sketch_estimate(_sender_sketch()).alias("approx_senders"),
    )


def daily_sender_sketches(silver: DataFrame) -> DataFrame:
    """Return the payment count per app and day, with a `senders` HLL sketch that can be stored and merged."""
    by_app_day = silver.filter(F.col("transaction_date").isNotNull()).groupBy(
        "upi_app", "transaction_date"
    )
    return by_app_day.agg(
        row_count().alias("transactions"), _sender_sketch().alias("senders")
    )


def active_senders(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate each app's distinct senders per day and over the trailing `days` days, using only the sketches."""
    trailing_window = (
        Window.partitionBy("upi_app")
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "upi_app",
        "transaction_date",
        "transactions",
        F.hll_sketch_estimate("senders").alias("senders_1d"),
        F.hll_sketch_estimate(F.hll_union_agg("senders").over(trailing_window)).alias(
            f"senders_{days}d"
        ),
    )


def amount_quantiles(silver: DataFrame) -> DataFrame:
    """Return the min, max and approximate p50, p90 and p99 amount per merchant category."""
    quantiles = F.percentile_approx("amount", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return silver.groupBy("merchant_category_name").agg(
        row_count().alias("transactions"),
        F.min("amount").alias("min_amount"),
        *[
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ],
        F.max("amount").alias("max_amount"),
    )


def heavy_hitter_accounts(bronze: DataFrame, min_share: float = 0.009) -> DataFrame:
    """Return the senders and merchants whose estimated share of their side's records is at least `min_share`.

    The default leaves a safety margin below 1%, so no account with a 1% share is missed. Sketches are
    merged in two stages, so that no single task receives one from every input split.
    """
    upi_ids = bronze.select(
        F.col("sender_upi_id").alias("sender"),
        F.col("merchant_upi_id").alias("merchant"),
    )
    merge_bucket = F.spark_partition_id() % _MERGE_BUCKETS
    accounts = (
        upi_ids.unpivot([], None, "side", "upi_id")
        .dropna()
        .withColumn("lane", merge_bucket)
    )
    partial_sketches = accounts.groupBy("side", "lane").agg(
        F.expr(f"approx_top_k_accumulate(upi_id, {_MAX_TRACKED_ACCOUNTS})").alias(
            "sketch"
        ),
        row_count().alias("records"),
    )
    top_k = min(_MAX_TRACKED_ACCOUNTS, int(2 / min_share))
    merged = partial_sketches.groupBy("side").agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_ACCOUNTS}), {top_k})"
        ).alias("leaders"),
        F.sum("records").alias("side_records"),
    )
    top_accounts = merged.select(
        "side", F.inline("leaders").alias("upi_id", "approx_records"), "side_records"
    )
    return top_accounts.filter(
        F.col("approx_records") >= min_share * F.col("side_records")
    )
