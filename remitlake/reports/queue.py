"""Reports on payment queue health, bank outages and queue-to-Bronze reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlake import rules
from remitlake.functions.exact import rounded_percent
from remitlake.functions.measures import row_count
from remitlake.functions.values import MICROS_PER_SECOND, event_time, first_match
from remitlake.operators.deliveries import first_valid_deliveries, is_valid
from remitlake.operators.ranking import top_n_rows
from remitlake.operators.records import parse_payments, with_numeric_amount
from remitlake.schemas import ARRIVAL_ORDER


def lag_by_hour(queue: DataFrame) -> DataFrame:
    """Return wait times, redeliveries and late arrivals per hour of receipt, including invalid deliveries."""
    received_micros = F.unix_micros("received_at")
    deliveries = parse_payments(queue, "body", ["txn_timestamp"]).withColumns(
        {
            "wait": received_micros - F.unix_micros("sent_at"),
            "age": received_micros - F.unix_micros(event_time(F.col("txn_timestamp"))),
        }
    )
    return deliveries.groupBy(
        F.date_trunc("hour", "received_at").alias("hour_start")
    ).agg(
        row_count().alias("deliveries"),
        F.count_if(F.col("receive_count") > 1).alias("redeliveries"),
        (F.avg("wait") / MICROS_PER_SECOND).alias("mean_wait_s"),
        (F.max("wait") / MICROS_PER_SECOND).alias("max_wait_s"),
        F.count_if(F.col("age") > rules.ON_TIME_TOLERANCE_S * MICROS_PER_SECOND).alias(
            "late_deliveries"
        ),
        F.count_if(F.col("age").isNull()).alias("untimed_deliveries"),
    )


def bank_outages(hourly: DataFrame, max_p_value: float = 0.001) -> DataFrame:
    """Return one incident per run of consecutive hours in which a bank's failure rate was anomalously high.

    `hourly` has payment and failure counts per bank and hour. An hour is anomalous if, at the bank's baseline
    rate, the probability of at least that many failures is below `max_p_value`. The test uses the Chernoff
    bound on the binomial tail, which unlike a z-score also holds for small samples such as overnight hours.
    """
    # Each bank's window partition has one row per hour, regardless of payment volume.
    bank_window = Window.partitionBy("sender_bank_code")
    ordered_window = bank_window.orderBy("hour_start")
    one_hour = F.expr("INTERVAL 1 HOUR")
    payments = F.col("payments")
    failed = F.col("failed_count")
    bank_totals = {
        "all_payments": F.sum(payments).over(bank_window),
        "all_failed": F.sum(failed).over(bank_window),
    }

    expected = payments * (F.col("all_failed") / F.col("all_payments"))
    log_likelihood_ratio = _log_likelihood_term(
        failed, expected
    ) + _log_likelihood_term(payments - failed, payments - expected)
    anomalies = hourly.withColumns(bank_totals).filter(
        (failed > expected) & (F.exp(-log_likelihood_ratio) < max_p_value)
    )

    marked = anomalies.withColumn(
        "starts",
        F.col("hour_start") > F.lag("hour_start").over(ordered_window) + one_hour,
    )
    incidents = marked.withColumn(
        "number", F.count_if("starts").over(ordered_window)
    ).groupBy("sender_bank_code", "number")
    return incidents.agg(
        F.min("hour_start").alias("started_at"),
        (F.max("hour_start") + one_hour).alias("ended_at"),
        F.sum(payments).alias("payments"),
        F.sum(failed).alias("failed_count"),
        rounded_percent(F.sum(failed), F.sum(payments)).alias("failure_rate_pct"),
        rounded_percent(F.max("all_failed"), F.max("all_payments")).alias(
            "usual_rate_pct"
        ),
        F.sum("failed_amount_inr").alias("failed_amount_inr"),
    ).drop("number")


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    """Return one outcome's term in the log-likelihood ratio between observed and expected counts."""
    return F.when(
        observed > 0, observed * F.log(F.try_divide(observed, expected))
    ).otherwise(0.0)


def preview(validated: DataFrame, limit: int = 3) -> DataFrame:
    """Return a compact view of the first `limit` valid deliveries, for spot-checking a feed."""
    return top_n_rows(validated.filter(is_valid()), ARRIVAL_ORDER, limit).select(
        "place",
        "delivery_id",
        F.substring("transaction_id", 1, 8).alias("short_id"),
        "sender_bank_code",
        "amount",
        "merchant_category_name",
        "status",
        "is_fraud",
    )


def reconcile(validated: DataFrame, bronze: DataFrame) -> DataFrame:
    """Reconcile each valid queued payment against Bronze, classifying it as `missing`, `landed` or `conflict`.

    A payment has landed if any Bronze record matches the bank and amount of its first valid delivery. The
    inputs are unioned and aggregated instead of joined, so no single task gets all versions of a hot ID.
    """
    version_keys = ["transaction_id", "sender_bank_code", "amount"]
    queued = first_valid_deliveries(validated, *version_keys[1:]).select(
        *version_keys, "deliveries"
    )
    stored = with_numeric_amount(bronze).select(
        *version_keys, F.lit(1).alias("records")
    )
    versions = (
        queued.unionByName(stored, allowMissingColumns=True)
        .groupBy(version_keys)
        .agg(
            F.max("deliveries").alias("deliveries"), F.count("records").alias("records")
        )
    )

    is_queued = F.col("deliveries").isNotNull()
    records = F.col("records")
    match_status = first_match(
        (F.sum(records) == 0, "missing"),
        (F.bool_or(is_queued & (records > 0)), "landed"),
        otherwise="conflict",
    )
    payments = versions.groupBy("transaction_id").agg(
        F.max(F.when(is_queued, F.col("amount"))).alias("queue_amount"),
        F.max("deliveries").alias("deliveries"),
        F.sum(records).alias("bronze_records"),
        match_status.alias("finding"),
    )
    return payments.filter(is_queued)
