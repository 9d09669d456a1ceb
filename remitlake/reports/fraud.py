"""Reports on fraud exposure and the performance of the existing fraud scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitlake.functions.exact import rounded_sum
from remitlake.functions.measures import amount_if, fraud_count, row_count
from remitlake.functions.values import finite
from remitlake.operators.cards import is_card_fraud
from remitlake.operators.running import with_running_totals
from remitlake.schemas import CARD_COMPONENTS


def exposure_by_bank(silver: DataFrame, fraud_records: DataFrame) -> DataFrame:
    """Return the fraud case count and value per bank, across Silver and the fraud-alert store.

    Fraud detected during ingestion never reaches Silver, so neither source is complete. Payments are
    deduplicated by ID, taking the bank and amount from Silver if present, otherwise from the earliest alert.
    """
    case_columns = ["transaction_id", "sender_bank_code", "amount"]
    combined = (
        silver.filter("is_fraud")
        .select(*case_columns)
        .unionByName(
            fraud_records.select(*case_columns, "alert_date"), allowMissingColumns=True
        )
    )
    # Silver rows take precedence because their alert date is null, and nulls sort first.
    cases = combined.groupBy("transaction_id").agg(
        F.min(F.struct("alert_date", "sender_bank_code", "amount")).alias("case"),
        F.bool_or(F.isnull("alert_date")).alias("in_silver"),
        F.bool_or(F.isnotnull("alert_date")).alias("in_alerts"),
    )
    in_silver = F.col("in_silver")
    in_alerts = F.col("in_alerts")
    return cases.groupBy("case.sender_bank_code").agg(
        row_count().alias("fraud_cases"),
        F.count_if(~in_alerts).alias("silver_only"),
        F.count_if(~in_silver).alias("alerts_only"),
        F.count_if(in_silver & in_alerts).alias("in_both"),
        F.sum("case.amount").alias("value_at_risk_inr"),
    )


def risk_tier_outcomes(silver: DataFrame) -> DataFrame:
    """Return fraud metrics per risk tier, separating unscored payments from those scored as low risk."""
    tiers = silver.groupBy(
        "data_quality_flag",
        F.isnotnull("fraud_score").alias("has_score"),
        "is_high_value",
    ).agg(
        row_count().alias("transactions"),
        fraud_count().alias("fraud_count"),
        F.sum(amount_if(F.col("is_fraud"))).alias("fraud_amount_inr"),
    )
    # The unpartitioned window is safe because it covers at most eight rows.
    frauds = F.col("fraud_count")
    return tiers.withColumns(
        {
            "fraud_rate_pct": 100 * frauds / F.col("transactions"),
            "share_of_fraud_pct": F.try_divide(
                100 * frauds, F.sum(frauds).over(Window.partitionBy())
            ),
        }
    )


def merchant_watch_list(silver: DataFrame, per_category: int = 5) -> DataFrame:
    """Return the top merchants by fraud amount in each merchant category, with their rank in `place`."""
    merchant_payments = silver.filter(F.col("merchant_upi_id").isNotNull())
    merchants = merchant_payments.groupBy(
        "merchant_category_code", "merchant_upi_id"
    ).agg(
        row_count().alias("transactions"),
        fraud_count().alias("fraud_count"),
        F.count_distinct(F.when(F.col("is_fraud"), F.col("sender_upi_id"))).alias(
            "fraud_senders"
        ),
        rounded_sum(F.when(F.col("is_fraud"), F.col("amount"))).alias(
            "fraud_amount_inr"
        ),
    )
    # Spark applies the row_number limit before the shuffle, so a hot category does not cause skew.
    rank_window = Window.partitionBy("merchant_category_code").orderBy(
        F.desc("fraud_amount_inr"), "merchant_upi_id"
    )
    ranked = merchants.filter(F.col("fraud_count") > 0).withColumn(
        "place", F.row_number().over(rank_window)
    )
    top_merchants = ranked.filter(F.col("place") <= per_category)
    return top_merchants.select(
        "merchant_category_code", "place", *merchants.columns[1:]
    )


def score_curve(payments: DataFrame, score_column: str) -> DataFrame:
    """Return precision, recall and false positive rate with each distinct score as an inclusive threshold."""
    counts_by_score = payments.groupBy(F.col(score_column).alias("threshold")).agg(
        fraud_count().alias("frauds"), (row_count() - fraud_count()).alias("others")
    )
    true_positives = F.col("running_frauds")
    false_positives = F.col("running_others")
    return with_running_totals(
        counts_by_score, [F.desc("threshold")], ["frauds", "others"]
    ).select(
        "threshold",
        (true_positives + false_positives).alias("flagged"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        (true_positives / (true_positives + false_positives)).alias("precision_rate"),
        F.try_divide(true_positives, "overall_frauds").alias("recall_rate"),
        F.try_divide(false_positives, "overall_others").alias("false_alarm_rate"),
    )


def component_signal(cards: DataFrame) -> DataFrame:
    """Return each card component's mean per class and its correlation with the fraud label."""
    labelled = cards.filter(F.col("class_label").isNotNull())
    components = F.posexplode(F.array(*CARD_COMPONENTS)).alias("place", "cell")
    exploded = labelled.select(is_card_fraud().alias("is_fraud"), components)
    finite_values = exploded.withColumn("cell", finite(F.col("cell"))).filter(
        F.col("cell").isNotNull()
    )

    value = F.col("cell")
    label = F.col("is_fraud").cast("double")
    fraud_value = F.when(F.col("is_fraud"), value)
    non_fraud_value = F.when(~F.col("is_fraud"), value)
    has_variance = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
    correlation = F.try_divide(
        F.covar_pop(value, label), F.stddev_pop(value) * F.stddev_pop(label)
    )
    stats = finite_values.groupBy("place").agg(
        F.count(fraud_value).alias("fraud_rows"),
        F.count(non_fraud_value).alias("honest_rows"),
        F.avg(fraud_value).alias("fraud_mean"),
        F.avg(non_fraud_value).alias("honest_mean"),
        F.when(has_variance, correlation).alias("correlation"),
    )
    names = cards.sparkSession.range(1).select(
        F.posexplode(F.lit(list(CARD_COMPONENTS))).alias("place", "component")
    )
    return (
        names.join(stats, "place", "left")
        .drop("place")
        .fillna(0, ["fraud_rows", "honest_rows"])
    )
