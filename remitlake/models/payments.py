"""Fraud models trained on Silver to score live payments, which arrive without a fraud score."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.functions.values import is_true
from remitlake.models.classifier import Features, FraudModel, compute_roc_auc
from remitlake.operators.velocity import with_window_counts
from remitlake.sources.audit import record_run
from remitlake.sources.layout import Lake
from remitlake.sources.tables import replace_table, staged

# Payment attributes available at transaction time.
OWN_ATTRIBUTES = (
    "amount",
    "event_ts",
    "sender_bank_code",
    "merchant_category_code",
    "upi_app",
    "city",
    "device_type",
)

# Risk is not monotonic in the amount: card testing uses tiny amounts and cash-out fraud uses large ones. Two
# staggered sets of log-scale buckets let a linear model approximate this smoothly.
OWN_FEATURES = Features(
    numbers={},
    categories={
        "amount_band": "floor(ln(amount))",
        "staggered_amount_band": "floor(ln(amount) + 0.5)",
        "time_of_day": "hour(event_ts) div 3",
        **{name: name for name in OWN_ATTRIBUTES[2:]},
    },
)

# Lookback windows, in seconds, for counting a sender's payments up to and including the one being scored.
_HISTORY_WINDOWS = {"in_minute": 60, "in_five_minutes": 300, "in_hour": 3_600}

HISTORY_FEATURES = Features(
    numbers={},
    categories={
        **OWN_FEATURES.categories,
        **{name: f"floor(log2({name}))" for name in _HISTORY_WINDOWS},
    },
)


def train_live_model(silver: DataFrame, path: str) -> None:
    """Train on all of Silver using only per-payment attributes, and save the model for streaming inference."""
    FraudModel.train(silver.select(*OWN_ATTRIBUTES, "is_fraud"), OWN_FEATURES).save(
        silver.sparkSession, path
    )


def train_and_score(silver: DataFrame, cutoff: date, lake: Lake) -> DataFrame:
    """Train on payments before `cutoff` and score the rest with the saved model.

    The model also uses sender velocity features. Its holdout ROC AUC is written to
    the audit log. Payments with a null `event_ts` are excluded.
    """
    spark = silver.sparkSession
    path = lake.model("payment_fraud")
    timestamped = silver.filter(F.col("event_ts").isNotNull()).select(
        "transaction_id",
        "sender_upi_id",
        *OWN_ATTRIBUTES,
        is_true(F.col("is_fraud")).alias("is_fraud"),
    )
    is_train = F.col("event_ts") < cutoff
    with_history = with_window_counts(
        timestamped, _HISTORY_WINDOWS, F.col("event_ts"), "transaction_id"
    )
    # Sender ids are only needed for the window counts, and only holdout payments need a transaction id.
    holdout_id = F.when(~is_train, F.col("transaction_id"))
    model_input = with_history.drop("sender_upi_id").withColumn(
        "transaction_id", holdout_id
    )
    with staged(model_input, "sender-history") as payments:
        FraudModel.train(payments.filter(is_train), HISTORY_FEATURES).save(spark, path)
        predictions = FraudModel.load(spark, path).score(payments.filter(~is_train))
        scores = predictions.select("transaction_id", "is_fraud", "fraud_probability")
        saved_scores = replace_table(scores, lake.table("payment_scores"))
    record_run(
        compute_roc_auc(saved_scores, "fraud_probability"),
        lake.audit("payment_fraud_model"),
    )
    return saved_scores
