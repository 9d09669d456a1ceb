"""Fraud analyses, approximate aggregations and models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.models import cards as card_models
from remitlake.models import payments as payment_models
from remitlake.models import segments
from remitlake.operators.alerts import flagged, last_per_day
from remitlake.operators.cards import to_card_payments
from remitlake.queries.staging import new_lake, read_routed_queue, derive_silver
from remitlake.reports import estimates, fraud, network, velocity
from remitlake.sources.extracts import Extracts
from remitlake.sources.tables import replace_table
from remitlake.streaming.replay import replay_queue
from remitlake.streaming.scoring import read_scores, start_scoring

# Models are trained on payments before this date and evaluated on later ones.
TRAINING_CUTOFF = date(2024, 10, 1)


def velocity_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the velocity rule to all stored payments using event time."""
    return velocity.backfill(derive_silver(spark, folder))


def velocity_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Group velocity alerts into one case per sender and burst."""
    return velocity.detect_bursts(derive_silver(spark, folder))


def velocity_rule_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall of the velocity rule for several windows and thresholds."""
    return velocity.backtest(derive_silver(spark, folder))


def sender_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build one risk profile per sender."""
    return velocity.sender_profiles(derive_silver(spark, folder))


def fraud_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fraud exposure per bank across Silver and the payments flagged during ingestion."""
    alerts = last_per_day(
        flagged(read_routed_queue(spark, folder)), "sender_bank_code", "amount"
    )
    return fraud.exposure_by_bank(
        derive_silver(spark, folder),
        alerts.withColumn("alert_date", F.col("processing_date")),
    )


def risk_flag_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate Silver's risk tiers against the fraud labels."""
    return fraud.risk_tier_outcomes(derive_silver(spark, folder))


def top_fraud_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five merchants by fraud amount in each category."""
    return fraud.merchant_watch_list(derive_silver(spark, folder))


def fraud_score_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the card payment fraud score at every possible threshold."""
    return fraud.score_curve(
        to_card_payments(Extracts(spark, folder).cards()), "fraud_score"
    )


def card_component_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well each of the 28 card components separates fraudulent from legitimate payments."""
    return fraud.component_signal(Extracts(spark, folder).cards())


def fraud_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Find fraud rings: connected components of accounts linked by fraudulent payments."""
    return network.fraud_rings(derive_silver(spark, folder))


def fraud_risk_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Score each account by its proximity to known fraud senders in the payment graph."""
    return network.propagate_risk(derive_silver(spark, folder))


def approx_unique_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct senders per app and month."""
    return estimates.monthly_senders(derive_silver(spark, folder))


def approx_sender_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Write a sender sketch per app and day, then use the sketches to estimate daily and 30-day active senders."""
    sketches = estimates.daily_sender_sketches(derive_silver(spark, folder))
    return estimates.active_senders(
        replace_table(sketches, new_lake(spark).table("sender_sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of payment amounts per merchant category."""
    return estimates.amount_quantiles(derive_silver(spark, folder))


def approx_heavy_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy-hitter senders and merchants in Bronze."""
    return estimates.heavy_hitter_accounts(Extracts(spark, folder).bronze())


def card_fraud_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier on card payments before the training cutoff and score the later ones."""
    return card_models.train_and_score(
        Extracts(spark, folder).cards(), TRAINING_CUTOFF, new_lake(spark)
    )


def card_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute anomaly scores for card payments and flag the top 1% for review."""
    return card_models.anomaly_scores(Extracts(spark, folder).cards())


def payment_fraud_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score Silver payments after the training period using payment attributes and recent sender activity."""
    return payment_models.train_and_score(
        derive_silver(spark, folder), TRAINING_CUTOFF, new_lake(spark)
    )


def stream_fraud_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score payments streaming from the queue with a model trained on Silver."""
    extracts = Extracts(spark, folder)
    lake = new_lake(spark)
    model_path = lake.model("live_fraud")
    payment_models.train_live_model(derive_silver(spark, folder), model_path)
    replay_queue(
        extracts.queue(),
        lambda deliveries: start_scoring(
            deliveries, extracts.banks(), model_path, lake
        ),
    )
    return read_scores(spark, lake)


def sender_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group senders into five behavioural segments."""
    return segments.sender_segments(derive_silver(spark, folder))
