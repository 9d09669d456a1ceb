"""Fraud and anomaly scoring for card payments, based on their 28 anonymised components."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake import rules
from remitlake.functions.values import finite
from remitlake.models.classifier import Features, FraudModel, compute_roc_auc
from remitlake.operators.cards import card_fraud_score, is_card_fraud, filter_loadable
from remitlake.operators.ranking import with_row_number
from remitlake.schemas import CARD_COMPONENTS
from remitlake.session import run_concurrently
from remitlake.sources.audit import record_run
from remitlake.sources.layout import Lake
from remitlake.sources.tables import replace_table
from remitlake.sources.workspace import checkpoint_df


def _compress_tails(column: str) -> str:
    """Return SQL for a signed log1p transform, imputing 0 (the typical value) for null or non-finite input."""
    return f"CASE WHEN abs({column}) < double('Infinity') THEN sign({column}) * log1p(abs({column})) ELSE 0 END"


# Squared terms let a linear model capture extreme component values in either direction.
CARD_FEATURES = Features(
    numbers={
        **{name: _compress_tails(name) for name in CARD_COMPONENTS},
        **{
            f"{name}_squared": f"pow({_compress_tails(name)}, 2)"
            for name in CARD_COMPONENTS
        },
        "amount_from_usual": f"abs({_compress_tails('amount')} - 6)",
    }
)


def train_and_score(cards: DataFrame, cutoff: date, lake: Lake) -> DataFrame:
    """Train on card payments before `cutoff` and score the rest with the saved model.

    The holdout ROC AUC is written to the audit log alongside that of the single-component `fraud_score` baseline.
    """
    spark = cards.sparkSession
    labelled = filter_loadable(cards).withColumn("is_fraud", is_card_fraud())
    is_train = (
        F.col("time_offset") < (cutoff - date(rules.CARD_YEAR, 1, 1)).total_seconds()
    )
    FraudModel.train(labelled.filter(is_train), CARD_FEATURES).save(
        spark, lake.model("card_fraud")
    )

    predictions = FraudModel.load(spark, lake.model("card_fraud")).score(
        labelled.filter(~is_train)
    )
    scores = predictions.select(
        "original_index",
        "is_fraud",
        "fraud_probability",
        card_fraud_score().alias("fraud_score"),
    )
    saved_scores = replace_table(scores, lake.table("card_scores"))
    model_auc, baseline_auc = run_concurrently(
        spark,
        lambda: compute_roc_auc(saved_scores, "fraud_probability"),
        lambda: compute_roc_auc(saved_scores, "fraud_score"),
    )
    record_run(model_auc.union(baseline_auc), lake.audit("card_fraud_model"))
    return saved_scores.drop("fraud_score")


def anomaly_scores(cards: DataFrame, review_one_in: int = 100) -> DataFrame:
    """Compute an anomaly score for each loadable row and flag the top `1 / review_one_in` fraction `for_review`.

    Each component is centred on its median and scaled by its interquartile range, which is robust to
    outliers. The score is the mean of `log(1 + distance^2)` over a row's non-missing components, so
    many unusual components outweigh a single extreme one. Scoring is unsupervised.
    """
    components = filter_loadable(cards).select(
        "original_index", *[finite(F.col(name)).alias(name) for name in CARD_COMPONENTS]
    )
    quartiles = components.agg(
        *[
            F.percentile_approx(name, [0.25, 0.5, 0.75], 1_000)
            for name in CARD_COMPONENTS
        ]
    ).first()

    component_scores = []
    for name, component_quartiles in zip(CARD_COMPONENTS, quartiles):
        q1, median, q3 = component_quartiles or (0.0, 0.0, 0.0)
        distance = (F.col(name) - median) / ((q3 - q1) or 1.0)
        component_scores.append(2 * F.log(F.hypot(F.lit(1.0), distance)))
    finite_scores = F.array_compact(F.array(*map(finite, component_scores)))
    total = F.aggregate("present", F.lit(0.0), lambda acc, x: acc + x)
    score = F.coalesce(F.try_divide(total, F.size("present")), F.lit(0.0)).alias(
        "anomaly_score"
    )
    scored = checkpoint_df(
        components.withColumn("present", finite_scores).select("original_index", score)
    )

    ranked = with_row_number(scored, [F.desc("anomaly_score"), "original_index"])
    for_review = (F.col("place") - 1) * review_one_in < F.col("places")
    return ranked.select(
        "original_index", "anomaly_score", for_review.alias("for_review")
    )
