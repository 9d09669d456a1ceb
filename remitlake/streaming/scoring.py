"""Scoring live payments with a saved fraud model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from remitlake.models.classifier import FraudModel, latest_version
from remitlake.models.payments import OWN_ATTRIBUTES
from remitlake.schemas import BOOLEAN, DOUBLE, STRING, build_schema
from remitlake.sources.files import Files
from remitlake.sources.layout import Lake
from remitlake.sources.tables import read_table_or_empty
from remitlake.streaming import runtime
from remitlake.streaming.payments import start_deduplicated_payment_stream

SCORES_SCHEMA = build_schema(
    transaction_id=STRING, is_fraud=BOOLEAN, fraud_probability=DOUBLE
)


def start_scoring(
    deliveries: DataFrame,
    banks: DataFrame,
    model_path: str,
    lake: Lake,
    interval: str | None = None,
) -> StreamingQuery:
    """Start appending each valid payment and its fraud probability to `live_scores` exactly once.

    The first run pins the latest model version alongside the checkpoint. Restarts use the pinned
    version, even if the model has since been retrained.
    """
    spark = deliveries.sparkSession
    state_path = lake.state("scoring")
    files = Files(spark)
    version_dir = f"{state_path}/model-version"
    if not files.find(version_dir, "*"):
        files.touch(f"{version_dir}/{latest_version(spark, model_path)}")
    (version,) = files.find(version_dir, "*")
    model = FraudModel.load(spark, model_path, int(version))

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        runtime.write_batch(
            model.score(batch_df).select(SCORES_SCHEMA.names),
            lake.table("live_scores"),
            batch_id,
        )

    return start_deduplicated_payment_stream(
        deliveries,
        banks,
        [*OWN_ATTRIBUTES, "is_fraud"],
        score_batch,
        state_path,
        interval,
    )


def read_scores(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the payments scored by `start_scoring`."""
    return read_table_or_empty(spark, lake.table("live_scores"), SCORES_SCHEMA)
