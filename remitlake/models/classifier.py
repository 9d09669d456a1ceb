"""A fraud classifier persisted with its feature pipeline, and ROC AUC evaluation for fraud scores."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.functions.measures import fraud_count, row_count, sum_counts
from remitlake.functions.values import is_true
from remitlake.operators.running import with_running_totals
from remitlake.sources.files import Files
from remitlake.sources.tables import cached

_NUM_HASHED_FEATURES = 4_096


@dataclass(frozen=True)
class Features:
    """Model features, defined as named SQL expressions. Numeric features must never be null.

    Categorical features are hashed, so training needs no pass to build a vocabulary, and null
    or unseen values contribute nothing to the score.
    """

    numbers: Mapping[str, str]
    categories: Mapping[str, str] = field(default_factory=dict)

    def stages(self) -> list:
        """Return the transformers that build the `features` vector from payment columns."""
        feature_exprs = {
            name: f"CAST({sql} AS DOUBLE)" for name, sql in self.numbers.items()
        }
        feature_exprs |= {
            name: f"CAST({sql} AS STRING)" for name, sql in self.categories.items()
        }
        select_list = ", ".join(
            f"{sql} AS feature_{name}" for name, sql in feature_exprs.items()
        )
        column_params = {
            "inputCols": [f"feature_{name}" for name in feature_exprs],
            "outputCol": "features",
        }
        vectoriser = (
            partial(FeatureHasher, numFeatures=_NUM_HASHED_FEATURES)
            if self.categories
            else VectorAssembler
        )
        return [
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            vectoriser(**column_params),
        ]

    def examples(self, payments: DataFrame) -> DataFrame:
        """Build training examples with `features`, `label` and a payment `count` to use as the sample weight.

        If all features are categorical, identical examples are aggregated. Payments are then scanned once,
        and the optimiser iterates over only the distinct combinations.
        """
        sql_transformer, vectoriser = self.stages()
        label = is_true(F.col("is_fraud")).cast("int").alias("label")
        labelled = sql_transformer.transform(payments).select(
            *vectoriser.getInputCols(), label
        )
        weighted = (
            labelled.withColumn("count", F.lit(1))
            if self.numbers
            else labelled.groupBy(labelled.columns).count()
        )
        return vectoriser.transform(weighted).select("features", "label", "count")


@dataclass(frozen=True)
class FraudModel:
    """A logistic regression on `is_fraud`, or a constant predictor if the training data is missing a class."""

    pipeline: PipelineModel

    @classmethod
    def train(
        cls, payments: DataFrame, features: Features, l2_penalty: float = 3.0
    ) -> "FraudModel":
        """Fit a model on labelled payments, treating null labels as non-fraud.

        `l2_penalty` is divided by the payment count, so regularisation weakens as the training set grows.
        """
        with cached(features.examples(payments)) as examples:
            total, positives = examples.agg(
                sum_counts("count"), sum_counts(F.col("count") * F.col("label"))
            ).first()
            if positives in (0, total):
                constant_sql = f"SELECT *, {positives / max(1, total)}D AS fraud_probability FROM __THIS__"
                return cls(PipelineModel([SQLTransformer(statement=constant_sql)]))
            regression = LogisticRegression(
                weightCol="count",
                regParam=l2_penalty / total,
                standardization=False,
                maxIter=40,
                tol=1e-4,
            )
            return cls(PipelineModel([*features.stages(), regression.fit(examples)]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the next version under `path`. Earlier versions are retained for streams still using them."""
        files = Files(spark)
        folder = _version_folder(
            path, max(_parse_versions(files.find(path, "version=*")), default=0) + 1
        )
        self.pipeline.write().session(spark).save(folder)
        files.touch(f"{folder}/_SUCCESS")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "FraudModel":
        """Load a saved model version, defaulting to the latest."""
        folder = _version_folder(path, version or latest_version(spark, path))
        return cls(PipelineModel.read().session(spark).load(folder))

    def score(self, payments: DataFrame) -> DataFrame:
        """Add a `fraud_probability` column."""
        scored = self.pipeline.transform(payments)
        if "probability" in scored.columns:
            scored = scored.withColumn(
                "fraud_probability", vector_to_array("probability")[1]
            )
        return scored.select(*payments.columns, "fraud_probability")


def latest_version(spark: SparkSession, path: str) -> int:
    """Return the latest fully written model version."""
    versions = _parse_versions(Files(spark).find(path, "version=*/_SUCCESS"))
    if not versions:
        raise FileNotFoundError(f"{path} holds no trained model")
    return max(versions)


def _version_folder(path: str, version: int) -> str:
    return f"{path}/version={version}"


def _parse_versions(paths: list[str]) -> list[int]:
    return [int(path.partition("/")[0].removeprefix("version=")) for path in paths]


def compute_roc_auc(scored: DataFrame, score_col: str) -> DataFrame:
    """Return one row with the exact ROC AUC of `score_col`. Ties count as half; the AUC is null if a class is missing."""
    class_counts = scored.groupBy(score_col).agg(
        fraud_count().alias("frauds"), (row_count() - fraud_count()).alias("others")
    )
    negatives_below = F.col("running_others") - F.col("others") / 2
    positives = F.sum("frauds")
    negatives = F.sum("others")
    return with_running_totals(class_counts, [score_col], ["others"]).agg(
        F.lit(score_col).alias("score"),
        F.coalesce(positives + negatives, F.lit(0)).alias("scored_rows"),
        F.coalesce(positives, F.lit(0)).alias("fraud_count"),
        F.try_divide(
            F.sum(F.col("frauds") * negatives_below),
            positives.cast("double") * negatives,
        ).alias("roc_auc"),
    )
