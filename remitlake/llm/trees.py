"""Helpers for fitting MLlib tree ensembles on a bounded sample and scoring with them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.sources.tables import cached


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric and boolean columns into a feature vector, replacing nulls with 0."""
    return array_to_vector(
        F.array(
            *[F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
        )
    )


def matches_per_character(text: Column, pattern: str) -> Column:
    """Return the regex match count divided by the text length, or null for empty text."""
    return F.try_divide(F.regexp_count(text, F.lit(pattern)), F.length(text))


@dataclass(frozen=True)
class Ensemble:
    """A fitted tree ensemble. With single-class training data, `trees` is None and every score is `constant`."""

    trees: Transformer | None
    constant: float = 0.0

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the `features` column with `score`, the probability of label 1."""
        if self.trees is None:
            return df.drop("features").withColumn("score", F.lit(self.constant))
        passthrough_cols = [name for name in df.columns if name != "features"]
        return self.trees.transform(df).select(
            *passthrough_cols, vector_to_array("probability")[1].alias("score")
        )


def sample_examples(labelled_df: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to `max_examples` rows by a hash of all columns, so the result is independent of partitioning."""
    return labelled_df.orderBy(F.xxhash64(*labelled_df.columns)).limit(max_examples)


def fit_ensemble(estimator: Estimator, examples: DataFrame) -> Ensemble:
    """Fit an ensemble on `features` and a `label` of 0 or 1. With no training rows, every score is 0."""
    with cached(examples.select("features", F.col("label").cast("double"))) as train_df:
        min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
        return (
            Ensemble(None, min_label or 0.0)
            if min_label == max_label
            else Ensemble(estimator.fit(train_df))
        )
