"""Logistic regression scoring of feature tables, shared by the bot and churn models."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScoringResult:
    """Scored rows and the model's ROC AUC, which is None unless the test set contains both classes."""

    rows: DataFrame
    auc: float | None


@dataclass(frozen=True)
class LogisticScorer:
    """Coefficients of a fitted logistic regression, used to score rows with a column expression."""

    weights: Mapping[str, float]
    intercept: float

    @classmethod
    def fit(
        cls, examples: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> "LogisticScorer":
        """Fit on the boolean `label_col`. Fall back to a constant smoothed base rate if either class is missing."""
        positives, negatives = _class_sizes(examples, label_col)
        if not positives or not negatives:
            return cls({}, math.log((positives + 1) / (negatives + 1)))
        vectors = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(examples)
        training = vectors.select(
            "features", F.col(label_col).cast("double").alias("label")
        )
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training)
        return cls(
            dict(zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)),
            model.intercept,
        )

    def score(self) -> Column:
        """Return the probability, rounded to six decimals as further digits depend on floating-point summation order."""
        margin = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return F.round(1 / (1 + F.exp(-margin)), 6)


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Return the ROC AUC over rows with a non-null label, or None if either class is missing."""
    labelled = df.filter(F.col(label_col).isNotNull())
    if not all(_class_sizes(labelled, label_col)):
        return None
    predictions = labelled.select(
        F.col(score_col).alias("rawPrediction"),
        F.col(label_col).cast("double").alias("label"),
    )
    return BinaryClassificationEvaluator().evaluate(predictions)


def _class_sizes(df: DataFrame, label_col: str) -> tuple[int, int]:
    return tuple(df.agg(F.count_if(label_col), F.count_if(~F.col(label_col))).first())
