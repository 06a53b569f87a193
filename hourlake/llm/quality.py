"""Score document quality with a conditional random field (CRF) that labels each line as good or bad.

Emission scores use the features of a line and its neighbours, and transition scores link adjacent labels.
A document's score is the length-weighted mean of its lines' marginal probabilities of being good.
Scoring reads the full text and requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.llm import crf
from hourlake.llm.frames import limit_arrow_batch_size, clean_text
from hourlake.llm.line_features import (
    FEATURES,
    LineFeatures,
    extract_line_features,
    weighted_means,
    add_neighbour_features,
)
from hourlake.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from hourlake.llm.samples import hash_sample
from hourlake.llm.training import Weights

DEFAULT_THRESHOLD = 0.3

# A line of this many bytes gets half the weight of a very long line.
_HALF_WEIGHT_BYTES = 100
# Lower bound on the standard deviation, so standardization does not amplify near-constant features.
_MIN_FEATURE_SCALE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """CRF weights, plus the mean and standard deviation (`spread`) used to standardize features."""

    weights: Weights
    mean: np.ndarray
    spread: np.ndarray

    def line_marginals(self, lines: LineFeatures) -> np.ndarray:
        """Return the marginal probability that each line is good."""
        emissions = (
            _build_design_matrix(lines, self.mean, self.spread)
            @ self.weights["emissions"]
        )
        return crf.forward_backward(
            emissions, self.weights["transitions"], lines.offsets
        ).marginals


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_docs: int = 4_000,
    sample_lines: int = 32,
    penalty: float = 1.0,
) -> QualityModel:
    """Train on the middle `sample_lines` lines of at most `sample_docs` hash-sampled labelled documents.

    Each line inherits its document's label (1 for good). Null ids, labels and texts are ignored, and an id with
    conflicting labels is treated as bad. With no training data, every text containing a word scores 0.5.
    """
    doc_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    ).dropna()
    doc_ids = docs.select(F.col(id_column).alias("id"))
    doc_labels = (
        doc_labels.groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(doc_ids, "id", "left_semi")
    )
    sampled_labels = hash_sample(doc_labels, "id", sample_docs, doc_labels.count())
    texts = limit_arrow_batch_size(docs).select(
        F.col(id_column).alias("id"), clean_text(text_column).alias("text")
    )

    @F.arrow_udf("array<double>")
    def featurize_middle_lines(batch: pa.Array) -> pa.Array:
        lines = extract_line_features(Ragged.of_bytes(batch))
        line_counts = np.minimum(np.diff(lines.offsets), sample_lines)
        line_indices = concat_ranges(
            lines.offsets[:-1] + (np.diff(lines.offsets) - line_counts) // 2,
            line_counts,
        )
        feature_matrix = np.column_stack([lines.features, lines.lengths])[line_indices]
        return Ragged(
            feature_matrix.ravel(),
            lengths_to_offsets(line_counts) * feature_matrix.shape[1],
        ).to_lists()

    featurized_docs = texts.join(F.broadcast(sampled_labels), "id").select(
        "id", "label", featurize_middle_lines("text").alias("lines")
    )
    sample = (
        featurized_docs.filter(F.size("lines") > 0)
        .groupBy("id", "label")
        .agg(F.max("lines").alias("lines"))
    )
    sample = sample.toArrow().sort_by("id")
    values, offsets = Ragged.of_lists(sample["lines"].combine_chunks())
    feature_matrix = values.reshape(-1, len(FEATURES) + 1)
    lines = LineFeatures(
        feature_matrix[:, :-1],
        feature_matrix[:, -1],
        offsets // feature_matrix.shape[1],
    )

    expanded_features = _add_squared_features(
        lines.features if len(feature_matrix) else np.zeros((1, len(FEATURES)))
    )
    mean = expanded_features.mean(axis=0)
    std = np.maximum(expanded_features.std(axis=0), _MIN_FEATURE_SCALE)
    line_labels = np.repeat(
        sample["label"].to_numpy() > 0, np.diff(lines.offsets)
    ).astype(np.int64)
    return QualityModel(
        crf.fit(
            _build_design_matrix(lines, mean, std), line_labels, lines.offsets, penalty
        ),
        mean,
        std,
    )


def score(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    output_column: str = "score",
) -> DataFrame:
    """Add a quality score between 0 and 1 as `output_column`, replacing any existing column with that name.

    The score depends only on the text. Null, empty and blank texts have no good lines and score 0.
    Duplicate rows are preserved, and an empty input produces an empty result.
    """

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(Ragged.of_bytes(texts))
        return pa.array(weighted_means(model.line_marginals(lines), lines).clip(0, 1))

    return limit_arrow_batch_size(docs).withColumn(
        output_column, predict_quality(clean_text(text_column))
    )


def _add_squared_features(features: np.ndarray) -> np.ndarray:
    """Append each feature's square so that a linear model can penalize both low and high values."""
    return np.hstack([features, features * features])


def _build_design_matrix(
    lines: LineFeatures, mean: np.ndarray, std: np.ndarray
) -> np.ndarray:
    """Build the CRF inputs: standardized, length-weighted features of each line and its two neighbours, plus a bias."""
    length_weights = (lines.lengths / (lines.lengths + _HALF_WEIGHT_BYTES))[:, None]
    weighted_features = (
        np.hstack(
            [
                (_add_squared_features(lines.features) - mean) / std,
                np.ones_like(length_weights),
            ]
        )
        * length_weights
    )
    return np.hstack(
        [
            add_neighbour_features(weighted_features, lines.offsets),
            np.ones_like(length_weights),
        ]
    )
