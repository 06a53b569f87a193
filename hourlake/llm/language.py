"""Identify languages with a byte-level bidirectional GRU.

The network predicts language probabilities for every byte, which are mean-pooled per text. Texts are split into
segments, each starting from a reset hidden state as in training, so the cost per byte does not grow with text
length. Prediction requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.llm import gru
from hourlake.llm.frames import limit_arrow_batch_size, clean_text, with_struct_fields
from hourlake.llm.ragged import Ragged
from hourlake.llm.samples import is_sampled
from hourlake.llm.training import Weights, minimize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BATCH_SEGMENTS = 96
_LEARNING_RATE = 0.06
_SAMPLE_ORDER = [("label", "ascending"), ("order", "ascending")]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: Weights
    segment_bytes: int


def fit(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    sample_docs: int = 1_000,
    sample_segments: int = 4,
    hidden_size: int = 8,
    segment_bytes: int = 64,
    steps: int = 400,
) -> LanguageModel:
    """Train on at most `sample_segments` segments from each of at most `sample_docs` texts per language.

    Each text is split into `sample_segments` equal parts with one segment taken from each, so any position can be
    sampled. Sampling uses a hash of the text, so the model does not depend on row order or on how often a text is
    sampled. Rows with a null label, or a null or empty text, are ignored. `hidden_size` is the state size per
    direction; increase it and `steps` for more than a handful of languages. Raises ValueError if there are more than
    MAX_LANGUAGES labels, to keep the sample size bounded.
    """
    text = clean_text(text_column).cast("binary")
    labelled_df = (
        docs.select(label_column, text)
        .toDF("label", "text")
        .filter(F.col("label").isNotNull())
    )
    counts = labelled_df.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"`{label_column}` has more than {MAX_LANGUAGES} languages.")
    label_count = (
        F.create_map(*(F.lit(value) for row in counts for value in row))[F.col("label")]
        if counts
        else 0
    )

    sampled_df = labelled_df.filter(
        (F.length("text") > 0) & is_sampled(F.col("text"), sample_docs, label_count)
    )
    stride = F.greatest(
        F.floor(F.length("text") / sample_segments), F.lit(segment_bytes)
    ).cast("int")
    offset = F.pmod(F.hash("text"), stride - segment_bytes + 1) + 1
    excerpt = F.concat(
        *(
            F.substring("text", stride * n + offset, segment_bytes)
            for n in range(sample_segments)
        )
    )
    excerpts_df = sampled_df.select("label", excerpt.alias("excerpt")).distinct()
    # Only about twice the sample size remains per language, so the exact limit can be applied after collecting.
    sample = (
        excerpts_df.withColumn("order", F.xxhash64("excerpt"))
        .toArrow()
        .sort_by(_SAMPLE_ORDER)
    )
    languages, starts, classes = np.unique(
        sample["label"].to_pylist(), return_index=True, return_inverse=True
    )
    selected_indices = np.flatnonzero(
        np.arange(len(classes)) - starts[classes] < sample_docs
    )
    sample, classes = sample.take(selected_indices), classes[selected_indices]
    if not len(languages):
        return LanguageModel((), {}, segment_bytes)

    segments, segment_offsets = gru.segments(
        Ragged.of_bytes(sample["excerpt"].combine_chunks()), segment_bytes
    )
    classes, rng = np.repeat(classes, np.diff(segment_offsets)), np.random.default_rng(
        0
    )

    def compute_batch_gradient(weights: Weights) -> Weights:
        batch_indices = rng.integers(len(segments), size=_BATCH_SEGMENTS)
        return gru.gradient(weights, segments[batch_indices], classes[batch_indices])

    weights = minimize(
        compute_batch_gradient,
        gru.init_weights(hidden_size, len(languages), rng),
        steps,
        _LEARNING_RATE,
    )
    return LanguageModel(tuple(languages.tolist()), weights, segment_bytes)


def predict(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and its pooled probability `score` to every row, overwriting existing columns of those names.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Duplicate rows are preserved, and empty input gives empty output.
    """

    @F.arrow_udf("lang_pred string, score double")
    def identify_language(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), len(model.languages) + 1))
        if model.languages:
            scores[:, 1:] = gru.pooled_probabilities(
                model.weights, Ragged.of_bytes(texts), model.segment_bytes
            )
        labels = pa.array([UNDETERMINED, *model.languages]).take(scores.argmax(axis=1))
        return pa.record_batch(
            {"lang_pred": labels, "score": scores.max(axis=1).clip(0, 1)}
        ).to_struct_array()

    text = clean_text(text_column)
    input_text = F.when(text.rlike(r"\p{L}"), text).otherwise("")
    return with_struct_fields(
        limit_arrow_batch_size(docs),
        identify_language(input_text),
        ["lang_pred", "score"],
    )
