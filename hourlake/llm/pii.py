"""Detect and redact PII with weak supervision, using only built-in Spark functions.

1. Permissive patterns generate candidate spans, and regex, gazetteer and context labelers vote on each.
2. Spark counts the vote patterns over the whole corpus. Expectation-maximisation uses those counts to estimate
   each labeler's reliability and produce probabilistic labels.
3. A logistic span classifier is trained on those labels, and applied as a column expression.

Well-formed emails, IP addresses, card numbers and international phone numbers are *base* spans: they are always
accepted, and serve as known positives for the estimate. The classifier detects the rest. No text is shuffled.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.llm.frames import clean_text
from hourlake.llm.label_model import estimate_reliabilities, fit_logistic, log_odds
from hourlake.llm.pii_labelers import (
    PII_KINDS,
    LABELERS,
    SHAPE_FEATURES,
    TRIGGERS,
    PiiKind,
    shapes,
    votes,
)
from hourlake.llm.spans import let, find_matches, replace_spans

BASE_KINDS = tuple(kind.name for kind in PII_KINDS if kind.base)


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression weights (votes, then shape features), a bias per PII kind, and each labeler's accuracy."""

    weights: tuple[float, ...]
    biases: tuple[float, ...]
    accuracies: dict[str, float]

    def probability(self, candidate: Column) -> Column:
        features = F.concat(candidate["votes"], candidate["shapes"])
        bias = F.array(*map(F.lit, self.biases))[candidate["kind"]]
        logit = let(
            features,
            lambda x: reduce(
                add, (x[i] * weight for i, weight in enumerate(self.weights)), bias
            ),
        )
        return 1 / (1 + F.exp(-logit))


def fit(docs: DataFrame, text_column: str = "text") -> SpanClassifier:
    """Train the classifier on the labeler votes for all candidate spans. Falls back to the priors if there are none."""
    spans_df = docs.select(clean_text(text_column).alias("text")).select(
        F.inline(_find_candidate_spans(F.col("text")))
    )
    # Safe to collect: there are at most 11 kinds, 96 vote patterns and 8 shape patterns.
    patterns = sorted(spans_df.groupBy("kind", "votes", "shapes").count().collect())
    kinds = np.array([row.kind for row in patterns], int)
    vote_matrix = np.array([row.votes for row in patterns]).reshape(-1, len(LABELERS))
    shape_matrix = np.array([row.shapes for row in patterns]).reshape(
        -1, len(SHAPE_FEATURES)
    )
    counts = np.array([row["count"] for row in patterns], float)

    is_base = np.array([kind.base for kind in PII_KINDS])[kinds]
    labels = estimate_reliabilities(
        vote_matrix, counts, np.where(is_base & (vote_matrix[:, 0] > 0), 1, np.nan)
    )
    prior = np.concatenate(
        [log_odds(labels.accuracies), np.zeros(len(SHAPE_FEATURES) + len(PII_KINDS))]
    )
    features = np.hstack([vote_matrix, shape_matrix, np.eye(len(PII_KINDS))[kinds]])
    # A span on which every labeler abstains has no label to learn from.
    weights = tuple(
        fit_logistic(
            features, labels.posterior, counts * vote_matrix.any(axis=1), prior
        ).tolist()
    )
    accuracies = dict(zip(LABELERS, labels.accuracies.tolist(), strict=True))
    return SpanClassifier(
        weights[: -len(PII_KINDS)], weights[-len(PII_KINDS) :], accuracies
    )


def find_spans(
    docs: DataFrame,
    model: SpanClassifier,
    text_column: str = "text",
    output_column: str = "pii",
    threshold: float = 0.6,
) -> DataFrame:
    """Add each text's PII spans as `output_column`, overwriting it if present; a null text has no spans.

    Each span has its `kind`, `start` and exclusive `end` in code points, a `base` flag, and the classifier's
    `probability`. Spans are ordered by kind, then start. Spans of different kinds may overlap.
    A non-base span needs at least one positive labeler vote and a probability of at least `threshold`.
    Texts are not truncated. Duplicate rows are preserved, and empty input gives empty output.
    """
    kind_names = F.array(*(F.lit(kind.name) for kind in PII_KINDS))

    def score_candidate(candidate: Column) -> Column:
        has_base_kind = candidate["kind"] < len(BASE_KINDS)
        is_well_formed = candidate["votes"][0] > 0
        return F.struct(
            F.struct(
                kind_names[candidate["kind"]].alias("kind"),
                candidate["start"].alias("start"),
                candidate["end"].alias("end"),
                has_base_kind.alias("base"),
                model.probability(candidate).alias("probability"),
            ).alias("span"),
            F.when(has_base_kind, is_well_formed)
            .otherwise(F.array_max(candidate["votes"]) > 0)
            .alias("supported"),
        )

    def is_accepted(scored: Column) -> Column:
        return scored["supported"] & (
            scored["span"]["base"] | (scored["span"]["probability"] >= threshold)
        )

    scored_candidates = F.transform(
        let(clean_text(text_column), _find_candidate_spans), score_candidate
    )
    return docs.withColumn(
        output_column, F.filter(scored_candidates, is_accepted)["span"]
    )


def redact(
    docs: DataFrame, text_column: str = "text", spans_column: str = "pii"
) -> DataFrame:
    """Replace each span with a placeholder such as `[EMAIL]`. Null texts and texts without spans are unchanged."""

    def build_placeholder(span: Column) -> Column:
        return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))

    text = F.make_valid_utf8(F.col(text_column))
    return docs.withColumn(
        text_column,
        let(
            F.col(spans_column),
            lambda spans: replace_spans(text, spans, build_placeholder),
        ),
    )


def _find_candidate_spans(text: Column) -> Column:
    """Return all candidate spans in a text, each with its `kind` (an index into `PII_KINDS`), `votes` and `shapes`."""

    def match_kind(kind_index: int, kind: PiiKind, triggers: Column) -> Column:
        def build_candidate(span: Column) -> Column:
            bounds = span["start"].alias("start"), span["end"].alias("end")
            return F.struct(
                F.lit(kind_index).alias("kind"),
                *bounds,
                votes(kind, span).alias("votes"),
                shapes(span).alias("shapes")
            )

        return F.when(
            triggers[kind.trigger],
            F.transform(find_matches(text, kind.pattern), build_candidate),
        )

    def match_all_kinds(triggers: Column) -> Column:
        return F.flatten(
            F.array_compact(
                F.array(
                    *(
                        match_kind(*indexed_kind, triggers)
                        for indexed_kind in enumerate(PII_KINDS)
                    )
                )
            )
        )

    return let(
        F.struct(
            *(predicate(text).alias(name) for name, predicate in TRIGGERS.items())
        ),
        match_all_kinds,
    )
