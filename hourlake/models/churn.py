"""Predict churn: which existing actors will be inactive over a given horizon."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.functions.shares import sum_if
from hourlake.models.scoring import LogisticScorer, ScoringResult, area_under_roc
from hourlake.reports.actors import filter_non_null_logins
from hourlake.session import checkpoint

_RECENT_DAYS = (7, 14, 28)
_FEATURES = (
    "volume",
    "silence",
    "tenure",
    "regularity",
    *(f"active_in_{days}" for days in _RECENT_DAYS),
)


def build_churn_features(
    daily_activity: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build pre-cutoff features and the `churned` label for each login seen before `cutoff`."""
    age_days = F.date_diff(F.lit(cutoff), "event_date")
    is_before_cutoff = age_days > 0
    tenure = F.max(age_days)
    actors = (
        daily_activity.filter(age_days > -horizon_days)
        .groupBy("actor_login")
        .agg(
            sum_if(is_before_cutoff, "events").alias("events_before"),
            F.max(F.when(is_before_cutoff, F.col("last_event"))).alias("last_seen"),
            F.bool_and(is_before_cutoff).alias("churned"),
            F.log1p(sum_if(is_before_cutoff, "events")).alias("volume"),
            F.log(F.min(F.when(is_before_cutoff, age_days))).alias("silence"),
            F.log(tenure).alias("tenure"),
            F.log(F.count_if(is_before_cutoff) / F.greatest(tenure, F.lit(1))).alias(
                "regularity"
            ),
            *(
                F.log1p(F.count_if(age_days.between(1, days))).alias(
                    f"active_in_{days}"
                )
                for days in _RECENT_DAYS
            ),
        )
    )
    return actors.filter(F.col("events_before") > 0)


def predict_churn(
    events: DataFrame, cutoff: date, horizon_days: int = 14
) -> ScoringResult:
    """Score each login's risk of having no events in the `horizon_days` starting at `cutoff`.

    The model is trained with the cutoff moved back one horizon, so all training labels predate `cutoff`.
    Later events are used only for evaluation.
    """
    daily_activity = checkpoint(
        filter_non_null_logins(events)
        .groupBy("actor_login", "event_date")
        .agg(F.count("*").alias("events"), F.max("created_at").alias("last_event"))
    )
    train_df = checkpoint(
        build_churn_features(
            daily_activity, cutoff - timedelta(days=horizon_days), horizon_days
        )
    )
    score = (
        LogisticScorer.fit(train_df, _FEATURES, "churned").score().alias("churn_score")
    )
    scoring_df = build_churn_features(daily_activity, cutoff, horizon_days)
    scores = checkpoint(
        scoring_df.select("actor_login", "events_before", "last_seen", score, "churned")
    )
    return ScoringResult(scores, area_under_roc(scores, "churn_score", "churned"))
