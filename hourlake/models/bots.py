"""Detect bot accounts from their activity and timing patterns, since most do not identify themselves."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    count_distinct_hours,
)
from hourlake.models.scoring import LogisticScorer, ScoringResult, area_under_roc
from hourlake.reports.actors import filter_non_null_logins
from hourlake.schema import TYPE_COUNTERS
from hourlake.session import checkpoint


def _fraction_where(condition: Column) -> Column:
    return F.count_if(condition) / F.count("*")


def _excess_share_z_score(condition: Column, base_rate: float) -> Column:
    """Return the z-score of the matching fraction against `base_rate`, asinh-scaled to dampen high-volume accounts."""
    count = F.count("*")
    return F.asinh(
        (F.count_if(condition) - count * base_rate)
        / F.sqrt(count * base_rate * (1 - base_rate))
    )


def _time_of_day_concentration() -> Column:
    """Return the mean resultant length of event times, from 0 (uniform) to 1 (same time of day). Uses integer sums."""
    angle = F.pmod(F.unix_micros("created_at"), F.lit(MICROS_PER_DAY)) * (
        2 * math.pi / MICROS_PER_DAY
    )
    x, y = (
        F.sum((component * 1000).cast("long"))
        for component in (F.cos(angle), F.sin(angle))
    )
    return F.hypot(x, y) / (1000 * F.count("*"))


def build_behaviour_features(events: DataFrame) -> DataFrame:
    """Return `events` and numeric features per `actor_login`. Names and payloads leak the login, so they are not read."""
    event_micros = F.unix_micros("created_at")
    on_the_hour = F.pmod(event_micros, F.lit(MICROS_PER_HOUR)) < MICROS_PER_MINUTE
    on_the_quarter = (
        F.pmod(event_micros, F.lit(15 * MICROS_PER_MINUTE)) < MICROS_PER_MINUTE
    )
    is_weekend = F.col("event_day_of_week").isin(1, 7)
    features = {
        "volume": F.log(F.count("*")),
        "repos": F.log1p(F.count_distinct("repo_id")),
        "lifetime": F.log1p(
            (F.max(event_micros) - F.min(event_micros)) / MICROS_PER_DAY
        ),
        "hours_of_day": F.log(count_distinct_hours("event_hour")),
        "day_rhythm": _time_of_day_concentration(),
        "on_the_hour": _fraction_where(on_the_hour),
        "on_the_quarter": _fraction_where(on_the_quarter),
        "scheduled": _excess_share_z_score(on_the_quarter, 1 / 15),
        "weekend": _fraction_where(is_weekend),
        "in_organizations": _fraction_where(F.col("org_login").isNotNull()),
        **{
            name: _fraction_where(F.col("event_type") == event_type)
            for name, event_type in TYPE_COUNTERS.items()
        },
    }
    return (
        filter_non_null_logins(events)
        .groupBy("actor_login")
        .agg(
            F.count("*").alias("events"),
            *(value.alias(name) for name, value in features.items())
        )
    )


def classify_bots(events: DataFrame, labels: DataFrame) -> ScoringResult:
    """Train on the labels that are not `held_out`, score every login, and evaluate on the held-out labels."""
    accounts = build_behaviour_features(events)
    features = [
        name for name in accounts.columns if name not in ("actor_login", "events")
    ]
    labelled = checkpoint(accounts.join(labels, "actor_login", "left"))
    scorer = LogisticScorer.fit(labelled.filter(~F.col("held_out")), features, "is_bot")
    scores = labelled.select(
        "actor_login",
        "events",
        scorer.score().alias("bot_score"),
        F.when(F.col("held_out"), F.col("is_bot")).alias("held_out_label"),
    )
    return ScoringResult(scores, area_under_roc(scores, "bot_score", "held_out_label"))
