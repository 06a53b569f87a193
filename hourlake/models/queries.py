"""Queries that run the models on a data directory. Each logs evaluation metrics and returns predictions."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hourlake.models.bots import classify_bots
from hourlake.models.churn import predict_churn
from hourlake.models.forecast import forecast_next_week
from hourlake.models.recommendations import recommend_repos
from hourlake.models.segments import segment_actors
from hourlake.plans.staging import read_events
from hourlake.sources.dataset import read_table

log = logging.getLogger(__name__)


def hourly_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 2, 22)
) -> DataFrame:
    """Forecast hourly event counts for the week starting at `cutoff`, based on the preceding weeks."""
    forecast = forecast_next_week(read_events(spark, data_dir), cutoff)
    log.info(
        "Mean absolute error %.2f, against %.2f for the week before",
        forecast.error,
        forecast.week_ago_error,
    )
    return forecast.rows


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each login is to be a bot, based on its behaviour."""
    result = classify_bots(
        read_events(spark, data_dir), read_table(spark, data_dir, "actor_labels")
    )
    log.info("Area under the ROC curve on the held-out labels: %s", result.auc)
    return result.rows


def actor_churn(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 2, 15)
) -> DataFrame:
    """Score how likely each existing login is to be inactive for the two weeks starting at `cutoff`."""
    result = predict_churn(read_events(spark, data_dir), cutoff)
    log.info(
        "Area under the ROC curve on the two weeks after the cut-off: %s", result.auc
    )
    return result.rows


def actor_segments(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster actors into five segments by their event type distribution."""
    segmentation = segment_actors(read_events(spark, data_dir), seed=seed)
    for segment in sorted(segmentation.summary.collect()):
        log.info("%s", segment)
    return segmentation.rows


def repo_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 2, 15)
) -> DataFrame:
    """Recommend ten repositories that each stargazer is likely to star after `cutoff`."""
    result = recommend_repos(read_events(spark, data_dir), cutoff)
    log.info(
        "%d hits, against %d for the most popular repositories",
        result.hits,
        result.popularity_hits,
    )
    return result.rows
