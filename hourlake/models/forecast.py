"""Forecast hourly volume with a multiplicative model: level * time-of-day profile * weekday factor."""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlake.functions.time import MICROS_PER_HOUR, time_bucket_start
from hourlake.operators.calendar import fill_missing_steps
from hourlake.plans.profiling import events_per_hour
from hourlake.reports.trends import HOURS_PER_WEEK
from hourlake.session import checkpoint

_HALF_LIFE_HOURS = 2 * HOURS_PER_WEEK


@dataclass(frozen=True)
class Forecast:
    """Hourly forecasts, with the mean absolute errors of the model and a seasonal naive (previous week) baseline."""

    rows: DataFrame
    error: float
    week_ago_error: float


def _hour_of_week(hour_column: str) -> Column:
    return F.pmod(hour_column, F.lit(HOURS_PER_WEEK)).cast("int")


def fit_weekly_seasonality(history: DataFrame) -> list[float]:
    """Estimate the event count for each of the 168 epoch-aligned hours of the week from `hour` and `events`.

    Days with no events are treated as not loaded and excluded. Spikes and missing hours are clipped to a
    band around the median for their hour of the week. Pooling all days for the profile and all hours for
    the weekday factor is far less noisy than 168 separate means. The level is weighted towards recent weeks.
    """
    hours = fill_missing_steps(history, "hour")
    day_total = F.sum("events").over(Window.partitionBy(F.floor(F.col("hour") / 24)))
    loaded = (
        hours.withColumn("day_total", day_total)
        .filter(F.col("day_total") > 0)
        .withColumn("cell", _hour_of_week("hour"))
    )
    median = F.col("typical")
    band = 3 * F.sqrt(median + 1) + 0.1 * median
    clipped = F.least(F.greatest("events", median - band), median + band)
    recency = F.pow(
        0.5,
        (F.max("hour").over(Window.partitionBy()) - F.col("hour")) / _HALF_LIFE_HOURS,
    )
    hourly_stats = (
        loaded.withColumns(
            {
                "typical": F.median("events").over(Window.partitionBy("cell")),
                "recency": recency,
            }
        )
        .groupBy("cell")
        .agg(
            F.count("*"),
            F.sum(clipped),
            F.sum("recency"),
            F.sum(clipped * F.col("recency")),
        )
        .collect()
    )

    sums = np.zeros((4, HOURS_PER_WEEK))
    for hour_of_week, *values in hourly_stats:
        sums[:, hour_of_week] = values
    counts, totals, weights, weighted_totals = sums.reshape(4, 7, 24)
    mean = _safe_divide(totals.sum(), counts.sum(), 0)
    profile = _safe_divide(totals.sum(axis=0), counts.sum(axis=0), mean)
    weekday_factor = _safe_divide(totals.sum(axis=1), counts @ profile, 1)
    seasonality = np.outer(weekday_factor, profile)
    level = _safe_divide(weighted_totals.sum(), (weights * seasonality).sum(), 1)
    return (level * seasonality).ravel().round(6).tolist()


def _safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, fallback: float
) -> np.ndarray:
    return np.where(
        denominator > 0, numerator / np.where(denominator > 0, denominator, 1), fallback
    )


def forecast_next_week(events: DataFrame, cutoff: date) -> Forecast:
    """Forecast the 168 hours starting at `cutoff` using only earlier events, and compare with the actual counts."""
    first_hour = (cutoff - date(1970, 1, 1)).days * 24
    counts = checkpoint(events_per_hour(events))
    seasonality = F.lit(
        fit_weekly_seasonality(counts.filter(F.col("hour") < first_hour))
    )

    week = events.sparkSession.range(
        first_hour, first_hour + HOURS_PER_WEEK, numPartitions=1
    ).toDF("hour")
    week_ago = counts.select(
        (F.col("hour") + HOURS_PER_WEEK).alias("hour"),
        F.col("events").alias("week_ago_events"),
    )
    joined = week.join(counts.toDF("hour", "actual_events"), "hour", "left").join(
        week_ago, "hour", "left"
    )
    predictions = checkpoint(
        joined.fillna(0).select(
            time_bucket_start(F.col("hour"), MICROS_PER_HOUR).alias("hour_start"),
            seasonality[_hour_of_week("hour")].alias("forecast"),
            "actual_events",
            "week_ago_events",
        )
    )
    errors = (
        F.avg(F.abs(F.col(column) - F.col("actual_events")))
        for column in ("forecast", "week_ago_events")
    )
    return Forecast(predictions, *predictions.agg(*errors).first())
