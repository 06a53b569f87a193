"""Sessionize rows by inactivity gap, including hot keys that are continuously active."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourlake.functions.time import time_bucket
from hourlake.operators.skew import HotKeys, lookup_join
from hourlake.session import checkpoint


def sessionize(
    df: DataFrame, key: str, time_col: str, item_col: str, max_gap: int
) -> DataFrame:
    """Return one row per session: `key`, `session_start`, `session_end`, `rows` and distinct non-null `items`.

    A session ends at a gap of more than `max_gap` microseconds. Regular keys need one shuffle.
    Hot keys are pre-aggregated into time buckets of width `max_gap`. A bucket cannot span two
    sessions, so the window processes one row per bucket regardless of the key's volume.
    """
    hot_keys = HotKeys.find(df, [key])
    hot_df, regular_df = hot_keys.split(df)
    intervals = regular_df.select(
        key,
        item_col,
        F.col(time_col).alias("first"),
        F.col(time_col).alias("last"),
        F.lit(1).alias("rows"),
    )
    sessions = _summarize(_with_session_start(intervals, key, max_gap), key, item_col)
    if not hot_keys:
        return sessions

    bucket_items = checkpoint(
        hot_df.groupBy(key, time_bucket(time_col, max_gap).alias("slot"), item_col).agg(
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
            F.count("*").alias("rows"),
        )
    )
    buckets = bucket_items.groupBy(key, "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    session_starts = _with_session_start(buckets, key, max_gap).select(
        key, "slot", "session_start"
    )
    return sessions.unionByName(
        _summarize(
            lookup_join(bucket_items, session_starts, [key, "slot"]), key, item_col
        )
    )


def _with_session_start(intervals: DataFrame, key: str, max_gap: int) -> DataFrame:
    window = Window.partitionBy(key).orderBy("first")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(window))
    flagged = intervals.withColumn("opens", F.coalesce(gap > max_gap, F.lit(True)))
    return flagged.withColumn(
        "session_start", F.max(F.when(F.col("opens"), F.col("first"))).over(window)
    )


def _summarize(intervals: DataFrame, key: str, item_col: str) -> DataFrame:
    return intervals.groupBy(key, "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("rows").alias("rows"),
        F.count_distinct(item_col).alias("items"),
    )
