"""Build SCD Type 2 validity intervals from per-key histories of any length."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourlake.functions.time import MICROS_PER_HOUR, time_bucket
from hourlake.operators.skew import HotKeys
from hourlake.session import checkpoint


def build_validity_intervals(
    history: DataFrame, key_col: str, time_col: str, value_col: str, hot_keys: HotKeys
) -> DataFrame:
    """Collapse consecutive equal values into one row of key, 1-based `version`, value, `valid_from` and `valid_to`.

    `history` must have one row per key and timestamp, and no nulls. A hot key's history is split into
    hourly chunks that are processed in parallel. The per-key window then only reads one summary row per
    chunk, to find intervals that span chunk boundaries and compute each chunk's version offset.
    """
    chunked = history.withColumn(
        "piece",
        F.when(hot_keys.is_hot(), time_bucket(time_col, MICROS_PER_HOUR)).otherwise(0),
    )
    chunk_window = Window.partitionBy(key_col, "piece").orderBy(time_col)
    changes = (
        chunked.withColumn(
            "changed", ~F.lag(value_col).over(chunk_window).eqNullSafe(F.col(value_col))
        )
        .filter("changed")
        .select(
            key_col,
            "piece",
            value_col,
            time_col,
            F.row_number().over(chunk_window).cast("long").alias("position"),
            F.lead(time_col).over(chunk_window).alias("next_change"),
        )
    )
    if hot_keys:
        changes = _merge_chunk_boundaries(
            checkpoint(changes), key_col, time_col, value_col
        )
    intervals = changes.select(key_col, "position", value_col, time_col, "next_change")
    return intervals.toDF(key_col, "version", value_col, "valid_from", "valid_to")


def _merge_chunk_boundaries(
    changes: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    summaries = changes.groupBy(key_col, "piece").agg(
        F.count("*").alias("changes"),
        F.min_by(value_col, time_col).alias("first_value"),
        F.max_by(value_col, time_col).alias("last_value"),
        F.min(time_col).alias("first_change"),
        F.min("next_change").alias("second_change"),
    )
    asc_window = Window.partitionBy(key_col).orderBy("piece")
    desc_window = Window.partitionBy(key_col).orderBy(F.desc("piece"))
    continues_previous = (
        F.lag("last_value").over(asc_window).eqNullSafe(F.col("first_value"))
    )
    summaries = summaries.withColumn("carried", continues_previous.cast("long"))

    new_interval_count = F.col("changes") - F.col("carried")
    first_start = F.when(F.col("carried") == 1, F.col("second_change")).otherwise(
        F.col("first_change")
    )
    chunk_boundaries = summaries.select(
        key_col,
        "piece",
        "carried",
        (F.sum(new_interval_count).over(asc_window) - F.col("changes")).alias("offset"),
        F.min(first_start)
        .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("next_start"),
    )
    interval_starts = changes.join(chunk_boundaries, [key_col, "piece"]).filter(
        F.col("position") > F.col("carried")
    )
    return interval_starts.withColumns(
        {
            "position": F.col("position") + F.col("offset"),
            "next_change": F.coalesce("next_change", "next_start"),
        }
    )
