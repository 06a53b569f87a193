"""Fill gaps in sparse time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourlake.session import get_shuffle_partitions

_STEPS_PER_BLOCK = 10_000


def fill_missing_steps(
    series: DataFrame, step_col: str, by: Sequence[str] = (), until: str | None = None
) -> DataFrame:
    """Return one row per integer step from the first to the last, filling missing counts with 0.

    `series` must have one row per `step_col` value, such as a day or hour number, in each `by` group.
    All other columns are counts. If given, `until` names a column with the step to extend the series to.
    Gaps are split into blocks and distributed across tasks, since a single bad timestamp can create
    a gap of thousands of years.
    """
    count_cols = [name for name in series.columns if name not in (step_col, until, *by)]
    gap_end = F.lead(step_col).over(Window.partitionBy(*by).orderBy(step_col)) - 1
    spans = series.withColumn("span_end", F.coalesce(gap_end, F.col(until or step_col)))
    blocks = spans.withColumn(
        "block", F.explode(F.sequence(step_col, "span_end", F.lit(_STEPS_PER_BLOCK)))
    )
    # Repartition explicitly: blocks are tiny until exploded, so AQE would coalesce them into one partition.
    blocks = blocks.repartition(
        get_shuffle_partitions(series.sparkSession), *by, "block"
    )
    block_end = F.least(F.col("block") + (_STEPS_PER_BLOCK - 1), F.col("span_end"))
    steps = blocks.withColumn("filled", F.explode(F.sequence("block", block_end)))
    is_observed = F.col("filled") == F.col(step_col)
    return steps.select(
        *by,
        F.col("filled").alias(step_col),
        *(
            F.when(is_observed, F.col(name)).otherwise(0).alias(name)
            for name in count_cols
        ),
    )


def fill_missing_dates(series: DataFrame, date_col: str) -> DataFrame:
    """Add a row of zero counts for each missing date in a daily series."""
    filled = fill_missing_steps(
        series.withColumn(date_col, F.unix_date(date_col)), date_col
    )
    return filled.withColumn(date_col, F.date_from_unix_date(date_col))
