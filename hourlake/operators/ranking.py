"""Top-N and ranking operators that avoid moving a whole group or DataFrame into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlake.session import checkpoint

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based rank in `place`.

    Spark pushes the row number limit below the shuffle, so each task emits at most `n` rows
    per group, regardless of the group's size.
    """
    ranked = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(F.col("place") <= n).withColumn(
        "place", F.col("place").cast("long")
    )


def top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows overall, with a 1-based rank in `place`."""
    top_n = df.orderBy(*order_by).limit(n)
    return top_n.withColumn(
        "place", F.row_number().over(Window.orderBy(*order_by)).cast("long")
    )


def rank_all(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based rank in `place` by a total ordering, using a distributed sort instead of a global window."""
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("place", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    return sorted_df.withColumn(
        "place", F.lit(list(offsets))[partition_id] + F.col("place") % (1 << _ROW_BITS)
    )


def most_frequent(name: Column, count: Column) -> Column:
    """Return an aggregate that selects the non-null name with the highest count, or the smallest name on a tie."""
    return F.min(
        F.when(name.isNotNull(), F.struct((-count).alias("rank"), name.alias("name")))
    )["name"]
