"""Mitigate data skew so that a hot key does not overload a single task.

Aggregations are covered by Spark's partial aggregation before the shuffle; joins and windows are not.
Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, which
is not the case when one side is an aggregate on the join key, and it never splits a window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_ROWS_SETTING = "spark.hourlake.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000

# Limits how much is collected and broadcast. Any key beyond the limit accounts for under 0.1% of the rows.
MAX_HOT_KEYS = 1_000


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys of a DataFrame, identified by hash.

    Hot and regular keys use different plans with the same result, so the classification affects only performance.
    """

    keys: tuple[str, ...]
    types: tuple[str, ...]
    hashes: tuple[int, ...]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> "HotKeys":
        """Detect hot keys in one scan of the key columns, skipped if `row_count` is within the threshold."""
        threshold = int(
            df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))
        )
        types = tuple(df.schema[key].dataType.simpleString() for key in keys)
        if row_count is not None and row_count <= threshold:
            return cls(tuple(keys), types, ())
        counts = (
            df.groupBy(F.xxhash64(*keys).alias("key_hash"))
            .count()
            .filter(F.col("count") > threshold)
        )
        top_keys = counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
        return cls(tuple(keys), types, tuple(row.key_hash for row in top_keys))

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def is_hot(self) -> Column:
        if not self:
            return F.lit(False)
        typed_keys = (
            F.col(key).cast(data_type)
            for key, data_type in zip(self.keys, self.types, strict=True)
        )
        return F.xxhash64(*typed_keys).isin(list(self.hashes))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with hot keys and all other rows."""
        return df.filter(self.is_hot()), df.filter(~self.is_hot())

    def join(
        self, facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join to a `lookup` that has at most one row per key."""
        if not self:
            return facts.join(lookup, list(self.keys), how)
        return self.join_split(*self.split(facts), lookup, how)

    def join_split(
        self,
        hot_df: DataFrame,
        regular_df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
    ) -> DataFrame:
        """Like `join`, for facts that are already split. Hot rows use a broadcast join to avoid a shuffle."""
        joined = regular_df.join(lookup, list(self.keys), how)
        if not self:
            return joined
        return joined.unionByName(
            hot_df.join(F.broadcast(lookup.filter(self.is_hot())), list(self.keys), how)
        )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `facts` to a `lookup` with at most one row per key.

    `facts` is read more than once, so it should be a scan or a checkpoint.
    """
    return HotKeys.find(facts, keys).join(facts, lookup, how)
