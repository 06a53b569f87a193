"""Deterministic hash-based sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.session import get_shuffle_partitions

_HASH_BUCKETS = 1 << 40
_COPIES_PER_BLOCK = 10_000


def repeatable_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row with probability `fraction` by hashing the seed, its values and its index among duplicates.

    Unlike `DataFrame.sample`, the result depends only on the data, not on row order, file layout or
    partitioning. Duplicates are counted before the shuffle, and heavily duplicated rows are indexed in
    blocks that are distributed across the cluster.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must be above 0 and at most 1, not {fraction}")
    row_counts = (
        df.select(F.struct("*").alias("row"))
        .groupBy("row")
        .agg(F.count("*").alias("copies"))
    )
    blocks = row_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "copies", F.lit(_COPIES_PER_BLOCK)))
    )
    overflow = blocks.filter("first > 1").repartition(
        get_shuffle_partitions(df.sparkSession), "row", "first"
    )
    last = F.least(F.col("first") + (_COPIES_PER_BLOCK - 1), F.col("copies"))
    copies = (
        blocks.filter("first = 1")
        .union(overflow)
        .select("row", F.explode(F.sequence("first", last)).alias("copy"))
    )
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), "row", "copy"), F.lit(_HASH_BUCKETS))
    return copies.filter(hash_bucket < int(fraction * _HASH_BUCKETS)).select("row.*")
