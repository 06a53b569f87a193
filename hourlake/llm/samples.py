"""Deterministic, size-bounded sampling for fitting models and auditing results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 2**40


def is_sampled(key: Column, sample_size: int, total_rows: Column | int) -> Column:
    """Return a predicate that selects about `2 * sample_size` of `total_rows` rows by hashing `key`.

    With a limit alone, every task would send `sample_size` rows to a single task, whose input would grow with
    the number of tasks.
    """
    return (
        F.pmod(F.xxhash64(key), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS * total_rows
        < 2 * sample_size
    )


def hash_sample(
    df: DataFrame, key: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Sample at most `sample_size` rows by hashing the `key` column. `total_rows` may be an estimate."""
    return (
        df.filter(is_sampled(F.col(key), sample_size, total_rows))
        .orderBy(F.xxhash64(key), key)
        .limit(sample_size)
    )
