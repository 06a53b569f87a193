"""Salted many-to-many joins that split each key's rows into blocks of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.session import get_shuffle_partitions

_ROWS_PER_BLOCK = 1_000


def num_blocks_for(group_size: Column) -> Column:
    """Return the number of blocks per join side for a key with at most `group_size` rows."""
    return F.greatest(F.ceil(group_size / _ROWS_PER_BLOCK), F.lit(1)).cast("int")


def block_join(
    df: DataFrame, other: DataFrame, key: str, num_blocks: Column, fields: Sequence[str]
) -> DataFrame:
    """Join `df` to `other` on `key`, returning their `fields` as the structs `one` and `other` respectively.

    Each side is hashed into `num_blocks` blocks per key and replicated so that every block pair has its own
    join key. The output can be far larger than the input, so the partition count is set explicitly rather
    than left to AQE, which would size partitions by the input.
    """
    join_keys = [key, "one_block", "other_block"]

    def salt_and_repartition(
        side_df: DataFrame, name: str, other_name: str
    ) -> DataFrame:
        block_id = F.pmod(F.hash(*fields), num_blocks).alias(f"{name}_block")
        other_block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias(
            f"{other_name}_block"
        )
        salted = side_df.select(
            key, block_id, other_block_ids, F.struct(*fields).alias(name)
        )
        return salted.repartition(
            get_shuffle_partitions(side_df.sparkSession), *join_keys
        )

    return salt_and_repartition(df, "one", "other").join(
        salt_and_repartition(other, "other", "one").hint("merge"), join_keys
    )
