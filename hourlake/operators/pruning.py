"""Push a small set of values down to a scan as an IN predicate.

A join on those values still reads every row. Predicate pushdown lets Parquet skip whole row groups using statistics,
dictionaries and Bloom filters. Callers also apply the join, so the number of values only affects performance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Limits the values collected to the driver. More would also cause a false positive in nearly every Bloom filter.
MAX_FILTER_VALUES = 1_000


def build_pruning_predicate(column: str, values: DataFrame) -> Column:
    """Build an IN predicate on `column` from a one-column DataFrame; always true above `MAX_FILTER_VALUES` values."""
    [(_, dtype)] = values.dtypes
    distinct_values = values.dropna().distinct().limit(MAX_FILTER_VALUES + 1)
    # Collect as strings, since Spark supports dates outside Python's range.
    string_values = (
        distinct_values.select(distinct_values[0].cast("string"))
        .toArrow()
        .column(0)
        .to_pylist()
    )
    if len(string_values) > MAX_FILTER_VALUES:
        return F.lit(True)
    return F.col(column).isin([F.lit(value).cast(dtype) for value in string_values])
