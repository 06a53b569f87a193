"""DataFrame helpers shared by the operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.session import session_settings, get_shared_dir, make_unique_name

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def clean_text(column: str) -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def text_version_hash(column: str) -> Column:
    """Return a 64-bit content hash to distinguish different texts with the same id."""
    return F.xxhash64(clean_text(column))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches to 2 MB unless the session already sets a limit.

    Python worker memory is a small multiple of the batch size. Spark reads the setting at execution time
    rather than when the plan is built, so it is left set on the session.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)
    return df


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns with the same names."""
    temp_column = make_unique_name("fields")
    return (
        df.withColumn(temp_column, struct)
        .withColumns({name: F.col(temp_column)[name] for name in fields})
        .drop(temp_column)
    )


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet in the shared directory and read it back, so it survives executor loss.

    Upstream shuffle files are cleaned up as soon as the write completes.
    """
    spark = df.sparkSession
    path = f"{get_shared_dir(spark)}/{make_unique_name(label)}"
    with session_settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ensure_deterministic_order(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` unless it is a deterministic scan, so task retries read the same rows in the same order."""
    plan = df._jdf.queryExecution().optimizedPlan()
    is_deterministic = plan.deterministic()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        df
        if is_deterministic and plan.nodeName() == "LogicalRelation"
        else store(df, label)
    )


def block_count(row_count: Column, block_size: int) -> Column:
    """Return the number of blocks of `block_size` needed for `row_count` rows, with a minimum of one."""
    return F.greatest(F.ceil(row_count / block_size), F.lit(1)).cast("int")


def explode_block_ids(n_blocks: Column) -> Column:
    """Generate one row per block id from 0 to `n_blocks - 1`."""
    return F.explode(F.sequence(F.lit(0), n_blocks - 1))
