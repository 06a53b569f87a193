"""SparkSession configuration, checkpointing to shared storage, and session utilities."""

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_PLAIN_CHECKPOINT_PASSES = 8
# Without a lock, two threads overriding the same setting could each restore the other's value.
_listing_lock = threading.Lock()

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A micro-batch has more stages than the default codegen cache holds, so every batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Spark renders the query plan for the web UI at every stage, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("hourlake").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def listing_on_driver(spark: SparkSession) -> Iterator[None]:
    """List up to a month of explicit file paths on the driver, avoiding a Spark job with one task per path."""
    with _listing_lock, session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"}
    ):
        yield


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory that all executors can access and that survives executor loss.

    Clusters must configure it with `spark.checkpoint.dir`. Local sessions fall back to a
    temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="hourlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_name(prefix: str) -> str:
    """Generate a directory or namespace name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpoint_iteration(df: DataFrame, iteration: int) -> DataFrame:
    """Checkpoint the result of one iteration of a self-join loop.

    A checkpoint inherits its plan's size estimate, which a self-join squares on every iteration until
    planning stalls on numbers with millions of digits. Later iterations are therefore materialized as
    Parquet, which costs slightly more but gives accurate size statistics.
    """
    if iteration <= _PLAIN_CHECKPOINT_PASSES:
        return checkpoint(df)
    spark = df.sparkSession
    path = f"{get_shared_dir(spark)}/{make_unique_name('pass')}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution will not resize.

    Local sessions without an explicit setting use one partition per core instead of Spark's default of 200.
    """
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None
    ):
        return sc.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameter or summary rows as a local relation, scanned without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]], threads: int
) -> list[T]:
    """Run independent actions concurrently so that executors do not sit idle during an action's final stage."""
    if threads == 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with their tasks so that it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
