"""Read tables from a data directory, where each is a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from hourlake.schema import RAW_SCHEMA

TABLE_SCHEMAS = {
    "raw_events": RAW_SCHEMA,
    "archive_lines": "line_id bigint, source_date date, source_hour int, line string",
    "source_files": "file_name string, size_bytes bigint, published_at timestamp",
    "lake_files": "lake_path string, size_bytes bigint, created_at timestamp",
    "run_requests": "run_id bigint, run_kind string, run_date date, requested_at timestamp",
    "actor_labels": "actor_login string, is_bot boolean, held_out boolean",
    "source_blocks": "block_id bigint, source_date date, source_hour int, content binary",
    "lake_blocks": "block_id bigint, source_date date, source_hour int, content binary",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
