"""Test helpers for building synthetic events and files and comparing results against reference SQL."""

import gzip
import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourlake.plans.staging import stage
from hourlake.schema import RAW_SCHEMA
from hourlake.session import make_unique_name
from hourlake.sources.dataset import TABLE_SCHEMAS
from hourlake.sources.warehouse import Warehouse

DAY = date(2026, 3, 1)


def parse_utc_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def make_raw_row(
    id="1",
    type="PushEvent",
    at="2026-03-01T12:00:00",
    login="ada",
    repo="ada/app",
    **fields,
) -> dict:
    """Build a raw event row. `at` is an ISO string or datetime; a null `login` or `repo` nulls the whole struct."""
    created_at = parse_utc_timestamp(at) if isinstance(at, str) else at
    row = {
        "id": id,
        "type": type,
        "actor": login and {"id": fields.pop("actor_id", 1), "login": login},
        "repo": repo and {"id": fields.pop("repo_id", 1), "name": repo},
        "public": True,
        "created_at": created_at,
        "source_date": created_at.date() if created_at else DAY,
    }
    return row | fields


def create_arrow_table(rows: Sequence[Mapping], schema: StructType | str) -> pa.Table:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def create_raw_df(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, RAW_SCHEMA), RAW_SCHEMA)


def create_staged_df(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    return stage(create_raw_df(spark, rows), "source_date", "payload")


def write_data_folder(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write one Parquet file per dataset table and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def event_line(id="1", type="PushEvent", at="2026-03-01T12:00:00Z", **fields) -> str:
    return json.dumps(
        {"id": id, "type": type, "created_at": at, "actor": {"id": 1, "login": "ada"}}
        | fields
    )


def _write_gzip(path: Path, lines: Iterable[str]) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
    return path


def write_archive_file(
    archive_dir: Path, day: date, hour: int, lines: Iterable[str]
) -> Path:
    """Write a gzipped hourly file to the source archive."""
    return _write_gzip(archive_dir / f"{day}-{hour}.json.gz", lines)


def write_lake_file(lake_dir: Path, day: date, hour: int, lines: Iterable[str]) -> Path:
    return _write_gzip(lake_dir / f"raw/{day:%Y/%m/%d}/{hour:02}.json.gz", lines)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the same files under a name not registered in the catalog, to simulate a new Spark application."""
    return Warehouse(warehouse.spark, warehouse.root, make_unique_name("test"))


def list_data_files(base_dir: Path) -> set[Path]:
    """Return the test warehouse's Parquet files. Rewritten files get new names."""
    return set(base_dir.glob("warehouse/**/*.parquet"))


def count_parquet_rows(files: Iterable[Path]) -> int:
    return sum(pq.read_metadata(path).num_rows for path in files)


def run_with_interruption(
    target: object, attr_name: str, job: Callable[[], object], after: bool = False
) -> None:
    """Run `job` and interrupt it just before (or `after`) it calls the named method or function of `target`."""
    original = getattr(target, attr_name)

    def interrupt(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise InterruptedError("planned stop")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, attr_name, interrupt)
        with pytest.raises(Exception, match="planned stop"):
            job()


def collect_dicts(rows: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return rows.toArrow().to_pylist()


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only `columns`."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(
        (tuple(record.values()) for record in collect_dicts(selected_df)), key=repr
    )


def plan_of(rows: DataFrame) -> str:
    """Return the formatted physical plan without truncation."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _normalize_rows(table: pa.Table) -> list[tuple]:
    columns = []
    for name, column in zip(table.column_names, table.columns, strict=True):
        values = (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        if name == "payload":
            values = [
                value and json.dumps(json.loads(value), sort_keys=True)
                for value in values
            ]
        columns.append(values)
    return sorted(
        zip(*columns, strict=True),
        key=lambda row: repr([v for v in row if not isinstance(v, float)]),
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order, floating-point rounding and payload JSON formatting."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        _normalize_rows(actual_table), _normalize_rows(expected_table), strict=True
    ):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-15)
    return a == b
