"""Publish the JSON payloads as typed staging tables that can be queried with plain SQL.

Missing fields and JSON type mismatches become null. Each column is named after its path, with `.` replaced by `_`.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.functions.payload import (
    json_boolean,
    json_elements,
    json_integer,
    json_string,
    with_parsed_payload,
)
from hourlake.plans.staging import stage
from hourlake.session import run_concurrently, create_local_df
from hourlake.sources.warehouse import STAGING, Warehouse

_THREADS = 4


@dataclass(frozen=True)
class PayloadTable:
    """A table with one row per event of `event_type` or, if `array` is set, per element of that payload array."""

    name: str
    event_type: str
    fields: Mapping[str, Callable[[str, str], Column]]
    array: str | None = None

    def rows(self, raw: DataFrame) -> DataFrame:
        events = with_parsed_payload(
            stage(raw.filter(F.col("type") == self.event_type), "payload")
        )
        if self.array:
            elements = events.select(
                "event_id",
                F.posexplode(json_elements(self.array)).alias("position", "element"),
            )
            return elements.select("event_id", "position", *self._typed("element"))
        return events.select(
            "event_id", "created_at", "actor_login", "repo_id", *self._typed("payload")
        )

    def _typed(self, source_column: str) -> list[Column]:
        return [
            extract(path, source_column).alias(_path_to_column_name(path))
            for path, extract in self.fields.items()
        ]

    def full_path(self, path: str) -> str:
        return f"{self.array}.{path}" if self.array else path


def _path_to_column_name(path: str) -> str:
    return path.replace(".", "_")


TABLES = (
    PayloadTable("pushes", "PushEvent", {"ref": json_string, "size": json_integer}),
    PayloadTable(
        "commits",
        "PushEvent",
        dict.fromkeys(["sha", "message", "author.name"], json_string),
        "commits",
    ),
    PayloadTable(
        "pull_requests",
        "PullRequestEvent",
        {
            "action": json_string,
            "number": json_integer,
            "pull_request.merged": json_boolean,
            "pull_request.base.repo.language": json_string,
        },
    ),
    PayloadTable(
        "reviews",
        "PullRequestReviewEvent",
        {"pull_request.number": json_integer, "review.state": json_string},
    ),
    PayloadTable(
        "issues", "IssuesEvent", {"action": json_string, "issue.number": json_integer}
    ),
    PayloadTable("issue_labels", "IssuesEvent", {"name": json_string}, "issue.labels"),
    PayloadTable(
        "issue_comments",
        "IssueCommentEvent",
        {"issue.number": json_integer, "comment.body": json_string},
    ),
    PayloadTable(
        "forks",
        "ForkEvent",
        {"forkee.id": json_integer, "forkee.full_name": json_string},
    ),
)


def publish_payload_tables(warehouse: Warehouse, raw_table: str) -> None:
    """Rebuild all payload tables from the named raw table. Each reads one event type and needs no shuffle."""
    raw = warehouse.spark.table(raw_table)

    def publish(table: PayloadTable) -> None:
        warehouse.snapshot(STAGING, table.name).replace(table.rows(raw))

    run_concurrently(
        warehouse.spark, [partial(publish, table) for table in TABLES], _THREADS
    )


def field_summary(warehouse: Warehouse) -> DataFrame:
    """Return the row, non-null and distinct counts for every field of the published payload tables."""

    def unpivot_fields(table: PayloadTable) -> DataFrame:
        columns = {
            table.full_path(path): F.col(_path_to_column_name(path)).cast("string")
            for path in table.fields
        }
        df = warehouse.snapshot(STAGING, table.name).read()
        unpivoted = df.select(
            F.explode(
                F.map_from_arrays(F.lit(list(columns)), F.array(*columns.values()))
            )
        )
        return unpivoted.toDF("field", "value").withColumn(
            "event_type", F.lit(table.event_type)
        )

    counts = (
        reduce(DataFrame.union, map(unpivot_fields, TABLES))
        .groupBy("event_type", "field")
        .agg(
            F.count("*").alias("row_count"),
            F.count("value").alias("filled_count"),
            F.count_distinct("value").alias("distinct_count"),
        )
    )
    fields = [
        (table.event_type, table.full_path(path))
        for table in TABLES
        for path in table.fields
    ]
    declared_fields = create_local_df(
        warehouse.spark, fields, "event_type string, field string"
    )
    return declared_fields.join(counts, declared_fields.columns, "left").fillna(0)
