"""Register lake files in the ledger when their rows reached a raw table by other means, such as a migration.

A stream would otherwise ingest these files again. Rows do not record their source file, so files are matched by
content: a file is `held` if the table contains all of its events under the file's date. A day is adopted if its rows
match its held files exactly, including duplicates. No raw rows are written; the stream then loads only the other files.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.functions.naming import lake_path
from hourlake.functions.shares import sum_if
from hourlake.plans.ledger import ADOPTION, LOADED, MISMATCHED, DayLoad, Ledger, Load
from hourlake.plans.loading import batch_days
from hourlake.session import checkpoint, create_local_df
from hourlake.sources.lake import Lake
from hourlake.sources.lines import is_valid, parse_lines
from hourlake.sources.raw import RawTable

# The payload is excluded because another loader may have serialized its JSON differently.
IDENTITY_FIELDS = ("id", "type", "created_at", "actor.login", "repo.name")

_REPORT_SCHEMA = "source_date date, files bigint, files_held bigint, rows_stored bigint, rows_unmatched bigint, adopted boolean"


def adopt_files(lake: Lake, table: RawTable, days: Sequence[date]) -> DataFrame:
    """Try to adopt each of `days` that has stored rows, and return a report row for each. This is idempotent.

    A day with `rows_unmatched` was loaded twice, partially, or from a file that is now corrupt or missing. Its files
    are not registered, so reload it or start the stream after it. Lines from erased accounts are not expected.
    """
    report = []
    with Ledger.for_loading(table) as ledger:
        stored = table.read().filter(F.col("source_date").isin(list(days)))
        for batch in batch_days(
            [
                row.source_date
                for row in stored.select("source_date").distinct().collect()
            ]
        ):
            report += _adopt(lake, ledger, batch)
    return create_local_df(table.spark, report, _REPORT_SCHEMA)


def match_files(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each source day's fully loaded file paths (`held`), `rows_stored` and `rows_unmatched` between them.

    `lines` contains the events parsed from hourly files. Duplicates are counted before the join, so an event has
    at most one row for each of a day's 24 files, however often it repeats.
    """
    keys = ["source_date", "event"]
    event = F.struct(*IDENTITY_FIELDS).alias("event")
    path = lake_path("source_date", "source_hour").alias("lake_path")
    source_counts = lines.groupBy("source_date", event, path).agg(
        F.count("*").alias("delivered")
    )
    stored_counts = stored.groupBy("source_date", event).agg(
        F.count("*").alias("stored")
    )
    joined = checkpoint(
        source_counts.join(stored_counts, keys, "full").fillna(
            0, ["delivered", "stored"]
        )
    )

    files = joined.dropna(subset="lake_path").groupBy("source_date", "lake_path")
    files = files.agg(F.every(F.col("delivered") <= F.col("stored")).alias("is_held"))
    # Safe to broadcast because there is only one row per day.
    loaded = F.broadcast(
        files.filter("is_held")
        .groupBy("source_date")
        .agg(F.collect_set("lake_path").alias("held"))
    )
    expected = sum_if(F.array_contains("held", F.col("lake_path")), "delivered").alias(
        "expected"
    )
    events = (
        joined.join(loaded, "source_date", "left")
        .groupBy(*keys)
        .agg(F.max("stored").alias("stored"), expected)
    )
    unmatched = F.sum(F.abs(F.col("stored") - F.col("expected"))).alias(
        "rows_unmatched"
    )
    daily_totals = events.groupBy("source_date").agg(
        F.sum("stored").alias("rows_stored"), unmatched
    )
    return daily_totals.join(loaded, "source_date", "left").withColumn(
        "held", F.coalesce("held", F.array())
    )


def _adopt(lake: Lake, ledger: Ledger, days: Sequence[date]) -> list[tuple]:
    table = ledger.table
    load = Load.start(ADOPTION, lake.inspect_days(days))
    lines = lake.read_files([file.lake_path for file in load.files if file.intact])
    events = table.erased_accounts().allowed(
        parse_lines(lines, schema=table.event_schema).filter(is_valid())
    )
    matches = match_files(events, table.read().filter(F.col("source_date").isin(days)))

    report, outcomes, adopted = [], [], set()
    for day, rows_stored, rows_unmatched, loaded_paths in sorted(matches.collect()):
        files = [file for file in load.files if file.source_date == day]
        report.append(
            (
                day,
                len(files),
                len(loaded_paths),
                rows_stored,
                rows_unmatched,
                not rows_unmatched,
            )
        )
        outcomes.append(
            DayLoad(day, MISMATCHED)
            if rows_unmatched
            else DayLoad(day, LOADED, len(loaded_paths))
        )
        adopted.update(() if rows_unmatched else loaded_paths)
    ledger.record(
        replace(
            load,
            files=[file for file in load.files if file.lake_path in adopted],
            days=outcomes,
        )
    )
    return report
