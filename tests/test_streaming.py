"""Check that streaming results are independent of micro-batch boundaries and restarts."""

import random
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hourlake.plans import marts, running
from hourlake.plans.landing import land_files
from hourlake.plans.loading import load_day
from hourlake.plans.maintenance import compact
from hourlake.plans.purging import purge
from hourlake.plans.quality import run_checks
from hourlake.plans.staging import stage
from hourlake.schema import RAW_SCHEMA
from hourlake.session import make_unique_name
from hourlake.sources.tables import PartitionedTable, SnapshotTable
from hourlake.sources.transfer import FolderArchive
from hourlake.streaming import ingest, live
from hourlake.streaming.marts import stream_to_marts
from hourlake.streaming.runner import read_raw_stream
from tests import awkward
from tests.support import (
    DAY,
    create_arrow_table,
    assert_same_rows,
    event_line,
    list_data_files,
    parse_utc_timestamp,
    write_archive_file,
    write_lake_file,
    make_raw_row,
    collect_dicts,
    reopen_warehouse,
    count_parquet_rows,
    create_staged_df,
    collect_tuples,
)


@pytest.fixture
def stream(spark, warehouse, tmp_path):
    """Return a runner that writes each list of rows as one micro-batch and runs a job until all are processed."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_stream(job, *batches, **options):
        for rows in batches:
            pq.write_table(
                create_arrow_table(rows, RAW_SCHEMA),
                input_dir / f"{make_unique_name('batch')}.parquet",
            )
        job(
            read_raw_stream(spark, str(input_dir), files_per_batch=1),
            warehouse,
            **options,
        ).awaitTermination()

    return run_stream


def interrupt_after_sink_write(monkeypatch, target, method_name, run_stream):
    """Fail a stream after the sink write but before Spark commits the micro-batch."""
    original_write = getattr(target, method_name)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise InterruptedError("planned stop")

    with monkeypatch.context() as patch:
        patch.setattr(target, method_name, write_then_fail)
        with pytest.raises(StreamingQueryException, match="planned stop"):
            run_stream()


def test_daily_mart_counts_replayed_batch_once(spark, warehouse, stream, monkeypatch):
    rows = awkward.raw_events(random.Random(2), 600)
    stream(live.daily_activity, rows[:200])
    interrupt_after_sink_write(
        monkeypatch,
        SnapshotTable,
        "replace",
        lambda: stream(live.daily_activity, rows[200:400]),
    )
    stream(live.daily_activity, rows[400:])
    assert_same_rows(
        warehouse.mart(live.DAILY_ACTIVITY).read(),
        marts.daily_activity(create_staged_df(spark, rows)),
    )


def test_hourly_counts_update_after_each_batch_and_include_late_events(
    warehouse, stream
):
    def read_counts():
        rows = collect_dicts(warehouse.mart(live.HOURLY_TYPE_COUNTS).read())
        return {
            (row["window_start"], row["events"], row["last_event_at"]) for row in rows
        }

    noon, end_of_hour, years_earlier = (
        parse_utc_timestamp(text)
        for text in (
            "2026-03-01T12:00",
            "2026-03-01T12:59:59.999999",
            "2020-01-01T00:00",
        )
    )
    stream(
        live.hourly_type_counts, [make_raw_row(at=end_of_hour), make_raw_row(id=None)]
    )
    assert read_counts() == {(noon, 1, end_of_hour)}
    stream(
        live.hourly_type_counts,
        [make_raw_row(at=noon)],
        [make_raw_row(at=years_earlier)],
    )
    assert read_counts() == {(noon, 2, end_of_hour), (years_earlier, 1, years_earlier)}


def test_quality_counters_accumulate_across_restarts(warehouse, stream):
    stream(live.quality_counters, [make_raw_row(""), make_raw_row(None, None, None)])
    stream(live.quality_counters, [make_raw_row(None, "pushevent")])
    assert collect_tuples(warehouse.mart(live.QUALITY_COUNTERS).read()) == [
        (DAY, 3, 2, 1, 1, 2, 1)
    ]


def test_star_burst_requires_distinct_logins_in_one_window(warehouse, stream):
    def make_star_event(login, time):
        return make_raw_row(type="WatchEvent", login=login, at=f"2026-03-01T{time}")

    stream(
        live.star_bursts,
        [make_star_event("a", "12:00:00")] * 9 + [make_star_event("b", "12:59:59")],
        min_stargazers=3,
    )
    assert live.star_bursts_table(warehouse).read().isEmpty()
    stream(
        live.star_bursts,
        [
            make_star_event("a", "12:01:00"),
            make_star_event("c", "12:14:00"),
            make_star_event("d", "13:00:00"),
        ],
        min_stargazers=3,
    )
    [burst] = collect_dicts(live.star_bursts_table(warehouse).read())
    window_start = parse_utc_timestamp("2026-03-01T12:00:00")
    assert tuple(burst.values()) == (
        "ada/app",
        window_start,
        window_start + timedelta(hours=1),
        3,
    )


def test_stars_are_deduplicated_and_windowed_across_midnight_after_replay(
    warehouse, stream, monkeypatch, hot_keys
):
    def make_star_events(logins, timestamp):
        return [
            make_raw_row(type="WatchEvent", login=login, at=timestamp)
            for login in logins
        ]

    stream(live.star_bursts, make_star_events("aabc", "2026-03-02T00:05:00"))
    assert collect_tuples(live.stars_table(warehouse).read(), "actor_login") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    late_events = make_star_events("cde", "2026-03-01T23:40:00")
    interrupt_after_sink_write(
        monkeypatch,
        PartitionedTable,
        "append",
        lambda: stream(live.star_bursts, late_events),
    )
    stream(live.star_bursts)
    expected = [
        (parse_utc_timestamp("2026-03-01T23:15:00"), 5),
        (parse_utc_timestamp("2026-03-01T23:30:00"), 5),
    ]
    assert (
        collect_tuples(
            live.star_bursts_table(warehouse).read(), "window_start", "stargazers"
        )
        == expected
    )


def test_backlog_uses_event_time_not_arrival_order(warehouse, stream):
    def make_pr_event(number, action, day):
        payload = f'{{"number":{number},"action":"{action}"}}'
        return make_raw_row(
            type="PullRequestEvent", at=f"2026-03-0{day}T00:00:00", payload=payload
        )

    def read_backlog():
        [row] = collect_dicts(live.backlog_table(warehouse).read())
        return row["open_count"], row["closed_count"], row["oldest_open_since"].day

    stream(
        live.pull_request_backlog,
        [
            make_pr_event(1, "opened", 1),
            make_pr_event(2, "reopened", 5),
            make_pr_event(3, "closed", 4),
        ],
    )
    assert read_backlog() == (2, 1, 1)
    stream(
        live.pull_request_backlog,
        [
            make_pr_event(1, "closed", 1),
            make_pr_event(2, "closed", 3),
            make_pr_event(3, "opened", 2),
        ],
    )
    assert read_backlog() == (1, 2, 5)


def test_deduplication_keeps_first_seen_row_per_id(warehouse, stream):
    stream(
        ingest.deduplicate_events,
        [make_raw_row("a")] * 3 + [make_raw_row("", type=None)],
    )
    first_seen_rows = collect_tuples(ingest.read_first_seen_events(warehouse))
    stream(
        ingest.deduplicate_events,
        [make_raw_row("a", "ForkEvent", "2020-01-01T00:00:00")],
        [make_raw_row(""), make_raw_row("")],
    )
    deduplicated_df = ingest.read_first_seen_events(warehouse)
    assert collect_tuples(deduplicated_df, "event_id") == [("",), ("a",)]
    assert (
        collect_tuples(deduplicated_df.filter(F.col("event_id") == "a"))
        == first_seen_rows
    )


def test_ingest_stream_discovers_files_landed_after_start(lake, warehouse, tmp_path):
    query = ingest.start_ingest_stream(lake, warehouse, every="1 second")
    try:
        query.processAllAvailable()
        archive_file = write_archive_file(tmp_path / "archive", DAY, 5, [event_line()])
        land_files(FolderArchive(str(archive_file.parent)), lake, [DAY])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(
        ingest.summarize_ingestion(warehouse), "source_date", "rows_loaded"
    ) == [(DAY, 1)]


def test_ingest_is_exactly_once_when_interrupted_between_sink_writes(
    lake, warehouse, tmp_path, monkeypatch
):
    def run_ingest(warehouse):
        ingest.start_ingest_stream(
            lake, warehouse, files_per_batch=1
        ).awaitTermination()

    # The malformed lines are synthetic test data.
    next_day = date(2026, 3, 2)
    write_lake_file(
        tmp_path / "lake",
        next_day,
        0,
        [event_line("late"), event_line("late"), "broken", ""],
    )
    interrupt_after_sink_write(
        monkeypatch, PartitionedTable, "append_once", lambda: run_ingest(warehouse)
    )
    write_lake_file(
        tmp_path / "lake",
        DAY,
        5,
        [event_line(), event_line(at=None), *["broken"] * 101],
    )
    reopened_warehouse = reopen_warehouse(warehouse)
    run_ingest(reopened_warehouse)
    run_ingest(reopened_warehouse)
    assert collect_tuples(ingest.summarize_ingestion(reopened_warehouse)) == [
        (DAY, 2, 101, 1, 0),
        (next_day, 2, 1, 2, 2),
    ]


def test_backlog_writes_only_changed_keys_and_replay_is_idempotent(
    warehouse, stream, tmp_path, monkeypatch
):
    def make_pr_opened_events(repo_ids, number):
        payload = f'{{"number":{number},"action":"opened"}}'
        return [
            make_raw_row(type="PullRequestEvent", repo_id=repo_id, payload=payload)
            for repo_id in repo_ids
        ]

    stream(live.pull_request_backlog, make_pr_opened_events(range(10_000), 1))
    files_before = list_data_files(tmp_path)
    stream(live.pull_request_backlog, make_pr_opened_events(range(0, 10_000, 10), 2))
    assert (
        files_before < list_data_files(tmp_path)
        and count_parquet_rows(list_data_files(tmp_path) - files_before) == 2 * 1_000
    )
    interrupt_after_sink_write(
        monkeypatch,
        PartitionedTable,
        "replace",
        lambda: stream(live.pull_request_backlog, make_pr_opened_events([0], 3)),
    )
    stream(live.pull_request_backlog)
    assert collect_tuples(
        live.backlog_table(warehouse).read().groupBy("open_count").count()
    ) == [(1, 9_000), (2, 999), (3, 1)]


def test_new_star_burst_does_not_rewrite_existing_files(warehouse, stream, tmp_path):
    stream(live.star_bursts, [make_raw_row(type="WatchEvent")], min_stargazers=1)
    files_before = list_data_files(tmp_path)
    stream(
        live.star_bursts,
        [make_raw_row(type="WatchEvent", at="2026-03-05T12:00:00")],
        min_stargazers=1,
    )
    assert files_before < list_data_files(tmp_path)


def test_streamed_marts_match_full_rebuild_and_raw_table_compacts(
    lake, warehouse, tmp_path, monkeypatch
):
    def run_stream():
        stream_to_marts(lake, warehouse, files_per_batch=1).awaitTermination()

    next_day = date(2026, 3, 2)
    table = warehouse.raw_table()
    write_lake_file(tmp_path / "lake", DAY, 0, [event_line("history")])
    load_day(lake, table, DAY)
    write_lake_file(
        tmp_path / "lake",
        next_day,
        0,
        [event_line("late"), event_line("new", "Fork", "2026-03-02T00:00:00Z")],
    )
    run_stream()
    write_lake_file(
        tmp_path / "lake",
        next_day,
        1,
        [event_line("late", actor={"login": "bob"}), event_line(None)],
    )
    interrupt_after_sink_write(monkeypatch, PartitionedTable, "replace", run_stream)
    run_stream()

    rows = collect_tuples(table.read(), "id")
    assert rows == [("history",), ("late",), ("late",), ("new",), (None,)]
    for mart in marts.MARTS:
        assert_same_rows(mart.read(warehouse), mart.compute(stage(table.read())))
    assert_same_rows(warehouse.mart(running.REPORT).read(), run_checks(warehouse))
    compact(table)
    assert (
        table.files().count() == len(table.partitions())
        and collect_tuples(table.read(), "id") == rows
    )


def test_streamed_marts_exclude_accounts_purged_before_restart(
    spark, lake, warehouse, tmp_path, monkeypatch
):
    def run_stream():
        stream_to_marts(lake, warehouse).awaitTermination()

    def write_events(hour, *logins):
        write_lake_file(
            tmp_path / "lake",
            DAY,
            hour,
            [event_line(f"{hour}{login}", actor={"login": login}) for login in logins],
        )

    table = warehouse.raw_table()
    write_events(0, "ada", "bob")
    run_stream()
    write_events(1, "bob", "cy")
    # The stream fails after the batch is written to the raw table and only one of the two running totals.
    interrupt_after_sink_write(monkeypatch, running, "_failure_increments", run_stream)
    purge(warehouse, table, spark.sql("SELECT 'bob' AS actor_login"))
    run_stream()
    write_events(2, "ada", "di")
    run_stream()

    assert collect_tuples(table.read(), "id") == [
        ("0ada",),
        ("1cy",),
        ("2ada",),
        ("2di",),
    ]
    for mart in marts.MARTS:
        assert_same_rows(mart.read(warehouse), mart.compute(stage(table.read())))
    assert (
        spark.table(f"{warehouse.name}_state.hourly_activity_members_changes")
        .filter("member = 'bob'")
        .isEmpty()
    )
    revision = table.revision()
    compact(table)
    assert table.revision() == revision
