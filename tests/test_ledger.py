"""Tests for batch and streaming loads into a shared raw table. The corrupt files and lines are synthetic."""

import random
from collections import Counter
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from hourlake.plans.ledger import Ledger, day_states
from hourlake.plans.loading import load_day, load_days
from hourlake.sources.raw import RawTable
from hourlake.sources.storage import Folder
from hourlake.sources.warehouse import Warehouse
from hourlake.streaming import ingest
from tests.support import (
    event_line,
    write_lake_file,
    create_raw_df,
    make_raw_row,
    reopen_warehouse,
    run_with_interruption,
    collect_tuples,
)

FIRST, SECOND, THIRD = (date(2026, 3, day) for day in (1, 2, 3))
CORRUPTIONS = [
    lambda content: content[:-12],
    lambda content: b"",
    lambda content: b"<html>Service unavailable</html>",
    lambda content: content[:-8] + bytes(4) + content[-4:],
]


@pytest.fixture
def land(tmp_path):
    """Return a function that lands an hourly file with event ID `<day>/<hour>` and optional extra lines or corruption."""

    def write_hourly_file(day, hour, *extra_lines, corruption=bytes):
        path = write_lake_file(
            tmp_path / "lake",
            day,
            hour,
            [event_line(f"{day.day}/{hour}"), *extra_lines],
        )
        path.write_bytes(corruption(path.read_bytes()))
        return path

    return write_hourly_file


@pytest.fixture
def stream(lake, warehouse):
    return lambda **options: ingest.start_ingest_stream(
        lake, warehouse, **options
    ).awaitTermination()


def read_stored_ids(warehouse) -> list[str]:
    return [
        event_id
        for (event_id,) in collect_tuples(
            reopen_warehouse(warehouse).raw_table().read(), "id"
        )
    ]


def history(warehouse, *columns) -> list[tuple]:
    loads = warehouse.spark.sql(
        f"SELECT * FROM {warehouse.name}_raw.events_loads ORDER BY started_at, source_date"
    )
    return [tuple(row) for row in loads.select(*columns).collect()]


def test_late_arriving_file_for_loaded_day_is_ingested_once(
    lake, warehouse, land, stream
):
    land(FIRST, 0)
    land(SECOND, 0)
    load_days(lake, warehouse.raw_table(), [FIRST, SECOND])
    land(FIRST, 23)
    stream()
    stream()
    assert read_stored_ids(warehouse) == ["1/0", "1/23", "2/0"]


def test_external_reload_stream_resume_and_checkpoint_reset_create_no_duplicates(
    lake, warehouse, land, stream, monkeypatch
):
    land(FIRST, 0)
    stream()
    land(FIRST, 1)
    for _ in range(2):
        load_day(lake, reopen_warehouse(warehouse).raw_table(), FIRST)
    stream()
    monkeypatch.setattr(
        Warehouse, "stream_progress", lambda self, name: f"{self.root}/streams/reset"
    )
    stream()
    assert read_stored_ids(warehouse) == ["1/0", "1/1"]


def test_reloading_streamed_rows_keeps_revision_unless_data_changes(
    lake, warehouse, land, stream, tmp_path
):
    def reload_changes_revision() -> bool:
        revision = table.revision()
        load_day(lake, table, FIRST)
        return table.revision() != revision

    table = warehouse.raw_table()
    land(FIRST, 0, event_line(actor={"login": "ada"}))
    stream()
    assert not reload_changes_revision()
    land(FIRST, 0, event_line(actor={"display_login": "ada"}))
    assert reload_changes_revision()
    [parquet_path] = tmp_path.glob("warehouse/raw/events/*/*/*.parquet")
    parquet_path.write_bytes(b"damaged")
    assert reload_changes_revision()


def test_corrupt_files_are_reported_skipped_and_ingested_after_repair(
    warehouse, land, stream, caplog
):
    for hour, corruption in enumerate(CORRUPTIONS):
        land(FIRST, hour, "broken", corruption=corruption)
    land(FIRST, 9)
    stream(files_per_batch=2)
    stream()
    assert (
        read_stored_ids(warehouse) == ["1/9"]
        and ingest.stream_quarantine_table(warehouse).read().isEmpty()
    )
    assert collect_tuples(day_states(Ledger(warehouse.raw_table()))) == [
        (FIRST, 1, 1, 4)
    ]
    assert (
        sum(corrupt_count for (corrupt_count,) in history(warehouse, "damaged_files"))
        == 4
    )
    assert caplog.text.count("raw/2026/03/01/00.json.gz") == 1

    land(FIRST, 0)
    land(FIRST, 1)
    land(FIRST, 2, corruption=CORRUPTIONS[0])
    stream()
    assert read_stored_ids(warehouse) == ["1/0", "1/1", "1/9"]
    assert collect_tuples(day_states(Ledger(warehouse.raw_table()))) == [
        (FIRST, 3, 3, 2)
    ]


def test_running_stream_handles_concurrent_reload_and_ingests_repaired_file(
    lake, warehouse, land
):
    land(SECOND, 0, corruption=CORRUPTIONS[0])
    query = ingest.start_ingest_stream(lake, warehouse, every="1 second")
    try:
        query.processAllAvailable()
        land(SECOND, 0)
        land(FIRST, 0)
        land(FIRST, 1)
        load_day(lake, warehouse.raw_table(), FIRST)
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_stored_ids(warehouse) == ["1/0", "1/1", "2/0"]


def test_rows_survive_source_corruption_and_file_dropped_by_reload_is_reingested(
    lake, warehouse, land, stream
):
    land(FIRST, 0)
    land(SECOND, 0)
    expired_path = land(SECOND, 1)
    stream()
    land(FIRST, 0, corruption=CORRUPTIONS[0])
    expired_path.unlink()
    assert [
        load.status for load in load_days(lake, warehouse.raw_table(), [FIRST, SECOND])
    ] == ["unreadable", "loaded"]
    assert collect_tuples(day_states(Ledger(warehouse.raw_table()))) == [
        (FIRST, 1, 1, 1),
        (SECOND, 1, 1, 0),
    ]
    land(FIRST, 0)
    land(SECOND, 1)
    stream()
    assert read_stored_ids(warehouse) == ["1/0", "2/0", "2/1"]


@pytest.mark.parametrize(
    ("owner", "method", "outcomes"),
    [
        (RawTable, "append_once", [("interrupted", 0), ("loaded", 2)]),
        (Folder, "move_files", [("loaded", 2)]),
        (Ledger, "_enter_days", [("loaded", 2)]),
    ],
    ids=["before the rows", "amid the rows", "amid the record"],
)
def test_interrupted_stream_ingests_each_line_exactly_once(
    warehouse, land, stream, owner, method, outcomes
):
    land(FIRST, 0, event_line("timeless", at=None), "broken")
    run_with_interruption(owner, method, stream)
    stream()
    assert read_stored_ids(warehouse) == ["1/0", "timeless"]
    assert collect_tuples(ingest.stream_quarantine_table(warehouse).read(), "line") == [
        ("broken",)
    ]
    assert history(warehouse, "outcome", "rows_written") == outcomes


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the rows", "after the rows"]
)
def test_stream_recovers_day_after_interrupted_reload(
    lake, warehouse, land, stream, after
):
    land(FIRST, 0)
    stream()
    land(FIRST, 1)
    land(SECOND, 0)
    run_with_interruption(
        RawTable,
        "replace_source_days",
        partial(load_day, lake, warehouse.raw_table(), FIRST),
        after,
    )
    load_day(lake, warehouse.raw_table(), SECOND)
    assert Ledger(warehouse.raw_table()).unsettled_days() == [FIRST]
    land(FIRST, 2)
    land(FIRST, 3, corruption=CORRUPTIONS[0])
    stream()
    assert read_stored_ids(warehouse) == ["1/0", "1/1", "1/2", "2/0"]
    assert Ledger(warehouse.raw_table()).unsettled_days() == []


def test_random_order_of_landing_loading_and_streaming_matches_reference_model(
    lake, warehouse, land, stream
):
    rng, is_intact, expected = random.Random(7), {}, set()
    for step in [*rng.choices(["load", "stream"], k=7), "stream"]:
        for _ in range(2):
            day, hour = rng.choice([FIRST, SECOND]), rng.randrange(4)
            is_intact[day, hour] = rng.random() < 0.7
            land(
                day,
                hour,
                corruption=bytes if is_intact[day, hour] else rng.choice(CORRUPTIONS),
            )
        if step == "stream":
            stream()
            expected |= {file for file in is_intact if is_intact[file]}
        else:
            load_day(lake, warehouse.raw_table(), day)
            files = {file for file in is_intact if file[0] == day}
            expected |= files if all(is_intact[file] for file in files) else set()
        assert read_stored_ids(warehouse) == sorted(
            f"{day.day}/{hour}" for day, hour in expected
        )


def test_load_history_records_every_outcome_and_rows_written(
    lake, warehouse, land, stream
):
    land(FIRST, 0, event_line(), "", "broken")
    land(SECOND, 0, *["broken"] * 101)
    land(THIRD, 0, corruption=CORRUPTIONS[1])
    load_days(lake, warehouse.raw_table(), [FIRST, SECOND, THIRD, date(2026, 3, 4)])
    stream(first_day=SECOND)
    assert history(
        warehouse,
        "kind",
        "outcome",
        "files",
        "damaged_files",
        "bad_lines",
        "rows_written",
    ) == [
        ("batch", "loaded", 1, 0, 1, 2),
        ("batch", "over_budget", 1, 0, 101, 0),
        ("batch", "unreadable", 1, 1, 0, 0),
        ("batch", "no_files", 0, 0, 0, 0),
        ("stream", "loaded", 1, 0, 101, 1),
    ]


def test_row_counts_are_collected_during_write(spark, warehouse):
    # The filter is nondeterministic, so counts from a second pass would not match the rows written.
    is_sampled = F.udf(
        lambda: random.SystemRandom().random() < 0.5, "boolean"
    ).asNondeterministic()
    sampled_df = create_raw_df(
        spark, [make_raw_row(source_date=day) for day in (FIRST, SECOND) * 500]
    ).filter(is_sampled())
    table = warehouse.raw_table()
    row_counts = table.replace_source_days(sampled_df, [FIRST, SECOND, THIRD])
    assert row_counts == {
        THIRD: 0,
        **Counter(day for (day,) in collect_tuples(table.read(), "source_date")),
    }
