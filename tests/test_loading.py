"""Tests for daily batch loads into the raw table. The malformed lines are synthetic."""

from datetime import date

import pytest

from hourlake.functions.time import days_between
from hourlake.plans.audits import quarantine_bad_lines
from hourlake.plans.loading import (
    LOADED,
    NO_FILES,
    OVER_BUDGET,
    UNREADABLE,
    DayLoad,
    load_day,
    load_days,
)
from tests.support import event_line, write_lake_file, reopen_warehouse, collect_tuples

FIRST, SECOND, THIRD = (date(2026, 3, day) for day in (1, 2, 3))


@pytest.fixture
def put(tmp_path):
    return lambda day, hour, lines: write_lake_file(tmp_path / "lake", day, hour, lines)


def read_stored_rows(table):
    return collect_tuples(table.read(), "id", "source_date", "event_date")


def test_error_budget_applies_per_day_and_is_checked_before_writing(
    lake, warehouse, put
):
    table = warehouse.raw_table()
    put(FIRST, 0, [event_line("a"), "", *["broken"] * 50])
    put(FIRST, 1, [event_line("a"), *["broken"] * 50])
    assert load_day(lake, table, FIRST) == DayLoad(
        FIRST, LOADED, files=2, bad_lines=100, rows_loaded=2
    )

    put(FIRST, 2, [event_line("b"), "broken"])
    assert load_day(lake, table, FIRST) == DayLoad(
        FIRST, OVER_BUDGET, files=3, bad_lines=101, rows_loaded=0
    )
    assert read_stored_rows(table) == [("a", FIRST, FIRST)] * 2
    assert load_day(lake, table, FIRST, budget=101).rows_loaded == 3


def test_late_and_null_timestamp_events_are_stored_once_in_any_load_order(
    lake, warehouse, put
):
    put(FIRST, 0, [event_line("own")])
    put(
        SECOND,
        0,
        [
            event_line("late"),
            event_line("timeless", at=None),
            event_line("new", at="2026-03-02T00:00:00Z"),
        ],
    )
    expected = [
        ("late", SECOND, FIRST),
        ("new", SECOND, SECOND),
        ("own", FIRST, FIRST),
        ("timeless", SECOND, None),
    ]

    per_day_table = warehouse.raw_table()
    for day in (SECOND, FIRST, SECOND):
        load_day(lake, per_day_table, day)
    bulk_table = warehouse.raw_table(name="together")
    loads = load_days(lake, bulk_table, [FIRST, SECOND, THIRD])
    assert read_stored_rows(per_day_table) == read_stored_rows(bulk_table) == expected
    assert [load.status for load in loads] == [LOADED, LOADED, NO_FILES]


def test_reload_removes_rows_missing_from_source_files(lake, warehouse, put):
    table = warehouse.raw_table()
    put(FIRST, 0, [event_line("own")])
    put(
        SECOND,
        0,
        [
            event_line("late"),
            event_line("timeless", at=None),
            event_line("new", at="2026-03-02T00:00:00Z"),
        ],
    )
    load_days(lake, table, [FIRST, SECOND])

    put(SECOND, 0, [event_line("new", at="2026-03-02T00:00:00Z")])
    load_day(lake, table, SECOND)
    assert (
        read_stored_rows(table)
        == read_stored_rows(reopen_warehouse(warehouse).raw_table())
        == [("new", SECOND, SECOND), ("own", FIRST, FIRST)]
    )

    put(SECOND, 0, ["broken"])
    assert load_day(lake, table, SECOND).status == LOADED
    assert read_stored_rows(table) == [("own", FIRST, FIRST)]


def test_loads_date_range_spanning_multiple_write_batches(lake, warehouse, put):
    days = days_between(FIRST, date(2026, 4, 2))
    for day in (days[0], days[30], days[31]):
        put(day, 0, [event_line(str(day))])
    loads = load_days(lake, warehouse.raw_table(), days[::-1])
    assert [load.source_date for load in loads] == days
    assert (
        sum(load.rows_loaded for load in loads)
        == warehouse.raw_table().read().count()
        == 3
    )


def test_truncated_file_fails_only_its_source_day(lake, warehouse, put):
    tables = bulk_table, per_day_table = warehouse.raw_table(), warehouse.raw_table(
        name="one_by_one"
    )
    put(SECOND, 0, [event_line("earlier")])
    for table in tables:
        load_day(lake, table, SECOND)
    truncated_path = put(SECOND, 1, [event_line(str(n)) for n in range(500)])
    truncated_path.write_bytes(truncated_path.read_bytes()[:-200])
    for day in (FIRST, THIRD):
        put(day, 0, [event_line("sound")])

    loads = load_days(lake, bulk_table, [FIRST, SECOND, THIRD])
    assert [(load.status, load.files) for load in loads] == [
        (LOADED, 1),
        (UNREADABLE, 2),
        (LOADED, 1),
    ]
    assert [
        load_day(lake, per_day_table, day) for day in (FIRST, SECOND, THIRD)
    ] == loads
    expected = [
        ("earlier", SECOND, FIRST),
        ("sound", FIRST, FIRST),
        ("sound", THIRD, FIRST),
    ]
    assert read_stored_rows(bulk_table) == read_stored_rows(per_day_table) == expected


def test_quarantine_stays_in_sync_with_source_files(lake, warehouse, put):
    put(FIRST, 0, ["broken", "broken", " ", event_line()])
    put(SECOND, 4, ['{"public":0}'])
    for _ in range(2):
        table = quarantine_bad_lines(warehouse, lake.read_lines([FIRST, SECOND]))
    assert collect_tuples(table.read(), "source_hour", "line", "reason") == [
        *[(0, "broken", "not_an_object")] * 2,
        (4, '{"public":0}', "wrong_type"),
    ]

    put(FIRST, 0, [event_line()])
    assert collect_tuples(
        quarantine_bad_lines(warehouse, lake.read_lines([FIRST])).read(), "source_date"
    ) == [(SECOND,)]
