"""Tests that incremental updates match a full rebuild, even when replayed or interrupted."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from hourlake.plans import marts
from hourlake.plans.dimensions import apply_to_actor_dimension
from hourlake.plans.incremental import (
    apply_to_type_summary,
    filter_by_dates,
    refresh_daily_mart,
    get_affected_dates,
)
from hourlake.plans.staging import read_events
from hourlake.sources.tables import PartitionedTable, SnapshotTable
from hourlake.statements import read_statements
from tests.support import (
    assert_same_rows,
    list_data_files,
    plan_of,
    make_raw_row,
    reopen_warehouse,
    count_parquet_rows,
    run_sql,
    create_staged_df,
    collect_tuples,
)


@pytest.fixture
def events(spark, awkward_dir):
    return read_events(spark, awkward_dir, "source_date")


def select_batch(events, batch_index):
    return events.filter(F.pmod(F.unix_date("source_date"), F.lit(3)) == batch_index)


def interrupt_before_write(
    monkeypatch, table_name, update, table_class=SnapshotTable, method="replace"
):
    original_write = getattr(table_class, method)

    def write_or_interrupt(table, *args, **kwargs):
        if table.name.endswith(table_name):
            raise InterruptedError
        original_write(table, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(table_class, method, write_or_interrupt)
        with pytest.raises(InterruptedError):
            update()


def test_date_filter_pushes_down_timestamp_ranges(events):
    plan = plan_of(
        filter_by_dates(events, [date(2026, 3, 1), date(2026, 3, 2), date(2026, 2, 3)])
    )
    [pushed_filters] = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    assert (
        pushed_filters.count("GreaterThanOrEqual(created_at")
        == pushed_filters.count("LessThanOrEqual(created_at")
        == 2
    )


def test_refreshing_affected_dates_twice_matches_full_rebuild(warehouse, events):
    marts.DAILY.build(warehouse, select_batch(events, 0).union(select_batch(events, 1)))
    for _ in range(2):
        mart = refresh_daily_mart(
            warehouse, events, get_affected_dates(select_batch(events, 2))
        )
    assert_same_rows(mart.read(), marts.daily_activity(events))


def test_refresh_recomputes_only_given_dates_and_drops_empty_dates(spark, warehouse):
    first, second, third = (
        make_raw_row(at=f"2026-03-0{day}T00:00:00") for day in (1, 2, 3)
    )
    marts.DAILY.build(warehouse, create_staged_df(spark, [first, second, third]))
    mart = refresh_daily_mart(
        warehouse,
        create_staged_df(spark, [first] * 3),
        [date(2026, 3, 1), date(2026, 3, 2)],
    )
    assert collect_tuples(mart.read(), "total_events", "total_events_7d_avg") == [
        (1, 2.0),
        (3, 3.0),
    ]


def test_type_summary_applies_each_batch_exactly_once(warehouse, events, monkeypatch):
    apply_to_type_summary(warehouse, select_batch(events, 0), "0")
    interrupt_before_write(
        monkeypatch,
        "summary",
        lambda: apply_to_type_summary(warehouse, select_batch(events, 1), "1"),
    )
    for batch_index in (2, 1, 0, 2):
        summary = apply_to_type_summary(
            reopen_warehouse(warehouse),
            select_batch(events, batch_index),
            str(batch_index),
        )
    assert_same_rows(
        summary.read().drop("events_added", "actors_added"),
        marts.event_type_summary(events),
    )


def test_actor_dimension_applies_each_batch_exactly_once(
    warehouse, events, awkward_dir, monkeypatch
):
    apply_to_actor_dimension(warehouse, select_batch(events, 2), "2")
    update = partial(apply_to_actor_dimension, warehouse, select_batch(events, 1), "1")
    interrupt_before_write(
        monkeypatch, ".actors_changes", update, PartitionedTable, "rewrite"
    )
    for batch_index in (0, 1, 2):
        actors = apply_to_actor_dimension(
            reopen_warehouse(warehouse),
            select_batch(events, batch_index),
            str(batch_index),
        )
    assert_same_rows(
        actors.read(), run_sql(read_statements()["actor_dimension"], awkward_dir)
    )


def test_late_arriving_event_does_not_overwrite_newer_login(spark, warehouse):
    apply_to_actor_dimension(
        warehouse,
        create_staged_df(spark, [make_raw_row(login="new", at="2026-03-02T00:00:00")]),
        "first",
    )
    actors = apply_to_actor_dimension(
        warehouse, create_staged_df(spark, [make_raw_row(login="old")]), "late"
    )
    assert collect_tuples(actors.read(), "current_login", "login_count", "events") == [
        ("new", 2, 2)
    ]


def test_batch_writes_only_affected_accounts_and_replay_is_noop(
    spark, warehouse, tmp_path
):
    apply_to_actor_dimension(
        warehouse,
        create_staged_df(spark, [make_raw_row(actor_id=n) for n in range(20_000)]),
        "history",
    )
    files_before = list_data_files(tmp_path)
    renames = [make_raw_row(actor_id=20 * n, login="new") for n in range(1_000)]
    apply_to_actor_dimension(warehouse, create_staged_df(spark, renames), "renames")
    files_after = list_data_files(tmp_path)
    assert files_before < files_after
    assert (
        count_parquet_rows(
            path for path in files_after - files_before if "actors" in path.parts
        )
        == 1_000
    )
    assert (
        count_parquet_rows(
            path for path in files_after - files_before if "actor_logins" in path.parts
        )
        == 2_000
    )
    apply_to_actor_dimension(warehouse, create_staged_df(spark, renames), "renames")
    assert list_data_files(tmp_path) == files_after
    by_login_df = spark.sql(
        f"SELECT current_login, login_count, count(*) FROM {warehouse.name}_marts.actors GROUP BY ALL"
    )
    assert collect_tuples(by_login_df) == [("ada", 1, 19_000), ("new", 2, 1_000)]
