"""Tests that incremental marts and checks apply the net changes from reloads and merges. The events are synthetic."""

import random
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from hourlake.cli import main
from hourlake.plans import changes, marts, running
from hourlake.plans.changes import ChangeFeed
from hourlake.plans.loading import load_day
from hourlake.plans.maintenance import merge_events
from hourlake.plans.purging import purge
from hourlake.plans.running import catch_up
from hourlake.plans.staging import stage
from hourlake.session import checkpoint
from hourlake.sources import keyed
from hourlake.sources.raw import RawTable
from tests import awkward
from tests.support import (
    event_line,
    list_data_files,
    write_archive_file,
    plan_of,
    write_lake_file,
    create_raw_df,
    make_raw_row,
    reopen_warehouse,
    run_with_interruption,
    collect_tuples,
)
from tests.test_running import (
    EXTENDED_CHECKS,
    append,
    assert_matches_full_rebuild,
    get_operators_above_table_scan,
    unreadable,
)

FIRST, SECOND, THIRD = (date(2026, 3, day) for day in (1, 2, 3))


def reload(table, day, rows):
    with ChangeFeed(table).reloading([day]):
        table.replace_source_days(
            create_raw_df(table.spark, [row | {"source_date": day} for row in rows]),
            [day],
        )


def list_state_files(tmp_path):
    return {
        path
        for path in list_data_files(tmp_path)
        if path.parent.name.startswith("batch=")
    }


def list_source_day_files(tmp_path, day):
    return [
        path
        for path in list_data_files(tmp_path)
        if path.parent.name == f"source_date={day}"
    ]


def test_incremental_runs_and_reruns_do_not_read_other_partitions(warehouse, tmp_path):
    def run_incremental(run_date):
        location_args = [
            f"--archive={tmp_path}/archive",
            f"--lake={tmp_path}/lake",
            f"--warehouse={warehouse.root}",
        ]
        assert (
            main(
                [
                    "run",
                    f"--run-date={run_date}",
                    *location_args,
                    f"--name={warehouse.name}",
                    "--incremental",
                ]
            )
            == 0
        )

    write_archive_file(
        tmp_path / "archive", FIRST, 0, [event_line("a"), event_line("b")]
    )
    run_incremental(SECOND)
    with unreadable(list_source_day_files(tmp_path, FIRST)):
        write_archive_file(
            tmp_path / "archive",
            SECOND,
            0,
            [event_line("c", at="2026-03-02T00:00:00Z")],
        )
        run_incremental(THIRD)
        write_archive_file(
            tmp_path / "archive",
            SECOND,
            23,
            [event_line("a"), event_line("d", actor={"login": "bob"})],
        )
        run_incremental(THIRD)
    assert collect_tuples(
        marts.DAILY.read(warehouse), "total_events", "unique_actors"
    ) == [(1, 1), (4, 2)]
    assert_matches_full_rebuild(
        warehouse, warehouse.raw_table(), warehouse.mart(running.REPORT).read()
    )
    changes_df = warehouse.spark.table(f"{warehouse.name}_raw.events_reloaded")
    assert collect_tuples(changes_df, "event_id", "copies") == [("a", 1), ("d", 1)]


def test_deleting_and_restoring_events_updates_groups_members_and_check_failures(
    warehouse, tmp_path
):
    table = warehouse.raw_table()
    original_rows = [
        make_raw_row("twice"),
        make_raw_row("thrice", login="bob", repo="bob/lib"),
        make_raw_row("once", "StrangeEvent", "2026-03-02T05:00:00", login=None),
    ]
    reload(
        table,
        FIRST,
        [make_raw_row("twice"), make_raw_row("thrice"), make_raw_row("thrice")],
    )
    reload(table, SECOND, original_rows)
    catch_up(warehouse, table, EXTENDED_CHECKS)
    for rows, expected_days in (([], 1), (original_rows, 2)):
        files_before = list_state_files(tmp_path)
        reload(table, SECOND, rows)
        assert_matches_full_rebuild(
            warehouse,
            table,
            catch_up(warehouse, table, EXTENDED_CHECKS),
            EXTENDED_CHECKS,
        )
        assert (
            files_before < list_state_files(tmp_path)
            and marts.DAILY.read(warehouse).count() == expected_days
        )


def test_reloads_that_delete_events_do_not_read_other_partitions(warehouse, tmp_path):
    table = warehouse.raw_table()
    reload(table, FIRST, [make_raw_row("a"), make_raw_row("b")])
    reload(
        table,
        SECOND,
        [make_raw_row("a"), make_raw_row("a"), make_raw_row("c", login="bob")],
    )
    catch_up(warehouse, table, EXTENDED_CHECKS)
    for rows in (
        [make_raw_row("a"), *[make_raw_row("b", login="bob")] * 3],
        [make_raw_row("b", login="bob")],
    ):
        with unreadable(list_source_day_files(tmp_path, FIRST)):
            reload(table, SECOND, rows)
            report = catch_up(warehouse, table, EXTENDED_CHECKS)
        assert_matches_full_rebuild(warehouse, table, report, EXTENDED_CHECKS)


def test_delete_after_append_keeps_values_also_in_appended_batch(warehouse):
    table = warehouse.raw_table()
    reload(
        table, FIRST, [*[make_raw_row("twice")] * 2, make_raw_row("gone", login="bob")]
    )
    catch_up(warehouse, table, EXTENDED_CHECKS)
    append(table, [make_raw_row("twice", source_date=SECOND)] * 2)
    catch_up(warehouse, table, EXTENDED_CHECKS)
    reload(table, FIRST, [])
    assert_matches_full_rebuild(
        warehouse, table, catch_up(warehouse, table, EXTENDED_CHECKS), EXTENDED_CHECKS
    )


def test_appends_and_reloads_are_applied_exactly_once_after_interrupted_catch_up(
    warehouse, tmp_path
):
    rng = random.Random(5)
    table = warehouse.raw_table()
    rows = [
        row
        for row in awkward.raw_events(rng, 900)
        if not row["created_at"] or row["created_at"].day < 4
    ]

    def sample_rows(day):
        return [row | {"source_date": day} for row in rng.choices(rows, k=60)]

    append(table, sample_rows(FIRST) + sample_rows(SECOND) + sample_rows(THIRD))
    catch_up(warehouse, table, EXTENDED_CHECKS)
    files_before = list_state_files(tmp_path)
    append(table, sample_rows(SECOND) + sample_rows(THIRD))
    reload(table, SECOND, sample_rows(SECOND))
    reload(table, FIRST, sample_rows(FIRST))
    append(table, sample_rows(FIRST))
    run_with_interruption(
        running,
        "_mart_increments",
        partial(catch_up, warehouse, table, EXTENDED_CHECKS),
        after=True,
    )
    assert_matches_full_rebuild(
        warehouse, table, catch_up(warehouse, table, EXTENDED_CHECKS), EXTENDED_CHECKS
    )
    assert files_before < list_state_files(tmp_path)


def test_merge_adjusts_counts_by_net_change(spark, warehouse, tmp_path, hot_keys):
    table = warehouse.raw_table(load_key=None)
    stale_row = make_raw_row(
        "moved", "StrangeEvent", "2026-03-02T05:00:00", login="bob"
    )
    append(table, [make_raw_row("same"), *[make_raw_row("repeated")] * 5, stale_row])
    catch_up(warehouse, table, EXTENDED_CHECKS)
    files_before = list_state_files(tmp_path)
    base_revision = table.revision()
    merge_events(
        table,
        create_raw_df(
            spark,
            [
                make_raw_row(event_id)
                for event_id in ("same", "repeated", "moved", "new")
            ],
        ),
    )
    net_changes = collect_tuples(
        ChangeFeed(table).since(base_revision).events, "event_id", "copies"
    )
    assert net_changes == [("moved", -1), ("moved", 1), ("new", 1), ("repeated", -4)]
    assert_matches_full_rebuild(
        warehouse, table, catch_up(warehouse, table, EXTENDED_CHECKS), EXTENDED_CHECKS
    )
    assert files_before < list_state_files(tmp_path)

    base_revision = table.revision()
    run_with_interruption(
        RawTable,
        "_insert",
        partial(merge_events, table, create_raw_df(spark, [stale_row])),
        after=True,
    )
    assert ChangeFeed(table).since(base_revision) is None


@pytest.mark.parametrize("mishap", ["stop", "corrupt file"])
def test_change_feed_returns_none_when_reload_fails_to_record_changes(
    lake, warehouse, tmp_path, mishap
):
    table = warehouse.raw_table()
    reload(table, FIRST, [make_raw_row("stale")])
    ChangeFeed(table).mark_counted()
    base_revision = table.revision()
    write_lake_file(tmp_path / "lake", FIRST, 0, [event_line("fresh")])
    if mishap == "stop":
        run_with_interruption(
            RawTable,
            "replace_source_days",
            partial(load_day, lake, table, FIRST),
            after=True,
        )
    else:
        list_source_day_files(tmp_path, FIRST)[0].write_bytes(b"made-up damage")
    load_day(lake, table, FIRST)
    assert (
        collect_tuples(table.read(), "id") == [("fresh",)]
        and ChangeFeed(table).since(base_revision) is None
    )


def test_reloads_skip_change_capture_before_first_count_or_beyond_backlog_limit(
    warehouse, monkeypatch
):
    monkeypatch.setattr(changes, "MAX_UNCOUNTED_RELOADS", 1)
    table = warehouse.raw_table()
    reload(table, FIRST, [make_raw_row("a")])
    assert not table.companion("reloaded").exists()
    ChangeFeed(table).mark_counted()
    base_revision = table.revision()
    reload(table, FIRST, [make_raw_row("b")] * 2)
    assert collect_tuples(
        ChangeFeed(table).since(base_revision).events, "event_id", "copies"
    ) == [("a", -1), ("b", 2)]
    reload(table, FIRST, [make_raw_row("c")])
    assert ChangeFeed(table).since(base_revision) is None


def test_purge_erases_account_whose_rows_were_deleted_by_reload(
    spark, warehouse, tmp_path
):
    def find_files_containing(text):
        return [
            path
            for path in list_data_files(tmp_path)
            if text in str(pq.ParquetFile(path).read().to_pylist())
        ]

    table = warehouse.raw_table()
    reload(
        table, FIRST, [make_raw_row("a"), make_raw_row("b", login="leaver", actor_id=2)]
    )
    catch_up(warehouse, table)
    reload(table, FIRST, [make_raw_row("a")])
    reopened_warehouse = reopen_warehouse(warehouse)
    catch_up(reopened_warehouse, reopened_warehouse.raw_table())
    assert list_state_files(tmp_path) & set(find_files_containing("leaver"))
    purge(warehouse, table, spark.sql("SELECT 'leaver' AS actor_login"))
    assert all(
        "events_erased" in path.parts for path in find_files_containing("leaver")
    )


@pytest.mark.parametrize("few", [True, False])
def test_recount_shuffles_only_requested_members_or_partial_aggregates(
    spark, warehouse, monkeypatch, few
):
    if not few:
        monkeypatch.setattr(keyed, "_BROADCAST_BYTES", 0)
    table = warehouse.raw_table()
    append(table, [make_raw_row(login=login) for login in ("ada", "bob", "bob")])
    keys_df = checkpoint(
        spark.sql("SELECT 'PushEvent' AS event_type, true AS is_actor, 'bob' AS member")
    )
    result_df = keyed.filter_totals_by_keys(
        running.member_totals(marts.TYPES, stage(table.read())), keys_df
    )
    operators = [
        op
        for op in get_operators_above_table_scan(result_df)
        if op == "Exchange" or op.endswith("Join")
    ]
    assert operators == (
        ["Exchange", "BroadcastHashJoin"] if few else ["SortMergeJoin", "Exchange"]
    )
    assert "EqualTo(actor.login,bob)" in plan_of(result_df)
    assert collect_tuples(result_df) == [("PushEvent", True, "bob", 2)]
