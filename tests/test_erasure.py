"""Tests that erased accounts stay excluded and that small account or ID lookups avoid full scans."""

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from hourlake.operators import pruning
from hourlake.plans import marts
from hourlake.plans.derived import refresh_derived
from hourlake.plans.dimensions import actor_table, apply_to_actor_dimension
from hourlake.plans.incremental import apply_to_type_summary
from hourlake.plans.ledger import Ledger
from hourlake.plans.loading import load_day
from hourlake.plans.maintenance import deduplicate_events, merge_events, stored_matches
from hourlake.plans.payload_tables import publish_payload_tables
from hourlake.plans.purging import ids_of, purge
from hourlake.plans.staging import stage
from hourlake.session import session_settings, create_local_df
from hourlake.sources.raw import RawTable
from hourlake.streaming.marts import stream_to_marts
from tests.support import (
    DAY,
    event_line,
    list_data_files,
    write_lake_file,
    create_raw_df,
    make_raw_row,
    reopen_warehouse,
    run_with_interruption,
    collect_tuples,
)

EVE = {"id": 7, "login": "eve-first"}
RENAMED = {"id": 7, "login": "eve-renamed"}


def logins(spark, *names):
    return create_local_df(spark, [(name,) for name in names], "actor_login string")


def find_tables_containing(folder, text: str) -> set[str]:
    """Return the names of tables with the text in any data file, including superseded files."""
    matching_paths = (
        path
        for path in list_data_files(folder)
        if text in str(pq.ParquetFile(path).read().to_pylist())
    )
    return {path.relative_to(folder).parts[2] for path in matching_paths}


def count_scanned_rows(build_query) -> int:
    """Return the number of rows a query scans from the events table after Parquet data skipping."""
    df = build_query()
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(n) for n in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if scan.nodeName().endswith(".events")
    )


def test_erased_account_is_purged_from_data_files_and_blocked_on_reload(
    spark, lake, warehouse, tmp_path
):
    lines = [
        event_line("a"),
        event_line("b", actor=EVE),
        event_line("c", actor=RENAMED),
        event_line("d", actor=None),
    ]
    landed_path = write_lake_file(tmp_path / "lake", DAY, 0, lines)
    original_bytes = landed_path.read_bytes()
    table = warehouse.raw_table()
    stream_to_marts(lake, warehouse).awaitTermination()
    events = stage(table.read(), "source_date")
    publish_payload_tables(warehouse, table.name)
    deduplicate_events(warehouse, events)
    apply_to_actor_dimension(warehouse, events, "history")
    apply_to_type_summary(warehouse, events, "history")
    assert {
        "events",
        "pushes",
        "actors",
        "unique_events",
        "daily_activity_members",
    } < find_tables_containing(tmp_path, "eve-")

    assert collect_tuples(purge(warehouse, table, logins(spark, EVE["login"]))) == [
        (DAY, 2)
    ]
    assert find_tables_containing(tmp_path, "eve-") == {"events_erased"}

    reopened = reopen_warehouse(warehouse)
    assert load_day(lake, reopened.raw_table(), DAY).blocked == ((DAY, 2),)
    # Another actor ID now uses the erased login. That row is blocked, but its ID is not added to the erasure list.
    new_owner_lines = [
        event_line("e", actor=EVE | {"id": 8}),
        event_line("f", actor={"id": 8, "login": "flo"}),
    ]
    write_lake_file(
        tmp_path / "lake",
        DAY,
        1,
        [*new_owner_lines, event_line("g", at=None, actor={"id": 7})],
    )
    stream_to_marts(lake, reopened).awaitTermination()
    refresh_derived(reopened, reopened.raw_table())

    assert (
        find_tables_containing(tmp_path, "eve-") == {"events_erased"}
        and landed_path.read_bytes() == original_bytes
    )
    assert collect_tuples(reopened.raw_table().read(), "id") == [("a",), ("d",), ("f",)]
    assert collect_tuples(marts.trend_feed(reopened)) == [(DAY, 3)]
    assert collect_tuples(actor_table(reopened).read(), "current_login") == [
        ("ada",),
        ("flo",),
    ]
    loads = Ledger(reopened.raw_table()).history()
    expected = [("batch", 2, 2), ("stream", 1, 2), ("stream", 4, 0)]
    assert collect_tuples(loads, "kind", "rows_written", "rows_blocked") == expected


@pytest.mark.parametrize("list_is_long", [False, True])
def test_interrupted_purge_still_blocks_appends_and_merges(
    spark, warehouse, monkeypatch, list_is_long
):
    monkeypatch.setattr(pruning, "MAX_FILTER_VALUES", 0 if list_is_long else 10)
    table = warehouse.raw_table()
    blocked_row = make_raw_row("a", login="other", actor_id=7)
    table.append_events(
        create_raw_df(
            spark, [make_raw_row("a"), make_raw_row("b", login="eve", actor_id=7)]
        )
    )
    run_with_interruption(
        RawTable, "rewrite", partial(purge, warehouse, table, logins(spark, "eve"))
    )
    table.append_events(create_raw_df(spark, [blocked_row]))
    assert merge_events(table, create_raw_df(spark, [blocked_row])).isEmpty()
    assert collect_tuples(purge(warehouse, table, logins(spark))) == [(DAY, 1)]
    assert collect_tuples(table.read(), "id", "actor.login") == [("a", "ada")]


def test_bloom_filters_let_a_small_merge_or_purge_skip_row_groups(spark, warehouse):
    # Each day spans the full range of IDs and accounts, so min/max statistics cannot prune it.
    days = [date(2026, 3, 1 + n % 10) for n in range(5_000)]
    rows = [
        make_raw_row(str(n), at=f"{day}T00:00:00", login=f"user{n}", actor_id=n)
        for n, day in enumerate(days)
    ]
    table = warehouse.raw_table()
    events = create_raw_df(spark, rows)
    table.append_to_source_days(events, days[:5], "streamed")
    table.replace_source_days(events, days[5:10])
    table.erased_accounts().add(
        logins(spark, "user2502"), spark.sql("SELECT 2508L AS actor_id")
    )

    lookups = [
        partial(
            stored_matches,
            table,
            create_local_df(spark, [("2502",), ("2508",)], "id string"),
        ),
        partial(ids_of, table, logins(spark, "user2502", "user2508")),
        lambda: table.erased_accounts().count_barred(table.read(), "event_date"),
    ]
    assert [(lookup().count(), count_scanned_rows(lookup)) for lookup in lookups] == [
        (2, 1_000)
    ] * 3
    with session_settings(spark, {"parquet.filter.bloom.enabled": "false"}):
        assert [count_scanned_rows(lookup) for lookup in lookups] == [5_000] * 3
