"""Tests for keyed tables and for the marts and checks maintained incrementally from stored counts."""

import random
from contextlib import contextmanager
from functools import partial

import pytest
from pyspark.sql import functions as F

from hourlake.operators.checks import NOT_NULL, UNIQUE, WARN, Check, check_report
from hourlake.plans import marts, running
from hourlake.plans.maintenance import compact
from hourlake.plans.quality import CHECKS, ChecksFailed, published_marts
from hourlake.plans.running import catch_up
from hourlake.plans.staging import stage
from hourlake.session import checkpoint, session_settings, make_unique_name
from hourlake.sources import keyed
from hourlake.sources.tables import SnapshotTable
from hourlake.sources.warehouse import BUCKETS_SETTING, MARTS
from tests import awkward
from tests.support import (
    assert_same_rows,
    list_data_files,
    create_raw_df,
    make_raw_row,
    reopen_warehouse,
    count_parquet_rows,
    run_with_interruption,
    collect_tuples,
)

EXTENDED_CHECKS = (
    *CHECKS,
    Check("staging", "actor_login", NOT_NULL, WARN),
    Check("staging", "actor_id", UNIQUE, WARN),
)


def pairs_table(warehouse) -> keyed.KeyedTable:
    return warehouse.keyed(MARTS, "pairs", "id bigint, value string", ["id"])


def with_value(df, value):
    return df.withColumn("value", F.lit(value).cast("string"))


def append(table, rows):
    table.append_once(
        table.admitted(create_raw_df(table.spark, rows)), make_unique_name("batch")
    )


def assert_matches_full_rebuild(warehouse, table, report_df, checks=CHECKS):
    events_df = stage(table.read())
    for mart in marts.MARTS:
        assert_same_rows(mart.read(warehouse), mart.compute(events_df))
    assert_same_rows(
        report_df,
        check_report({"staging": events_df} | published_marts(warehouse), checks),
    )


@contextmanager
def unreadable(files):
    """Temporarily overwrite the files with invalid bytes so that any scan of them fails."""
    original_contents = {path: path.read_bytes() for path in files}
    for path in original_contents:
        path.write_bytes(b"damaged")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def get_operators_above_table_scan(df) -> list[str]:
    """Return the physical operator names on the path from the plan root to a table scan."""

    def find_scan_path(node) -> list[str]:
        if node.nodeName().startswith("Scan parquet"):
            return [node.nodeName()]
        child_paths = (
            find_scan_path(node.children().apply(i))
            for i in range(node.children().size())
        )
        return next(([node.nodeName(), *path] for path in child_paths if path), [])

    return find_scan_path(df._jdf.queryExecution().executedPlan().initialPlan())


def test_view_returns_latest_row_per_key_after_bucket_setting_changes(
    spark, warehouse, tmp_path
):
    with session_settings(spark, {BUCKETS_SETTING: "3"}):
        pairs_table(warehouse).upsert(with_value(spark.range(3), "old"))
    pairs_table(reopen_warehouse(warehouse)).upsert(with_value(spark.range(2, 4), None))
    pairs_table(warehouse).upsert(with_value(spark.range(0), "none"))
    expected = [(0, "old"), (1, "old"), (2, None), (3, None)]
    assert collect_tuples(spark.table(f"{warehouse.name}_marts.pairs")) == expected
    pairs_table(warehouse).compact()
    assert (
        collect_tuples(pairs_table(warehouse).read()) == expected
        and count_parquet_rows(list_data_files(tmp_path)) == 4
    )


@pytest.mark.parametrize(
    ("limits", "join"),
    [((), "BroadcastHashJoin"), ((0,), "ShuffledHashJoin"), ((0, 0), "SortMergeJoin")],
)
def test_lookup_of_any_size_does_not_shuffle_stored_rows(
    spark, warehouse, monkeypatch, limits, join
):
    for name, limit in zip(
        ("_BROADCAST_BYTES", "_HASHED_BYTES_PER_BUCKET"), limits, strict=False
    ):
        monkeypatch.setattr(keyed, name, limit)
    members_df = spark.range(3_000).selectExpr(
        "string(id % 3) AS kind", "string(id) AS member"
    )
    state_table = warehouse.sightings("seen", members_df.schema)
    keyed.update_key_counts(
        state_table, members_df.withColumn("count", F.lit(1)), 0, afresh=True
    )
    matched_df = state_table.rows_for(checkpoint(members_df.filter("member LIKE '2%'")))
    operators = get_operators_above_table_scan(matched_df)
    assert join in operators and not any(
        "Exchange" in operator for operator in operators
    )
    assert matched_df.count() == 1_111


def test_small_batches_are_compacted_without_rewriting_large_batch(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_BATCHES", 3)
    table = pairs_table(warehouse)
    table.upsert(with_value(spark.range(100_000), "old"))
    large_batch_files = list_data_files(tmp_path)
    for batch_index in range(5):
        table.upsert(with_value(spark.range(batch_index, 10), str(batch_index)))
    assert (
        large_batch_files < list_data_files(tmp_path)
        and len(table.table.partitions()) == 3
    )
    expected = [("0", 1), ("1", 1), ("2", 1), ("3", 1), ("4", 6), ("old", 99_990)]
    assert collect_tuples(table.read().groupBy("value").count()) == expected


def test_incremental_update_matches_full_rebuild_without_rescanning_old_events(
    warehouse, tmp_path
):
    rows = awkward.raw_events(random.Random(3), 450)
    table = warehouse.raw_table(load_key=None)
    # Add one row with the same event ID and unknown event type to every batch.
    batches = [
        [*rows[start::3], make_raw_row("thrice", "StrangeEvent")] for start in range(3)
    ]
    for batch in [*batches, []]:
        with unreadable(
            path for path in list_data_files(tmp_path) if "raw" in path.parts
        ):
            append(table, batch)
            report_df = catch_up(warehouse, table, EXTENDED_CHECKS)
    assert_matches_full_rebuild(warehouse, table, report_df, EXTENDED_CHECKS)
    assert report_df.filter("status = 'warn'").count() == 4


def test_batch_of_known_members_adds_only_event_ids_to_state(warehouse, tmp_path):
    def list_state_files():
        return {
            path
            for path in list_data_files(tmp_path)
            if path.parent.name.startswith("batch=")
        }

    table = warehouse.raw_table()
    append(table, [make_raw_row(str(n), login=f"user{n}") for n in range(10_000)])
    catch_up(warehouse, table)
    files_before = list_state_files()
    append(
        table, [make_raw_row(str(9_990 + n), login=f"user{n}") for n in range(1_000)]
    )
    report_df = catch_up(warehouse, table)
    assert (
        files_before < list_state_files()
        and count_parquet_rows(list_state_files() - files_before) == 1_000
    )
    assert collect_tuples(
        report_df.filter("status != 'pass'"), "check_name", "failures"
    ) == [("unique", 10)]


def test_events_are_counted_exactly_once_after_interruption_skipped_batch_or_compaction(
    warehouse,
):
    table = warehouse.raw_table()
    append(table, [make_raw_row("a")])
    catch_up(warehouse, table)
    append(table, [make_raw_row("a", login="bob")])
    run_with_interruption(SnapshotTable, "replace", partial(catch_up, warehouse, table))
    assert_matches_full_rebuild(warehouse, table, catch_up(warehouse, table))

    append(table, [make_raw_row("b", login="cy")])
    append(table, [make_raw_row("b", login="di")])
    catch_up(warehouse, table)
    append(table, [make_raw_row("c", login="ed")])
    compact(table)
    assert_matches_full_rebuild(warehouse, table, catch_up(warehouse, table))


def test_dates_outside_python_date_range_do_not_fail_batch(spark, warehouse):
    table = warehouse.raw_table()
    raw_df = create_raw_df(spark, [make_raw_row()])
    timestamps = F.explode(
        F.lit(["0001-01-01T00:00:00+01:00", "9999-12-31T23:59:59-01:00"]).cast(
            "array<timestamp>"
        )
    )
    for batch_id in ("first", "second"):
        table.append_once(
            table.admitted(raw_df.withColumn("created_at", timestamps)), batch_id
        )
        catch_up(warehouse, table)
    assert (
        collect_tuples(marts.DAILY.read(warehouse), "total_events", "unique_actors")
        == [(2, 1)] * 2
    )


def test_changed_checks_cover_full_history_and_raise_on_error(warehouse):
    table = warehouse.raw_table()
    append(table, [make_raw_row(login=None)])
    catch_up(warehouse, table)
    strict_catch_up = partial(
        catch_up, warehouse, table, [Check("staging", "actor_login", NOT_NULL), *CHECKS]
    )
    run_with_interruption(running, "_failure_increments", strict_catch_up, after=True)
    append(table, [make_raw_row()])
    assert collect_tuples(
        catch_up(warehouse, table).filter("status != 'pass'"), "check_name", "failures"
    ) == [("unique", 1)]
    with pytest.raises(
        ChecksFailed, match="not_null on staging.actor_login has 1 failures"
    ):
        strict_catch_up()
