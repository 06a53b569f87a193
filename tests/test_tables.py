from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hourlake.plans import maintenance
from hourlake.plans.maintenance import (
    compact,
    compaction_report,
    deduplicate_events,
    merge_events,
    stored_matches,
)
from hourlake.plans.staging import publish_staging
from hourlake.session import session_settings, create_local_df, make_unique_name
from hourlake.sources.raw import RawTable, with_event_date
from hourlake.sources.storage import Folder
from hourlake.sources.warehouse import Warehouse
from tests.support import (
    DAY,
    list_data_files,
    plan_of,
    create_raw_df,
    make_raw_row,
    reopen_warehouse,
    create_staged_df,
    run_with_interruption,
    collect_tuples,
)

TYPES = ["WatchEvent", "PushEvent", "ForkEvent"]


def make_mixed_rows(count=60):
    return [
        make_raw_row(
            str(n), TYPES[n % 3], f"2026-03-0{1 + n % 2}T10:00:00", payload=f"[{n}]"
        )
        for n in range(count)
    ]


def list_raw_event_files(base_dir: Path) -> list[Path]:
    return sorted(base_dir.glob("warehouse/raw/events/event_date=*/**/*.parquet"))


def assert_clustered(base_dir: Path):
    for path in list_raw_event_files(base_dir):
        types = pq.ParquetFile(path).read(["type"])["type"].to_pylist()
        assert types == sorted(types)


def with_failing_column(df, column):
    error_expr = F.when(F.col(column).isNotNull(), F.raise_error("planned stop"))
    return df.withColumn(column, error_expr.otherwise(F.col(column)))


def test_snapshot_persists_after_failed_replace_and_in_new_catalog(spark, warehouse):
    table = warehouse.mart("numbers")
    assert not table.exists()
    table.replace(spark.range(3), batch_id="first")
    table.replace(table.read().filter("id > 0"))
    with pytest.raises(Exception, match="planned stop"):
        table.replace(with_failing_column(spark.range(5), "id"), batch_id="second")

    for handle in (table, reopen_warehouse(warehouse).mart("numbers")):
        assert collect_tuples(handle.read()) == [(1,), (2,)]
        assert handle.applied_batches() == ["first"]


def test_snapshot_supports_interleaved_writes_from_two_handles(spark, warehouse):
    first_handle = warehouse.mart("numbers")
    second_handle = warehouse.mart("numbers")
    for batch_id, table in enumerate(
        [first_handle, second_handle, first_handle, first_handle]
    ):
        table.replace(
            table.with_stored(spark.range(batch_id, batch_id + 1)),
            batch_id=str(batch_id),
        )
    assert collect_tuples(second_handle.read()) == [(0,), (1,), (2,), (3,)]
    assert second_handle.applied_batches() == ["0", "1", "2", "3"]


def test_stale_catalog_entry_is_refreshed(spark, warehouse):
    warehouse.mart("numbers").replace(spark.range(1))
    reopen_warehouse(warehouse).mart("numbers").replace(spark.range(2))
    assert warehouse.mart("numbers").read().count() == 2


def test_snapshot_supports_schema_change_and_upsert(spark, warehouse):
    table = warehouse.mart("pairs")
    table.replace(spark.range(1))
    table.replace(
        create_local_df(spark, [("a", 1), ("b", 2), (None, 3)], "key string, value int")
    )
    table.upsert(
        create_local_df(
            spark, [("b", None), ("c", 4), (None, 5)], "key string, value int"
        ),
        ["key"],
    )
    assert collect_tuples(spark.table(table.name)) == [
        ("a", 1),
        ("b", None),
        ("c", 4),
        (None, 5),
    ]


def test_conflicting_table_name_is_rejected(spark, warehouse, tmp_path):
    spark.range(1).write.saveAsTable(warehouse.relation("marts", "theirs"))
    warehouse.raw_table(load_key=None)
    other_warehouse = Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.name)
    for open_table in (
        lambda: warehouse.mart("theirs"),
        warehouse.raw_table,
        lambda: other_warehouse.raw_table(None),
    ):
        with pytest.raises(ValueError, match="already names a table"):
            open_table()
    assert spark.table(warehouse.relation("marts", "theirs")).count() == 1


def test_warehouse_path_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "it's a folder"), make_unique_name("test")
    )
    for _ in range(2):
        warehouse.raw_table().append_events(create_raw_df(spark, [make_raw_row()]))
        warehouse.mart("ids").replace(warehouse.raw_table().read().select("id"))
    assert collect_tuples(warehouse.mart("ids").read()) == [("1",)] * 2


@pytest.mark.parametrize("load_key", [None, "source_date"])
def test_appends_are_partitioned_by_event_date_and_clustered_by_type(
    spark, warehouse, tmp_path, load_key
):
    warehouse.raw_table(load_key).append_events(
        create_raw_df(spark, make_mixed_rows()).repartition(3)
    )
    contents_before = {
        path: path.read_bytes() for path in list_raw_event_files(tmp_path)
    }
    assert len(contents_before) == 2

    table = reopen_warehouse(warehouse).raw_table(load_key)
    table.append_events(create_raw_df(spark, [make_raw_row(at=None)]))
    assert all(
        path.read_bytes() == content for path, content in contents_before.items()
    )
    assert collect_tuples(table.read().groupBy("event_date").count()) == [
        (None, 1),
        (DAY, 30),
        (date(2026, 3, 2), 30),
    ]
    assert_clustered(tmp_path)


def test_scans_prune_partitions_and_columns(spark, warehouse, tmp_path):
    table = warehouse.raw_table()
    table.append_events(create_raw_df(spark, make_mixed_rows()))
    list_raw_event_files(tmp_path)[-1].write_bytes(
        b"made-up damage, which fails any scan of this day"
    )

    pushes_df = table.scan("PushEvent", DAY, DAY)
    assert pushes_df.count() == 10
    assert "EqualTo(type,PushEvent)" in plan_of(pushes_df)
    logins_df = (
        publish_staging(warehouse, table.name)
        .filter(F.col("event_date") == DAY)
        .select("actor_login")
    )
    assert logins_df.count() == 30
    assert "actor:struct<login:string>" in plan_of(
        logins_df
    ) and "payload" not in plan_of(logins_df)


def test_failed_replace_preserves_existing_partition(spark, warehouse):
    table = warehouse.raw_table()
    table.append_events(create_raw_df(spark, [make_raw_row("old")]))
    with pytest.raises(Exception, match="planned stop"):
        table.replace_source_days(
            with_failing_column(create_raw_df(spark, [make_raw_row("new")]), "id"),
            [DAY],
        )
    assert collect_tuples(reopen_warehouse(warehouse).raw_table().read(), "id") == [
        ("old",)
    ]


def test_replace_ignores_session_partition_overwrite_mode(spark, warehouse):
    table = warehouse.raw_table()
    table.append_events(create_raw_df(spark, make_mixed_rows(2)))
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "static"}
    ):
        table.replace_source_days(create_raw_df(spark, [make_raw_row("new")]), [DAY])
    assert collect_tuples(table.read(), "id") == [("1",), ("new",)]


@pytest.fixture
def fragmented(spark, warehouse):
    table = warehouse.raw_table(load_key=None)
    for extra_rows in (
        [make_raw_row(at="2026-03-09T00:00:00")],
        [make_raw_row(at=None)],
        [make_raw_row(at=None)],
    ):
        table.append_events(create_raw_df(spark, make_mixed_rows() + extra_rows))
    return table


def test_compaction_merges_small_files_and_preserves_rows(fragmented, tmp_path):
    rows_before, [untouched_file] = collect_tuples(fragmented.read()), [
        path for path in list_raw_event_files(tmp_path) if "03-09" in str(path)
    ]
    report_df = compaction_report(fragmented, compact(fragmented))
    assert collect_tuples(
        report_df, "row_count", "distinct_ids", "files_before", "files_after"
    ) == [
        (1, 1, 1, 1),
        (2, 1, 2, 1),
        *[(90, 30, 3, 1)] * 2,
    ]
    assert collect_tuples(fragmented.read()) == rows_before
    assert untouched_file.exists()
    assert not list(tmp_path.glob("warehouse/raw/events/_journal/*"))
    assert_clustered(tmp_path)


def test_compaction_never_increases_file_count(fragmented):
    partition_bytes = (
        fragmented.files()
        .filter(F.col("event_date") == DAY)
        .agg(F.sum("size_bytes"))
        .first()[0]
    )
    report_df = compaction_report(
        fragmented, compact(fragmented, target_bytes=partition_bytes * 2 // 3)
    )
    assert report_df.filter("files_after > files_before OR files_after > 2").isEmpty()


@pytest.mark.parametrize("new_application", [True, False])
def test_rewrite_recovers_from_interrupted_partition_swap(
    warehouse, fragmented, tmp_path, monkeypatch, new_application
):
    rows_before = collect_tuples(fragmented.read())

    def delete_partition_then_fail(*args, **kwargs):
        for path in tmp_path.glob(f"warehouse/raw/events/event_date={DAY}/*.parquet"):
            path.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(RawTable, "_insert", delete_partition_then_fail)
        with pytest.raises(InterruptedError):
            compact(fragmented)

    table = (
        reopen_warehouse(warehouse).raw_table(load_key=None)
        if new_application
        else fragmented
    )
    files_before_read = list_data_files(tmp_path)
    assert reopen_warehouse(warehouse).raw_table(load_key=None).read().count() < len(
        rows_before
    )
    assert (
        list_data_files(tmp_path) == files_before_read
    ), "a reader must not finish the rewrite"
    table.append_events(create_raw_df(table.spark, [make_raw_row("later")]))
    recovered_df = reopen_warehouse(warehouse).raw_table(load_key=None).read()
    assert collect_tuples(recovered_df.filter("id != 'later'")) == rows_before
    assert recovered_df.count() == len(rows_before) + 1


@pytest.mark.parametrize("load_key", [None, "source_date"])
def test_merge_moves_rows_between_partitions_and_is_idempotent(
    spark, warehouse, tmp_path, load_key
):
    table = warehouse.raw_table(load_key)
    existing_rows = [
        make_raw_row("moved"),
        make_raw_row("moved", at=None),
        make_raw_row(None, at="2026-03-05T00:00:00"),
    ]
    table.append_events(create_raw_df(spark, existing_rows))
    [untouched_file] = [
        path for path in list_raw_event_files(tmp_path) if "03-05" in str(path)
    ]
    change_row = make_raw_row(
        "moved", at="2026-03-02T00:00:00", login=None, payload="[1]"
    )
    changes_df = create_raw_df(spark, [change_row, change_row | {"id": ""}])
    columns = ("id", "event_date", "actor.login", "payload")

    assert collect_tuples(merge_events(table, changes_df)) == [
        ("", "inserted"),
        ("moved", "updated"),
    ]
    merged_rows = collect_tuples(table.read(), *columns)
    next_day = date(2026, 3, 2)
    assert merged_rows == [
        ("", next_day, None, "[1]"),
        ("moved", next_day, None, "[1]"),
        (None, date(2026, 3, 5), "ada", None),
    ]
    merge_events(table, changes_df)
    assert (
        collect_tuples(reopen_warehouse(warehouse).raw_table(load_key).read(), *columns)
        == merged_rows
    )
    assert untouched_file.exists()


@pytest.mark.parametrize("crowded", [False, True])
def test_merge_shuffles_only_changes_and_partitions_with_most_replaced_rows(
    spark, warehouse, tmp_path, monkeypatch, either_path, crowded
):
    table = warehouse.raw_table(load_key=None)
    cross_partition_duplicates = [
        make_raw_row("", at=timestamp)
        for timestamp in (None, "2026-03-01T00:00:00", *["2026-03-02T00:00:00"] * 4)
    ]
    existing_rows = [
        *make_mixed_rows(),
        *cross_partition_duplicates,
        make_raw_row(None),
        make_raw_row(None, at="2026-03-02T00:00:00"),
    ]
    change_rows = [
        make_raw_row(event_id, "ForkEvent", payload="{}")
        for event_id in ("", "1", "3", "5", "new")
    ]
    table.append_events(create_raw_df(spark, existing_rows))
    shuffled_row_counts = []
    plans = []
    original_arranged = table._arranged
    original_rewrite = table.rewrite

    def record_shuffle(df, *args):
        shuffled_row_counts.append(df.count())
        return original_arranged(df, *args)

    def record_plans(df, partitions, **kwargs):
        plans.extend(map(plan_of, kwargs.values()))
        original_rewrite(df, partitions, **kwargs)

    monkeypatch.setattr(table, "_arranged", record_shuffle)
    monkeypatch.setattr(table, "rewrite", record_plans)
    if crowded:
        monkeypatch.setattr(
            maintenance, "_BROADCAST_BYTES", 2 * maintenance._BYTES_PER_ID
        )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merge_events(table, create_raw_df(spark, change_rows))

    assert shuffled_row_counts == [5 + 28 * crowded]
    assert plans and not any("partitioning" in plan for plan in plans)
    expected = [
        row for row in existing_rows if row["id"] not in ("", "1", "3", "5")
    ] + change_rows
    assert collect_tuples(table.read()) == collect_tuples(
        table.admitted(create_raw_df(spark, expected))
    )
    assert_clustered(tmp_path)


def test_merge_recovers_from_interrupted_partition_swap(
    spark, warehouse, fragmented, tmp_path
):
    unchanged_rows = collect_tuples(
        fragmented.read().filter("id != '1'"), "id", "payload"
    )
    run_with_interruption(
        RawTable,
        "_insert",
        lambda: merge_events(
            fragmented, create_raw_df(spark, [make_raw_row("1", payload="{}")])
        ),
    )
    list_raw_event_files(tmp_path)[0].unlink()
    table = reopen_warehouse(warehouse).raw_table(load_key=None)
    table.recover()
    assert collect_tuples(table.read(), "id", "payload") == sorted(
        [*unchanged_rows, ("1", "{}")], key=repr
    )
    assert_clustered(tmp_path)


@pytest.mark.parametrize("delivered", [date(2026, 3, 2), None])
def test_origin_lookup_is_limited_to_changed_source_dates(
    spark, warehouse, monkeypatch, delivered
):
    table = warehouse.raw_table(load_key=None)
    join_inputs = []
    original_join = maintenance.lookup_join
    table.append_events(
        create_raw_df(
            spark,
            [
                make_raw_row("old"),
                make_raw_row("moved"),
                make_raw_row("beside", source_date=delivered),
            ],
        )
    )
    changes_df = create_raw_df(
        spark,
        [
            make_raw_row(event_id, source_date=delivered)
            for event_id in ("moved", "new")
        ],
    )
    origins_df = merge_events(table, changes_df)
    monkeypatch.setattr(
        maintenance,
        "lookup_join",
        lambda df, *args: join_inputs.append(df) or original_join(df, *args),
    )
    actual = collect_tuples(
        maintenance.with_origins(table.read(), origins_df, changes_df), "id", "origin"
    )
    assert actual == [
        ("beside", "kept"),
        ("moved", "updated"),
        ("new", "inserted"),
        ("old", "kept"),
    ]
    assert [collect_tuples(df, "id") for df in join_inputs] == [
        [("beside",), ("moved",), ("new",)]
    ]


def test_deduplicate_events_overwrites_previous_output(spark, warehouse):
    deduplicate_events(
        warehouse,
        create_staged_df(spark, [make_raw_row("a", at="2026-03-02T00:00:00")]),
    )
    table = deduplicate_events(
        warehouse,
        create_staged_df(
            spark, [make_raw_row("a", at="2026-03-02T00:00:00"), make_raw_row("a")]
        ),
    )
    assert collect_tuples(table.read(), "event_id", "event_date", "copies") == [
        ("a", DAY, 2)
    ]


def test_merge_aggregates_only_matching_ids(spark, fragmented):
    plan = plan_of(
        stored_matches(fragmented, create_local_df(spark, [("1",)], "id string"))
    ).split("\n\n")[0]
    assert "Aggregate" not in plan[plan.index("LeftSemi") :]


def test_append_once_is_idempotent_after_interrupted_file_move(
    spark, warehouse, monkeypatch
):
    batch_df = with_event_date(
        create_raw_df(spark, [*make_mixed_rows(), make_raw_row(at=None)])
    )
    original_move = Folder.move_files

    def move_one_partition_then_fail(source, target):
        original_move(source, target)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "move_files", move_one_partition_then_fail)
        with pytest.raises(InterruptedError):
            warehouse.raw_table().append_once(batch_df, "a/1")
    for _ in range(2):
        warehouse.raw_table().append_once(batch_df, "a/1")
    assert collect_tuples(
        warehouse.raw_table().read(), "id", "event_date"
    ) == collect_tuples(batch_df, "id", "event_date")
