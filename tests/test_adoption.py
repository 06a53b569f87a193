"""Tests for registering migrated history in the ledger. The events and the corrupt file are synthetic."""

from datetime import date

from hourlake.cli import main
from hourlake.plans.adoption import adopt_files
from hourlake.plans.ledger import Ledger
from hourlake.streaming.ingest import start_ingest_stream
from tests.support import (
    DAY,
    event_line,
    list_data_files,
    write_lake_file,
    create_raw_df,
    make_raw_row,
    collect_tuples,
)


def migrate(table, ids_by_day):
    rows = [
        make_raw_row(event_id, repo=None, source_date=day)
        for day, ids in ids_by_day.items()
        for event_id in ids
    ]
    table.append_events(create_raw_df(table.spark, rows))


def test_stream_ingests_only_unloaded_files_after_adoption(
    lake, warehouse, tmp_path, capsys
):
    table = warehouse.raw_table()
    # Each hourly file redelivers an event from the previous hour, and the last file was never loaded.
    for hour, ids in enumerate((["a", "b", None], ["b", "c"], ["c", "d"])):
        write_lake_file(tmp_path / "lake", DAY, hour, [*map(event_line, ids), "broken"])
    migrate(table, {DAY: ["a", "b", None, "b", "c"]})
    files_before = list_data_files(tmp_path)

    location_args = [
        f"--lake={lake.root}",
        f"--warehouse={warehouse.root}",
        f"--name={warehouse.name}",
    ]
    assert (
        main(["adopt", f"--first-day={DAY}", "--last-day=2026-03-02", *location_args])
        == 0
    )
    assert capsys.readouterr().out.splitlines()[1:] == ["2026-03-01\t3\t2\t5\t0\tTrue"]
    start_ingest_stream(lake, warehouse).awaitTermination()
    assert [event_id for (event_id,) in collect_tuples(table.read(), "id")] == [
        *"abbccd",
        None,
    ]
    assert files_before < list_data_files(tmp_path)


def test_adopts_day_only_if_loaded_files_account_for_every_row(
    spark, lake, warehouse, tmp_path
):
    table = warehouse.raw_table()
    days = [date(2026, 3, day) for day in range(1, 7)]
    (
        duplicated_day,
        partial_day,
        expired_day,
        corrupt_day,
        ambiguous_day,
        erased_account_day,
    ) = days
    for day in (duplicated_day, partial_day, corrupt_day, ambiguous_day):
        write_lake_file(tmp_path / "lake", day, 0, map(event_line, "ab"))
    write_lake_file(tmp_path / "lake", corrupt_day, 1, []).write_bytes(b"cut off")
    write_lake_file(tmp_path / "lake", ambiguous_day, 1, [event_line("b")])
    write_lake_file(
        tmp_path / "lake",
        erased_account_day,
        0,
        [event_line("a"), event_line("b", actor={"login": "gone"})],
    )
    erased_df = spark.sql("SELECT 'gone' AS actor_login, 9L AS actor_id")
    table.erased_accounts().add(erased_df, erased_df)
    migrate(
        table,
        {
            duplicated_day: "abab",
            partial_day: "a",
            expired_day: "a",
            corrupt_day: "abc",
            ambiguous_day: "ab",
            erased_account_day: "a",
        },
    )

    report = collect_tuples(
        adopt_files(lake, table, days), "source_date", "files_held", "rows_unmatched"
    )
    assert [counts for _, *counts in report] == [
        [1, 2],
        [0, 1],
        [0, 1],
        [1, 1],
        [2, 1],
        [1, 0],
    ]
    assert collect_tuples(Ledger(table).files(), "lake_path", "status") == [
        ("raw/2026/03/06/00.json.gz", "stored")
    ]
    assert collect_tuples(Ledger(table).history().groupBy("outcome").count()) == [
        ("loaded", 1),
        ("mismatched", 5),
    ]
