"""End-to-end tests for the daily job and the CLI. The malformed lines are synthetic test data."""

from dataclasses import replace
from datetime import date

import pytest

from hourlake.cli import main
from hourlake.plans import marts
from hourlake.plans.runs import DailyJob, DayFailed, run_report
from hourlake.session import make_unique_name
from hourlake.sources.tables import SnapshotTable
from hourlake.sources.transfer import FolderArchive
from tests.support import (
    event_line,
    write_archive_file,
    reopen_warehouse,
    collect_tuples,
)

FIRST, SECOND, THIRD, FOURTH = (date(2026, 3, day) for day in (1, 2, 3, 4))


@pytest.fixture
def archive(tmp_path):
    """Create an archive where day 1 loads, day 2 exceeds the error budget, day 3 has a late row and day 4 is absent."""
    archive_dir = tmp_path / "archive"
    write_archive_file(
        archive_dir,
        FIRST,
        9,
        [event_line("a"), event_line("b", "WatchEvent"), "broken"],
    )
    write_archive_file(archive_dir, SECOND, 0, [event_line("c"), *["broken"] * 101])
    write_archive_file(
        archive_dir,
        THIRD,
        23,
        [event_line("d", at="2026-03-03T23:00:00Z"), event_line("late")],
    )
    return archive_dir


@pytest.fixture
def job(archive, lake, warehouse):
    return DailyJob(FolderArchive(str(archive)), lake, warehouse)


def collect_trend_feed(job):
    return collect_tuples(marts.trend_feed(job.warehouse))


def test_run_processes_previous_day_and_rerun_loads_late_arriving_files(job, archive):
    assert job.run(SECOND).checks.filter("status != 'pass'").isEmpty()
    assert collect_trend_feed(job) == [(FIRST, 2)]

    write_archive_file(archive, FIRST, 10, [event_line("published late")])
    report_df = run_report(job.warehouse, job.run(SECOND))
    assert collect_tuples(
        report_df, "files", "files_copied", "rows_stored", "total_events"
    ) == [(2, 1, 3, 3)]


@pytest.mark.parametrize(
    ("run_date", "status"), [(THIRD, "over_budget"), (date(2026, 3, 5), "no_files")]
)
def test_failed_day_aborts_run_before_modifying_tables(job, run_date, status):
    with pytest.raises(DayFailed, match=status):
        job.run(run_date)
    assert job.warehouse.raw_table().read().isEmpty()
    assert not job.warehouse.mart(marts.DAILY.name).exists()


def test_backfill_continues_after_failed_days(job):
    report_df = run_report(job.warehouse, job.backfill(FIRST, FOURTH))
    assert collect_tuples(
        report_df, "source_date", "status", "bad_lines", "rows_stored", "total_events"
    ) == [
        (FIRST, "loaded", 1, 2, 3),
        (SECOND, "over_budget", 101, 0, 0),
        (THIRD, "loaded", 0, 2, 1),
        (FOURTH, "no_files", 0, 0, 0),
    ]
    with pytest.raises(ValueError, match="before it starts"):
        job.backfill(SECOND, FIRST)


def test_restart_completes_run_interrupted_between_mart_writes(job, monkeypatch):
    job.run(SECOND)
    original_replace = SnapshotTable.replace

    def fail_on_types_mart(table, df):
        if table.name.endswith(marts.TYPES.name):
            raise InterruptedError
        original_replace(table, df)

    with monkeypatch.context() as patch:
        patch.setattr(SnapshotTable, "replace", fail_on_types_mart)
        with pytest.raises(InterruptedError):
            replace(job, threads=1).run(FOURTH)

    restarted_job = replace(job, warehouse=reopen_warehouse(job.warehouse))
    assert restarted_job.run(FOURTH).landing.filter("status = 'copied'").isEmpty()
    assert set(
        collect_tuples(marts.published_totals(restarted_job.warehouse), "events")
    ) == {(4,)}


def test_cli_commands_end_to_end(spark, archive, tmp_path, sample_dir, capsys):
    def run_cli(command, *options):
        return main([command, *(str(arg) for option in options for arg in option)])

    def make_warehouse_args():
        return "--warehouse", tmp_path / "warehouse", "--name", make_unique_name("cli")

    archive_args = ("--archive", archive)
    lake_args = ("--lake", tmp_path / "lake")
    date_range_args = ("--first-day", FIRST, "--last-day", THIRD)
    assert (
        run_cli(
            "run",
            ("--run-date", SECOND),
            archive_args,
            lake_args,
            make_warehouse_args(),
        )
        == 0
    )
    assert (
        run_cli(
            "run", ("--run-date", THIRD), archive_args, lake_args, make_warehouse_args()
        )
        == 1
    )
    assert run_cli("land", date_range_args, archive_args, lake_args) == 0
    assert (
        run_cli(
            "backfill", date_range_args, archive_args, lake_args, make_warehouse_args()
        )
        == 1
    )
    assert (
        run_cli(
            "load", date_range_args, lake_args, make_warehouse_args(), ("--budget", 101)
        )
        == 0
    )
    for command in ("build", "check", "compact"):
        assert run_cli(command, make_warehouse_args()) == 0
    assert run_cli("quarantine", date_range_args, lake_args, make_warehouse_args()) == 0
    assert run_cli("stream", lake_args, make_warehouse_args()) == 0

    assert (
        run_cli("widen", ("--field", "actor.kind", "string"), make_warehouse_args())
        == 0
    )
    assert run_cli("widen", ("--field", "id", "bigint"), make_warehouse_args()) == 1
    expected = {
        "history": "over_budget",
        "unloaded": "lake_path",
        "dictionary": "1 for Sunday",
        "refresh": "actor_total",
    }
    for command, text in expected.items():
        assert run_cli(command, make_warehouse_args()) == 0
        assert text in capsys.readouterr().out

    assert run_cli("expired", lake_args, ("--retention-days", 0)) == 0
    assert "raw/2026/03/03/23.json.gz" in capsys.readouterr().out
    assert (
        run_cli(
            "expired",
            lake_args,
            ("--retention-days", 0, "--output", tmp_path / "expired"),
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "expired")).count() == len(
        list(tmp_path.glob("lake/**/*.gz"))
    )
    assert run_cli("query", ("--query", "hourly_manifest", "--data", sample_dir)) == 0
    assert len(capsys.readouterr().out.splitlines()) > 1_000
    assert (
        run_cli(
            "query",
            (
                "--query",
                "trend_feed",
                "--data",
                sample_dir,
                "--output",
                tmp_path / "out",
            ),
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "event_date",
        "total_events",
    ]
    assert run_cli("query", ("--query", "nothing", "--data", sample_dir)) == 1
