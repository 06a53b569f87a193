"""Tests for lake repair and account purging. The corrupt files are synthetic test data."""

import gzip
import hashlib
from datetime import date

import pytest
from pyarrow import fs

from hourlake.plans import marts, repair
from hourlake.plans.payload_tables import publish_payload_tables
from hourlake.plans.purging import purge
from hourlake.plans.repair import repair_lake, repair_report
from hourlake.plans.runs import DailyJob
from hourlake.session import create_local_df
from hourlake.sources.raw import RawTable
from hourlake.sources.transfer import FolderArchive, is_valid_gzip
from tests.support import (
    event_line,
    write_archive_file,
    write_lake_file,
    create_raw_df,
    make_raw_row,
    collect_tuples,
)

FIRST, SECOND, THIRD = (date(2026, 3, day) for day in (1, 2, 3))
GZIP_MEMBER = gzip.compress(b"line\n" * 50_000)


@pytest.mark.parametrize(
    ("content", "intact"),
    [
        (GZIP_MEMBER + gzip.compress(b""), True),
        (b"", False),
        (GZIP_MEMBER[:-1], False),
        (GZIP_MEMBER + b"\0", False),
        (GZIP_MEMBER[:-8] + bytes(4) + GZIP_MEMBER[-4:], False),
        (b"<html>Service unavailable</html>", False),
    ],
    ids=[
        "two members",
        "empty",
        "cut off",
        "trailing byte",
        "wrong checksum",
        "error page",
    ],
)
def test_is_valid_gzip_accepts_only_complete_members(tmp_path, content, intact):
    (tmp_path / "hour.json.gz").write_bytes(content)
    assert is_valid_gzip(fs.LocalFileSystem(), str(tmp_path / "hour.json.gz")) == intact


@pytest.fixture
def site(spark, lake, warehouse, tmp_path):
    """Set up a lake with valid, truncated, corrupt and misnamed files, plus an empty one missing from the archive."""
    lake_files = {}
    for day, hour in ((FIRST, 0), (FIRST, 1), (SECOND, 0), (THIRD, 0)):
        lake_files[day, hour] = write_lake_file(tmp_path / "lake", day, hour, [])
        archive_file = write_archive_file(
            tmp_path / "archive", day, hour, [event_line(f"{day} {hour}")]
        )
        lake_files[day, hour].write_bytes(archive_file.read_bytes())
    lake_files[FIRST, 1].write_bytes(lake_files[FIRST, 1].read_bytes()[:-9])
    lake_files[SECOND, 0].write_bytes(b"!" + lake_files[SECOND, 0].read_bytes()[1:])
    write_lake_file(tmp_path / "lake", SECOND, 5, []).write_bytes(b"")
    (lake_files[FIRST, 0].parent / "1.json.gz").write_bytes(b"stray")
    warehouse.raw_table().append_events(
        create_raw_df(
            spark, [make_raw_row("old", source_date=day) for day in (FIRST, SECOND)]
        )
    )

    archive_contents = [
        (path.name, path.read_bytes()) for path in (tmp_path / "archive").iterdir()
    ]
    rows = [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in archive_contents
    ]
    listing_df = create_local_df(
        spark, rows, "file_name string, size_bytes bigint, sha256 string"
    )
    return (
        DailyJob(FolderArchive(str(tmp_path / "archive")), lake, warehouse),
        listing_df,
        lake_files,
    )


def test_repair_refetches_corrupt_files_and_reloads_affected_days(site, warehouse):
    job, listing_df, lake_files = site
    valid_file_mtime = lake_files[FIRST, 0].stat().st_mtime_ns
    report_df = repair_report(job, repair_lake(job, listing_df))
    assert collect_tuples(report_df.drop("bytes_before", "bytes_after")) == [
        (FIRST, 0, "sound", "reloaded", 2),
        (FIRST, 1, "repaired", "reloaded", 2),
        (SECOND, 0, "repaired", "unreadable", 1),
        (SECOND, 5, "not_offered", "unreadable", 1),
        (THIRD, 0, "sound", "untouched", 0),
    ]
    assert lake_files[FIRST, 0].stat().st_mtime_ns == valid_file_mtime
    assert collect_tuples(marts.trend_feed(warehouse)) == [(FIRST, 3)]

    rerun = repair_lake(job, listing_df)
    assert rerun.loads == [] and rerun.objects.filter("outcome = 'repaired'").isEmpty()


def test_repair_interrupted_before_load_completes_on_rerun(site, monkeypatch):
    job, listing_df, _ = site
    with monkeypatch.context() as patch:
        patch.setattr(repair, "load_days", None)
        with pytest.raises(TypeError):
            repair_lake(job, listing_df)
    assert [load.status for load in repair_lake(job, listing_df).loads] == [
        "loaded",
        "unreadable",
    ]


def test_purge_follows_renames_resumes_and_skips_unaffected_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    table = warehouse.raw_table()
    purged_rows = [
        make_raw_row(login="eve", actor_id=7),
        make_raw_row(None, at=None, login="renamed", actor_id=7),
    ]
    retained_rows = [
        make_raw_row("a", login="Eve"),
        make_raw_row("b", login=None),
        make_raw_row("c", at="2026-03-02T00:00:00"),
    ]
    table.append_events(create_raw_df(spark, purged_rows + retained_rows))
    [unaffected_file] = tmp_path.glob(
        "warehouse/raw/events/event_date=2026-03-02/*/*.parquet"
    )
    logins_df = create_local_df(
        spark, [("eve",), ("eve",), (None,)], "actor_login string"
    )

    with monkeypatch.context() as patch:
        patch.setattr(RawTable, "_clear_unwritten", None)
        with pytest.raises(TypeError):
            purge(warehouse, table, logins_df)
    assert collect_tuples(purge(warehouse, table, logins_df)) == [
        (FIRST, 0),
        (SECOND, 0),
    ]
    assert collect_tuples(table.read(), "id") == [("a",), ("b",), ("c",)]
    assert collect_tuples(marts.trend_feed(warehouse)) == [(FIRST, 2), (SECOND, 1)]
    assert unaffected_file.exists()


def test_payload_tables_are_typed_and_overwritten_on_rerun(spark, warehouse):
    table = warehouse.raw_table()
    payload = '{"ref":7,"size":2,"commits":[{"sha":"a","author":{"name":""}},null]}'
    table.append_events(
        create_raw_df(
            spark, [make_raw_row(payload=payload), make_raw_row(None, payload=payload)]
        )
    )
    for _ in range(2):
        publish_payload_tables(warehouse, table.name)
    assert collect_tuples(
        spark.table(f"{warehouse.name}_staging.pushes"), "actor_login", "ref", "size"
    ) == [("ada", None, 2)]
    commits_df = spark.table(f"{warehouse.name}_staging.commits")
    assert collect_tuples(commits_df) == [
        ("1", 0, "a", None, ""),
        ("1", 1, None, None, None),
    ]
