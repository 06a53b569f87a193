import io
import os
from datetime import date, timedelta
from urllib.error import HTTPError

import pytest
from pyarrow import fs

from hourlake.plans.landing import expired_files, land_files, with_copied_line_counts
from hourlake.sources import transfer
from hourlake.sources.transfer import (
    FolderArchive,
    WebArchive,
    get_archive,
    copy_file,
    resolve_file_system,
)
from tests.support import (
    DAY,
    parse_utc_timestamp,
    write_archive_file,
    write_lake_file,
    collect_tuples,
)

NEXT_DAY = DAY + timedelta(days=1)


def collect_statuses(landing_df):
    return collect_tuples(
        landing_df.filter("status != 'missing'"), "source_hour", "status"
    )


def test_files_are_copied_unchanged_and_only_once(lake, tmp_path):
    source_path = write_archive_file(tmp_path / "archive", DAY, 3, ["one", "", "three"])
    archive = FolderArchive(str(tmp_path / "archive"))

    landing_df = land_files(archive, lake, [DAY, NEXT_DAY])
    landed_path = tmp_path / "lake/raw/2026/03/01/03.json.gz"
    assert landed_path.read_bytes() == source_path.read_bytes()
    assert landing_df.count() == 48
    assert collect_statuses(landing_df) == [(3, "copied")]
    assert set(collect_tuples(landing_df, "source_date", "day_ok")) == {
        (DAY, True),
        (NEXT_DAY, False),
    }
    assert collect_tuples(
        with_copied_line_counts(landing_df, lake).dropna(), "source_hour", "line_count"
    ) == [(3, 3)]

    original_mtime_ns = landed_path.stat().st_mtime_ns
    assert collect_statuses(land_files(archive, lake, [DAY])) == [(3, "existing")]
    assert landed_path.stat().st_mtime_ns == original_mtime_ns


def test_only_exact_filename_counts_as_landed(lake, tmp_path):
    for hour in (1, 2):
        write_archive_file(tmp_path / "archive", DAY, hour, ["new"])
    empty_path = write_lake_file(tmp_path / "lake", DAY, 1, [])
    empty_path.write_bytes(b"")
    for invalid_name in ("2.json.gz", "02.json.gz.tmp", "02.JSON.GZ"):
        (empty_path.parent / invalid_name).write_bytes(b"stray")

    landing_df = land_files(FolderArchive(str(tmp_path / "archive")), lake, [DAY])
    assert collect_statuses(landing_df) == [(1, "existing"), (2, "copied")]
    assert empty_path.read_bytes() == b""
    assert collect_tuples(lake.read_lines([DAY])) == [(DAY, 2, "new")]


def test_landing_fails_on_source_error(lake, tmp_path):
    (tmp_path / "archive" / f"{DAY}-5.json.gz").mkdir(parents=True)
    with pytest.raises(Exception, match="directory"):
        land_files(FolderArchive(str(tmp_path / "archive")), lake, [DAY])
    assert lake.listing().isEmpty()


class FakeResponse(io.BytesIO):
    def __init__(self, body: bytes, content_length: int):
        super().__init__(body)
        self.headers = {"Content-Length": str(content_length)}


def download_with_responses(monkeypatch, tmp_path, *responses, pauses=()) -> bool:
    """Download with a mocked `urlopen` that serves the responses in order and fails on any extra request."""
    remaining = list(responses)

    def fake_urlopen(url, timeout):
        assert url == "https://archive.example/hour.json.gz"
        if isinstance(response := remaining.pop(0), int):
            raise HTTPError(url, response, "made up", {}, None)
        return response

    monkeypatch.setattr(transfer, "urlopen", fake_urlopen)
    archive = WebArchive("https://archive.example/")
    return copy_file(
        archive, "hour.json.gz", fs.LocalFileSystem(), f"{tmp_path}/00.json.gz", pauses
    )


def test_transient_errors_are_retried_with_backoff(monkeypatch, tmp_path):
    delays = []
    monkeypatch.setattr(transfer.time, "sleep", delays.append)
    assert download_with_responses(
        monkeypatch,
        tmp_path,
        503,
        FakeResponse(b"cut", 5),
        FakeResponse(b"bytes", 5),
        pauses=None,
    )
    assert delays == list(transfer.RETRY_DELAYS)
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "00.json.gz": b"bytes"
    }


@pytest.mark.parametrize("answers", [(503, 429, 500), (403,)])
def test_download_fails_on_exhausted_retries_or_non_retryable_error(
    monkeypatch, tmp_path, answers
):
    with pytest.raises(HTTPError, match=str(answers[-1])):
        download_with_responses(monkeypatch, tmp_path, *answers, pauses=(0, 0))


def test_download_writes_complete_file(monkeypatch, tmp_path):
    assert download_with_responses(monkeypatch, tmp_path, FakeResponse(b"bytes", 5))
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "00.json.gz": b"bytes"
    }


def test_not_found_is_skipped(monkeypatch, tmp_path):
    assert not download_with_responses(monkeypatch, tmp_path, 404)


@pytest.mark.parametrize("answer", [403, 503, FakeResponse(b"cut", 5)])
def test_failed_download_leaves_no_partial_files(monkeypatch, tmp_path, answer):
    with pytest.raises(OSError):
        download_with_responses(monkeypatch, tmp_path, answer)
    assert not list(tmp_path.iterdir())


def test_resolves_spark_style_paths_and_uris():
    assert (
        resolve_file_system("file:/data/a b")[1]
        == resolve_file_system("file:///data/a b")[1]
        == "/data/a b"
    )
    assert resolve_file_system("/data/12:00")[1] == "/data/12:00"
    assert isinstance(get_archive("https://archive.example"), WebArchive)
    assert isinstance(get_archive("s3a://bucket/archive"), FolderArchive)


def test_objects_expire_by_modification_time(lake, tmp_path):
    as_of = parse_utc_timestamp("2026-06-01T00:00:00")
    for hour, age in enumerate(
        [
            timedelta(days=90, seconds=-1),
            timedelta(days=90),
            timedelta(days=91, hours=23),
        ]
    ):
        mtime = (as_of - age).timestamp()
        os.utime(
            write_lake_file(tmp_path / "lake", date(2020, 1, 1), hour, []),
            (mtime, mtime),
        )
    assert collect_tuples(
        expired_files(lake.listing(), as_of), "lake_path", "age_days"
    ) == [
        ("raw/2020/01/01/01.json.gz", 90),
        ("raw/2020/01/01/02.json.gz", 91),
    ]
    assert lake.listing().count() == 3


def test_listing_is_recursive_without_duplicates(lake, tmp_path):
    paths = [
        "top",
        "raw/.hidden",
        "raw/2026/03/note",
        "raw/2026/03/01/00.json.gz",
        "raw/2026/04/01/deep/er",
    ]
    for path in paths:
        (tmp_path / "lake" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "lake" / path).touch()
    assert collect_tuples(lake.listing(), "lake_path") == sorted(zip(paths))
    assert collect_tuples(lake.hourly_objects(), "source_date", "source_hour") == [
        (DAY, 0)
    ]
