"""Executor-side file transfer from the archive of hourly files into the lake.

This module is pickled by value with its tasks, so it must not depend on the rest of the package at run time.
"""

import hashlib
import time
import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import closing, suppress
from dataclasses import dataclass
from http.client import HTTPException
from typing import BinaryIO, Protocol
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyarrow import fs

from hourlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 8 * 1024 * 1024

# Delay in seconds before each download retry.
RETRY_DELAYS = (2.0, 8.0)
# Retryable HTTP statuses below 500: request timeout, too early, too many requests.
_RETRYABLE_STATUSES = (408, 425, 429)
# Gzipped text can expand a thousandfold, so decompress it in small chunks.
_GZIP_STEP_BYTES = 64 * 1024


class Archive(Protocol):
    """A source that publishes one gzip file per hour."""

    def open(self, file_name: str) -> tuple[BinaryIO, int | None]:
        """Return the file's byte stream and its size, if known. Raise FileNotFoundError if the file is missing."""


@dataclass(frozen=True)
class FolderArchive:
    """An archive in a directory or bucket."""

    root: str

    def open(self, file_name: str) -> tuple[BinaryIO, int | None]:
        file_system, root = resolve_file_system(self.root)
        stream = file_system.open_input_file(f"{root}/{file_name}")
        return stream, stream.size()


@dataclass(frozen=True)
class WebArchive:
    """An archive served from a base URL. Only HTTP 404 is treated as a missing file."""

    base_url: str
    timeout_seconds: float = 300

    def open(self, file_name: str) -> tuple[BinaryIO, int | None]:
        try:
            response = urlopen(
                f"{self.base_url.rstrip('/')}/{file_name}", timeout=self.timeout_seconds
            )
        except HTTPError as error:
            if error.code == 404:
                raise FileNotFoundError(file_name) from error
            raise
        content_length = response.headers.get("Content-Length")
        return response, None if content_length is None else int(content_length)


def get_archive(location: str) -> Archive:
    return (
        WebArchive(location)
        if urlsplit(location).scheme in ("http", "https")
        else FolderArchive(location)
    )


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style location to an Arrow file system and path."""
    scheme, _, rest = location.partition(":")
    if not rest or "/" in scheme:
        return fs.LocalFileSystem(), location
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def copy_file(
    archive: Archive,
    file_name: str,
    files: fs.FileSystem,
    target: str,
    pauses: Sequence[float] | None = None,
) -> bool:
    """Copy a file into the lake unchanged, skipping it if already present. Return whether it now exists."""
    return files.get_file_info(target).is_file or download(
        archive, file_name, files, target, pauses
    )


def download(
    archive: Archive,
    file_name: str,
    files: fs.FileSystem,
    target: str,
    pauses: Sequence[float] | None = None,
    sha256: str | None = None,
) -> bool:
    """Download a file, overwriting `target`, and return whether it was found in the archive.

    Transient errors, such as a 503, a dropped connection or a checksum mismatch, are retried after each
    delay in `pauses`. The error is raised once the retries are exhausted.
    """
    for delay in RETRY_DELAYS if pauses is None else pauses:
        try:
            return _download_once(archive, file_name, files, target, sha256)
        except (OSError, HTTPException) as error:
            is_permanent = (
                isinstance(error, HTTPError)
                and error.code < 500
                and error.code not in _RETRYABLE_STATUSES
            )
            if is_permanent or isinstance(error, PermissionError):
                raise
        time.sleep(delay)
    return _download_once(archive, file_name, files, target, sha256)


def _download_once(
    archive: Archive,
    file_name: str,
    files: fs.FileSystem,
    target: str,
    sha256: str | None,
) -> bool:
    """Download to a hidden temporary file, then rename it, so a crash never leaves a partial file at `target`."""
    try:
        source, expected_bytes = archive.open(file_name)
    except FileNotFoundError:
        return False
    target_dir = target.rpartition("/")[0]
    temp_path = f"{target_dir}/.{uuid.uuid4().hex}.part"
    digest = hashlib.sha256()
    try:
        with closing(source):
            files.create_dir(target_dir)
            with files.open_output_stream(temp_path, compression=None) as sink:
                while chunk := source.read(CHUNK_BYTES):
                    sink.write(chunk)
                    digest.update(chunk if sha256 else b"")
                copied_bytes = sink.tell()
        if expected_bytes not in (None, copied_bytes):
            raise OSError(
                f"{file_name} ended after {copied_bytes} of {expected_bytes} bytes"
            )
        if sha256 not in (None, digest.hexdigest()):
            raise OSError(f"{file_name} does not have its listed checksum")
        files.move(temp_path, target)
    except BaseException:
        with suppress(OSError):
            files.delete_file(temp_path)
        raise
    return True


def _read_chunks(files: fs.FileSystem, path: str, size: int) -> Iterator[bytes]:
    with files.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(size):
            yield chunk


def is_valid_gzip(files: fs.FileSystem, path: str) -> bool:
    """Return whether a file consists solely of one or more complete gzip members with valid checksums."""
    decompressor = None
    try:
        for chunk in _read_chunks(files, path, _GZIP_STEP_BYTES):
            while chunk:
                decompressor = (
                    zlib.decompressobj(16 + zlib.MAX_WBITS)
                    if decompressor is None or decompressor.eof
                    else decompressor
                )
                decompressor.decompress(chunk)
                chunk = decompressor.unused_data
    except zlib.error:
        return False
    return decompressor is not None and decompressor.eof


def verify_batches(
    lake_root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield file metadata and an `intact` gzip validity flag for each `lake_path` that exists."""
    file_system, root = resolve_file_system(lake_root)
    for batch in batches:
        file_infos = file_system.get_file_info(
            [f"{root}/{path}" for path in batch["lake_path"].to_pylist()]
        )
        existing_files = [info for info in file_infos if info.is_file]
        intact = pa.array(
            [is_valid_gzip(file_system, info.path) for info in existing_files],
            pa.bool_(),
        )
        yield _to_file_metadata_batch(root, existing_files).append_column(
            "intact", intact
        )


def checksum_batches(
    lake_root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a `found_sha256` column with the checksum of the file at `lake_path` for each `comparable` row."""
    file_system, root = resolve_file_system(lake_root)

    def compute_sha256(path: str) -> str:
        digest = hashlib.sha256()
        for chunk in _read_chunks(file_system, f"{root}/{path}", CHUNK_BYTES):
            digest.update(chunk)
        return digest.hexdigest()

    for batch in batches:
        checksums = [
            compute_sha256(row["lake_path"]) if row["comparable"] else None
            for row in batch.to_pylist()
        ]
        yield batch.append_column("found_sha256", pa.array(checksums, pa.string()))


def refetch_batches(
    archive: Archive,
    lake_root: str,
    pauses: Sequence[float],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Re-download each row's `file_name`, overwriting `lake_path` only if the download matches `sha256`."""
    file_system, root = resolve_file_system(lake_root)
    for batch in batches:
        repaired = [
            download(
                archive,
                row["file_name"],
                file_system,
                f"{root}/{row['lake_path']}",
                pauses,
                row["sha256"],
            )
            for row in batch.to_pylist()
        ]
        yield pa.record_batch(
            {
                "lake_path": batch["lake_path"],
                "repaired": pa.array(repaired, pa.bool_()),
            }
        )


def copy_batches(
    archive: Archive, lake_root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Copy each row's `file_name` to its `lake_path`, and add a `landed` flag for whether the file now exists."""
    file_system, root = resolve_file_system(lake_root)
    for batch in batches:
        transfers = zip(
            batch["file_name"].to_pylist(), batch["lake_path"].to_pylist(), strict=True
        )
        landed = [
            copy_file(archive, name, file_system, f"{root}/{path}")
            for name, path in transfers
        ]
        yield batch.append_column("landed", pa.array(landed, pa.bool_()))


def split_listing(lake_root: str, depth: int) -> list[tuple[str, bool]]:
    """Split the lake listing into (directory, recursive) pairs that cover every file exactly once."""
    file_system, root = resolve_file_system(lake_root)
    non_recursive_dirs, current_level = [], [""]
    for _ in range(depth):
        non_recursive_dirs += current_level
        selectors = (
            fs.FileSelector(f"{root}/{folder}".rstrip("/"), allow_not_found=True)
            for folder in current_level
        )
        file_infos = (
            info
            for selector in selectors
            for info in file_system.get_file_info(selector)
        )
        current_level = [
            info.path[len(root) + 1 :]
            for info in file_infos
            if info.type == fs.FileType.Directory
        ]
    return [(folder, False) for folder in non_recursive_dirs] + [
        (folder, True) for folder in current_level
    ]


def list_batches(
    lake_root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield file metadata for each `folder`, and its subdirectories if `recursive`. Include empty and hidden files."""
    file_system, root = resolve_file_system(lake_root)
    for batch in batches:
        for folder, recursive in zip(
            batch["folder"].to_pylist(), batch["recursive"].to_pylist(), strict=True
        ):
            selector = fs.FileSelector(
                f"{root}/{folder}".rstrip("/"),
                allow_not_found=True,
                recursive=recursive,
            )
            yield _to_file_metadata_batch(
                root,
                [info for info in file_system.get_file_info(selector) if info.is_file],
            )


def _to_file_metadata_batch(
    root: str, file_infos: Sequence[fs.FileInfo]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "lake_path": pa.array(
                [info.path[len(root) + 1 :] for info in file_infos], pa.string()
            ),
            "size_bytes": pa.array([info.size for info in file_infos], pa.int64()),
            "created_at": pa.array(
                [info.mtime for info in file_infos], pa.timestamp("us", "UTC")
            ),
        }
    )
