"""Marker files and directory listings, using the same file systems and credentials as Spark's own I/O."""

import copy
import json

from pyspark.sql import SparkSession

from hourlake.session import make_unique_name


class Folder:
    """A directory on any Hadoop file system that the session can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def _child(self, name: str):
        return self._path_class(self._path, name)

    def child(self, name: str) -> "Folder":
        """Return a subdirectory that shares this directory's file system connection."""
        subdir = copy.copy(self)
        subdir._path, subdir.uri = self._child(name), f"{self.uri}/{name}"
        return subdir

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def visible_names(self) -> list[str]:
        """List the names that Spark would read, excluding marker and temporary files."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def names_changed_since(self, epoch_seconds: float) -> list[str]:
        recent = (
            s
            for s in self._files.listStatus(self._path)
            if s.getModificationTime() >= epoch_seconds * 1_000
        )
        return [status.getPath().getName() for status in recent]

    def size_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str | None:
        if not self.has(name):
            return None
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file atomically by renaming a temporary file."""
        temp_path = self._child(make_unique_name("_draft"))
        self._create(temp_path, text)
        self._files.mkdirs(self._child(name).getParent())
        if not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"Could not write {self.uri}/{name}")

    def write_json(self, name: str, value: dict) -> None:
        self.write_text(name, json.dumps(value))

    def overwrite_json(self, name: str, value: dict) -> None:
        """Create or overwrite a JSON file. A crash can leave it truncated, which `read_json` treats as missing."""
        self._create(self._child(name), json.dumps(value, default=str))

    def read_json(self, name: str) -> dict | None:
        try:
            return json.loads(self.read_text(name) or "")
        except json.JSONDecodeError:
            return None

    def settle(self, name: str, default: str) -> str:
        """Return a file's contents, first creating it with `default` if it does not exist."""
        if not self.has(name):
            self.write_text(name, default)
        return self.read_text(name)

    def move_files(self, target: "Folder") -> None:
        """Move the visible files into `target`. A retry after an interruption moves the remaining files."""
        self._files.mkdirs(target._path)
        for name in self.visible_names():
            if not self._files.rename(self._child(name), target._child(name)):
                raise OSError(f"Could not move {self.uri}/{name}")

    def _create(self, path, text: str) -> None:
        stream = self._files.create(path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


class TempDirectory(Folder):
    """A uniquely named directory that this run creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{make_unique_name(prefix)}")
        self._files.mkdirs(self._path)

    def discard(self) -> None:
        self._files.delete(self._path, True)


class TempFile:
    """A uniquely named empty file that this run creates and can therefore safely delete."""

    def __init__(self, folder: Folder, prefix: str):
        self._folder = folder
        self.name = make_unique_name(prefix)
        self.touch()

    def touch(self) -> None:
        self._folder._create(self._folder._child(self.name), "")

    def discard(self) -> None:
        self._folder._files.delete(self._folder._child(self.name), False)
