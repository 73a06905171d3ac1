"""Small-file I/O on any file system Spark supports, using the Hadoop FileSystem API."""

import json
import uuid

from pyspark.sql import SparkSession

# Hidden subfolder that archives data replaced by a later run, for rollback or a retention job.
SUPERSEDED_MARKER = "_superseded"


class StoragePath:
    """A file or folder identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a new folder that is deleted by ``discard`` or on application exit."""
        if self.exists():
            raise FileExistsError(str(self._path))
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the folder now, but only if ``make_temporary_folder`` created it."""
        if self._files.cancelDeleteOnExit(self._path):
            self.remove()

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths the caller created in this run."""
        self._files.delete(self._path, True)

    def move_to(self, path: str) -> None:
        """Move the file or folder to ``path``, which must not already exist."""
        target = self._new_path(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise OSError(f"cannot move {self._path} to {path}")

    def set_modified(self, timestamp_ms: int) -> None:
        self._files.setTimes(self._path, timestamp_ms, -1)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._files.makeQualified(self._path).depth()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the children that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self._new_path(self._path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"another writer has created {self._path}")

    def _matches(self, pattern: str):
        return self._files.globStatus(self._new_path(self._path, pattern)) or []


class VersionedDocument:
    """A JSON document that is updated by writing a new numbered version.

    Readers load the highest version and never see a partial write. Earlier versions remain
    available for audit and rollback. If ``keep_history`` is false, each write deletes the
    previous version written by the same instance.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, keep_history: bool = True
    ):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.keep_history = keep_history
        self._last_seen = 0
        self._last_written: StoragePath | None = None

    def edition(self) -> int:
        """Return the latest version number (0 if none), avoiding a folder listing if possible."""
        if not self._last_seen or not self._file(self._last_seen).exists():
            latest = (
                StoragePath(self.spark, self.folder).last_name(f"{self.name}-*.json")
                or "0"
            )
            self._last_seen = int(
                latest.removeprefix(f"{self.name}-").removesuffix(".json")
            )
        while self._last_seen and self._file(self._last_seen + 1).exists():
            self._last_seen += 1
        return self._last_seen

    def read(self, version: int | None = None) -> dict:
        version = version or self.edition()
        if not version:
            raise FileNotFoundError(f"no {self.name} has been saved in {self.folder}")
        return json.loads(self._file(version).read_text())

    def write(self, content: dict) -> None:
        file = self._file(self.edition() + 1)
        file.create_text(json.dumps(content))
        if self._last_written and not self.keep_history:
            self._last_written.remove()
        self._last_written = file

    def _file(self, version: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.folder}/{self.name}-{version:010d}.json")
