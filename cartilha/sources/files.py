"""Directory listings and marker files on any file system accessible to the Spark session."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop file system of ``location``. Handles only paths and marker files, never row data."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as it appears in listings."""
        return self._system.makeQualified(self._path(path)).toString()

    def matching(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``directory`` that match the glob ``pattern``."""
        statuses = (
            self._system.globStatus(self._path(f"{escape_glob(directory)}/{pattern}"))
            or []
        )
        return sorted(status.getPath().toString() for status in statuses)

    def size(self, path: str) -> int:
        """Return the total size in bytes of the file or directory at ``path``."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def usage(self, directory: str) -> tuple[int, int, datetime | None]:
        """Return a directory's data file count, size in bytes and approximate last modification time."""
        statuses = (
            self._system.globStatus(self._path(f"{escape_glob(directory)}/part-*"))
            or []
        )
        if not statuses:
            return 0, 0, None
        # Not every file system tracks modification times for directories.
        sampled_statuses = statuses[0], self._system.getFileStatus(
            self._path(directory)
        )
        last_modified_ms = max(
            status.getModificationTime() for status in sampled_statuses
        )
        return (
            len(statuses),
            self.size(directory),
            datetime.fromtimestamp(last_modified_ms / 1000, UTC),
        )

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"Could not create {path}")

    def remove(self, path: str) -> None:
        """Delete a directory recursively. Callers must only pass directories they created in the current run."""
        self._system.cancelDeleteOnExit(self._path(path))
        self._system.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        """Like :meth:`remove`, but deferred until the application exits."""
        self._system.deleteOnExit(self._path(path))


def generate_timestamped_name() -> str:
    """Generate a unique directory name that sorts chronologically: a UTC timestamp plus a random suffix."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}-{uuid.uuid4().hex[:8]}"


def parse_name_timestamp(name: str) -> datetime:
    """Parse the timestamp from a name created by :func:`generate_timestamped_name`."""
    return datetime.fromisoformat(name.partition("-")[0])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)
