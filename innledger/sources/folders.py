"""Directory helpers and a JSON commit log for any file system that Spark is configured to use."""

import json
import uuid

from pyspark.sql import SparkSession

from innledger.errors import ConcurrentWriteError


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same directory for every reader."""
        return self._files.makeQualified(self._to_path(self.path)).toString()

    def holds(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """List the names in the directory that match a glob pattern, in ascending order."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._child(pattern))
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, without fetching the others from the JVM."""
        statuses = self._files.globStatus(self._child(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file, failing if it already exists.

        Concurrent writes are only reliably detected where rename rejects an existing target, such as on HDFS.
        On local disks and object stores both writers may succeed, so run one writer at a time.
        """
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._child(name)):
            raise ConcurrentWriteError(f"{self.path}/{name} was written by another job")

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")


class CommitLog:
    """A log of JSON commit records numbered from 1. Adding a record atomically makes a write visible."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def last_number(self) -> int:
        """Return the latest commit number, or 0 if the log is empty."""
        name = self._folder.last_name("*.json")
        return int(name.removesuffix(".json")) if name else 0

    def read(self, commit_number: int) -> dict:
        """Return the record for the given commit."""
        return json.loads(self._folder.read_text(self._name(commit_number)))

    def add(self, commit_number: int, record: dict) -> None:
        """Write a commit record, failing if `commit_number` is already in use."""
        self._folder.create_text(
            self._name(commit_number), json.dumps(record, indent=1)
        )

    @staticmethod
    def _name(commit_number: int) -> str:
        return f"{commit_number:010d}.json"
