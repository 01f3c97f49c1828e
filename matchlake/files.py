"""Write-once files on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder of immutable, atomically published entries, such as JSON commit records."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        """Return whether the path is a regular file rather than a folder."""
        return self._fs.isFile(self._root)

    def make(self) -> None:
        self._fs.mkdirs(self._root)

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._root)
        )

    def read(self, name: str) -> Any:
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create(self, name: str, content: Any) -> None:
        """Atomically write ``content`` to a new JSON file. Never overwrites an existing file."""
        staging_name = self.draft_name()
        stream = self._fs.create(self._child(staging_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.publish(staging_name, name)

    def draft_name(self) -> str:
        """Return a unique, hidden staging name that Spark readers ignore."""
        return f".draft-{uuid.uuid4().hex}"

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or folder to its final name."""
        if self.contains(name) or not self._fs.rename(
            self._child(staging_name), self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)
