"""Commit log that records which folders make up each version of a Parquet table."""

import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from matchlake.files import Folder


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version; version 0 is the table before its first write.

    ``folders`` lists the version's data folders. ``added`` is the folder appended by this commit,
    if any, and ``batches`` maps each writer to its last committed batch number.
    """

    version: int = 0
    table_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    schema: dict | None = None
    layout: dict | None = None
    folders: list[str] = field(default_factory=list)
    added: str | None = None
    batches: dict[str, int] = field(default_factory=dict)


class CommitLog:
    def __init__(self, spark: SparkSession, table_path: str):
        self._records = Folder(spark, f"{table_path}/_commits")
        self._known = Commit()

    def head(self) -> Commit:
        """Find the latest commit by exponential search, since the log may be too long to list."""
        version, step = self._known.version, 1
        while step:
            if self._records.contains(_commit_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known = self.at(version)
        return self._known

    def at(self, version: int) -> Commit:
        if version == self._known.version:
            return self._known
        return (
            Commit(**self._records.read(_commit_file_name(version)))
            if version
            else Commit()
        )

    def add(self, commit: Commit) -> None:
        """Append ``commit``, raising ``FileExistsError`` if another writer committed this version."""
        self._records.create(_commit_file_name(commit.version), asdict(commit))
        self._known = commit


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"
