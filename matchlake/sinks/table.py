"""Parquet tables with atomic, exactly-once writes.

Every write goes to a new folder and becomes visible when a small commit record references it::

    table/commit=00000002-5f0c9a1e/...parquet
    table/_commits/00000002.json

Nothing is overwritten or deleted, so a failed write leaves the table unchanged and earlier
versions stay readable. A table supports one writer at a time.
"""

import dataclasses
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when
from pyspark.sql.types import StructType

from matchlake.files import Folder
from matchlake.operators.reshape import conform_to_schema, create_empty_df
from matchlake.sinks.base import Batch, Sink
from matchlake.sinks.commits import Commit, CommitLog

logger = logging.getLogger(__name__)


class Table(Sink):
    """A versioned Parquet table without a key.

    Files are partitioned into folders by ``partition_by``. Rows are sorted in descending order by
    ``descending_by``, both within and across the files of each folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        descending_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition_by = list(partition_by)
        self._descending_by = list(descending_by)
        self._log = CommitLog(spark, path)
        head = self._log.head()
        if head.version and head.layout != self._layout():
            raise ValueError(
                f"{path} was written as {head.layout}, not as {self._layout()}"
            )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._log.head().version

    def last_batch(self, writer: str) -> int | None:
        return self._log.head().batches.get(writer)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return self._scan(self._folders(version))

    def written_since(self, version: int, until: int | None = None) -> DataFrame:
        """Return the rows written after ``version``, without scanning older files."""
        versions = range(version + 1, (self.version if until is None else until) + 1)
        added = [self._log.at(commit_version).added for commit_version in versions]
        return self._scan([folder for folder in added if folder])

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        if not self.has_taken(batch):
            self._commit(rows, superseded=[], batch=batch)

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Replace the contents of the table with ``rows``."""
        if not self.has_taken(batch):
            self._commit(rows, superseded=self._folders(), batch=batch)

    def compact(self) -> None:
        """Compact the table into a few files in one folder, without changing its rows."""
        if len(folders := self._folders()) > 1:
            self._commit(
                self._scan(folders).hint("rebalance"), superseded=folders, is_news=False
            )

    def retired_folders(self, version: int) -> list[str]:
        """List the folders unreferenced from ``version`` onward, which an operator can delete."""
        referenced = set(self._folders(version))
        next_prefix = _commit_folder_prefix(version + 1)
        names = Folder(self.spark, self.path).names()
        commit_folders = [
            name for name in names if _commit_folder_prefix(0) < name < next_prefix
        ]
        candidates = [
            folder for parent in commit_folders for folder in self._folders_of(parent)
        ]
        return [
            f"{self.path}/{folder}" for folder in candidates if folder not in referenced
        ]

    def feed(self, sink: Sink, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform`` to the rows that ``sink`` has not yet received and append the result.

        A new sink starts from the current snapshot, so it does not depend on unreferenced folders.
        """
        head = self._log.head()
        last_synced = sink.last_batch(head.table_id) or 0
        if last_synced < head.version:
            rows = (
                self.written_since(last_synced, head.version)
                if last_synced
                else self.read(head.version)
            )
            sink.append(transform(rows), Batch(head.table_id, head.version))

    def _layout(self) -> dict:
        """Return the arguments, besides the schema, that must match when the table is opened."""
        return {
            "partition_by": self._partition_by,
            "descending_by": self._descending_by,
        }

    def _folders(self, version: int | None = None) -> list[str]:
        return list(
            (self._log.head() if version is None else self._log.at(version)).folders
        )

    def _folders_of(self, commit_folder: str) -> list[str]:
        """List the folders in ``commit_folder`` that can be superseded independently."""
        return [commit_folder]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        if self._partition_by:
            reader = reader.option("basePath", self.path)
        return conform_to_schema(
            reader.parquet(*[f"{self.path}/{name}" for name in folders]), self.schema
        )

    def _commit(
        self,
        rows: DataFrame,
        superseded: Sequence[str],
        batch: Batch | None = None,
        is_news: bool = True,
        arranged: DataFrame | None = None,
    ) -> None:
        """Write and commit ``rows`` along with ``arranged``, which needs no further shuffle."""
        head = self._log.head()
        folder = _new_commit_folder(head.version + 1)
        rows = self._arrange(conform_to_schema(rows, self.schema))
        if arranged is not None:
            rows = rows.union(
                conform_to_schema(arranged, self.schema).withColumns(
                    self._part_columns()
                )
            )
        rows.write.partitionBy(*self._folder_columns()).parquet(f"{self.path}/{folder}")
        retained = sorted(set(head.folders) - set(superseded))
        self._publish(
            head,
            [*retained, *self._folders_of(folder)],
            folder if is_news else None,
            batch,
        )
        logger.info("committed %s/%s", self.path, folder)

    def _commit_apart(self, arranged: DataFrame, flag_column: str) -> list[str]:
        """Append rows in one pass, split into separate folders by ``flag_column``.

        Return the folders that contain the unflagged rows.
        """
        head = self._log.head()
        commit_folders = [_new_commit_folder(head.version + 1) for _ in range(2)]
        # Both are named like partitions of the table, so one partitioned write can fill them.
        flagged_id, unflagged_id = (
            name.removeprefix("commit=") for name in commit_folders
        )
        commit_id = (
            when(col(flag_column), flagged_id).otherwise(unflagged_id).alias("commit")
        )
        rows = arranged.select("*", commit_id).drop(flag_column)
        rows.write.partitionBy("commit", *self._folder_columns()).parquet(
            self.path, mode="append"
        )
        existing = Folder(self.spark, self.path).names()
        flagged, unflagged = (
            self._folders_of(name) if name in existing else []
            for name in commit_folders
        )
        self._publish(head, [*head.folders, *flagged, *unflagged])
        logger.info("committed %s/%s and %s", self.path, *commit_folders)
        return unflagged

    def _publish(
        self,
        head: Commit,
        folders: list[str],
        added: str | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Commit ``folders`` as the next version after ``head``."""
        self._log.add(
            dataclasses.replace(
                head,
                version=head.version + 1,
                schema=self.schema.jsonValue(),
                layout=self._layout(),
                folders=folders,
                added=added,
                batches=(
                    {**head.batches, batch.writer: batch.number}
                    if batch
                    else head.batches
                ),
            )
        )

    def _part_columns(self) -> dict[str, Column]:
        """Return the derived partition columns, which precede ``partition_by`` in the path."""
        return {}

    def _folder_columns(self) -> list[str]:
        return list(dict.fromkeys([*self._part_columns(), *self._partition_by]))

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Shuffle rows to write few files per partition, while still splitting very large ones."""
        rows = rows.withColumns(self._part_columns())
        partition_columns = self._folder_columns()
        if self._descending_by:
            return rows.orderBy(*partition_columns, *map(desc, self._descending_by))
        return rows.hint("rebalance", *partition_columns) if partition_columns else rows


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the contents of the table at ``path`` with ``rows`` and read them back."""
    table = Table(rows.sparkSession, path, rows.schema, partition_by)
    table.replace(rows)
    return table.read()


def _commit_folder_prefix(version: int) -> str:
    return f"commit={version:08d}-"


def _new_commit_folder(version: int) -> str:
    return _commit_folder_prefix(version) + uuid.uuid4().hex[:8]
