"""Tables with one row per key.

A table is partitioned by its key, for example by match id range. An upsert merges its rows with
the affected partitions and rewrites only those, so its cost scales with the batch rather than the
table, and reads are plain scans. In large partitions, only the rows that may share a key with the
batch are shuffled; the rest are copied directly from the old files to the new ones.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.types import StructType

from matchlake.files import Folder
from matchlake.operators import sizing
from matchlake.operators.bloom import sift
from matchlake.operators.keyed import earliest_per_key, latest_per_key, sum_per_key
from matchlake.operators.lookup import null_safe_semi_join, null_safe_anti_join
from matchlake.operators.reshape import conform_to_schema
from matchlake.sinks.base import Batch
from matchlake.sinks.commits import CommitLog
from matchlake.sinks.table import Table
from matchlake.workspace import cached, materialize

# Files up to this total size are merged in full, so small upserts skip the Bloom filter jobs.
MERGED_WHOLE_BYTES = 16 << 20


@dataclass(frozen=True)
class MergeRule:
    """Defines how rows with the same ``key`` are merged, regardless of batching or arrival order.

    The row with the highest ``latest_by`` or lowest ``earliest_by`` value is kept. Columns in
    ``summed`` are summed instead; if every value column is summed, a key is dropped when all its
    sums are zero. A row that fails the SQL condition ``visible`` is a tombstone: it is hidden from
    readers but stays stored so that it still takes precedence over late-arriving older rows.
    """

    key: list[str]
    latest_by: list[str] = field(default_factory=list)
    earliest_by: list[str] = field(default_factory=list)
    summed: list[str] = field(default_factory=list)
    visible: str | None = None

    def apply(self, rows: DataFrame) -> DataFrame:
        value_columns = set(rows.columns) - set(self.key)
        if not value_columns:
            return rows.distinct()
        if value_columns == set(self.summed):
            any_nonzero = reduce(or_, (col(name) != 0 for name in self.summed))
            return sum_per_key(rows, self.key).filter(any_nonzero)
        totals = {name: F.sum(name) for name in self.summed}
        if self.earliest_by:
            return earliest_per_key(rows, self.key, self.earliest_by, **totals)
        return latest_per_key(rows, self.key, self.latest_by, **totals)


class KeyedTable(Table):
    """A versioned Parquet table that merges rows with the same key according to ``rule``.

    ``parts`` maps partition column names to integer SQL expressions over the key. Without it the
    table has a single partition, which is only suitable for small tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        rule: MergeRule,
        parts: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
        descending_by: Sequence[str] = (),
    ):
        self.rule = rule
        self.key = rule.key
        self._parts = dict(parts or {})
        super().__init__(spark, path, schema, partition_by, descending_by)

    def merge(self, rows: DataFrame) -> DataFrame:
        """Reduce ``rows`` to one row per key using the table's merge rule."""
        return conform_to_schema(
            self.rule.apply(conform_to_schema(rows, self.schema)), self.schema
        )

    def upsert(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        *,
        unique: bool = False,
        sifted_out: Collection[str] = (),
    ) -> None:
        """Merge ``rows`` into the table. Set ``unique`` only if they have no duplicate keys.

        Folders in ``sifted_out`` are known to contain none of the incoming keys and are skipped.
        """
        if self.has_taken(batch):
            return
        if not self._folders():
            self._commit(rows if unique else self.merge(rows), [], batch)
            return
        with cached(conform_to_schema(rows, self.schema)) as incoming:
            affected, _ = self._touched_by(incoming.select(*self.key))
            affected = [folder for folder in affected if folder not in sifted_out]
            candidates, unmatched = self._scan(affected), None
            is_large = (
                bool(affected) and sizing.stored_bytes(candidates) > MERGED_WHOLE_BYTES
            )
            if is_large and not sifted_out and self._can_pass_rows_on():
                key_hash = xxhash64(*self.key)
                candidates, unmatched = sift(
                    candidates, key_hash, incoming.select(key_hash.alias("key"))
                )
            self._commit(
                self.merge(incoming.unionByName(candidates)),
                affected,
                batch,
                arranged=unmatched,
            )

    def upsert_onto(self, base: DataFrame, changes: DataFrame) -> None:
        """Upsert ``base`` and then ``changes`` in separate commits.

        For a new table, the ``base`` rows that may share a key with a change are written to
        separate folders. The second commit rewrites only those instead of whole partitions.
        """
        if self.version or not self._can_pass_rows_on():
            self.upsert(base)
            self.upsert(changes)
            return
        with cached(conform_to_schema(changes, self.schema)) as incoming:
            key_hash = xxhash64(*self.key)
            split = sift(
                self._arrange(self.merge(base)),
                key_hash,
                incoming.select(key_hash.alias("key")),
            )
            unmatched_folders = self._commit_apart(split.marked, "is_likely")
            self.upsert(incoming, sifted_out=set(unmatched_folders))

    def load(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Upsert ``transform(rows)``, optimised for a large initial load with few duplicate keys.

        ``transform`` maps each row to the table's columns without changing its key. A row with a
        unique key is shuffled only once, to its partition, and transformed after the shuffle.
        ``rows`` is read more than once and must not change between reads.
        """
        if self.version or self._partition_by or not self._can_pass_rows_on():
            self.upsert(transform(rows), batch)
            return
        key_hash = xxhash64(*self.key)
        duplicate_keys = (
            rows.groupBy(key_hash.alias("key")).count().filter(col("count") > 1)
        )
        candidates, unique_rows = sift(
            rows, key_hash, materialize(duplicate_keys.select("key"))
        )
        self._commit(
            self.merge(transform(candidates)),
            [],
            batch,
            arranged=transform(self._arrange(unique_rows)),
        )

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        self.upsert(rows, batch)

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> None:
        super().replace(self.merge(rows), batch)

    def read(self, version: int | None = None) -> DataFrame:
        rows = super().read(version)
        return rows.filter(self.rule.visible) if self.rule.visible else rows

    def written_since(self, version: int, until: int | None = None) -> DataFrame:
        """Return rows inserted or updated after ``version``, scanning only rewritten partitions."""
        old = set(self._folders(version))
        new = set(self._folders(until))
        return null_safe_anti_join(
            self._scan(sorted(new - old)), self._scan(sorted(old - new))
        )

    def find(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Return stored rows, including tombstones, that match ``keys`` on a full or partial key.

        ``keys`` must include the columns that the partitions are derived from. Other partitions
        are pruned, and the keys are broadcast if they are small enough.
        """
        if not self._folders(version):
            return self._scan([])
        keys = keys.distinct()
        affected, size_bytes = self._touched_by(keys, version)
        can_broadcast = size_bytes <= sizing.BROADCAST_LIMIT_BYTES
        return null_safe_semi_join(
            self._scan(affected), broadcast(keys) if can_broadcast else keys
        )

    def read_parts(self, predicate: Callable[..., bool]) -> DataFrame:
        """Read the stored rows of the partitions whose values satisfy ``predicate``."""
        return self._scan(
            [
                folder
                for folder in self._folders()
                if predicate(*_parse_partition_values(folder))
            ]
        )

    def _layout(self) -> dict:
        return {**super()._layout(), "rule": asdict(self.rule), "parts": self._parts}

    def _part_columns(self) -> dict[str, Column]:
        return {
            name: F.expr(f"coalesce({expr}, -1)") for name, expr in self._parts.items()
        }

    def _touched_by(
        self, keys: DataFrame, version: int | None = None
    ) -> tuple[list[str], int]:
        """Return the partition folders for ``keys`` and the keys' estimated size in bytes.

        Collects one row per partition to the driver.
        """
        sizes = (
            keys.groupBy(*self._part_columns().values())
            .agg(sizing.estimate_total_bytes(keys))
            .collect()
        )
        sizes = {tuple(partition): size for *partition, size in sizes}
        affected = [
            folder
            for folder in self._folders(version)
            if _parse_partition_values(folder) in sizes
        ]
        return affected, sum(sizes.values())

    def _can_pass_rows_on(self) -> bool:
        """Return whether rows with a unique key can bypass the merge.

        This requires no summed columns, which could drop a row, and no sort order to maintain.
        """
        return not self.rule.summed and not self._descending_by

    def _folders_of(self, commit_folder: str) -> list[str]:
        folders = [commit_folder]
        for partition_column in self._parts:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in Folder(self.spark, f"{self.path}/{folder}").names()
                if name.startswith(f"{partition_column}=")
            ]
        return folders


class DeduplicationStore(KeyedTable):
    """A persistent set of rows, used to detect duplicates no matter how late they arrive."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, parts: dict[str, str]
    ):
        super().__init__(spark, path, schema, MergeRule(schema.names), parts)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the distinct ``rows`` that are not yet in the store."""
        candidates = self.merge(rows)
        if not self.version:
            return candidates
        return null_safe_anti_join(candidates, self.find(candidates))


def open_table(spark: SparkSession, path: str) -> Table:
    """Open the keyed or unkeyed table at ``path`` with its latest committed schema and layout."""
    head = CommitLog(spark, path).head()
    if not head.version:
        raise FileNotFoundError(f"nothing has been committed to {path}")
    schema = StructType.fromJson(head.schema)
    layout = dict(head.layout)
    if rule := layout.pop("rule", None):
        return KeyedTable(spark, path, schema, MergeRule(**rule), **layout)
    return Table(spark, path, schema, **layout)


def _parse_partition_values(folder: str) -> tuple[int, ...]:
    """Parse the partition values from a path like ``commit=.../year=2025/month=1``."""
    return tuple(int(segment.partition("=")[2]) for segment in folder.split("/")[1:])
