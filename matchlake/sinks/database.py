"""JDBC sinks for SQL database tables."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchlake.operators.reshape import conform_to_schema, create_empty_df
from matchlake.sinks.base import Batch, Sink
from matchlake.sources.database import Database

WRITE_DEFAULTS = {"batchsize": "10000", "numPartitions": "32"}
STAGING_ATTEMPTS = 3

# Each batch is committed in one transaction, so limit the batch size when streaming to a database.
MESSAGES_PER_BATCH = 500_000
FILE_BYTES_PER_BATCH = 64 << 20


class StagingError(RuntimeError):
    """Raised when rows are staged twice, e.g. if an executor is lost just after its task commits."""


class DatabaseTable(Sink):
    """A database table with exactly-once batch writes that requires no key or extra column.

    Executors load a batch into a new staging table in parallel. One transaction then copies it to
    the target table and records its number in ``<table>_batches``, so a replay after a crash sees
    either all of the batch or none. ``split_by`` is the integer partition column for parallel reads.

    The staging and batch log tables are created alongside the target table, or in ``work_schema``.
    With change data capture (CDC), set it to a schema outside the captured database, or rows from
    these helper tables will also appear in the change log.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        table: str,
        schema: StructType,
        split_by: str = "match_id",
        work_schema: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self._database = database
        self._table = table
        self._helper = (
            f"{work_schema}.{table.replace('.', '_')}" if work_schema else table
        )
        self._ledger = f"{self._helper}_batches"
        self._split_by = split_by
        self._prepared = False

    def read(self) -> DataFrame:
        self._prepare()
        return self._database.read(self.spark, self._table, self.schema, self._split_by)

    def last_batch(self, writer_id: str) -> int | None:
        self._prepare()
        with self._transaction() as connection:
            query = connection.prepareStatement(
                f"SELECT MAX(batch_number) FROM {self._ledger} WHERE writer_id = ?"
            )
            query.setString(1, writer_id)
            result_set = query.executeQuery()
            result_set.next()
            return result_set.getObject(1)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        self._prepare()
        if self.has_taken(batch):
            return
        for attempts_left in reversed(range(STAGING_ATTEMPTS)):
            try:
                self._load(conform_to_schema(df, self.schema), batch)
                return
            except StagingError:
                if not attempts_left:
                    raise

    def _load(self, df: DataFrame, batch: Batch | None) -> None:
        # Count first, so a cached batch is materialized by the whole cluster rather than by the
        # few tasks allowed to connect to the database.
        expected_count = df.count()
        staging_table = f"{self._helper}_staging_{uuid.uuid4().hex[:8]}"
        self._write(
            create_empty_df(self.spark, self.schema), staging_table, "errorifexists"
        )
        try:
            self._write(df, staging_table, "append")
            self._take_over(staging_table, expected_count, batch)
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _take_over(
        self, staging_table: str, expected_count: int, batch: Batch | None
    ) -> None:
        columns = ", ".join(
            self._database.quoted(self.spark, name) for name in self.schema.names
        )
        with self._transaction() as connection:
            if batch:
                batch_log_insert = connection.prepareStatement(
                    f"INSERT INTO {self._ledger} VALUES (?, ?)"
                )
                batch_log_insert.setString(1, batch.writer)
                batch_log_insert.setLong(2, batch.number)
                batch_log_insert.executeUpdate()
            inserted_count = connection.createStatement().executeLargeUpdate(
                f"INSERT INTO {self._table} ({columns}) SELECT {columns} FROM {staging_table}"
            )
            if inserted_count != expected_count:
                raise StagingError(
                    f"staged {inserted_count} rows instead of {expected_count}"
                )

    def _prepare(self) -> None:
        """Create the target and batch log tables if they do not exist."""
        if self._prepared:
            return
        self._write(create_empty_df(self.spark, self.schema), self._table, "ignore")
        try:
            self._execute(f"SELECT 1 FROM {self._ledger} WHERE 1 = 0")
        except Py4JJavaError:
            self._execute(
                f"CREATE TABLE {self._ledger} (writer_id VARCHAR(64) NOT NULL, "
                "batch_number BIGINT NOT NULL, PRIMARY KEY (writer_id, batch_number))"
            )
        self._prepared = True

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        options = {**WRITE_DEFAULTS, **self._database.options}
        df.write.jdbc(self._database.url, table, mode, options)

    def _execute(self, statement: str) -> None:
        with self._transaction() as connection:
            connection.createStatement().execute(statement)

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._database.options.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(
            self._database.url, properties
        )
        connection.setAutoCommit(False)
        try:
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


class PlainDatabaseTable(DatabaseTable):
    """An insert-only sink for an existing table, for accounts without permission to create tables.

    Batches are not tracked, so writes are at-least-once: a crash or a lost executor can produce
    duplicate rows.
    """

    def last_batch(self, writer_id: str) -> int | None:
        return None

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        self._write(conform_to_schema(df, self.schema), self._table, "append")

    def _prepare(self) -> None:
        """Do nothing; the target table must already exist."""
