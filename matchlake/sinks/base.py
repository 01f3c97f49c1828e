"""Common sink interface for batch and streaming writes."""

from abc import ABC, abstractmethod
from typing import NamedTuple

from pyspark.sql import DataFrame


class Batch(NamedTuple):
    """Idempotency key for a write: the writer ID and its monotonically increasing batch number."""

    writer: str
    number: int


class Sink(ABC):
    """A write target that tracks committed batches."""

    @abstractmethod
    def last_batch(self, writer_id: str) -> int | None:
        """Return the number of the last batch committed by ``writer_id``."""

    @abstractmethod
    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df``, matching columns by name, unless ``batch`` is already committed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all committed rows."""

    def has_taken(self, batch: Batch | None) -> bool:
        last_committed = self.last_batch(batch.writer) if batch else None
        return last_committed is not None and batch.number <= last_committed
