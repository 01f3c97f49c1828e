"""JDBC reader for SQL database tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

READ_SPLITS = 32


@dataclass(frozen=True)
class Database:
    """A database at ``url``. ``options`` holds Spark JDBC options, including credentials."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(
        self, spark: SparkSession, table: str, schema: StructType, split_by: str
    ) -> DataFrame:
        """Read ``table`` in parallel by ranges of the integer ``split_by``, cast to ``schema``."""
        column = self.quoted(spark, split_by)
        bounds_query = f"SELECT MIN({column}) AS least_id, MAX({column}) AS greatest_id FROM {table}"
        lower_bound, upper_bound = self._reader(spark).load(query=bounds_query).first()
        rows = self._reader(spark).load(
            dbtable=table,
            partitionColumn=split_by,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=self.options.get("numPartitions", READ_SPLITS),
        )
        return rows.select(
            *[rows[name].cast(schema[name].dataType) for name in schema.names]
        )

    def quoted(self, spark: SparkSession, name: str) -> str:
        """Quote ``name`` as an identifier in this database's dialect."""
        dialects = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(name)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        defaults = {"url": self.url, "preferTimestampNTZ": "true", "fetchsize": "10000"}
        return spark.read.format("jdbc").options(**{**defaults, **self.options})
