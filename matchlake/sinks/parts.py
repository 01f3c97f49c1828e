"""Common partitioning schemes for keyed tables, chosen so that a batch affects few partitions."""

from pyspark.sql import SparkSession

# Match ids increase over time. Set this so that one range holds a few gigabytes at most.
MATCH_RANGE_SETTING = "spark.matchlake.matchIdsPerPart"
MATCH_IDS_PER_PARTITION = 1 << 26


def partition_by_match(spark: SparkSession, column: str = "match_id") -> dict[str, str]:
    """Return a partition spec that groups the match ids in ``column`` into ranges."""
    range_size = int(spark.conf.get(MATCH_RANGE_SETTING, str(MATCH_IDS_PER_PARTITION)))
    return {"match_range": f"{column} DIV {range_size}"}


def partition_by_week(column: str) -> dict[str, str]:
    """Return a partition spec that groups the ``TIMESTAMP_NTZ`` values in ``column`` by week."""
    return {"week": f"unix_date(CAST({column} AS DATE)) DIV 7"}
