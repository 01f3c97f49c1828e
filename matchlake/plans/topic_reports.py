"""Batch reports on the CDC topic: after images, column updates and capture lag."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    try_multiply,
    try_subtract,
)

from matchlake.functions.columns import (
    all_not_null,
    is_distinct_from,
    floor_to,
    alias_columns,
    value_or_null,
    quotient,
)
from matchlake.functions.time import HOUR, epoch_micros, utc_timestamp_of_millis
from matchlake.operators.reshape import zip_explode
from matchlake.schemas import SOURCE_ROW
from matchlake.sources.changes import (
    INSERT,
    LOG_POSITION,
    UPDATE,
    deduplicate_by_log_position,
    image_columns,
    op_is,
    parse_changes,
)
from matchlake.sources.tables import read_table


def after_image_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message's after image into columns, which are null if it has none."""
    changes = parse_changes(read_table(spark, data_dir, "change_messages"), "after")
    return changes.selectExpr("msg_offset", *image_columns("after"))


def updated_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each source column, the updates that changed, cleared or filled it."""
    messages = read_table(spark, data_dir, "change_messages")
    updates = deduplicate_by_log_position(
        parse_changes(messages, "op", "before", "after", *LOG_POSITION)
        .filter(op_is(UPDATE) & all_not_null("before", "after"))
        .select(*LOG_POSITION, "msg_offset", "before", "after")
    )
    column_names = lit(SOURCE_ROW.names)
    value_arrays = {"old": array("before.*"), "new": array("after.*")}
    cells = zip_explode(
        updates, ["after.match_id"], column_name=column_names, **value_arrays
    )
    all_columns = spark.range(1).select(explode(column_names).alias("column_name"))
    return (
        cells.filter(is_distinct_from("old", "new"))
        .unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_if(is_distinct_from("old", "new")).alias("changed"),
            count_if(isnotnull("old") & isnull("new")).alias("set_to_null"),
            count_if(isnull("old") & isnotnull("new")).alias("filled_in"),
            count_distinct("match_id").alias("matches"),
        )
    )


def capture_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly lag from match end to insert (seconds) and from insert to the topic (ms).

    Percentiles are exact. They are computed from counts per distinct lag, so a high-volume hour
    sorts only its distinct values rather than all its rows. Commit times outside the timestamp
    range are grouped under a null hour.
    """
    messages = read_table(spark, data_dir, "change_messages")
    committed_seconds = _floor_div_1000(col("committed_ms"))
    arrived_ms = _floor_div_1000(epoch_micros("msg_time"))
    commit_hour_ms = try_multiply(floor_to(committed_seconds, HOUR), lit(1000))
    inserts = (
        parse_changes(messages, "op", "after", "committed_ms", *LOG_POSITION)
        .filter(
            op_is(INSERT)
            & all_not_null("committed_ms", "after.start_time", "after.duration")
        )
        .select(
            *LOG_POSITION,
            "msg_offset",
            utc_timestamp_of_millis(commit_hour_ms).alias("commit_hour"),
            (committed_seconds - col("after.start_time") - col("after.duration")).alias(
                "lag"
            ),
            try_subtract(arrived_ms, "committed_ms").alias("delivery_ms"),
        )
    )

    def lag_percentile(percent: int) -> Column:
        return F.min(
            value_or_null(col("at_most") * 100 >= col("total") * percent, "lag")
        )

    hour_window = Window.partitionBy("commit_hour")
    return (
        deduplicate_by_log_position(inserts)
        .groupBy("commit_hour", "lag")
        .agg(*alias_columns(n=count("*"), delivery_ms=F.max("delivery_ms")))
        .withColumn("at_most", F.sum("n").over(hour_window.orderBy("lag")))
        .withColumn("total", F.sum("n").over(hour_window))
        .groupBy("commit_hour")
        .agg(
            F.sum("n").alias("inserts"),
            *alias_columns(
                median_lag=lag_percentile(50),
                p95_lag=lag_percentile(95),
                max_lag=F.max("lag"),
            ),
            F.max("delivery_ms").alias("max_delivery_ms"),
        )
    )


def _floor_div_1000(value: Column) -> Column:
    """Floor-divide by 1000, e.g. to convert milliseconds to seconds."""
    return quotient(value, 1000) - (value % 1000 < 0).cast("int")
