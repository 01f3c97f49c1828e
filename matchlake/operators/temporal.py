"""Temporal joins and interval merges that avoid a per-key cross product.

Times are integers in a unit of the caller's choice. Rows are pre-aggregated by key and time, then
partitioned into time blocks, so even a hot key is spread over many tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lit, struct, when

from matchlake.functions.columns import (
    all_not_null,
    explode_rows,
    floor_to,
    alias_columns,
)
from matchlake.operators.lookup import join_aggregates

Aggregate = Callable[[str], Column]

_SLICES_PER_SPAN = 4096


def asof_join_forward(
    probes: DataFrame, events: DataFrame, key: str, time: str, block_width: int
) -> DataFrame:
    """Join each probe row to the first event with the same key at or after its time.

    Adds the event's remaining columns, or nulls if no event matches. These columns also break ties
    on time, in ascending order. ``probes`` is read twice, so it should be cheap to scan.
    """
    payload_cols = [name for name in events.columns if name not in (key, time)]
    event_structs = events.filter(all_not_null(key, time)).select(
        key, time, struct(time, *payload_cols).alias("_event")
    )
    timeline = (
        probes.select(key, time)
        .unionByName(event_structs, allowMissingColumns=True)
        .groupBy(key, time)
        .agg(F.min("_event").alias("_event"))
        .withColumn("_block", floor_to(time, block_width))
    )
    block_window = Window.partitionBy(key, "_block").orderBy(desc(time))
    later_blocks_window = _preceding(Window.partitionBy(key).orderBy(desc("_block")))
    next_in_block = timeline.withColumn("_within", F.min("_event").over(block_window))
    next_after_block = (
        timeline.groupBy(key, "_block")
        .agg(F.min("_event").alias("_first"))
        .select(
            key, "_block", F.min("_first").over(later_blocks_window).alias("_beyond")
        )
    )
    event_cols = [
        coalesce("_within", "_beyond")[name].alias(name) for name in payload_cols
    ]
    matched = next_in_block.join(next_after_block, [key, "_block"]).select(
        key, time, *event_cols
    )
    return join_aggregates(probes, matched, [key, time], "left")


def aggregate_forward_window(
    probes: DataFrame,
    events: DataFrame,
    /,
    key: str,
    time: str,
    span: int,
    **aggs: Aggregate,
) -> DataFrame:
    """For each probe row, aggregate the events with the same key in ``[time, time + span]``.

    Both bounds are inclusive. ``aggs`` maps event columns to ``F.sum``, ``F.min`` or ``F.max``;
    the results are null if no event matches. With blocks of width ``span``, every interval is the
    tail of one block plus the head of the next, so running aggregates compute both in linear time.
    They run within small slices of a block and then across slices, so even a burst of events on
    one key is split over multiple tasks.
    """
    time_col = col(time)
    block = floor_to(time, span)
    shift = when(col("_is_probe"), span).otherwise(0)
    interval_halves = explode_rows(
        {"_half": lit("tail"), "_block": block, "_reach": -time_col},
        {"_half": lit("head"), "_block": block + shift, "_reach": time_col + shift},
    )
    probe_keys = probes.select(key, time, lit(True).alias("_is_probe"))
    valid_events = events.filter(all_not_null(key, time)).select(key, time, *aggs)
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in aggs.items()]
    half_key = [key, "_block", "_half"]
    timeline = (
        probe_keys.unionByName(valid_events, allowMissingColumns=True)
        .groupBy(key, time, "_is_probe")
        .agg(*agg_exprs)
        .select("*", interval_halves)
        .withColumn("_slice", floor_to("_reach", span // _SLICES_PER_SPAN + 1))
    )

    def accumulate(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {name: agg_fn(name).over(window) for name, agg_fn in aggs.items()}
        )

    within_slice = accumulate(
        timeline, Window.partitionBy(*half_key, "_slice").orderBy("_reach")
    )
    within_slice = within_slice.filter("_is_probe")
    slices = timeline.groupBy(*half_key, "_slice").agg(*agg_exprs)
    prior_slices = accumulate(
        slices, _preceding(Window.partitionBy(*half_key).orderBy("_slice"))
    )
    partial_aggs = within_slice.unionByName(
        join_aggregates(within_slice.drop(*aggs), prior_slices, [*half_key, "_slice"])
    )
    final_aggs = partial_aggs.groupBy(key, time).agg(*agg_exprs)
    return join_aggregates(probes, final_aggs, [key, time])


def merge_intervals(
    spans: DataFrame, key: Sequence[str], first: str, last: str, weight: str, gap: int
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart, summing ``weight``.

    Intervals starting in the same bucket of width ``gap`` always merge, so they are pre-aggregated.
    This leaves one row per key and bucket to sort, regardless of the number of input intervals.
    """
    agg_exprs = alias_columns(
        **{first: F.min(first), last: F.max(last), weight: F.sum(weight)}
    )
    window = Window.partitionBy(*key).orderBy(first)
    return (
        spans.groupBy(*key, floor_to(first, gap).alias("_stretch"))
        .agg(*agg_exprs)
        .withColumn("_opens", col(first) - F.max(last).over(_preceding(window)) > gap)
        .withColumn("_span", count_if("_opens").over(window))
        .groupBy(*key, "_span")
        .agg(*agg_exprs)
        .drop("_span")
    )


def _preceding(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
