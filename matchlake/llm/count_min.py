"""Find candidate duplicate hashes with a count-min sketch (Cormode and Muthukrishnan, 2005).

The sketch width scales with the input to avoid saturation, and the sketch is distributed so it need
not fit on one machine. It is stored as a table of pages; each hash maps to one page and to one
counter in each row of that page. Partitions emit only their non-zero counters, and each shard of
pages is merged independently.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    getbit,
    inline,
    shiftright,
    shiftrightunsigned,
    size,
    zeroifnull,
)

from matchlake.llm.arrays import pack_binary, unpack_binary
from matchlake.llm.tasks import map_slices
from matchlake.operators.sizing import BROADCAST_LIMIT_BYTES
from matchlake.workspace import materialize

# Three rows with four counters per hash give a false positive rate of about 1%.
DEPTH = 3
COUNTERS_PER_HASH = 4.0

# Counters saturate at this value, since it only matters whether a count exceeds one.
_SATURATED_COUNT = 2
_ROW_BITS = 9
_ROW_WIDTH = 1 << _ROW_BITS
_PAGE_COUNTERS = DEPTH * _ROW_WIDTH
_SHARD_PAGES = 256
_SHARD_COUNTERS = _SHARD_PAGES * _PAGE_COUNTERS


def find_repeat_candidates(
    stored: DataFrame, counters_per_hash: float = COUNTERS_PER_HASH
) -> DataFrame:
    """Explode ``items`` and keep the elements whose ``hash`` has an estimated count above one.

    The result contains the element fields and the remaining input columns. The sketch never
    underestimates, so there are no false negatives at any width. ``stored`` is scanned three times.
    """
    hashes = stored.select(col("items.hash").alias("hashes"))
    num_hashes = hashes.agg(zeroifnull(F.sum(size("hashes")))).first()[0]
    pages = max(1, math.ceil(num_hashes * counters_per_hash / _ROW_WIDTH))
    sketches = map_slices(
        partial(_partition_sketch, pages=pages),
        hashes,
        "shard long, counters binary, counts binary",
        bulk="hashes",
    )
    merged = sketches.groupBy("shard").applyInArrow(
        _merge_sketches, "page long, full array<long>"
    )
    merged = materialize(merged)
    if pages * (_PAGE_COUNTERS // 8 + 64) <= BROADCAST_LIMIT_BYTES:
        merged = broadcast(merged)

    items = stored.select("*", inline("items")).drop("items")
    page_condition = shiftrightunsigned("hash", DEPTH * _ROW_BITS) % pages == col(
        "page"
    )
    return items.join(
        merged,
        reduce(and_, map(_is_saturated, range(DEPTH)), page_condition),
        "left_semi",
    )


def _is_saturated(row: int) -> Column:
    counter_index = (
        shiftrightunsigned("hash", row * _ROW_BITS)
        .bitwiseAND(_ROW_WIDTH - 1)
        .cast("int")
    )
    bitmap_word = get("full", shiftright(counter_index + row * _ROW_WIDTH, 6))
    return getbit(bitmap_word, counter_index % 64) == 1


def _partition_sketch(batch: pa.RecordBatch, pages: int) -> dict:
    """Build a sparse sketch of one partition slice: counter indices and counts for each shard."""
    hashes = batch["hashes"].flatten().to_numpy().view(np.uint64)
    page_starts = (hashes >> DEPTH * _ROW_BITS) % pages * _PAGE_COUNTERS
    indices_by_row = [
        page_starts + row * _ROW_WIDTH + (hashes >> row * _ROW_BITS) % _ROW_WIDTH
        for row in range(DEPTH)
    ]
    indices, counts = np.unique(np.concatenate(indices_by_row), return_counts=True)
    shards, shard_starts = np.unique(indices // _SHARD_COUNTERS, return_index=True)
    offsets = np.append(shard_starts, len(indices))
    return {
        "shard": shards.astype(np.int64),
        "counters": pack_binary((indices % _SHARD_COUNTERS).astype(np.uint32), offsets),
        "counts": pack_binary(
            np.minimum(counts, _SATURATED_COUNT).astype(np.uint8), offsets
        ),
    }


def _merge_sketches(
    key: tuple[pa.Scalar, ...], sketches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a shard's sketches batch by batch and yield a bitmap of saturated counters per page."""
    totals = np.zeros(_SHARD_COUNTERS)
    for batch in sketches:
        indices = unpack_binary(batch["counters"])[0].view(np.uint32)
        counts = unpack_binary(batch["counts"])[0]
        totals += np.bincount(indices, counts, _SHARD_COUNTERS)
    bitmap = np.packbits(totals >= _SATURATED_COUNT, bitorder="little").view("<i8")
    page_ids = key[0].as_py() * _SHARD_PAGES + np.arange(_SHARD_PAGES)
    yield pa.record_batch(
        {"page": page_ids, "full": list(bitmap.reshape(_SHARD_PAGES, -1))}
    )
