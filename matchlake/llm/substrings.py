"""Exact substring deduplication of a corpus, with a count-min sketch as a prefilter.

The first pass adds every sliding window of words to the sketch. A window is keyed by its minimizer,
the shorter n-gram within it that has the lowest hash (Schleimer et al., 2003). Duplicate windows
have equal minimizers at different positions, so the sketch can only overestimate a window's count.
About ten adjacent windows share one entry, which shrinks the sketch to a tenth of the size.

The second pass groups the candidate duplicates by a 128-bit BLAKE2 digest of their words. It emits
only the false positives (windows that occur once), so every other candidate is a duplicate. This
avoids skew: a passage shared by a third of the corpus collapses in map-side aggregation and is
never joined back.
"""

from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from matchlake.functions.columns import alias_columns
from matchlake.llm.arrays import (
    as_bytes,
    counts_to_offsets,
    concat_ranges,
    span_hashes,
    split_words,
    unpack_binary,
)
from matchlake.llm.corpus import row_key, select_texts
from matchlake.llm.count_min import COUNTERS_PER_HASH, find_repeat_candidates
from matchlake.llm.tasks import map_slices
from matchlake.operators.lookup import join_aggregates
from matchlake.workspace import materialize

WINDOW_WORDS = 35

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    counters_per_hash: float = COUNTERS_PER_HASH,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including the first and repeats within one document. Duplicates are detected in the
    input only, not in the text left after removal. ``counters_per_hash`` sizes the sketch and
    affects only performance, never the result.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans as
    zero-based, end-exclusive word indices, and the remaining ``text`` with its original formatting.
    Null text is treated as empty, and texts shorter than a window are unchanged. Identical rows
    count as duplicates of each other. Ids are not used as keys, so they may be null or non-unique.
    """
    texts = select_texts(docs, row_key=row_key(docs))
    runs = map_slices(
        partial(_minimizer_runs, window=window),
        texts,
        "row_key binary, items array<struct<hash: long, first: int, windows: int>>",
    )
    candidates = materialize(
        find_repeat_candidates(materialize(runs), counters_per_hash)
        .groupBy("row_key")
        .agg(sort_array(collect_set(struct("first", "windows"))).alias("runs"))
        .select("row_key", "runs.first", "runs.windows")
        .withColumn("row", monotonically_increasing_id())
    ).hint("merge")
    digests = map_slices(
        partial(_window_digests, window=window),
        join_aggregates(texts, candidates, ["row_key"]),
        "high long, low long, row long, start int",
    )
    false_positives = (
        digests.groupBy("high", "low")
        .agg(
            *alias_columns(
                occurrences=count("*"), row=F.min("row"), start=F.min("start")
            )
        )
        .filter("occurrences = 1")
        .groupBy("row")
        .agg(collect_list("start").alias("alone"))
    )
    # Both joins with the texts are in the same query plan, so Spark reuses a single shuffle.
    checked_candidates = (
        candidates.join(false_positives, "row", "left").drop("row").hint("merge")
    )
    return map_slices(
        partial(_remove_windows, window=window),
        join_aggregates(texts, checked_candidates, ["row_key"], "left"),
        "doc_id long, n_words long, n_removed long, "
        "removed array<struct<start: int, end: int>>, text string",
    )


def _minimizer_runs(batch: pa.RecordBatch, window: int) -> dict:
    """Return each text's runs of consecutive windows that share a minimizer position."""
    words, counts = split_words(batch["text"])
    data, bounds = unpack_binary(words)
    ngram_size = (window + 1) // 2
    hashes = span_hashes(data, bounds[:-ngram_size], bounds[ngram_size:])
    indexed_hashes = hashes & ~_LOW_32_BITS_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    positions = (
        _sliding_minimum(indexed_hashes, window - ngram_size + 1) & _LOW_32_BITS_MASK
    )

    text_starts = counts_to_offsets(counts)
    starts = concat_ranges(text_starts[:-1], np.maximum(counts - window + 1, 0))
    positions = positions[starts].astype(np.int64)
    run_starts = np.flatnonzero(np.diff(positions, prepend=-1))
    offsets = np.searchsorted(starts[run_starts], text_starts)
    fields = {
        "hash": hashes[positions[run_starts]].view(np.int64),
        "first": starts[run_starts] - np.repeat(text_starts[:-1], np.diff(offsets)),
        "windows": np.diff(run_starts, append=len(starts)),
    }
    items = pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())
    return {"row_key": batch["row_key"], "items": items}


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _candidate_starts(batch: pa.RecordBatch, row: int) -> np.ndarray:
    return concat_ranges(
        batch["first"][row].values.to_numpy(), batch["windows"][row].values.to_numpy()
    )


def _word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    in_word = _IS_WORD_BYTE.take(np.frombuffer(text, np.uint8))
    bounds = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return bounds[::2], bounds[1::2]


def _window_digests(batch: pa.RecordBatch, window: int) -> dict:
    starts_by_row = [_candidate_starts(batch, row) for row in range(len(batch))]
    digests = bytearray()
    for text, starts in zip(as_bytes(batch["text"]), starts_by_row):
        normalized = b" ".join(text.split())
        word_starts, word_ends = _word_bounds(normalized)
        for start, end in zip(
            word_starts[starts].tolist(), word_ends[starts + window - 1].tolist()
        ):
            digests += blake2b(normalized[start:end], digest_size=16).digest()
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    row_ids = np.repeat(batch["row"].to_numpy(), list(map(len, starts_by_row)))
    return {
        "high": high,
        "low": low,
        "row": row_ids,
        "start": np.concatenate(starts_by_row),
    }


def _remove_windows(batch: pa.RecordBatch, window: int) -> dict:
    texts = as_bytes(batch["text"])
    removed_spans = [[] for _ in texts]
    for row in np.flatnonzero(batch["first"].is_valid()):
        false_positives = batch["alone"][row].values or []
        duplicates = np.setdiff1d(
            _candidate_starts(batch, row), false_positives, assume_unique=True
        )
        if len(duplicates):
            removed_spans[row] = _covered_spans(duplicates, window)
            texts[row] = _remove_word_spans(texts[row], removed_spans[row])
    return {
        "doc_id": batch["doc_id"],
        "n_words": split_words(batch["text"])[1],
        "n_removed": [
            sum(end - start for start, end in spans) for spans in removed_spans
        ],
        "removed": removed_spans,
        "text": texts,
    }


def _covered_spans(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into word spans. ``starts`` must be ascending."""
    has_gap = np.diff(starts) > window
    first_starts = starts[np.append(True, has_gap)]
    last_starts = starts[np.append(has_gap, True)]
    return list(zip(first_starts.tolist(), (last_starts + window).tolist()))


def _remove_word_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the words in ``spans``, and their trailing whitespace, from ``text``."""
    word_starts = np.append(_word_bounds(text)[0], len(text))
    bounds = [0, *word_starts[np.ravel(spans)], len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
