"""BPE encoding and decoding. Passages shared across documents are encoded only once.

Content-defined chunking with a rolling hash splits a duplicated passage into the same chunks
regardless of its position. Grouping by digest finds the shared chunks, and each is encoded from a
single occurrence. Documents are then assembled from those token ids and their remaining text.
Chunk boundaries can fall inside words, so the text around each boundary is re-encoded until the
tokens align on both sides.
"""

from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct, substr

from matchlake.functions.columns import ColumnOrName, alias_columns
from matchlake.llm.arrays import (
    as_bytes,
    counts_to_offsets,
    pack_binary,
    mix64,
    unpack_binary,
)
from matchlake.llm.bloom import split_by_bloom_filter
from matchlake.llm.byte_bpe import ByteBpe
from matchlake.llm.corpus import row_key, select_texts
from matchlake.llm.tasks import map_slices, map_values
from matchlake.operators.lookup import join_aggregates, null_safe_semi_join
from matchlake.operators.sizing import broadcast_if_small
from matchlake.workspace import materialize

CHUNK_BYTES = 1024

_HASH_WINDOW = 16
_INITIAL_MARGIN = 16
_GEAR = mix64(np.arange(256)).astype(np.uint32)

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
# False for every byte that can end a UTF-8 whitespace character.
_ENDS_NON_WHITESPACE = np.ones(256, bool)
_ENDS_NON_WHITESPACE[
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
] = False


def encode_documents(
    docs: DataFrame, bpe: ByteBpe, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Tokenize ``docs``, returning ``doc_id``, token ``ids`` and ``reused_bytes`` per input row.

    The token ids are identical to those from encoding each text whole. ``chunk_bytes`` is the
    approximate mean chunk size and affects only performance. Null and empty texts produce no
    tokens. Duplicate rows share all their chunks and are all returned. Document ids may be null or
    non-unique.
    """
    texts = select_texts(docs, row_key=row_key(docs))
    chunks = materialize(
        map_slices(
            partial(_split_into_chunks, chunk_bytes=chunk_bytes),
            texts,
            "row_key binary, start int, size int, digest binary",
        )
    )
    first_occurrences = materialize(
        chunks.groupBy("digest")
        .agg(
            *alias_columns(
                uses=count("*"), first=F.min(struct("row_key", "start", "size"))
            )
        )
        .filter("uses > 1")
        .select("digest", "first.*")
    )
    shared = broadcast_if_small(first_occurrences)
    source_texts = split_by_bloom_filter(
        texts, "row_key", first_occurrences.select("row_key")
    ).likely
    passage = substr(col("text").cast("binary"), col("start") + 1, "size")
    passages = join_aggregates(source_texts, shared, ["row_key"]).select(
        "digest", passage.alias("text")
    )
    encoded_chunks = map_slices(
        partial(_encode_chunks, bpe=bpe),
        passages.distinct(),
        "digest binary, ids binary",
    )

    reused_chunks = materialize(
        null_safe_semi_join(chunks, shared.select("digest")).distinct()
    )
    chunks_by_row = (
        join_aggregates(reused_chunks, encoded_chunks.hint("merge"), ["digest"])
        .groupBy("row_key")
        .agg(collect_list(struct("start", "size", "ids")).alias("known"))
    )
    # Only texts that may contain a shared chunk are shuffled for the join.
    candidates, other_texts = split_by_bloom_filter(
        texts, "row_key", reused_chunks.select("row_key")
    )
    joined = join_aggregates(
        candidates, chunks_by_row.hint("merge"), ["row_key"], "left"
    ).unionByName(other_texts, allowMissingColumns=True)
    return map_slices(
        partial(_assemble_documents, bpe=bpe),
        joined,
        "doc_id long, ids array<int>, reused_bytes long",
    )


def decode_token_ids(ids: ColumnOrName, bpe: ByteBpe) -> Column:
    """Decode token ``ids`` to text, including special tokens. A null array is treated as empty."""
    return map_values(bpe.decode, ids, "string")


def pack_token_ids(ids: ColumnOrName) -> Column:
    """Serialize token ``ids`` as little-endian uint32. A null array is treated as empty."""

    def pack_batch(arrays: pa.ListArray) -> pa.Array:
        offsets = counts_to_offsets(arrays.value_lengths().fill_null(0).to_numpy())
        return pack_binary(arrays.flatten().to_numpy().astype("<u4"), offsets)

    return map_values(pack_batch, ids, "binary")


def _split_into_chunks(batch: pa.RecordBatch, chunk_bytes: int) -> dict:
    """Split texts at character boundaries where the rolling hash is below a threshold.

    Split points too close to the previous candidate or to the start of the text are skipped.
    """
    data, offsets = unpack_binary(batch["text"])
    rolling_hash, current_width = _GEAR.take(data), 1
    while current_width < _HASH_WINDOW:
        rolling_hash[current_width:] += rolling_hash[:-current_width] << current_width
        current_width *= 2
    bounds = np.flatnonzero(rolling_hash < (1 << 32) // chunk_bytes)
    bounds = bounds[np.diff(bounds, prepend=-chunk_bytes) > chunk_bytes // 8]
    offset_in_text = bounds - offsets[np.searchsorted(offsets, bounds, "right") - 1]
    is_past_warmup = offset_in_text > _HASH_WINDOW + chunk_bytes // 8
    bounds = np.union1d(bounds[is_past_warmup & (data[bounds] & 0xC0 != 0x80)], offsets)
    row_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    return {
        "row_key": batch["row_key"].take(row_indices),
        "start": bounds[:-1] - offsets[row_indices],
        "size": np.diff(bounds),
        "digest": [
            blake2b(data[a:b], digest_size=16).digest()
            for a, b in pairwise(bounds.tolist())
        ],
    }


def _encode_chunks(batch: pa.RecordBatch, bpe: ByteBpe) -> dict:
    ids = [
        bpe.encode(text).astype(bpe.id_type).tobytes()
        for text in as_bytes(batch["text"])
    ]
    return {"digest": batch["digest"], "ids": ids}


def _assemble_documents(batch: pa.RecordBatch, bpe: ByteBpe) -> dict:
    chunks_by_row = [chunks or [] for chunks in batch["known"].to_pylist()]
    ids = [
        _merge_chunks(text, chunks, bpe)
        for text, chunks in zip(as_bytes(batch["text"]), chunks_by_row)
    ]
    offsets = counts_to_offsets(list(map(len, ids)))
    return {
        "doc_id": batch["doc_id"],
        "ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32)),
        "reused_bytes": [
            sum(chunk["size"] for chunk in chunks) for chunks in chunks_by_row
        ],
    }


def _merge_chunks(text: bytes, chunks: list[dict], bpe: ByteBpe) -> np.ndarray:
    """Tokenize ``text`` by reusing the token ids of ``chunks`` and encoding the gaps."""
    if not chunks:
        return bpe.encode(text)
    cached_ids = {
        chunk["start"]: np.frombuffer(chunk["ids"], bpe.id_type) for chunk in chunks
    }
    bounds = sorted(
        {
            0,
            len(text),
            *cached_ids,
            *(chunk["start"] + chunk["size"] for chunk in chunks),
        }
    )
    segments = [
        cached_ids[a] if a in cached_ids else bpe.encode(text[a:b])
        for a, b in pairwise(bounds)
    ]
    return repair_chunk_boundaries(text, np.concatenate(segments), bounds[1:-1], bpe)


def repair_chunk_boundaries(
    text: bytes, ids: np.ndarray, boundaries: list[int], bpe: ByteBpe
) -> np.ndarray:
    """Correct the ``ids`` of separately encoded chunks to match encoding ``text`` whole.

    ``boundaries`` are the byte offsets between chunks, in ascending order. A margin around each is
    re-encoded and doubled until, on both sides, the old and new encodings share a token boundary
    where a word is followed by whitespace. No token spans such a position, so the encodings match
    exactly beyond it. The new ids are spliced in between the two positions.
    """
    data = np.frombuffer(text, np.uint8)
    is_safe_split = np.concatenate(
        [[True], _ENDS_NON_WHITESPACE[data[:-1]] & _IS_SPACE[data[1:]], [True]]
    )
    old_bounds = counts_to_offsets(bpe.lengths[ids])
    is_sync_candidate = np.zeros_like(is_safe_split)
    is_sync_candidate[old_bounds] = is_safe_split[old_bounds]

    segments, cursor = [], 0
    for boundary in boundaries:
        margin = _INITIAL_MARGIN
        while cursor < boundary and not is_safe_split[boundary]:
            start = _character_start(text, max(cursor, boundary - margin))
            new_ids = bpe.encode(
                text[start : _character_start(text, boundary + margin)]
            )
            new_bounds = start + counts_to_offsets(bpe.lengths[new_ids])
            sync_points = new_bounds[is_sync_candidate[new_bounds]]
            right_index = np.searchsorted(sync_points, boundary)
            if 0 < right_index < len(sync_points):
                left = sync_points[right_index - 1]
                right = sync_points[right_index]
                segments.append(
                    ids[slice(*np.searchsorted(old_bounds, [cursor, left]))]
                )
                segments.append(
                    new_ids[slice(*np.searchsorted(new_bounds, [left, right]))]
                )
                cursor = right
            margin *= 2
    return np.concatenate([*segments, ids[np.searchsorted(old_bounds, cursor) :]])


def _character_start(text: bytes, offset: int) -> int:
    while offset < len(text) and text[offset] & 0xC0 == 0x80:
        offset += 1
    return min(offset, len(text))
