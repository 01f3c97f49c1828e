"""Vectorized word splitting and hashing for text batches, avoiding a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB

_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text batch, in order. Word ``i`` is ``distinct[codes[i]]``."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace without normalizing the words."""
        words, counts = split_words(texts)
        encoded = words.dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.intp)
        return cls(encoded.dictionary, codes, counts_to_group_indices(counts), counts)

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Split texts on non-letter characters and lowercase the words."""
        cleaned_texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]", " ")
        data, offsets = unpack_binary(pc.utf8_lower(cleaned_texts))
        return cls.of(
            pack_binary(_LETTERS_ONLY.take(data), offsets).view(pa.large_string())
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the word weights for each text. ``weights`` must be aligned with ``distinct``."""
        return np.bincount(
            self.owners, weights.astype(float)[self.codes], len(self.counts)
        )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), pc.list_value_length(word_lists).fill_null(
        0
    ).to_numpy().astype(np.int64)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their zero-based boundary offsets."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per slice of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to boundary offsets in the flattened array."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_indices(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to the group index of each element in the flattened array."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair in ``starts`` and ``counts``."""
    return np.repeat(starts - counts_to_offsets(counts)[:-1], counts) + np.arange(
        counts.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash values to uint64 with SplitMix64, so every output bit depends on all input bits."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(_MIX_A)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(_MIX_B)
    return mixed ^ (mixed >> 31)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each ``data[start:end]``. Overlapping spans cost no extra."""
    powers = np.cumprod(np.full(len(data) + 1, _GOLDEN, np.uint64))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[:-1], out=prefix_sums[1:])
    inverse_power = np.uint64(pow(_GOLDEN, -len(data), 1 << 64))
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(data) - starts]
        * inverse_power
    )
