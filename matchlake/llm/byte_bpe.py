"""A byte-level BPE tokenizer, loaded from a tokenizer file and backed by tiktoken."""

import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken

from matchlake.llm.arrays import pack_binary, unpack_binary

# Byte-level pre-tokenization regex. Grouping the lookahead-free alternatives lets them run as one
# automaton. Matching whitespace in blocks first keeps very long runs off the backtracking stack.
WORD_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?:\s{256})*\s+(?!\S)|\s+"

# Bytes that map to themselves in a byte-level vocabulary; the rest are remapped from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class ByteBpe:
    """A BPE vocabulary of regular and special tokens. Regular token ids follow merge order."""

    ranks: dict[bytes, int]
    special: dict[str, int]

    @classmethod
    def from_json(cls, text: str) -> "ByteBpe":
        """Parse the contents of a ``tokenizer.json``, rejecting configs that encode differently."""
        config = json.loads(text)
        if not _is_plain_byte_level(config):
            raise ValueError(
                "only a plain byte-level BPE, numbered in merge order, is supported"
            )
        non_printable = sorted(set(range(256)) - set(_PRINTABLE))
        byte_decoder = {256 + index: byte for index, byte in enumerate(non_printable)}
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        return cls(ranks, special_tokens)

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 ``text`` as token ids. Special token strings map to their special ids."""
        return self._merger.encode_to_numpy(text.decode(), allowed_special="all")

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each id list, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.tokens) - 1
        indices = np.where(flat_ids < 0, unknown_id, np.minimum(flat_ids, unknown_id))
        data, byte_offsets = unpack_binary(self.tokens.take(indices))
        list_offsets = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
        return [
            text.decode(errors="replace")
            for text in pack_binary(data, byte_offsets[list_offsets]).to_pylist()
        ]

    @cached_property
    def tokens(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing empty entry for out-of-vocabulary ids."""
        by_id = {rank: token for token, rank in self.ranks.items()}
        by_id |= {rank: token.encode() for token, rank in self.special.items()}
        return pa.array(
            [by_id.get(rank, b"") for rank in range(max(by_id) + 2)], pa.large_binary()
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(unpack_binary(self.tokens)[1])

    @cached_property
    def id_type(self) -> np.dtype:
        """The smallest dtype that can represent every token id."""
        return np.min_scalar_type(len(self.tokens))

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bpe",
            pat_str=WORD_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.special,
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        model["type"] != "BPE",
        pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        ),
    ]
    if any(unsupported):
        return False
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merged_ids = [model["vocab"]["".join(pair)] for pair in pairs]
    return merged_ids == sorted(set(merged_ids))
