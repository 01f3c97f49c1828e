"""Tests that chunked BPE encoding matches the reference `tokenizers` library."""

import json
import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchlake.llm.byte_bpe import ByteBpe
from matchlake.llm.queries import TOKENIZER_FILE, load_tokenizer
from matchlake.llm.tokenization import (
    decode_token_ids,
    encode_documents,
    pack_token_ids,
    repair_chunk_boundaries,
)
from matchlake.operators import sizing
from tests.inputs import make_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_ids, generate_text
from tests.support import assert_rows, tuples

# Text fragments whose tokenization depends on the surrounding characters.
EDGE_CASE_FRAGMENTS = [
    *[" ", "  ", "\n", "\n\n", "\t", " ", " ", "　", "\u0085", "\x1c"],
    *["'", "'s", "'ll", "s", "the", "ing", "12", "3", "!", "...", "é", "à", "漢", "😀"],
    *["<|endoftext|>", "<|", "endoftext", "|>"],
]


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return load_tokenizer()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def make_edge_case_text(seed: int, num_fragments: int) -> str:
    return "".join(random.Random(seed).choices(EDGE_CASE_FRAGMENTS, k=num_fragments))


def test_repairs_chunk_boundaries_at_any_offset(bpe, library):
    for seed in range(1500):
        text, rng = make_edge_case_text(seed, 60), random.Random(seed)
        char_offsets = [
            0,
            *sorted(rng.sample(range(1, len(text)), rng.randint(1, 25))),
            len(text),
        ]
        ids = np.concatenate(
            [
                bpe.encode(text[start:end].encode())
                for start, end in pairwise(char_offsets)
            ]
        )
        byte_offsets = [len(text[:offset].encode()) for offset in char_offsets[1:-1]]
        assert (
            repair_chunk_boundaries(text.encode(), ids, byte_offsets, bpe).tolist()
            == library.encode(text).ids
        )


@pytest.mark.parametrize("size", [255, 256, 257, 258, 513, 1_200_000])
def test_encodes_whitespace_runs_of_any_length(bpe, library, size):
    text = "a" + "\n" * size + "b" + "\n" * (size % 1000)
    assert bpe.encode(text.encode()).tolist() == library.encode(text).ids


@pytest.mark.parametrize(("chunk_bytes", "broadcast_limit"), [(8, 0), (1024, 1 << 26)])
def test_document_token_ids_match_reference_tokenizer(
    spark, library, monkeypatch, chunk_bytes, broadcast_limit
):
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    shared_passages = [
        generate_text("shared", 900, "cc"),
        make_edge_case_text(0, 2000),
        "".join(generate_text(1, 900).split()),
    ]
    texts = [
        f"{generate_text(n, n)}{shared_passages[n % 3]}{make_edge_case_text(n, n)}"
        for n in range(12)
    ]
    rows = [
        *with_ids([*texts, "ab" * 20_000, generate_text("long", 20_000, "ee")]),
        *EDGE_CASE_ROWS,
    ]
    result = encode_documents(
        documents(spark, rows), load_tokenizer(), chunk_bytes
    ).toArrow()
    expected = [(doc_id, library.encode(text or "").ids) for doc_id, text in rows]
    assert_rows(result.select(["doc_id", "ids"]), expected)
    reused_bytes = dict(tuples(result.select(["doc_id", "reused_bytes"])))
    assert all(reused_bytes[doc_id] > 1000 for doc_id in range(12))


def test_decoding_matches_reference_tokenizer(spark, bpe, library):
    rng = random.Random(0)
    id_sequences = [
        [],
        [50256, 60_000],
        *(rng.choices(range(400), k=9) for _ in range(50)),
    ]
    df = make_df(spark, "ids array<int>", zip([*id_sequences, None]))
    expected = [
        (library.decode(ids, skip_special_tokens=False), np.array(ids, "<u4").tobytes())
        for ids in [*id_sequences, []]
    ]
    assert_rows(
        df.select(decode_token_ids("ids", bpe), pack_token_ids("ids")), expected
    )


def test_rejects_unsupported_tokenizer_config(library):
    spec = json.loads(library.to_str()) | {"normalizer": {"type": "Lowercase"}}
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_json(json.dumps(spec))
