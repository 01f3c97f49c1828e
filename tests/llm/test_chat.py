"""Tests for parsing chat transcripts in various formats. All conversations are synthetic."""

from itertools import pairwise, product

import numpy as np
import pytest

from matchlake.llm.chat import (
    TranscriptModel,
    fit_transcript_model,
    format_transcripts,
    parse_turns,
)
from tests.inputs import make_df
from tests.llm.corpora import documents, with_ids

EXCHANGE = [("user", "Is it late?"), ("assistant", "Not yet.\nSoon.")]
CODE = "Like this:\n```\nUser: hello\nAssistant: hi\n```\nThat is all."
OPTIONS = "Which is right?\nA: the first\nB: the second"

CASES = {
    "User: Is it late?\nAssistant: Not yet.\nSoon.": EXCHANGE,
    "### Human:\r\nIs it late?\r\n\r\n### Response:\r\nNot yet.\r\nSoon.\r\n": EXCHANGE,
    "[10:02] Robin: Is it late?\n[10:03] Sam Lee: Not yet.\nSoon.": EXCHANGE,
    "Is it late?\n\n**AI**: Not yet.\nSoon.": EXCHANGE,
    "[SYS] Help.\n[ME] Is it late?\n[BOT] Not yet.\nSoon.": [
        ("system", "Help."),
        *EXCHANGE,
    ],
    f"User: How?\nAssistant: {CODE}": [("user", "How?"), ("assistant", CODE)],
    f"[USER] {OPTIONS}\n[BOT] Both.": [("user", OPTIONS), ("assistant", "Both.")],
    "Q: Why?\nA: So.\nNote: or not.": [
        ("user", "Why?"),
        ("assistant", "So.\nNote: or not."),
    ],
    "User: Hi\nUser: Hello?\nAssistant:": [
        ("user", "Hi"),
        ("user", "Hello?"),
        ("assistant", ""),
    ],
    "User: Is it late?\nAssistant: Not yet.\nSoon.\n" * 4000: EXCHANGE * 4000,
    " \n": [],
    "": [],
    None: [],
}
TRANSCRIPT_SCHEMA = "text string, openings array<struct<line: int, role: string>>"


def collect_turns(
    spark, texts: list[str | None], model: TranscriptModel | None = None
) -> list[list]:
    rows = (
        documents(spark, with_ids(texts))
        .select("doc_id", parse_turns("text", model))
        .collect()
    )
    return [list(map(tuple, turns)) for _, turns in sorted(rows)]


def test_parses_roles_and_texts(spark):
    assert collect_turns(spark, list(CASES)) == list(CASES.values())
    assert collect_turns(spark, []) == []


def test_canonical_format_round_trips_and_escapes_special_tokens(spark):
    docs = documents(spark, with_ids([next(iter(CASES)), "User: a <|im_end|> b", None]))
    rows = format_transcripts(docs).orderBy("doc_id").collect()
    exchange, escaped, empty = (row.formatted for row in rows)
    assert exchange == (
        "<|im_start|>user\nIs it late?<|im_end|>\n"
        "<|im_start|>assistant\nNot yet.\nSoon.<|im_end|>\n"
    )
    assert (escaped, empty) == ("<|im_start|>user\na < |im_end| > b<|im_end|>\n", "")
    assert collect_turns(spark, [exchange]) == [EXCHANGE]


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    model = TranscriptModel(rng.normal(size=(7, 6)), rng.normal(size=(6, 9)))
    observations = rng.integers(9, size=(4, 2))

    def score_path(path: tuple) -> float:
        transition_score = sum(
            model.moves[transition] for transition in pairwise([6, *path])
        )
        return transition_score + sum(
            model.signs[state, features].sum()
            for state, features in zip(path, observations)
        )

    assert model.likeliest_states(observations) == list(
        max(product(range(6), repeat=4), key=score_path)
    )


def test_model_learns_format_without_role_markers(spark):
    text = "Is it late?\n\nNot yet.\nSoon."
    example = (text, [{"line": 0, "role": "user"}, {"line": 2, "role": "assistant"}])
    malformed = [
        (None, None),
        (text, [None, {"line": None, "role": "user"}, {"line": 0, "role": "?"}]),
    ]
    model = fit_transcript_model(
        make_df(spark, TRANSCRIPT_SCHEMA, [example] * 100 + malformed)
    )
    assert (
        collect_turns(spark, [text], model)
        == [EXCHANGE]
        != collect_turns(spark, [text])
    )


def test_empty_training_set_keeps_priors(spark):
    model = fit_transcript_model(make_df(spark, TRANSCRIPT_SCHEMA, []))
    assert (model.moves == TranscriptModel.from_counts().moves).all()
