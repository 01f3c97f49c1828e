"""Tests for weak supervision, using simulated labeling functions and synthetic toxic texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from matchlake.llm.label_model import fit_label_model
from matchlake.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from matchlake.llm.voters import Voters
from tests.inputs import make_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_ids, generate_text
from tests.support import assert_rows, tuples

INSULTS = {
    "aa": "idiot moron stupid pathetic trash disgusting".split(),
    "bb": [f"grozz{suffix}" for suffix in "a el ung ich o um ix".split()],
}


def is_toxic(number: int) -> bool:
    return number % 7 == 0


def text_of(number: int) -> str:
    rng = random.Random(number)
    lang = list(INSULTS)[number % 2]
    words = generate_text(number, rng.randint(20, 400), lang).split(" ")
    for _ in range(is_toxic(number) * (3 + len(words) // 50)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS[lang]))
    return " ".join(words)


def make_labels_df(spark, rows: list[tuple]):
    return make_df(spark, "doc_id long, toxic int", rows).selectExpr(
        "*", "1 AS label", "2 AS text"
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [*with_ids(map(text_of, range(900))), *EDGE_CASE_ROWS])
    labels = [(doc_id, int(is_toxic(doc_id))) for doc_id in range(300)]
    edge_case_labels = [(1, 0), (2, None), (None, 1), (9001, 0), (123_456, 1)]
    return fit_toxicity_model(
        docs, make_labels_df(spark, labels + edge_case_labels), max_examples=700
    )


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.2
    rates = np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.5, 0.3], [0.02, 0.02, 0.05, 0.1, 0.3]
    )
    votes = (rng.random(rates.shape) < rates).astype(int)[:, [0, 1, 2, 3, 3, 4]]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        true_labels @ votes / votes.sum(axis=0), abs=0.03
    )
    assert model.correlations[3, 4] > 0.95 > 0.1 > abs(model.correlations[0, 1])
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 1, 1, 0], [1, 1, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def test_labeling_functions_match_whole_words_stems_and_phrases():
    voters = Voters()
    texts = [
        "IDIOTS!",
        "a foolproof clownfish",
        "Just shut up.",
        f"trash {generate_text(0, 5000)}",
        "",
    ]
    positive_votes = voters.votes(pa.array(texts)) == 1
    names = [list(np.array(voters.names)[row]) for row in positive_votes]
    assert names == [["name_calling"], [], ["dismissal"], [], []]


def test_classifies_unseen_texts_including_language_without_lexicon(spark, model):
    unseen_docs = documents(
        spark, [(doc_id, text_of(doc_id)) for doc_id in range(1000, 1400)]
    )
    scores = tuples(unseen_docs.select("doc_id", score_toxicity("text", model)))
    assert [n for n, score in scores if (score >= THRESHOLD) != is_toxic(n)] == []


def test_drops_text_with_toxic_ending_and_keeps_clean_and_edge_case_rows(spark, model):
    toxic_text = f"{generate_text(0, 30_000)} {'stupid trash idiot ' * 50}"
    docs = documents(
        spark, [(9007, toxic_text), (1, generate_text(1, 30_000)), *EDGE_CASE_ROWS]
    )
    assert_rows(
        drop_toxic(docs, model), [row for row in tuples(docs) if row[1] != toxic_text]
    )


def test_default_labeling_functions_filter_toxic_texts_without_labels(spark):
    docs = documents(spark, [(doc_id, text_of(doc_id)) for doc_id in range(0, 1200, 2)])
    clean_docs = drop_toxic(docs, fit_toxicity_model(docs, make_labels_df(spark, [])))
    assert_rows(
        clean_docs.select("doc_id"),
        [(n,) for n in range(0, 1200, 2) if not is_toxic(n)],
    )


def test_classifier_learns_toxic_word_missed_by_labeling_functions(spark):
    def make_text(doc_id: int) -> str:
        return text_of(2 * doc_id) + " zorblat zorblat" * is_toxic(doc_id)

    model = fit_toxicity_model(
        documents(spark, with_ids(map(make_text, range(400)))),
        make_labels_df(spark, []),
    )
    texts = pa.array(
        [generate_text(-1, 60), f"{generate_text(-1, 60)} zorblat zorblat"]
    )
    clean_score, toxic_score = model.scores(texts)
    assert not model.voters.votes(texts).any() and toxic_score > 10 * clean_score


def test_empty_training_set_yields_constant_score(spark):
    model = fit_toxicity_model(documents(spark, []), make_labels_df(spark, []))
    assert model.scores(pa.array(["", "idiot"])) == pytest.approx([0.1, 0.1])
