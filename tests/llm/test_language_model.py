"""Check unigram counts against plain Python and the log-bilinear model against its definition."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from matchlake.llm.language_model import score_documents
from matchlake.llm.log_bilinear import END, LogBilinear
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_ids, generate_text
from tests.support import assert_rows, tuples

HOLDOUT_PREDICATE = "doc_id % 5 = 1"


def reference_unigram_scores(
    rows: list[tuple], holdout_mask: list[bool]
) -> list[tuple]:
    token_lists = [[*(text or "").encode().lower().split(), None] for _, text in rows]
    counts = Counter(
        token
        for tokens, is_holdout in zip(token_lists, holdout_mask)
        if not is_holdout
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            *(
                doc_id,
                is_holdout,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
            ),
            math.fsum(
                math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
            ),
        )
        for (doc_id, _), tokens, is_holdout in zip(rows, token_lists, holdout_mask)
    ]


def make_random_model(vocab_size: int = 7) -> LogBilinear:
    rng = np.random.default_rng(1)
    shape = LogBilinear.untrained(np.ones(vocab_size), 4).state.shape
    return LogBilinear(rng.dirichlet(np.ones(vocab_size)), rng.normal(0, 0.5, shape))


@pytest.mark.parametrize("common_words", [0, 100_000])
def test_counts_and_base_scores_are_exact(spark, common_words):
    texts = [
        *(generate_text(seed, 300) for seed in range(40)),
        generate_text(0, 60_000, "bb"),
        "x" * 5000,
    ]
    rows = [*with_ids(texts), *EDGE_CASE_ROWS]
    holdout_mask = [
        doc_id is not None and doc_id > 0 and doc_id % 5 == 1 for doc_id, _ in rows
    ]
    scored = score_documents(
        documents(spark, rows), expr(HOLDOUT_PREDICATE), common_words
    ).toArrow()
    assert_rows(
        scored.drop_columns(["score", "perplexity"]),
        reference_unigram_scores(rows, holdout_mask),
    )
    assert all(-math.inf < score < 0 for score in scored["score"].to_pylist())


def test_learns_word_order_without_training_on_holdout(spark):
    rng = random.Random(0)

    def make_ordered_tokens() -> list[str]:
        return [
            f"{prefix}{n}" for n in rng.choices(range(20), k=60) for prefix in "abc"
        ]

    shuffled = " ".join(rng.sample(make_ordered_tokens(), 180))
    texts = [
        shuffled if doc_id % 10 == 6 else " ".join(make_ordered_tokens())
        for doc_id in range(500)
    ]
    scored = score_documents(documents(spark, with_ids(texts)), expr(HOLDOUT_PREDICATE))
    gains = scored.filter("held_out").selectExpr(
        "doc_id % 10", "(score - base_score) / n_tokens"
    )
    assert all(
        gain > 0.8 if bucket == 1 else gain < 0 for bucket, gain in tuples(gains)
    )


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    scored = score_documents(documents(spark, [(1, "a b"), (2, None)]), lit(True))
    oov_log_prob = math.log10(1 / 1025)
    expected = [
        (1, True, 3, 0, 0, 0.0, 3 * oov_log_prob),
        (2, True, 1, 0, 0, 0.0, oov_log_prob),
    ]
    assert_rows(scored.drop("perplexity"), expected, tolerance=1e-6)


@pytest.mark.parametrize("context", [[], [3], [3, 5], [2, END], [6, 6]])
def test_probabilities_sum_to_one_in_every_context(context):
    predictor = make_random_model().predictor()
    log_probs = [
        predictor.log_probabilities(np.array([*context, target]))[-1]
        for target in range(7)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-6)


def test_context_resets_at_document_boundary():
    predictor = make_random_model().predictor()
    second_doc_log_probs = predictor.log_probabilities(
        np.array([4, 5, END, 1, 2, END])
    )[3:]
    assert second_doc_log_probs == pytest.approx(
        predictor.log_probabilities(np.array([1, 2, END]))
    )


def test_noise_contrastive_gradient_matches_finite_differences():
    model = make_random_model()
    rng = np.random.default_rng(2)
    contexts = rng.integers(7, size=(6, 2))
    targets = rng.integers(7, size=6)
    noise = rng.integers(7, size=(2, 5))

    def objective(weights: np.ndarray) -> float:
        inputs, outputs, matrices = model.parts(weights)
        total = 0
        for i, (context, target) in enumerate(zip(contexts, targets)):
            predicted = np.append((inputs[context].ravel() @ matrices)[:-1], 1)
            odds = np.exp(outputs @ predicted) / 5
            total += np.log(odds[target] / (1 + odds[target]))
            total -= np.log1p(odds[noise[i // 3]]).sum()
        return total

    weights = model.state[0]
    perturbations = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    numerical_gradient = [
        (objective(weights + delta) - objective(weights - delta)) / 2e-6
        for delta in perturbations
    ]
    assert model.gradient(contexts, targets, noise).ravel() == pytest.approx(
        numerical_gradient, abs=1e-6
    )
