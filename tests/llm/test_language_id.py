"""Tests for language identification with error-correcting output codes, on synthetic languages."""

from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from matchlake.llm.language_id import (
    LanguageIdModel,
    build_codewords,
    fit_language_id_model,
    detect_language,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    with_ids,
    generate_text,
)


def make_training_rows(languages: list[str]) -> list[tuple]:
    return [
        (n, generate_text(n, 80, lang), lang) for n in range(40) for lang in languages
    ]


def collect_languages(
    spark, texts: list[str | None], model: LanguageIdModel
) -> list[tuple]:
    predictions = documents(spark, with_ids(texts)).select(
        "doc_id", detect_language("text", model)
    )
    return [tuple(language) for _, language in sorted(predictions.collect())]


@pytest.fixture(scope="module")
def model(spark) -> LanguageIdModel:
    unusable_rows = [(1, "123", "digits"), (2, None, "nothing"), *EDGE_CASE_ROWS]
    docs = documents(spark, [*make_training_rows(SYLLABLES), *unusable_rows])
    return fit_language_id_model(docs, examples_per_language=25)


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 17, 100])
def test_codewords_meet_min_hamming_distance_with_no_redundant_bits(languages):
    code = build_codewords(languages)
    assert all(2 * (a != b).sum() >= code.shape[1] for a, b in combinations(code, 2))
    assert (
        len({tuple(bit * bit[0]) for bit in code.T} - {(1,) * languages})
        == code.shape[1]
    )


def test_detects_language_of_unseen_texts_regardless_of_length_and_case(spark, model):
    cases = [
        (generate_text(-size, size, lang), lang)
        for lang in SYLLABLES
        for size in (8, 50, 30_000)
    ]
    cases += [(generate_text("upper", 50, lang).upper(), lang) for lang in SYLLABLES]
    predictions = collect_languages(spark, [text for text, _ in cases], model)
    assert model.languages == list(SYLLABLES)
    assert [(lang, ambiguous) for lang, _, ambiguous in predictions] == [
        (lang, False) for _, lang in cases
    ]


def test_detects_dominant_language_and_flags_even_mix_as_ambiguous(spark, model):
    skewed_text = f"{generate_text(0, 2000, 'aa')} {generate_text(0, 20_000, 'dd')}"
    balanced_text = f"{generate_text(0, 500, 'aa')} {generate_text(0, 450, 'dd')}"
    (lang, _, ambiguous), (mixed_lang, _, mixed_ambiguous) = collect_languages(
        spark, [skewed_text, balanced_text], model
    )
    assert (lang, ambiguous, mixed_ambiguous) == ("dd", False, True)
    assert mixed_lang in ("aa", "dd")


def test_texts_without_letters_are_undetermined(spark, model):
    assert set(collect_languages(spark, [None, "", " \n", "12 + 3 € 😀"], model)) == {
        ("und", 0.0, True)
    }


def test_corrects_single_bit_errors(model):
    for bit in range(model.code.shape[1]):
        margins = model.code * np.where(np.arange(model.code.shape[1]) == bit, -1, 1)
        assert model.losses(margins).argmin(axis=1).tolist() == list(
            range(len(model.code))
        )


def test_decoding_weights_bits_by_reliability():
    uniform_model = LanguageIdModel(
        ["x", "y"], np.array([[1, 1], [-1, -1]]), None, np.full((2, 2), 0.5)
    )
    weighted_model = replace(uniform_model, trust=np.array([[0.9, 0.1]] * 2))
    margins = np.array([[1, -1.5]])
    assert (
        uniform_model.losses(margins).argmin(),
        weighted_model.losses(margins).argmin(),
    ) == (1, 0)


@pytest.mark.parametrize(
    ("known", "result"), [([], ("und", 0, True)), (["bb"], ("bb", 1, False))]
)
def test_handles_fewer_than_two_languages(spark, known, result):
    model = fit_language_id_model(documents(spark, make_training_rows(known)))
    assert collect_languages(spark, ["any text"], model) == [result]
