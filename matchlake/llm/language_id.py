"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit of the code has a binary classifier over hashed byte
n-grams. A text's margins are compared with every codeword by loss-weighted decoding (Escalera et
al., 2010): each bit is weighted by its classifier's accuracy on that language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit

from matchlake.functions.columns import ColumnOrName
from matchlake.llm.arrays import Words, counts_to_group_indices, unpack_binary
from matchlake.llm.corpus import hash_fraction, select_texts, sanitize_text
from matchlake.llm.tasks import map_values, sum_over_tasks
from matchlake.workspace import materialize

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 5_000
MIN_SCORE = 0.7

_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)
# Up to this many languages, use an exhaustive code with one bit per binary split.
_MAX_EXHAUSTIVE_LANGUAGES = 5
# Smoothing weight of the n-gram distribution pooled across all languages.
_POOLED_SHARE = 0.02
# Exponent that controls how quickly a language's score decreases with its loss.
_SHARPNESS = 4


@dataclass(frozen=True)
class LanguageIdModel:
    """A language-by-bit sign matrix ``code``, n-gram ``weights`` and decoding weights ``trust``."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean n-gram weight per bit, about 1 or -1 for a known language."""
        words = Words.of_letters(texts)
        word_ids, buckets = _ngrams(words.distinct)
        ngram_counts = np.maximum(words.sums(np.bincount(word_ids)), 1)
        sums = [
            words.sums(np.bincount(word_ids, weights[buckets]))
            for weights in self.weights
        ]
        return (
            np.reshape(sums, (len(self.weights), len(texts))).T / ngram_counts[:, None]
        )

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted exponential loss of each row of ``margins`` against each codeword."""
        pos_weights = self.trust * (self.code > 0)
        neg_weights = self.trust * (self.code < 0)
        return np.exp(-margins) @ pos_weights.T + np.exp(margins) @ neg_weights.T


def fit_language_id_model(
    docs: DataFrame, examples_per_language: int = EXAMPLES_PER_LANGUAGE
) -> LanguageIdModel:
    """Fit a model on the ``text`` and ``lang`` columns of ``docs``.

    Languages with more than ``examples_per_language`` rows are downsampled to about that many by
    text hash. N-grams are counted on the executors, and only the totals are collected. Rows with a
    null language or no letters are dropped, and texts are deduplicated within each language.
    """
    labelled = select_texts(docs, lang=col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    sizes = labelled.groupBy("lang").count().collect()
    fractions = [
        lit(x) for lang, size in sizes for x in (lang, examples_per_language / size)
    ]
    is_sampled = (
        hash_fraction()
        < create_map(*fractions).cast("map<string, double>")[col("lang")]
    )
    sample = labelled.filter(is_sampled & col("text").rlike(r"\p{L}")).select(
        "lang", "text"
    )
    sample = materialize(sample.distinct())
    languages = sorted(lang for (lang,) in sample.select("lang").distinct().collect())
    code = build_codewords(len(languages))

    count_fn = partial(_count_ngrams, languages=languages)
    counts = sum_over_tasks(count_fn, sample, (len(languages), _BUCKETS))
    model = LanguageIdModel(
        languages, code, _fit_bit_classifiers(counts, code), np.ones(code.shape)
    )
    correct = (
        sum_over_tasks(
            partial(_count_correct_predictions, model=model), sample, code.shape
        )
        + 1
    )
    return replace(model, trust=correct / correct.sum(axis=1, keepdims=True))


def detect_language(
    text: ColumnOrName, model: LanguageIdModel, min_score: float = MIN_SCORE
) -> Column:
    """Return a struct of the predicted ``lang``, its ``score`` from 0 to 1, and ``ambiguous``.

    A text is ambiguous if it scores below ``min_score``, for example when it mixes languages. Null
    texts and texts with no letters get ``und`` with score 0, as do all texts if the model has no
    languages. The nearest codeword is chosen, with ties broken by language sort order.
    """
    predict_fn = partial(_predict_languages, model=model, min_score=min_score)
    return_type = "struct<lang: string, score: double, ambiguous: boolean>"
    return map_values(predict_fn, sanitize_text(text), return_type)


def build_codewords(languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language; any two differ in at least half their positions.

    Codewords are rows of a Hadamard matrix, excluding columns that give redundant splits.
    """
    indices = np.arange(languages)
    rows = (1 << indices) >> 1 if languages <= _MAX_EXHAUSTIVE_LANGUAGES else indices
    columns = np.arange(1, 1 << int(rows.max(initial=0)).bit_length())
    return 1 - 2 * (np.bitwise_count(rows[:, None] & columns) % 2).astype(int)


def _ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every byte n-gram in the space-padded ``words``."""
    empty, space = (pa.scalar(text, words.type) for text in ("", " "))
    data, offsets = unpack_binary(
        pc.binary_join_element_wise(empty, words, empty, space)
    )
    byte_to_word = counts_to_group_indices(np.diff(offsets))
    word_ids = []
    buckets = []
    hashes = np.zeros(len(data), np.uint32)
    for shift in range(_MAX_NGRAM_ORDER):
        hashes = (hashes[: len(data[shift:])] + data[shift:]) * _HASH_FACTOR
        in_same_word = byte_to_word[: len(hashes)] == byte_to_word[shift:]
        word_ids.append(byte_to_word[shift:][in_same_word])
        buckets.append(hashes[in_same_word] >> 32 - _BUCKET_BITS)
    return np.concatenate(word_ids), np.concatenate(buckets).astype(np.intp)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> np.ndarray:
    counts = np.zeros((len(languages), _BUCKETS))
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            words = Words.of_letters(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            word_ids, buckets = _ngrams(words.distinct)
            occurrences = np.bincount(words.codes)[word_ids]
            counts[languages.index(lang)] += np.bincount(buckets, occurrences, _BUCKETS)
    return counts


def _fit_bit_classifiers(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Compute each bit's naive Bayes n-gram log-odds between its positive and negative languages.

    The log-odds are shifted and scaled so the closest languages on either side average 1 and -1.
    """
    freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothing = _POOLED_SHARE * (freqs.sum(axis=0) / max(len(freqs), 1) + 1 / _BUCKETS)
    classifiers = np.zeros((code.shape[1], _BUCKETS))
    for bit, signs in enumerate(code.T):
        pos, neg = freqs[signs > 0], freqs[signs < 0]
        log_odds = np.log(pos.sum(axis=0) + smoothing) - np.log(
            neg.sum(axis=0) + smoothing
        )
        min_pos = (pos @ log_odds).min()
        max_neg = (neg @ log_odds).max()
        classifiers[bit] = (log_odds - (min_pos + max_neg) / 2) / max(
            (min_pos - max_neg) / 2, 0.1
        )
    return classifiers


def _count_correct_predictions(
    batches: Iterator[pa.RecordBatch], model: LanguageIdModel
) -> np.ndarray:
    """Count the correctly classified texts per language and bit."""
    correct = np.zeros(model.code.shape)
    for batch in batches:
        lang_ids = pc.index_in(batch["lang"], pa.array(model.languages)).to_numpy()
        np.add.at(
            correct, lang_ids, model.margins(batch["text"]) * model.code[lang_ids] > 0
        )
    return correct


def _predict_languages(
    texts: pa.Array, model: LanguageIdModel, min_score: float
) -> list[tuple]:
    unknown = (UNDETERMINED, 0.0, True)
    if not model.languages:
        return [unknown] * len(texts)
    similarity = np.clip(model.losses(model.margins(texts)), 1e-30, 1e30) ** -_SHARPNESS
    scores = (similarity.max(axis=1) / similarity.sum(axis=1)).round(9).tolist()
    letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
    return [
        (model.languages[lang_id], score, score < min_score) if has_letter else unknown
        for lang_id, score, has_letter in zip(
            similarity.argmax(axis=1), scores, letter_mask
        )
    ]
