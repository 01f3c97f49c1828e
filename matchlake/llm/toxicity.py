"""A toxicity classifier trained with weak supervision.

1. Hand-written lexicons and patterns are extended with lexicons induced from labelled documents, so
   any language with a few labels gets voters (labelling functions).
2. The voters are applied to all documents. A generative label model estimates their accuracies and
   correlations from the vote pattern counts.
3. A logistic regression is trained on the provided labels, falling back to the label model's
   posteriors. Its features are the voters, their individual terms, and additional words and stems
   associated with those labels, so it generalizes to abuse that no voter covers. The final score
   comes from this classifier alone.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, log, zeroifnull

from matchlake.functions.columns import ColumnOrName
from matchlake.llm.arrays import (
    Words,
    counts_to_offsets,
    counts_to_group_indices,
    concat_ranges,
    span_hashes,
    split_words,
    unpack_binary,
)
from matchlake.llm.corpus import (
    hash_fraction,
    prepare_for_join,
    select_texts,
    sanitize_text,
)
from matchlake.llm.label_model import LabelModel, fit_label_model
from matchlake.llm.tasks import map_slices, map_values
from matchlake.llm.voters import FIRING_THRESHOLD, Sparse, Voters, expand_to_terms
from matchlake.operators.keyed import sum_per_key
from matchlake.operators.lookup import join_aggregates
from matchlake.workspace import materialize

THRESHOLD = 0.7
MAX_EXAMPLES = 20_000
MAX_INDUCED_TERMS = 2_000

# A term's count in a text is the number of distinct matching words, up to a cap. An induced term
# must occur in at least two toxic texts, have at least half its count in toxic texts, and have a
# G statistic that only about one term in 50,000 would reach by chance.
_MAX_COUNT_PER_TEXT = 10
_MIN_TOXIC_TEXTS = 2
_MIN_PRECISION = 0.5
_MIN_EVIDENCE = 18.0

_MAX_VOTERS = 24
_SIGNATURE_WORDS = 5
_STEPS = 400
_LEARNING_RATE = 1.0
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    ``weights`` holds the voter coefficients followed by the term coefficients. ``label_model``
    describes the voters and is not used for scoring.
    """

    voters: Voters
    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = _build_feature_matrix(*self.voters.strengths(texts))
        return _predict_probabilities(features, self.weights, self.bias, len(texts))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    voters: Voters | None = None,
    max_examples: int = MAX_EXAMPLES,
    max_induced_terms: int = MAX_INDUCED_TERMS,
) -> ToxicityModel:
    """Fit a model on ``docs``. ``labels`` (doc_id, toxic: 0 or 1) may be partial or empty.

    The label model uses the votes of all documents. The induced lexicons and the classifier are
    each fitted on at most about ``max_examples`` texts, sampled by a hash of the text.

    A null label or id means unlabelled, and conflicting labels resolve to toxic. Null text is
    treated as empty. Duplicate texts count as one example. A model fitted on no documents scores
    every text 0.1.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("label")
    )
    doc_labels = prepare_for_join(doc_labels.dropna())
    texts = select_texts(docs).withColumn("lot", hash_fraction())

    voters = voters or Voters()
    labelled = join_aggregates(
        texts.filter(col("lot") * doc_labels.count() < max_examples),
        doc_labels,
        ["doc_id"],
    )
    voters = replace(
        voters,
        lexicons={**voters.lexicons, **_induce_lexicons(labelled, max_induced_terms)},
    )
    if len(voters.names) > _MAX_VOTERS:
        raise ValueError(
            f"the patterns of over {_MAX_VOTERS} voters are too many to collect"
        )

    bits = 1 << np.arange(len(voters.names))
    pattern = map_values(
        lambda batch: voters.votes(batch) @ bits, "text", "long"
    ).alias("pattern")
    votes = join_aggregates(
        texts.select("doc_id", pattern), doc_labels, ["doc_id"], "left"
    )
    pattern_counts = (
        votes.groupBy("pattern", col("label").cast("double")).count().toArrow()
    )
    patterns, observed_labels, counts = (
        column.to_numpy() for column in pattern_counts.columns
    )
    label_model = fit_label_model(
        np.sign(patterns[:, None] & bits), counts, observed_labels
    )

    sample = texts.filter(col("lot") * int(counts.sum()) < max_examples)
    sample = (
        join_aggregates(sample, doc_labels, ["doc_id"], "left")
        .groupBy("text")
        .max("label")
    )
    posterior = map_values(
        lambda batch: label_model.posterior(voters.votes(batch)), "text", "double"
    )
    target = coalesce("max(label)", posterior).alias("target")
    examples = materialize(sample.select("text", target))
    lexicons = _induce_lexicons(
        examples.selectExpr("text", "int(round(target)) AS label"), max_induced_terms
    )
    featurizer = replace(
        voters, more_terms=[term for terms in lexicons.values() for term in terms]
    )
    return ToxicityModel(
        featurizer, label_model, *_fit_classifier(examples, featurizer)
    )


def score_toxicity(text: ColumnOrName, model: ToxicityModel) -> Column:
    """Return the probability that ``text`` as a whole is toxic. Null is scored as empty."""
    return map_values(model.scores, sanitize_text(text), "double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows with a toxicity score below ``threshold``."""
    return docs.filter(score_toxicity("text", model) < threshold)


def _induce_lexicons(labelled: DataFrame, max_terms: int) -> dict[str, list[str]]:
    """Build lexicons of the words, short stems and long stems associated with toxic labels.

    Near-duplicates are deduplicated first, as they would inflate the significance of every word
    they contain.
    """
    with_signatures = labelled.withColumn(
        "signature", map_values(_minhash_signatures, "text", "long")
    )
    examples = materialize(
        with_signatures.groupBy("signature", "label").agg(F.min("text").alias("text"))
    )
    num_toxic, num_texts = examples.agg(F.sum("label"), count("*")).first()
    if not num_toxic or num_toxic == num_texts:
        return {}

    toxic = col("toxic")
    total = col("total")
    base_rate = num_toxic / num_texts
    non_toxic = total - toxic
    g_statistic = 2 * (
        toxic * log(toxic / total / base_rate)
        + zeroifnull(non_toxic * log(non_toxic / total / (1 - base_rate)))
    )
    counts = map_slices(
        _count_terms, examples, "term string, toxic long, total long, texts long"
    )
    terms = (
        sum_per_key(counts, ["term"])
        .filter((col("texts") >= _MIN_TOXIC_TEXTS) & (g_statistic >= _MIN_EVIDENCE))
        .filter(toxic / total >= max(_MIN_PRECISION, base_rate))
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    lexicons = {
        "induced_words": [],
        "induced_short_stems": [],
        "induced_long_stems": [],
    }
    for (term,) in terms.select("term").collect():
        stem_key = (
            "induced_short_stems"
            if len(term) <= len("short*")
            else "induced_long_stems"
        )
        lexicons[stem_key if term.endswith("*") else "induced_words"].append(term)
    return lexicons


def _minhash_signatures(texts: pa.Array) -> np.ndarray:
    """Return the MinHash of each text's word shingles, which near-duplicates are likely to share."""
    words, counts = split_words(texts)
    data, bounds = unpack_binary(words)
    num_shingles = np.maximum(counts - _SIGNATURE_WORDS + 1, 1)
    starts = concat_ranges(counts_to_offsets(counts)[:-1], num_shingles)
    text_indices = counts_to_group_indices(num_shingles)
    ends = starts + np.minimum(counts, _SIGNATURE_WORDS)[text_indices]
    hashes = span_hashes(data, bounds[starts], bounds[ends]).view(np.int64)
    return np.minimum.reduceat(hashes, counts_to_offsets(num_shingles)[:-1])


def _count_terms(batch: pa.RecordBatch) -> dict:
    """Return each term's count in ``toxic`` texts, ``total`` count and number of toxic ``texts``."""
    words = Words.of_letters(batch["text"])
    candidates = expand_to_terms(words.distinct)
    terms = pa.concat_arrays(candidates).dictionary_encode()
    term_lookup = (
        terms.indices.fill_null(-1)
        .to_numpy()
        .reshape(len(candidates), -1)
        .astype(np.int64)
    )
    word_text_keys, _ = np.unique(
        words.codes * len(batch) + words.owners, return_counts=True
    )
    term_text_keys = term_lookup[:, word_text_keys // len(batch)] * len(
        batch
    ) + word_text_keys % len(batch)
    term_text_keys, counts = np.unique(
        term_text_keys[term_text_keys >= 0], return_counts=True
    )
    term_ids = term_text_keys // len(batch)
    is_toxic = batch["label"].to_numpy()[term_text_keys % len(batch)]
    counts = np.minimum(counts, _MAX_COUNT_PER_TEXT)
    sums = {"toxic": is_toxic * counts, "total": counts, "texts": is_toxic}
    sums = {
        name: np.bincount(term_ids, values).astype(np.int64)
        for name, values in sums.items()
    }
    return {"term": terms.dictionary, **sums}


def _fit_classifier(examples: DataFrame, voters: Voters) -> tuple[np.ndarray, float]:
    """Fit the classifier on the driver, collecting sparse features and ``target`` but no text."""
    schema = "target double, columns array<int>, values array<double>"
    table = map_slices(
        partial(_extract_features, voters=voters), examples, schema
    ).toArrow()
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    rows = counts_to_group_indices(columns.value_lengths().to_numpy())
    features = Sparse(rows, columns.flatten().to_numpy(), values.flatten().to_numpy())
    return _fit_logistic(
        features, table["target"].to_numpy(), len(voters.names + voters.terms)
    )


def _extract_features(batch: pa.RecordBatch, voters: Voters) -> dict:
    features = _build_feature_matrix(*voters.strengths(batch["text"]))
    order = np.argsort(features.rows, kind="stable")
    offsets = counts_to_offsets(np.bincount(features.rows, minlength=len(batch)))
    return {
        "target": batch["target"],
        "columns": pa.ListArray.from_arrays(offsets, features.columns[order]),
        "values": pa.ListArray.from_arrays(offsets, features.values[order]),
    }


def _build_feature_matrix(
    voter_strengths: np.ndarray, term_strengths: Sparse
) -> Sparse:
    """Concatenate voter and term strengths column-wise into a sparse feature matrix.

    Values are rescaled to rise steeply near the firing threshold and saturate at 1.
    """
    rows, columns = np.nonzero(voter_strengths)
    squared_strengths = (
        np.append(voter_strengths[rows, columns], term_strengths.values) ** 2
    )
    return Sparse(
        np.append(rows, term_strengths.rows),
        np.append(columns, term_strengths.columns + voter_strengths.shape[1]),
        squared_strengths / (squared_strengths + FIRING_THRESHOLD**2),
    )


def _predict_probabilities(
    features: Sparse, weights: np.ndarray, bias: float, num_rows: int
) -> np.ndarray:
    logits = (
        np.bincount(
            features.rows, features.values * weights[features.columns], num_rows
        )
        + bias
    )
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic(
    features: Sparse, targets: np.ndarray, num_features: int
) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression with non-negative weights to soft ``targets`` using AdaGrad."""
    base_rate = (targets.sum() + 0.1) / (len(targets) + 1)
    weights = np.append(np.zeros(num_features), np.log(base_rate / (1 - base_rate)))
    squared_gradient_sum = np.full(num_features + 1, 1e-9)
    for _ in range(_STEPS):
        errors = (
            _predict_probabilities(features, weights, weights[-1], len(targets))
            - targets
        )
        loss_gradient = np.bincount(
            features.columns, features.values * errors[features.rows], num_features
        )
        gradient = np.append(loss_gradient + _L2_PENALTY * weights[:-1], errors.sum())
        squared_gradient_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights[:-1], float(weights[-1])
