"""Document scoring with a neural language model trained on the corpus itself.

A token's probability is P(symbol | context), from a log-bilinear model, times P(token | symbol),
from exact counts. The most frequent words get dedicated *symbols*; the rest are hashed into shared
symbols by prefix. This keeps the network size fixed, while the vocabulary is a table that grows
with the corpus. In every context, the probabilities of all known tokens plus one unknown word per
shared symbol sum to 1.

Training uses every training token. Documents are split into rounds; in each round, all tasks start
from the same weights and their results are averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from matchlake.functions.columns import bigint, alias_columns
from matchlake.llm.arrays import (
    Words,
    counts_to_offsets,
    counts_to_group_indices,
    pack_binary,
    mix64,
    unpack_binary,
)
from matchlake.llm.corpus import hash_fraction, select_texts
from matchlake.llm.log_bilinear import END, LogBilinear, Predictor
from matchlake.llm.tasks import map_slices, map_values, sum_over_tasks
from matchlake.workspace import materialize

# Count and byte-length limits for the words sent to every task; the rest are looked up by a join.
COMMON_WORDS = 1 << 17
_COMMON_WORD_BYTES = 64
_MAX_RANKED_WORDS = 1 << 21

DEDICATED_SYMBOLS = 1023
SHARED_SYMBOLS = 1024
DIMENSIONS = 16

# (fraction of documents, batch size) for each training round.
ROUNDS = ((0.125, 512), (0.25, 1024), (0.625, 4096))

_SMOOTHING = 0.5
_NUM_SYMBOLS = 1 + SHARED_SYMBOLS + DEDICATED_SYMBOLS


@dataclass(frozen=True)
class Vocabulary:
    """Training vocabulary: a table of each word's ``count``, plus the statistics tasks need."""

    counts: DataFrame
    common: pa.Table
    texts: int
    tokens: int
    distinct: int
    masses: np.ndarray


def score_documents(
    docs: DataFrame, held_out: Column | None = None, common_words: int = COMMON_WORDS
) -> DataFrame:
    """Train on the rows that are not ``held_out``, and score every row.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    the ``base_score`` of a unigram model with add-0.5 smoothing, and the model's ``score`` and
    ``perplexity``. Scores are log10 probabilities. ``common_words`` affects performance only.

    A null text contains only the end token. Duplicate rows are each trained on and scored. IDs do
    not affect scores, and a null ``held_out`` is treated as false. With no training rows, all
    tokens are unknown and equally likely. Ties in word count are broken alphabetically. As with
    any parallel training, ``score`` varies slightly with the input partitioning.
    """
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = select_texts(docs, held_out=is_held_out)
    vocabulary = _count_tokens(
        texts.filter(~col("held_out")), max(common_words, DEDICATED_SYMBOLS)
    )
    encoded = map_slices(
        partial(_encode, common=vocabulary.common),
        texts.withColumn("lot", hash_fraction()),
        "doc_id long, held_out boolean, lot double, n_tokens long, symbols binary, "
        "common_known long, common_logs double, rare array<string>",
    )
    encoded = materialize(encoded.withColumn("row", monotonically_increasing_id()))
    model = _train(encoded.filter(~col("held_out")), vocabulary.masses)

    rare_word_stats = (
        encoded.select("row", explode("rare").alias("word"))
        .join(vocabulary.counts.hint("merge"), "word")
        .groupBy("row")
        .agg(
            *alias_columns(
                rare_known=count("*"), rare_logs=F.sum(log10(col("count") + _SMOOTHING))
            )
        )
    )
    gain_fn = partial(
        _log_likelihood_gain, predictor=model.predictor(), frequencies=model.frequencies
    )
    scored = encoded.withColumn("gain", map_values(gain_fn, "symbols", "double"))

    n_tokens = col("n_tokens")
    n_known_words = col("common_known") + zeroifnull("rare_known")
    log_counts = (
        col("common_logs")
        + zeroifnull("rare_logs")
        + (n_tokens - 1 - n_known_words) * math.log10(_SMOOTHING)
        + math.log10(vocabulary.texts + _SMOOTHING)
    )
    base_mass = vocabulary.tokens + _SMOOTHING * (vocabulary.distinct + 1)
    score = log_counts - n_tokens * math.log10(vocabulary.masses.sum()) + col("gain")
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "held_out",
        *alias_columns(
            n_tokens=n_tokens,
            n_known=n_known_words + int(vocabulary.texts > 0),
            train_tokens=bigint(vocabulary.tokens),
            base_score=log_counts - n_tokens * math.log10(base_mass),
            score=score,
            perplexity=F.pow(10, -score / n_tokens),
        ),
    )


def _count_tokens(train_df: DataFrame, common_words: int) -> Vocabulary:
    """Count tokens exactly, with "" as the end token. ``masses`` are smoothed per-symbol counts."""
    partial_counts = map_slices(
        _count_slice, train_df.select("text"), "word string, shared int, n long"
    )
    counts = materialize(
        partial_counts.groupBy("word", "shared").agg(F.sum("n").alias("count"))
    )
    n_tokens = np.zeros(_NUM_SYMBOLS, np.int64)
    n_words = np.zeros(_NUM_SYMBOLS, np.int64)
    for symbol, *totals in (
        counts.groupBy("shared").agg(F.sum("count"), count("*")).collect()
    ):
        n_tokens[symbol], n_words[symbol] = totals
    # At most _MAX_RANKED_WORDS words can reach this frequency, which bounds the size of the sort.
    is_frequent = col("count") >= int(n_tokens.sum()) / _MAX_RANKED_WORDS
    common = (
        counts.filter(is_frequent & octet_length("word").between(1, _COMMON_WORD_BYTES))
        .orderBy(desc("count"), "word")
        .limit(common_words)
        .toArrow()
    )
    for rank, entry in enumerate(common[:DEDICATED_SYMBOLS].to_pylist()):
        shared_and_dedicated = [entry["shared"], 1 + SHARED_SYMBOLS + rank]
        n_tokens[shared_and_dedicated] += [-entry["count"], entry["count"]]
        n_words[shared_and_dedicated] += [-1, 1]
    n_distinct = int(n_words.sum())
    n_words[END] = 1
    n_words[1 : 1 + SHARED_SYMBOLS] += 1
    masses = np.trim_zeros(n_tokens + _SMOOTHING * n_words, "b")
    return Vocabulary(
        counts, common, int(n_tokens[END]), int(n_tokens.sum()), n_distinct, masses
    )


def _count_slice(batch: pa.RecordBatch) -> dict:
    words = Words.of(pc.ascii_lower(batch["text"]))
    return {
        "word": pa.concat_arrays([words.distinct, pa.array([""], words.distinct.type)]),
        "shared": np.append(_shared_symbols(words.distinct), END),
        "n": np.append(np.bincount(words.codes), len(batch)),
    }


def _shared_symbols(words: pa.Array) -> np.ndarray:
    """Hash each word's first two bytes and any trailing punctuation to a shared symbol."""
    data, offsets = unpack_binary(words)
    starts, ends = offsets[:-1], offsets[1:] - 1
    first, second, last = data.take(
        [starts, np.minimum(starts + 1, ends), ends]
    ).astype(int)
    hash_key = first << 16 | second << 8 | np.where(last < ord("a"), last, 0)
    return 1 + (mix64(hash_key) % SHARED_SYMBOLS).astype(np.int64)


def _encode(batch: pa.RecordBatch, common: pa.Table) -> dict:
    """Encode each text as symbols, sum its common words' log counts, and list its rare words."""
    words = Words.of(pc.ascii_lower(batch["text"]))
    ranks = pc.index_in(words.distinct, common["word"])
    log_counts = (
        pc.log10(pc.add(common["count"].take(ranks), _SMOOTHING))
        .fill_null(0)
        .to_numpy()
    )
    ranks = ranks.fill_null(-1).to_numpy()
    is_dedicated = (ranks >= 0) & (ranks < DEDICATED_SYMBOLS)
    symbols = np.where(
        is_dedicated, 1 + SHARED_SYMBOLS + ranks, _shared_symbols(words.distinct)
    )
    sequence = np.insert(
        symbols.astype("<u2")[words.codes], np.cumsum(words.counts), END
    )
    n_common = words.sums(ranks >= 0).astype(np.int64)
    rare_words = words.distinct.take(words.codes[ranks[words.codes] < 0])
    return {name: batch[name] for name in ("doc_id", "held_out", "lot")} | {
        "n_tokens": words.counts + 1,
        "symbols": pack_binary(sequence, counts_to_offsets(words.counts + 1)),
        "common_known": n_common,
        "common_logs": words.sums(log_counts),
        "rare": pa.ListArray.from_arrays(
            counts_to_offsets(words.counts - n_common), rare_words
        ),
    }


def _train(encoded: DataFrame, masses: np.ndarray) -> LogBilinear:
    model = LogBilinear.untrained(masses / masses.sum(), DIMENSIONS)
    offset = 0.0
    for fraction, batch_size in ROUNDS:
        texts = encoded.filter(
            (col("lot") >= offset) & (col("lot") < offset + fraction)
        )
        train_fn = partial(_train_partition, start=model, batch_size=batch_size)
        total = sum_over_tasks(
            train_fn, texts.select("symbols"), model.state.size + 1, "symbols"
        )
        if total[-1]:
            mean_state = (
                (total[:-1] / total[-1]).astype(np.float32).reshape(model.state.shape)
            )
            model = LogBilinear(model.frequencies, mean_state)
        offset += fraction
    return model


def _train_partition(
    batches: Iterator[pa.RecordBatch], start: LogBilinear, batch_size: int
) -> np.ndarray:
    """Train on one partition and return its state weighted by token count, then the count."""
    model = LogBilinear(start.frequencies, start.state.copy())
    n_tokens = 0
    rng = np.random.default_rng([batch_size, TaskContext.get().partitionId()])
    for batch in batches:
        symbols = unpack_binary(batch["symbols"])[0].view("<u2")
        model.learn(symbols, batch_size, rng)
        n_tokens += len(symbols)
    return np.append(model.state, 1.0) * n_tokens


def _log_likelihood_gain(
    encoded: pa.Array, predictor: Predictor, frequencies: np.ndarray
) -> np.ndarray:
    """Return each text's log10 likelihood ratio of the model to the unigram symbol frequencies."""
    data, offsets = unpack_binary(encoded)
    symbols = data.view("<u2")
    gains = predictor.log_probabilities(symbols) - np.log(frequencies)[symbols]
    return np.bincount(
        counts_to_group_indices(np.diff(offsets) // 2), gains, len(encoded)
    ) / np.log(10)
