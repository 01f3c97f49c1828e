"""Queries that run the operators on the tables in a data directory, with one row per document."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from matchlake.functions.columns import alias_columns
from matchlake.llm.byte_bpe import ByteBpe
from matchlake.llm.corpus import in_fold, read_corpus
from matchlake.llm.decontamination import flag_contaminated
from matchlake.llm.language_id import fit_language_id_model, detect_language
from matchlake.llm.language_model import score_documents
from matchlake.llm.secret_scan import EXAMPLE, SECRET_RULES, LIVE, find_secrets
from matchlake.llm.simhash import simhash_groups
from matchlake.llm.substrings import remove_repeated_passages
from matchlake.llm.tokenization import (
    decode_token_ids,
    encode_documents,
    pack_token_ids,
)
from matchlake.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)

TOKENIZER_FILE = "byte_bpe_50k.json"

# (held-out fold, number of folds) for each model.
LANGUAGE_MODEL_FOLD = (1, 5)
LANGUAGE_ID_FOLD = (2, 4)
TOXICITY_FOLD = (1, 3)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on four fifths of the corpus."""
    return score_documents(read_corpus(spark, data_dir), in_fold(*LANGUAGE_MODEL_FOLD))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = simhash_groups(read_corpus(spark, data_dir))
    return groups.select("doc_id", fingerprint, "component_id")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded text."""
    bpe = load_tokenizer(tokenizer)
    return encode_documents(read_corpus(spark, data_dir), bpe).select(
        "doc_id",
        *alias_columns(
            n_tokens=size("ids").cast("long"),
            ids_sha256=_sha256(pack_token_ids("ids")),
            decoded_sha256=_sha256(decode_token_ids("ids", bpe)),
        ),
        "reused_bytes",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which ones."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus(spark, data_dir), benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = read_corpus(spark, data_dir)
    is_held_out = in_fold(*LANGUAGE_ID_FOLD)
    prediction = detect_language(
        "text", fit_language_id_model(docs.filter(~is_held_out))
    )
    return docs.select(
        "doc_id", *alias_columns(held_out=is_held_out, found=prediction)
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "found.ambiguous",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on two thirds of the corpus."""
    docs = read_corpus(spark, data_dir)
    score = score_toxicity("text", train_toxicity_model(docs, data_dir))
    scored = docs.select(
        "doc_id", *alias_columns(held_out=in_fold(*TOXICITY_FOLD), score=score)
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count them by kind and verdict.

    For rules marked ``certain``, the span covers the full match, so an assignment's span starts at
    the key name.
    """
    kinds = lit([rule.name for rule in SECRET_RULES])
    certain_kinds = [rule.name for rule in SECRET_RULES if rule.certain]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def to_span(secret: Column) -> Column:
        start = when(secret.kind.isin(certain_kinds), secret.match_start).otherwise(
            secret.start
        )
        rank = array_position(kinds, secret.kind)
        return struct(
            *alias_columns(start=start, rank=rank, end=secret.end, kind=secret.kind)
        )

    def format_spans(secrets: Column) -> Column:
        spans = sort_array(transform(secrets, to_span))
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ],
        _sha256(format_spans(filter_secrets("kind", *certain_kinds))).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        *[
            size(filter_secrets("verdict", v)).cast("long").alias(f"n_{v}")
            for v in (LIVE, EXAMPLE)
        ],
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages from each document and return a digest of the remaining words."""
    single_spaced = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(read_corpus(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", _sha256(single_spaced).alias("kept_sha256")
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the training folds of ``docs``, using the labels in ``data_dir``."""
    labels = read_corpus(docs.sparkSession, data_dir, "labels")
    is_training = ~in_fold(*TOXICITY_FOLD)
    return fit_toxicity_model(docs.filter(is_training), labels.filter(is_training))


def load_tokenizer(path: str | None = None) -> ByteBpe:
    """Load the tokenizer from ``path``, defaulting to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return ByteBpe.from_json(file.read_text(encoding="utf-8"))


def _sha256(value: Column) -> Column:
    return sha2(value, 256)
