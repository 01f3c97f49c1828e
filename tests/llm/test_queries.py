"""Tests for the report queries and the corpus pipeline, on sample and empty tables."""

import os
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from matchlake.llm import queries
from matchlake.llm.corpus import read_corpus
from matchlake.workspace import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_language_model import reference_unigram_scores
from tests.llm.test_secret_scan import key, find_reference_spans
from tests.llm.test_simhash import (
    ALL_BITS,
    near_duplicate_components,
    reference_simhash,
)
from tests.llm.test_substrings import brute_force_dedup
from tests.support import assert_rows, tuples

REPORTS = [
    queries.language_model_scores,
    queries.near_duplicate_groups,
    queries.token_round_trip,
    queries.benchmark_contamination,
    queries.document_languages,
    queries.toxicity_scores,
    queries.secret_spans,
    queries.repeated_passage_removal,
    corpus_pipeline.run,
]


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return tuples(pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns)))


def digest(content: bytes) -> str:
    return sha256(content).hexdigest()


@pytest.fixture(scope="module")
def rows(tables) -> list[tuple]:
    return read_stored_rows(tables["small"], "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


def test_language_model_scores_beat_unigram_baseline(spark, tables, rows):
    scored = queries.language_model_scores(spark, tables["small"]).toArrow()
    holdout_mask = [crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in rows]
    assert_rows(
        scored.drop_columns(["score", "perplexity"]),
        reference_unigram_scores(rows, holdout_mask),
    )
    holdout = scored.filter(scored["held_out"]).to_pandas()
    assert (holdout.score > holdout.base_score).mean() > 0.9


def test_near_duplicate_groups(spark, tables, rows):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    components = near_duplicate_components(set(fingerprints.values()), 3)
    expected = [
        (
            doc_id,
            f"{value & ALL_BITS:016x}",
            min(n for n in fingerprints if fingerprints[n] in components[value]),
        )
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(queries.near_duplicate_groups(spark, tables["small"]), expected)


def test_token_round_trip(spark, tables, rows, library):
    ids_per_doc = [np.array(library.encode(text).ids, "<u4") for _, text in rows]
    expected = [
        (doc_id, len(ids), digest(ids.tobytes()), digest(text.encode()))
        for (doc_id, text), ids in zip(rows, ids_per_doc)
    ]
    assert_rows(
        queries.token_round_trip(spark, tables["small"]).drop("reused_bytes"), expected
    )


def test_benchmark_contamination(spark, tables):
    items = [
        text.lower()
        for (text,) in read_stored_rows(tables["medium"], "benchmark", "text")
    ]
    texts = read_stored_rows(tables["medium"], "documents", "doc_id", "text")
    expected = [
        (doc_id, any(item in text.lower() for item in items)) for doc_id, text in texts
    ]
    result = queries.benchmark_contamination(spark, tables["medium"])
    assert_rows(result.select("doc_id", "contaminated"), expected)


def test_document_languages_on_holdout_documents(spark, tables):
    labels = dict(read_stored_rows(tables["medium"], "documents", "doc_id", "lang"))
    predictions = (
        queries.document_languages(spark, tables["medium"]).where("held_out").collect()
    )
    assert {row.doc_id for row in predictions} == {
        n for n in labels if crc32(b"%d" % n) % 4 == 2
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) > 0.99


def test_toxicity_scores_on_holdout_documents(spark, tables):
    labels = read_corpus(spark, tables["large"], "labels")
    scored = (
        queries.toxicity_scores(spark, tables["large"])
        .where("held_out")
        .join(labels, "doc_id")
    )
    scored = scored.toArrow().to_pandas()
    assert all(crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scored.doc_id)
    # About 5% of the texts labelled toxic contain no toxic word, which limits recall.
    assert scored.predicted[scored.toxic == 1].mean() > 0.9
    assert scored.toxic[scored.predicted == 1].mean() > 0.95


def test_secret_spans(spark, tables):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = find_reference_spans(text, whole=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return doc_id, *counts, digest(serialized_spans.encode()), serialized_spans

    expected = [
        build_expected_row(*row)
        for row in read_stored_rows(tables["medium"], "documents", "doc_id", "text")
    ]
    assert_rows(
        queries.secret_spans(spark, tables["medium"]).drop("n_live", "n_example"),
        expected,
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake test data.
    cases = [
        ("😀 Token = 'abcdef'", 1, 0, 0, "assign:2:17"),
        ("passwd:short", 0, 0, 0, ""),
        (f"secret={'0' * 24}", 1, 0, 1, "assign:0:31,hex:7:31"),
        (f"{'0' * 23}apikey=qwerty", 1, 0, 1, "hex:0:24,assign:23:36"),
        (f"API_KEY: AKIA{'Z' * 16}", 1, 1, 0, "assign:0:29,access:9:29"),
        (None, 0, 0, 0, ""),
    ]
    docs = documents(spark, enumerate(text for text, *_ in cases))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (doc_id, *counts, digest(serialized_spans.encode()), serialized_spans)
        for doc_id, (_, *counts, serialized_spans) in enumerate(cases)
    ]
    assert_rows(
        queries.secret_spans(spark, str(tmp_path)).drop("n_live", "n_example"), expected
    )


def test_repeated_passage_removal(spark, tables, rows):
    expected = [
        (*counts, digest(b" ".join(retained_words)))
        for *counts, retained_words in brute_force_dedup(rows, 35)
    ]
    assert_rows(queries.repeated_passage_removal(spark, tables["small"]), expected)


def test_each_stage_affects_only_its_target_rows(spark, tables, rows, library):
    # The insults and the credential are synthetic test data.
    (item,), *_ = read_stored_rows(tables["small"], "benchmark", "text")
    injected_rows = [
        (5001, f"{generate_text(1, 50)} you stupid idiot, pathetic trash"),
        (5002, generate_text(2, 20_000)),
        (5003, f"{generate_text(2, 20_000)} again"),
        (5004, f"{generate_text(4, 50)} {item}"),
        (5005, f"{generate_text(5, 50)} token = {key('planted')}"),
    ]
    docs = documents(spark, [*rows, *injected_rows, *EDGE_CASE_ROWS])
    columns, remaining, affected_ids = (
        docs.columns,
        [*injected_rows, *EDGE_CASE_ROWS],
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables["small"]))
        assert docs.columns == columns
        stage_rows = [row[:2] for row in tuples(docs) if row[0] not in dict(rows)]
        affected_ids[name], remaining = {
            doc_id for doc_id, _ in set(remaining) - set(stage_rows)
        }, stage_rows

    assert affected_ids == {
        "toxicity": {5001},
        "near_duplicates": {5003, 9002, 9003, None},
        "decontamination": {5004},
        "secrets": {5005},
    }
    assert (
        len(remaining) == len(set(remaining))
        and (5005, f"{generate_text(5, 50)} token = <SECRET>") in remaining
    )
    encoded = [
        (n, library.encode(text or "").ids)
        for n, text in tuples(docs[["doc_id", "text"]])
    ]
    tokens = corpus_pipeline.tokenize(spark, docs, tables["small"])
    assert_rows(tokens, [(doc_id, len(ids), ids) for doc_id, ids in encoded])


def test_failed_run_resumes_after_last_completed_stage(
    spark, tables, rows, tmp_path, monkeypatch, capsys
):
    def make_stage(text_expr: str):
        return lambda spark, docs, sf_dir: docs.selectExpr(
            "doc_id", f"string({text_expr}) AS text"
        )

    failing_stage = make_stage("raise_error('stopped')")
    suffix_stage = make_stage("text || '!'")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", suffix_stage), ("second", failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, tables["small"], str(tmp_path))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", failing_stage), ("second", suffix_stage)]
    )
    corpus_pipeline.main(["--data", tables["small"], "--out", str(tmp_path)])
    assert capsys.readouterr().out == f"first {len(rows)}\nsecond {len(rows)}\n"
    assert_rows(
        read_corpus(spark, str(tmp_path), "second"), [(n, f"{t}!!") for n, t in rows]
    )


@pytest.mark.parametrize("report", REPORTS)
def test_empty_tables_return_no_rows(spark, tables, tmp_path_factory, outcome, report):
    def run(report) -> list[tuple]:
        data_dir = tmp_path_factory.getbasetemp() / f"empty-{report.__name__}"
        data_dir.mkdir()
        for table in ("documents", "labels", "benchmark"):
            schema = pq.read_schema(f"{tables['small']}/{table}.parquet")
            pq.write_table(schema.empty_table(), data_dir / f"{table}.parquet")
        return tuples(report(spark, str(data_dir)))

    assert outcome(run) == []
