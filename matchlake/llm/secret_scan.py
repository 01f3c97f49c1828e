"""Detect credentials and classify them by how widely they are shared across the corpus.

A key shared by many unrelated owners is treated as a documentation example. A key with a single
owner is not, however many repositories contain it. Each text is scanned once, and candidate values
are passed downstream only as digests.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from matchlake.functions.columns import ColumnOrName, as_column, alias_columns
from matchlake.functions.sql import quoted
from matchlake.llm.corpus import (
    join_on_row_key,
    row_key,
    split_documents_by_bloom_filter,
    select_texts,
    sanitize_text,
)
from matchlake.llm.tasks import map_values
from matchlake.operators.lookup import join_aggregates
from matchlake.workspace import materialize

# A value is an example if it meets the owner threshold, or the repository threshold with 2+ owners.
EXAMPLE_OWNERS = 5
EXAMPLE_REPOSITORIES = 100
REDACTED = "<SECRET>"

LIVE, WEAK, EXAMPLE = "live", "weak", "example"

_MIN_BITS_PER_CHARACTER = 3.0
_PLACEHOLDER = re.compile(
    "example|sample|dummy|changeme|placeholder|your|xxxxx|1234567", re.I
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule whose ``pattern`` captures the secret in its only group.

    Only live matches are reported unless the rule is ``certain``. To look live, a value needs at
    least ``min_classes`` character classes (lowercase, uppercase, digits).
    """

    name: str
    pattern: str
    min_length: int = 1
    min_classes: int = 2
    certain: bool = False


# Credential formats. Each pattern must behave the same in Python's re and in RE2.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        certain=True,
    ),
    SecretRule("access", r"(AKIA[A-Z0-9]{16,})", certain=True),
    SecretRule("hex", r"([0-9a-f]{24,})", certain=True),
    SecretRule(
        "vendor",
        r"\b((?:gh[oprsu]_|github_pat_|glpat-|xox[abps]-|[rs]k_live_|AIza)[\w-]{16,})",
    ),
    SecretRule("jwt", r"\b(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,})"),
    SecretRule("bearer", r"\b(?i:bearer) +([\w.~+/-]{20,}=*)"),
    SecretRule("url", r"://[^\s:/@]+:([^\s/@]{6,})@"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]{40,})-----END",
    ),
    SecretRule("random", r"\b([A-Za-z0-9]{24,})\b", min_classes=3),
)

_CANDIDATES_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, match_start: int,"
    " digest: string, looks_live: boolean>>"
)


def find_secrets(
    docs: DataFrame,
    owner: ColumnOrName = "source",
    repository: ColumnOrName = "doc_id",
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and ``secrets`` (sorted by start, then rule) per input row.

    Each secret has a ``kind``, a ``start`` and exclusive ``end`` in code points, the SHA-256
    ``digest`` of its value, distinct counts of ``owners`` and ``repositories``, and a ``verdict``:
    ``example`` if widely copied, else ``live`` if it looks generated, else ``weak``. Matches of one
    kind are leftmost and non-overlapping; different kinds may overlap. ``match_start`` is the start
    of the full match, including any prefix such as ``token = "``.

    Null texts are treated as empty. Null owners count as a single owner, and an owner's null
    repositories as a single repository. Duplicate rows get the same secrets and do not affect the
    counts.
    """
    source_cols = {"owner": as_column(owner), "repository": as_column(repository)}
    scanned = select_texts(docs, row_key=row_key(docs), **source_cols).withColumn(
        "candidates", map_values(_scan, "text", _CANDIDATES_SCHEMA)
    )
    scanned = materialize(
        scanned.drop("text").withColumn("row", monotonically_increasing_id())
    )
    candidates = scanned.select("row", *source_cols, inline("candidates"))

    usage_counts = (
        candidates.groupBy("digest", "owner")
        .agg(count_distinct(struct("repository")).alias("repositories"))
        .groupBy("digest")
        .agg(*alias_columns(owners=F.count("*"), repositories=F.sum("repositories")))
    )
    n_owners = col("owners")
    n_repos = col("repositories")
    is_example = (n_owners >= example_owners) | (n_owners > 1) & (
        n_repos >= example_repositories
    )
    verdict = when(is_example, EXAMPLE).when(col("looks_live"), LIVE).otherwise(WEAK)
    is_certain = col("rank").isin(
        [rank for rank, rule in enumerate(SECRET_RULES) if rule.certain]
    )
    kind = get(lit([rule.name for rule in SECRET_RULES]), "rank")
    detail_cols = ["digest", n_owners, n_repos, verdict.alias("verdict"), "match_start"]
    secret = struct("start", "rank", "end", kind.alias("kind"), *detail_cols)
    findings = (
        join_aggregates(candidates, usage_counts, ["digest"])
        .filter(is_certain | (verdict == LIVE))
        .groupBy("row")
        .agg(sort_array(collect_list(secret)).alias("found"))
    )
    secrets = transform(
        coalesce("found", array()), lambda secret: secret.dropFields("rank")
    )
    return scanned.join(findings, "row", "left").select(
        "doc_id", "row_key", secrets.alias("secrets")
    )


def redact_secrets(
    docs: DataFrame, marker: str = REDACTED, length: str | None = None, **options
) -> DataFrame:
    """Return all rows of ``docs``, replacing each non-example secret in the text with ``marker``.

    ``options`` are passed to ``find_secrets``. Overlapping secrets are merged into one marker. If
    ``length`` names a column, it is set to the new text length on redacted rows. All other values,
    including null texts, are unchanged.
    """
    exposed = F.filter("secrets", lambda secret: secret["verdict"] != EXAMPLE)
    spans = transform(
        exposed, lambda s: struct(*alias_columns(start=s["start"], end=s["end"]))
    )
    findings = find_secrets(docs, **options).select("row_key", spans.alias("spans"))
    findings = materialize(findings.filter(size("spans") > 0).distinct())
    to_redact = struct(
        *alias_columns(text=sanitize_text(docs["text"]), spans=findings["spans"])
    )
    redacted = map_values(partial(_redact_batch, marker=marker), to_redact, "string")
    columns = {name: docs[quoted(name)] for name in docs.columns}
    columns["text"] = coalesce(redacted, docs["text"])
    if length:
        columns[length] = coalesce(F.length(redacted), columns[length])
    candidates, unmatched = split_documents_by_bloom_filter(docs, findings)
    return unmatched.union(
        join_on_row_key(candidates, findings, "left").select(*alias_columns(**columns))
    )


def _redact_batch(rows: pa.StructArray, marker: str) -> list[str | None]:
    return [
        _redact_spans(**row, marker=marker) if row["spans"] else None
        for row in rows.to_pylist()
    ]


def _redact_spans(text: str, spans: list[dict], marker: str) -> str:
    """Replace ``spans`` with ``marker``, merging overlaps. The spans must be sorted by start."""
    segments, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            segments.append(text[cursor : span["start"]])
        cursor = max(cursor, span["end"])
    return marker.join([*segments, text[cursor:]])


def _scan(texts: pa.Array) -> list[list[tuple]]:
    """Find candidate secrets, prefiltering texts in linear time with RE2 before extracting spans."""
    candidates = [[] for _ in range(len(texts))]
    for rank, rule in enumerate(SECRET_RULES):
        for row in np.flatnonzero(pc.match_substring_regex(texts, rule.pattern)):
            for match in re.finditer(rule.pattern, texts[row].as_py(), re.ASCII):
                value, (start, end) = match[1], match.span(1)
                looks_live = _looks_like_real_secret(value, rule.min_classes)
                if len(value) >= rule.min_length and (looks_live or rule.certain):
                    digest = sha256(value.encode()).hexdigest()
                    candidates[row].append(
                        (start, rank, end, match.start(), digest, looks_live)
                    )
    return candidates


def _looks_like_real_secret(value: str, min_classes: int) -> bool:
    """Check that ``value`` has enough entropy and character classes, and is not a placeholder."""
    char_probs = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in char_probs)
    n_classes = sum(
        any(map(predicate, value))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )
    looks_random = entropy >= _MIN_BITS_PER_CHARACTER and n_classes >= min_classes
    return looks_random and not _PLACEHOLDER.search(value)
