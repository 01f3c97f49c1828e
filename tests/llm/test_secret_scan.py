"""Tests for secret detection, classification and redaction. All credentials here are fake."""

import random
import re
from hashlib import sha1

from matchlake.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_ids, generate_text
from tests.support import assert_rows, tuples

# Secret kind -> (reference regex, capture group containing the secret, minimum secret length)
REFERENCE_RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *[
        "token",
        "TOKEN",
        "toKen",
        "Api_Key",
        "apikey",
        "passwd",
        "secret",
        "=",
        ":",
        " = ",
        '"',
    ],
    *[
        "'",
        " ",
        "\n",
        "é",
        "😀",
        "AKIA",
        "ABCDEFGH",
        "0123abcd",
        "0123abcd0123",
        "x",
        "_",
    ],
]


def key(name: str) -> str:
    return sha1(name.encode()).hexdigest()


def find_reference_spans(text: str | None, whole: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference_regexes(spark):
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=400)) for seed in range(200)
    ]
    texts += [
        "token=token: abcdefgh",
        f"{generate_text(0, 50_000, 'cc')} token = '{key('end')}'",
    ]
    rows = [*with_ids(texts), *EDGE_CASE_ROWS]
    filter_expr = f"filter(secrets, s -> s.kind IN {tuple(REFERENCE_RULES)})"
    spans_expr = (
        f"transform({filter_expr}, s -> concat_ws(':', s.kind, s.start, s.end))"
    )
    expected = [
        (n, [":".join(map(str, span)) for span in find_reference_spans(text)])
        for n, text in rows
    ]
    assert {span[:3] for _, doc_spans in expected for span in doc_spans} == {
        "ass",
        "acc",
        "hex",
    }
    assert_rows(
        find_secrets(documents(spark, rows)).selectExpr("doc_id", spans_expr), expected
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    rows = [
        (n, f"{key('manual')} ghp_{key('manual').upper()}", None, f"o{n}")
        for n in range(5)
    ]
    rows += [
        (n, f"{key('own')} ghp_{key('own').upper()}", None, "o0")
        for n in range(10, 210)
    ]
    rows += [(n, key("template"), None, f"o{n % 2}") for n in range(300, 400)]
    rows += [(None, "password: letmein")] * 3
    secrets = find_secrets(documents(spark, rows)).selectExpr("inline(secrets)")
    assert_rows(
        secrets.groupBy("kind", "owners", "repositories", "verdict").count(),
        [
            ("hex", 5, 5, "example", 5),
            ("hex", 1, 200, "live", 200),
            ("vendor", 1, 200, "live", 200),
            ("hex", 2, 100, "example", 100),
            ("assign", 1, 1, "weak", 3),
        ],
    )


def test_redacts_secrets_and_preserves_examples(spark):
    random_part = "Zq8xT3vB9mK2wL7pR4nY6sD1"
    redactions = {
        f"😀 token = \"{key('a')}\" and {key('b')}": '😀 token = "<SECRET>" and <SECRET>',
        f"secret=x-{key('c')}-{key('d')}-y!": "secret=<SECRET>!",
        f"db://me:{random_part}@host": "db://me:<SECRET>@host",
        f"use {random_part}, Pneumonoultramicroscopicsilico": (
            "use <SECRET>, Pneumonoultramicroscopicsilico"
        ),
        f"Bearer {random_part} ok": "Bearer <SECRET> ok",
        f"eyJ{random_part}.eyJ{random_part}.{random_part}": "<SECRET>",
        f"-----BEGIN PRIVATE KEY-----\n{random_part * 2}\n-----END": (
            "-----BEGIN PRIVATE KEY-----<SECRET>-----END"
        ),
    }
    example_rows = [
        (n, f"{key('manual')} db://me:yourpassword@host", "aa", f"o{n}")
        for n in range(5)
    ]
    docs = documents(
        spark,
        [*[(9007, text) for text in redactions] * 2, *example_rows, *EDGE_CASE_ROWS],
    )

    def build_expected_row(
        doc_id: int, text: str, lang: str, source: str, n_chars: int, *rest
    ) -> tuple:
        redacted_text = redactions.get(text)
        return (
            doc_id,
            redacted_text or text,
            lang,
            source,
            len(redacted_text) if redacted_text else n_chars,
            *rest,
        )

    redacted = redact_secrets(docs, length="n_chars")
    assert redacted.dtypes == docs.dtypes
    assert_rows(redacted, [build_expected_row(*row) for row in tuples(docs)])


def test_redacts_every_secret_in_long_document(spark):
    text = "".join(f"é {key(str(i))}\n" for i in range(50_000))
    redacted = redact_secrets(documents(spark, [(1, text)]))
    assert tuples(redacted.select("text")) == [("é <SECRET>\n" * 50_000,)]
