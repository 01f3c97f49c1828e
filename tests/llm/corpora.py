"""Small test corpora. All words, texts and labels are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.inputs import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha ing".split(),
    "bb": "sch ein ung ch ie ver keit ä ü er en".split(),
    "cc": "ment eau ou é è ai que le re on ç".split(),
    "dd": "ción os as ñ rr ll ue ado que í".split(),
    "ee": "ст но ко ра ни по ть ов".split(),
    "ff": "kka ssa inen lla tt yy ä aa".split(),
}

# Nulls, blank text, unusual whitespace, ties, duplicate rows, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "ONE  two"),
    (9006, "Ärger nbsp   em\x1f\x00 😀 漢字 İ"),
    (9007, "a repeated row"),
    (9007, "a repeated row"),
    (9007, "another text under that id"),
    (None, "a row without an id"),
    (None, None),
    (-(2**63), "the least id"),
    (2**63 - 1, "the greatest id"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row row_key count fingerprint group label lot score spans found key place words first known ids
    digest owner repository held_out secrets is_first turns formatted
""".split()


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    """Generate text from synthetic words, with punctuation and line breaks."""
    rng = random.Random(f"{seed}/{lang}")
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 2, 1], k=num_words)
    parts = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) + sep
        for sep in separators
    )
    return "".join(parts).strip()


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``doc_id, text[, lang[, source]]`` rows plus conflicting columns."""
    padded_rows = [
        (*(*row, None, None)[:4], row[1] and len(row[1]) or None) for row in rows
    ]
    extra_columns = [
        f"'extra' AS `{name}`" for name in (*CONFLICTING_COLUMN_NAMES, "dotted.name")
    ]
    return (
        make_df(spark, DOCUMENT_SCHEMA, padded_rows)
        .repartition(num_partitions)
        .selectExpr("*", *extra_columns)
    )


def with_ids(texts: Iterable[str]) -> list[tuple]:
    return list(enumerate(texts))
