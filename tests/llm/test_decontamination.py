"""Tests for detecting exact, reformatted and value-substituted copies of synthetic benchmark items."""

import random
import re

import pytest

from matchlake.llm.decontamination import drop_contaminated, flag_contaminated
from matchlake.operators import sizing
from tests.inputs import make_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_ids, generate_text
from tests.support import assert_rows, get_physical_plan, tuples

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to meet {1}, and {5} walks {3} {4} back. How far does {6} walk in all, "
    "if the way is {7} {4} long?"
)
ITEM = QUESTION_TEMPLATE.format("Tom", "Ann", 5, 3, "miles", "Ann", "Tom", 5)
SHORT_ITEM = "What is 12 times 7?"

# (document text, IDs of the matched benchmark items, whether values were substituted)
CASES = [
    (f"Some words before: {ITEM} And after.", [1], False),
    (ITEM.upper(), [1], False),
    (ITEM.lower().replace(" ", "\n ").replace(",", ""), [1], False),
    (ITEM.title(), [1], False),
    (
        QUESTION_TEMPLATE.format(
            "Zoë", "Kai", "1,200.5", "nine", "km", "Kai", "Zoë", "1,200.5"
        ),
        [1],
        True,
    ),
    (QUESTION_TEMPLATE.format("Zoë", "Kai", 8, 2, "km", "Lea", "Max", 8), [], False),
    (QUESTION_TEMPLATE.format("Zoë", "Kai", 8, 2, "km", "Kai", "Zoë", 9), [], False),
    (QUESTION_TEMPLATE.format("Kai", "Kai", 8, 2, "km", "Kai", "Kai", 8), [], False),
    (
        f"{ITEM} {QUESTION_TEMPLATE.format('Bo', 'Cy', 1, 1, 'feet', 'Cy', 'Bo', 1)}",
        [1],
        True,
    ),
    (
        QUESTION_TEMPLATE.format("Tom", "Ann", 5, 3, "miles", "Ann", "Tom", 9),
        [1],
        False,
    ),
    (" ".join(ITEM.split()[:13]), [1], False),
    (" ".join(ITEM.split()[:12]), [], False),
    (f"Quiz. What is 3 times 99? Next. {ITEM}", [1, 2], True),
    (f"It ends with {SHORT_ITEM}", [2], False),
    ("What is love times seven?", [], False),
    ("Yes. 9 8 7 6 5 4 3 2 1 0 11 12 13 14 15", [], False),
    ("1 2 3 4 5 6 7 8 9 10 11 12 13 14", [4], False),
]


def make_benchmark(spark, rows: list[tuple]):
    return make_df(spark, "item_id long, text string", rows).selectExpr(
        "*", "1 AS key", "2 AS words"
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1 << 26])
def test_flags_items_with_consistently_substituted_values(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    items = [(1, ITEM), (1, ITEM), (2, SHORT_ITEM), (3, "Yes."), (4, CASES[-1][0])]
    items += [(5, None), (6, "")]
    docs = documents(spark, [*with_ids(text for text, *_ in CASES), *EDGE_CASE_ROWS])
    flagged = flag_contaminated(docs, make_benchmark(spark, items))
    expected = [
        (n, bool(item_ids), item_ids, substituted)
        for n, (_, item_ids, substituted) in enumerate(CASES)
    ]
    expected += [(doc_id, False, [], False) for doc_id, _ in EDGE_CASE_ROWS]
    assert_rows(flagged.drop("coverage"), expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(flagged))


def test_coverage_matches_brute_force(spark):
    rng = random.Random(0)
    items = [re.findall(r"\w+", generate_text(n, 30, "ee")) for n in range(10)]
    texts = []
    for doc_id in range(80):
        noisy_copy = [
            word if rng.random() > 0.07 else "x" for word in items[doc_id % 10]
        ]
        texts.append(
            [
                *re.findall(r"\w+", generate_text(-doc_id - 1, doc_id * 50, "ee")),
                *noisy_copy,
            ]
        )

    def compute_coverage(words: list[str], item: list[str]) -> float:
        ngrams = set(zip(*(words[shift:] for shift in range(8))))
        starts = [i for i in range(len(item)) if tuple(item[i : i + 8]) in ngrams]
        covered = {start + offset for start in starts for offset in range(8)}
        return len(covered) / len(item) if len(covered) >= 13 else 0.0

    docs = documents(spark, with_ids(map(" ".join, texts)))
    flagged = flag_contaminated(
        docs, make_benchmark(spark, with_ids(map(" ".join, items)))
    )
    expected = [max(compute_coverage(words, item) for item in items) for words in texts]
    assert_rows(flagged.select("doc_id", "coverage"), enumerate(expected))


def test_detects_full_and_partial_copies_of_long_item(spark):
    words = re.findall(r"\w+", generate_text("item", 30_000))
    docs = documents(
        spark, [(1, " ".join(words)), (2, " ".join(words[-7_500:])), (3, ITEM)]
    )
    flagged = flag_contaminated(docs, make_benchmark(spark, [(1, " ".join(words))]))
    assert_rows(flagged.select("doc_id", "coverage"), [(1, 1.0), (2, 0.25), (3, 0.0)])


def test_drops_only_contaminated_rows_regardless_of_id(spark):
    docs = documents(spark, [(9007, ITEM), (None, ITEM), (None, ITEM), *EDGE_CASE_ROWS])
    decontaminated = drop_contaminated(docs, make_benchmark(spark, [(None, ITEM)]))
    assert_rows(decontaminated, [row for row in tuples(docs) if row[1] != ITEM])
    assert_rows(drop_contaminated(docs, make_benchmark(spark, [])), tuples(docs))
