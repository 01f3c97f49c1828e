"""Document fingerprints for paragraph-level diffs, using invertible Bloom lookup tables (IBLTs).

Based on Goodrich and Mitzenmacher (2011) and Eppstein et al. (2011). Each paragraph's digest is
inserted into three cells of a small table. Subtracting the tables of two versions cancels their
shared paragraphs, regardless of document length. The difference is decoded by peeling: a digest is
recovered from a pure cell (one holding a single digest) and removed from its other cells, exposing
more pure cells until the table is empty. If peeling stalls, the difference exceeds the table's
capacity and decoding is retried with larger tables.

Everything is a per-row column expression, so no Python UDF or shuffle is needed. Tables are stored
as sorted arrays of non-empty cells and summed by sorting, which avoids quadratic steps.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from matchlake.functions.columns import ColumnOrName, as_column, alias_columns
from matchlake.llm.corpus import sanitize_text

# Cells in each of the three subtables; enough to decode a difference of about 60 paragraphs.
WIDTH = 32
PARAGRAPH_CHARS = 200

_NUM_SUBTABLES = 3
_GROWTH_FACTOR = 8
_MAX_WIDTH = 1 << 29
_CELLS_SCHEMA = "array<struct<cell: int, count: int, digest: long, check: int>>"
_RECOVERED_DIGESTS_SCHEMA = "array<struct<digest: long, count: int>>"


def compare_versions(docs: DataFrame, *versions: str, **options: int) -> DataFrame:
    """Compare each row's ``text`` with the columns named in ``versions``.

    Adds the text's ``fingerprint`` as a string, plus ``<name>_fingerprint`` and
    ``<name>_difference`` for each version, overwriting existing columns with those names.
    ``options`` are passed to ``fingerprint``. Null texts are treated as empty, and rows are
    processed independently.
    """
    fingerprint_sources = {"fingerprint": "text"} | {
        f"{name}_fingerprint": name for name in versions
    }
    differences = {
        f"{name}_difference": diff_fingerprints("fingerprint", f"{name}_fingerprint")
        for name in versions
    }
    fingerprinted = docs.withColumns(
        {
            name: fingerprint(source, **options)
            for name, source in fingerprint_sources.items()
        }
    )
    compared = fingerprinted.withColumns(differences)
    return compared.withColumns(
        {name: format_fingerprint(name) for name in fingerprint_sources}
    )


def paragraph_digests(
    text: ColumnOrName, paragraph_chars: int = PARAGRAPH_CHARS
) -> Column:
    """Return the XXH64 digest of each distinct paragraph (a line with whitespace trimmed).

    Long lines are also split at the first sentence boundary after ``paragraph_chars``, so that
    texts without line breaks can be compared. Null, empty and blank texts have no paragraphs.
    """
    pattern = rf"(?dm)\S.{{0,{paragraph_chars - 1}}}+.*?(?:[.!?](?= )|$)"
    paragraphs = regexp_extract_all(sanitize_text(text), lit(pattern), 0)
    return array_distinct(
        transform(paragraphs, lambda line: xxhash64(rtrim(line, lit(" \t\r"))))
    )


def fingerprint(
    text: ColumnOrName, width: int = WIDTH, paragraph_chars: int = PARAGRAPH_CHARS
) -> Column:
    """Build a struct of the text's IBLT ``table``, its ``width`` and the ``digests`` for retries.

    The table depends only on the set of paragraphs; order and duplicates do not affect it.
    """
    return _let(
        paragraph_digests(text, paragraph_chars),
        lambda digests: struct(
            *alias_columns(
                table=_table(digests, lit(width)), width=lit(width), digests=digests
            )
        ),
    )


def format_fingerprint(fingerprint_col: ColumnOrName) -> Column:
    """Serialize a fingerprint's table as hex: its width, then each ``cell:count:digest:check``."""
    fingerprint_col = as_column(fingerprint_col)
    cells = transform(
        fingerprint_col["table"],
        lambda cell: concat_ws(
            ":",
            *[F.hex(cell[name]) for name in ("cell", "count", "digest")],
            _hex32(cell["check"]),
        ),
    )
    return lower(concat_ws(",", F.hex(fingerprint_col["width"]), cells))


def diff_fingerprints(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the difference between two fingerprints of the same width.

    Returns a struct with the sorted digests ``only_left`` and ``only_right``; the ``width`` at
    which decoding succeeded; and ``likeness``, the Jaccard similarity of the paragraph sets (1 if
    both are empty). Returns null if either fingerprint is null.
    """
    left, right = as_column(left), as_column(right)

    def try_decode(previous: Column, _: Column) -> Column:
        width = least(
            coalesce(previous["width"] * _GROWTH_FACTOR, left["width"]), lit(_MAX_WIDTH)
        )

        def resize_table(side: Column) -> Column:
            return when(width == side["width"], side["table"]).otherwise(
                _table(side["digests"], width)
            )

        negated = transform(
            resize_table(right), lambda cell: _with_count(cell, -cell["count"])
        )
        recovered = _let(
            _sum_entries(concat(resize_table(left), negated)),
            lambda cells: _peel(cells, width),
        )
        result = struct(*alias_columns(width=width, found=recovered))
        return when(previous["found"].isNull(), result).otherwise(previous)

    def build_diff(result: Column) -> Column:
        def select_digests(sign: int) -> Column:
            return sort_array(
                F.filter(result["found"], lambda x: x["count"] == sign)["digest"]
            )

        left_count = (
            aggregate(left["table"]["count"], lit(0), lambda acc, x: acc + x)
            / _NUM_SUBTABLES
        )
        jaccard = coalesce(
            try_divide(
                left_count - size(select_digests(1)),
                left_count + size(select_digests(-1)),
            ),
            lit(1),
        )
        fields = alias_columns(
            only_left=select_digests(1),
            only_right=select_digests(-1),
            width=result["width"],
        )
        return when(
            result["found"].isNotNull(), struct(*fields, jaccard.alias("likeness"))
        )

    initial_state = struct(lit(None), lit(None)).cast(
        f"struct<width: long, found: {_RECOVERED_DIGESTS_SCHEMA}>"
    )
    attempts = sequence(
        lit(0), lit(_MAX_WIDTH.bit_length() // (_GROWTH_FACTOR.bit_length() - 1))
    )
    return aggregate(attempts, initial_state, try_decode, build_diff)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` reuses it."""
    return get(transform(array(value), body), 0)


def _hex32(value: Column) -> Column:
    return F.hex(value.cast("long").bitwiseAND(0xFFFFFFFF))


def _cell(index: Column, count: Column, digest: Column, checksum: Column) -> Column:
    return struct(
        *alias_columns(cell=index, count=count, digest=digest, check=checksum)
    )


def _with_count(cell: Column, count: Column) -> Column:
    return _cell(cell["cell"], count, cell["digest"], cell["check"])


def _entries(digest: Column, count: Column, width: Column) -> Column:
    """Build one entry per subtable for ``digest`` with the given ``count``."""
    indices = [
        pmod(xxhash64(digest, lit(n)), width) + n * width for n in range(_NUM_SUBTABLES)
    ]
    return array(
        *[_cell(index.cast("int"), count, digest, F.hash(digest)) for index in indices]
    )


def _table(digests: Column, width: Column) -> Column:
    return _sum_entries(
        flatten(transform(digests, lambda digest: _entries(digest, lit(1), width)))
    )


def _sum_entries(entries: Column) -> Column:
    """Sum ``entries`` by cell index into a sparse table, dropping all-zero cells."""

    def add_cells(a: Column, b: Column) -> Column:
        digest, checksum = (a[name].bitwiseXOR(b[name]) for name in ("digest", "check"))
        return _cell(a["cell"], a["count"] + b["count"], digest, checksum)

    def sum_runs(sorted_entries: Column) -> Column:
        def is_run_end(end: Column) -> Column:
            return ~get(sorted_entries, end - 1)["cell"].eqNullSafe(
                get(sorted_entries, end)["cell"]
            )

        def sum_run(start: Column, end: Column) -> Column:
            first = get(sorted_entries, start)
            rest = F.slice(sorted_entries, start + 2, end - start - 1)
            return when(end - start == 1, first).otherwise(
                aggregate(rest, first, add_cells)
            )

        return _let(
            F.filter(sequence(lit(1), size(sorted_entries)), is_run_end),
            lambda run_ends: transform(
                run_ends,
                lambda end, i: sum_run(coalesce(get(run_ends, i - 1), lit(0)), end),
            ),
        )

    return F.filter(
        _let(sort_array(entries).cast(_CELLS_SCHEMA), sum_runs),
        lambda cell: (cell["count"] != 0)
        | (cell["digest"] != 0)
        | (cell["check"] != 0),
    )


def _peel(cells: Column, width: Column) -> Column:
    """Decode a difference table into digests with counts of 1 or -1, or null if decoding fails.

    Each round removes every digest found in a pure cell. A productive round empties at least one
    cell, so one round per cell is enough; any remaining rounds are no-ops.
    """

    def remove_digests(state: Column, pure_digests: Column) -> Column:
        removals = transform(
            pure_digests, lambda x: _entries(x["digest"], -x["count"], width)
        )
        remaining = when(
            size(pure_digests) > 0,
            _sum_entries(concat(state["cells"], flatten(removals))),
        )
        return struct(
            *alias_columns(cells=remaining, found=concat(state["found"], pure_digests))
        )

    def peel_round(state: Column, _: Column) -> Column:
        peeled = _let(
            _pure_cell_digests(state["cells"]),
            lambda pure_digests: remove_digests(state, pure_digests),
        )
        return when(size(state["cells"]) > 0, peeled).otherwise(state)

    initial_state = struct(
        *alias_columns(cells=cells, found=array().cast(_RECOVERED_DIGESTS_SCHEMA))
    )
    return aggregate(
        cells,
        initial_state,
        peel_round,
        lambda state: when(size(state["cells"]) == 0, state["found"]),
    )


def _pure_cell_digests(cells: Column) -> Column:
    """Return the (digest, count) pairs from pure cells, deduplicated by digest."""
    pure_cells = F.filter(
        cells, lambda x: (F.abs(x["count"]) == 1) & (F.hash(x["digest"]) == x["check"])
    )
    pairs = transform(
        pure_cells,
        lambda x: struct(*alias_columns(digest=x["digest"], count=x["count"])),
    )
    return _let(
        sort_array(pairs),
        lambda sorted_pairs: F.filter(
            sorted_pairs,
            lambda x, i: ~x["digest"].eqNullSafe(get(sorted_pairs, i + 1)["digest"]),
        ),
    )
