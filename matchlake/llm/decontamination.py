"""Detect benchmark contamination, including copies with substituted numbers, names or units.

Benchmark items and documents are normalized to templates that replace those tokens with typed
placeholders, or *slots*. Sliding windows over the templates are hashed and joined. Windows that
align with an item at the same offset must substitute its slots consistently: for example, "Tom"
must map to the same name throughout. Windows are also joined on their literal words, because names
cannot be detected in all-lowercase or all-uppercase text. Only built-in Spark functions are used.
A Bloom filter of the benchmark prunes windows before the join, so full document texts are not
shuffled, regardless of benchmark size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    inline_outer,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from matchlake.functions.columns import ColumnOrName, alias_columns, value_or_null
from matchlake.llm.bloom import split_by_bloom_filter
from matchlake.llm.corpus import row_key, select_texts, sanitize_text, without_keys
from matchlake.operators.lookup import join_aggregates
from matchlake.operators.sizing import broadcast_if_small
from matchlake.workspace import materialize

WINDOW_TOKENS = 8
MIN_OVERLAP_TOKENS = 13
MIN_ITEM_TOKENS = 4

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, temperature, percentage and currency.
UNITS = """
    mm cm km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches foot feet yard yards mile miles
    mg kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph ° degree degrees % percent $ € £ ¥ cent cents dollar dollars euro euros yen
""".split()

# Words that are capitalised at the start of a sentence or question but are not names.
SENTENCE_STARTERS = """
    after all an and as at because before but by calculate choose compute consider determine do does
    each every explain find for from given he her his how if in is it its let of on she since so
    solve suppose that the their then there these they this to we what when where which while who
    why with write you
""".split()

# Matches a word, number, unit symbol or single CJK character (these scripts do not use spaces).
_CJK_RANGES = r"\u3040-\u30FF\u3400-\u9FFF"
_TOKEN = rf"[a-z[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]]++|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥°{_CJK_RANGES}]"


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    min_overlap: int = MIN_OVERLAP_TOKENS,
    min_item: int = MIN_ITEM_TOKENS,
) -> DataFrame:
    """Match ``docs`` to ``benchmark`` (item_id, text), returning ``row_key``, ``item_id`` pairs.

    A document matches an item if consistent windows cover at least ``min_overlap`` of the item's
    tokens, or all of them for a shorter item. Verbatim windows count even when other windows are
    inconsistent. ``coverage`` is the fraction of item tokens covered, and ``reparameterised``
    indicates whether any slot value changed. Case and punctuation are ignored.

    Items shorter than a window must match in full. Items with fewer than ``min_item`` tokens,
    including null and empty ones, are indistinguishable from ordinary text and never match.
    Duplicate documents and items count once. Items with a shared or null id are matched
    independently by their text.
    """
    items = _tokenized(
        benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    )
    item_windows = materialize(
        _item_windows(items.filter(size("words") >= min_item), window)
    )
    widths = sorted(
        width for (width,) in item_windows.select("width").distinct().collect()
    ) or [window]

    doc_positions = _tokenized(select_texts(docs, row_key=row_key(docs))).select(
        "*", posexplode("word_hashes").alias("place", "_")
    )
    position = col("place")
    keys = [
        _window_key(form, position, width)
        for form in ("word", "template")
        for width in widths
    ]
    keyed = doc_positions.withColumn("key", stack(lit(len(keys)), *keys))
    window_slices = {
        name: F.slice(name, position + 1, window) for name in ("words", "template")
    }
    candidates = split_by_bloom_filter(keyed, "key", item_windows.select("key")).likely
    doc_windows = candidates.select(
        "row_key", "place", "key", *alias_columns(**window_slices)
    )

    width = least("item.size", lit(window))
    spans = transform("starts", lambda start: sequence(start, start + width - 1))
    num_covered = size(array_distinct(flatten(spans)))
    return (
        _find_alignments(doc_windows.join(broadcast_if_small(item_windows), "key"))
        .groupBy("row_key", "item")
        .agg(
            *alias_columns(
                starts=_flatten_distinct_arrays("starts"),
                reparameterised=bool_or("reparameterised"),
            )
        )
        .filter(num_covered >= least(lit(min_overlap), "item.size"))
        .withColumn("coverage", num_covered / col("item.size"))
        .select("row_key", "item.item_id", "coverage", "reparameterised")
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and a ``find_overlaps`` summary per input row.

    The summary has the sorted ``item_ids``, the maximum ``coverage`` and whether any item is
    ``reparameterised``. Each row is evaluated on its own text, regardless of its id. Null and empty
    texts are never flagged, and an empty benchmark flags no rows.
    """
    overlaps = find_overlaps(docs, benchmark, **options).groupBy("row_key")
    overlaps = overlaps.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    keyed_docs = select_texts(docs, row_key=row_key(docs))
    return join_aggregates(keyed_docs, overlaps, ["row_key"], "left").select(
        "doc_id",
        *alias_columns(
            contaminated=isnotnull("coverage"),
            item_ids=coalesce("item_ids", array()),
            coverage=zeroifnull("coverage"),
            reparameterised=col("reparameterised").eqNullSafe(True),
        ),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, leaving the rest unchanged."""
    contaminated_keys = find_overlaps(docs, benchmark, **options).select("row_key")
    return without_keys(docs, materialize(contaminated_keys))


def _tokenized(texts: DataFrame) -> DataFrame:
    """Tokenize ``text``, adding lowercase ``words``, their ``template`` and hashes of both."""

    def to_template_token(token: Column, word: Column) -> Column:
        is_name = (
            (token != word) & (token != upper(token)) & ~word.isin(SENTENCE_STARTERS)
        )
        return (
            when(
                F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS),
                NUMBER,
            )
            .when(word.isin(UNITS), UNIT)
            .when(is_name, NAME)
            .otherwise(word)
        )

    def add_with_pushdown_barrier(df: DataFrame, **arrays: Column) -> DataFrame:
        """Add ``arrays`` through a generator so predicate pushdown cannot recompute them."""
        return df.select("*", inline_outer(array(struct(*alias_columns(**arrays)))))

    df = add_with_pushdown_barrier(
        texts, raw=regexp_extract_all("text", lit(_TOKEN), 0)
    )
    df = add_with_pushdown_barrier(
        df, words=transform("raw", lambda token: lower(token))
    )
    df = add_with_pushdown_barrier(
        df, template=zip_with("raw", "words", to_template_token)
    )
    return add_with_pushdown_barrier(
        df.drop("raw"),
        word_hashes=transform("words", lambda word: xxhash64(word)),
        template_hashes=transform("template", lambda token: xxhash64(token)),
    )


def _window_key(form: str, position: Column, width: int) -> Column:
    """Hash ``width`` tokens starting at ``position`` into a join key, without copying them."""
    return xxhash64(
        *[get(f"{form}_hashes", position + offset) for offset in range(width)]
    )


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """Explode items into sliding windows, with a join ``key`` for both words and template.

    A template window that is mostly slots would match any list of names or numbers, so it only gets
    a word key. Windows are sliced before exploding to avoid copying the full item into every row.
    """
    num_tokens = size("words")
    width = least(num_tokens, lit(window))

    def build_window(position: Column) -> Column:
        template, words = (
            F.slice(name, position + 1, width) for name in ("template", "words")
        )
        tokens = zip_with(
            template,
            words,
            lambda kind, word: struct(*alias_columns(kind=kind, word=word)),
        )
        is_selective = 8 * size(_filter_slots(tokens)) <= 5 * width
        template_key = when(is_selective, _window_key("template", position, window))
        keys = array(_window_key("word", position, window), template_key)
        return struct(
            *alias_columns(keys=keys, item_place=position, width=width, tokens=tokens)
        )

    item = struct("item_id", *alias_columns(digest=xxhash64("text"), size=num_tokens))
    windows = items.withColumn("item", item).select(
        "item",
        inline_outer(transform(sequence(lit(0), num_tokens - width), build_window)),
    )
    key = explode(array_distinct(array_compact("keys")))
    return windows.withColumn("key", key).drop("keys")


def _find_alignments(matches: DataFrame) -> DataFrame:
    """Collect the ``starts`` of valid windows for each document, item and alignment offset.

    All matching windows are valid if their slot substitutions are consistent. Otherwise, only
    verbatim matches are kept.
    """
    doc_words, doc_template = (
        F.slice(name, 1, "width") for name in ("words", "template")
    )
    substitutions = zip_with(
        "tokens", doc_words, lambda token, word: token.withField("found", word)
    )
    is_verbatim = doc_words == col("tokens.word")
    aligned = (
        matches.filter(is_verbatim | (doc_template == col("tokens.kind")))
        .groupBy("row_key", "item", (col("place") - col("item_place")).alias("offset"))
        .agg(
            collect_set("item_place").alias("starts"),
            collect_set(value_or_null(is_verbatim, "item_place")).alias(
                "verbatim_starts"
            ),
            _flatten_distinct_arrays(_filter_slots(substitutions)).alias("fillings"),
        )
        .withColumn("consistent", _is_consistent(col("fillings")))
    )
    is_changed = col("fillings.word") != col("fillings.found")
    return aligned.select(
        "row_key",
        "item",
        value_or_null("consistent", "starts")
        .otherwise(col("verbatim_starts"))
        .alias("starts"),
        (col("consistent") & is_changed).alias("reparameterised"),
    )


def _flatten_distinct_arrays(arrays: ColumnOrName) -> Column:
    """Aggregate a group's distinct ``arrays`` into one flattened array."""
    return flatten(collect_set(arrays))


def _filter_slots(
    tokens: Column, slot_types: tuple[str, ...] = (NUMBER, NAME, UNIT)
) -> Column:
    return F.filter(tokens, lambda token: token["kind"].isin(*slot_types))


def _is_consistent(substitutions: Column) -> Column:
    """Check that each item value maps to one document value and that names map one-to-one."""

    def has_unique_mapping(slots: Column, key_field: str) -> Column:
        # Spark deduplicates strings by hashing, but structs by pairwise comparison.
        pairs = transform(
            slots, lambda slot: concat_ws(" ", slot["word"], slot["found"])
        )
        return size(array_distinct(pairs)) == size(array_distinct(slots[key_field]))

    return has_unique_mapping(substitutions, "word") & has_unique_mapping(
        _filter_slots(substitutions, (NAME,)), "found"
    )
