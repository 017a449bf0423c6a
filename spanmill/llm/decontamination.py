"""Find benchmark items in a corpus, even when their numbers, names or units have been changed.

Texts are converted to templates in which those tokens are typed placeholders. Token windows from the corpus are
hash-joined with those from the benchmark. Windows that match at the same offset form an alignment, which counts only if
it fills the item's slots consistently: equal values in the item must be equal in the document, and distinct values must
stay distinct. Only built-in Spark expressions are used, and only matching windows are shuffled.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    exists,
    explode,
    expr,
    flatten,
    forall,
    get,
    greatest,
    initcap,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from spanmill.llm.documents import KEY, key_columns, exclude_documents
from spanmill.operators.lookups import Lookup
from spanmill.storage import materialize, materialize_with_metric

_log = logging.getLogger(__name__)

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words, and the units of money, length, mass, volume, time and ratio that word problems use.
_ONES = "one two three four five six seven eight nine".split()
_TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_COMPOUNDS = [
    f"{tens}{separator}{ones}" for tens in _TENS for separator in "- " for ones in _ONES
]
NUMBER_WORDS = [
    "zero",
    *_ONES,
    *_TEENS,
    *_TENS,
    *_COMPOUNDS,
    "hundred",
    "thousand",
    "million",
    "billion",
    "dozen",
]
UNIT_WORDS = """
    $ € £ ¥ dollar dollars cent cents euro euros yen
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches ft foot feet yard yards mile miles mph
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    % percent ° degree degrees
""".split()

# A token is a word, a number such as "1,250.5", "3rd" or "twenty-five", or a unit symbol. Other punctuation and all
# whitespace are ignored. Only words ending in "y" are checked as the possible start of a compound number.
# In scripts without spaces, each letter is a token, along with its combining marks. The ranges cover Thai and Lao,
# Myanmar, Khmer, kana and Bopomofo, and Han.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{312F}\x{31A0}-\x{31FF}\x{FF66}-\x{FF9F}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)
_UNSPACED_CHAR_PATTERN = rf"[\p{{L}}&&[{_UNSPACED_SCRIPT_RANGES}]]\p{{M}}*+"
_LETTER_PATTERN = rf"[a-zA-Z[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]"
_DIGITS_PATTERN = r"[0-9]++(?:[.,][0-9]++){0,6}"
_COMPOUND_SUFFIX_PATTERN = f"(?i:(?<=y)(?<=(?<!{_LETTER_PATTERN})(?:{'|'.join(_TENS)}))[- ](?:{'|'.join(_ONES)})(?!{_LETTER_PATTERN}))"
_ORDINAL_SUFFIX_PATTERN = f"(?i:(?:st|nd|rd|th)(?!{_LETTER_PATTERN}))"
_TOKEN_PATTERN = f"{_LETTER_PATTERN}++{_COMPOUND_SUFFIX_PATTERN}?|{_DIGITS_PATTERN}{_ORDINAL_SUFFIX_PATTERN}?|[$€£¥%°]|{_UNSPACED_CHAR_PATTERN}"
# Matches an amount of money with either a leading currency symbol or a trailing symbol or currency name.
_MONEY_PATTERN = f"([$€£¥]) ?({_DIGITS_PATTERN})|(?<![0-9])({_DIGITS_PATTERN}) ?([$€£¥]|(?i:dollars?|cents?|euros?|pounds?|yen)(?!{_LETTER_PATTERN}))"
_ITEM_COLUMNS = ("item_id", "item_hash", "item_tokens")


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching uses windows of ``window`` tokens, and a shorter item forms a single window. Items with fewer than
    ``shortest_item`` tokens are too generic to indicate contamination, so they are skipped with a warning and listed by
    ``skipped_items``. Matches must cover at least ``min_tokens`` of the item's tokens (letters in scripts without
    spaces count as half) or at least the fraction ``min_coverage``.

    In an alignment, at least the fraction ``min_consistency`` of the slots must be conflict-free. Because placeholders
    alone match any table or list, it also needs ``min_literals`` literal words or unchanged names. Otherwise only its
    unchanged windows count.
    """

    window: int = 8
    shortest_item: int = 5
    min_tokens: int = 13
    min_coverage: float = 0.8
    min_consistency: float = 0.9
    min_literals: int = 3


def tokens(text: Column) -> Column:
    """Tokenize text into words, numbers and unit symbols, without normalizing them."""
    return regexp_extract_all(coalesce(text, lit("")), lit(_TOKEN_PATTERN), 0)


def template_tokens(column: str) -> Column:
    """Lowercase a column's tokens and replace numbers, units and names (any mixed-case word) with placeholders."""
    # A SQL expression sends the word lists to the JVM in one call. Only digits and symbols sort before letters, so most
    # words need just one comparison and one lookup.
    numbers, units = (
        ", ".join(f"'{word}'" for word in word_list)
        for word_list in (NUMBER_WORDS, UNIT_WORDS)
    )
    return expr(f"""
        zip_with(`{column}`, transform(`{column}`, word -> lower(word)), (word, folded) -> CASE
            WHEN word < 'A' OR folded IN ({numbers}, {units}) THEN IF(folded IN ({units}), '{UNIT}', '{NUMBER}')
            WHEN word = folded OR word = upper(word) THEN folded
            ELSE '{NAME}'
        END)
    """)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    *,
    max_broadcast_keys: int = 4_000_000,
) -> DataFrame:
    """Return one row per document (``doc_id`` and ``text_hash``) and benchmark ``item_id`` found in its ``text``.

    ``matched_tokens`` and ``coverage`` measure how much of the item was found, ``changed_slots`` counts the numbers,
    names and units that differ, and ``first_token`` is the start of the match in the document. Benchmark window hashes
    are broadcast in batches of about ``max_broadcast_keys``, with one pass over the corpus per batch.

    Null and empty texts never match, and long texts are not truncated. Duplicate rows count once, and items with
    identical text are reported under their smallest id. Null ids are preserved. An empty corpus or benchmark produces
    no rows.
    """
    if n_skipped := skipped_items(benchmark, rules).count():
        message = "%d benchmark items have fewer than %d tokens and are not searched; skipped_items lists them."
        _log.warning(message, n_skipped, min(rules.shortest_item, rules.window))

    index_stats = struct(count("*"), collect_set("width"), bool_or("is_bare"))
    items = _expand_item_variants(benchmark)
    index, (n_windows, widths, has_placeholder_windows) = materialize_with_metric(
        _build_item_windows(items, rules), index_stats
    )
    texts = _with_template(
        documents.select(*key_columns(), tokens(col("text")).alias("words"))
    )

    n_passes = max(math.ceil(2 * n_windows / max_broadcast_keys), 1)
    hits = []
    for pass_index in range(n_passes):
        is_in_batch = pmod("item_hash", lit(n_passes)) == pass_index
        batch_hits = _find_matching_windows(
            texts,
            items.filter(is_in_batch),
            index.filter(is_in_batch),
            widths or [rules.window],
        )
        hits.append(materialize(batch_hits))
    hits = reduce(DataFrame.union, hits).withColumn(
        "shape", array_join(template_tokens("window"), " ")
    )

    keyed = hits.withColumn("key", explode(array("shape", _verbatim_key()))).drop(
        "shape"
    )
    matches = _join_index(
        keyed,
        index.drop("window_hash", "shape", "is_bare"),
        "key",
        spread_by=[*KEY, "start"],
    )
    if has_placeholder_windows:
        matches = _add_placeholder_windows(
            materialize(matches), hits, index.filter("is_bare")
        )
    return _summarize_alignments(_build_alignments(matches, rules), rules)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the documents not flagged by ``find_leaks``, unchanged. Each row is evaluated on its own text only."""
    return exclude_documents(documents, find_leaks(documents, benchmark, rules))


def skipped_items(benchmark: DataFrame, rules: LeakRules = LeakRules()) -> DataFrame:
    """Return the ``item_id``, ``text`` and ``item_tokens`` of items that are too short to search for.

    With ``shortest_item=1``, every item with at least one token is searched for, and short items must match in full.
    """
    items = benchmark.select(
        "item_id", "text", size(tokens(col("text"))).alias("item_tokens")
    )
    return items.filter(
        col("text").isNotNull()
        & (col("item_tokens") < min(rules.shortest_item, rules.window))
    )


def _with_template(texts: DataFrame) -> DataFrame:
    return texts.withColumn("template", template_tokens("words"))


def _explode_window_starts(width: Column | int, stride: int = 1) -> Column:
    """Generate a row for every ``stride``-th start position at which a window of ``width`` tokens fits."""
    last_start = size("words") - width
    return explode(when(last_start >= 0, sequence(lit(0), last_start, lit(stride))))


def _template_hash(start_column: str, widths: Sequence[int]) -> Column:
    """Hash the template window at ``start_column``. With multiple widths, the row's ``width`` column selects one."""
    window_tokens = [get("template", col(start_column) + i) for i in range(max(widths))]
    optional_tokens = (
        when(col("width") > i, window_tokens[i])
        for i in range(min(widths), max(widths))
    )
    return xxhash64(*window_tokens[: min(widths)], *optional_tokens)


def _find_matching_windows(
    texts: DataFrame, items: DataFrame, index: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return the ``start`` and tokens of each document ``window`` whose hash is in the index.

    Every window contains a shorter anchor that starts at a multiple of the stride. Only these anchors are hashed across
    the whole corpus; full windows are hashed only where the anchor also occurs in an item.
    """
    stride = max(min(widths) // 2, 1)
    anchor_width = min(widths) - stride + 1
    anchor_hash = _template_hash("anchor", [anchor_width]).alias("anchor_hash")
    anchors = (
        items.withColumn("anchor", _explode_window_starts(anchor_width))
        .select(anchor_hash)
        .distinct()
    )
    return (
        texts.withColumn("anchor", _explode_window_starts(anchor_width, stride))
        .select("*", anchor_hash)
        .join(broadcast(anchors), "anchor_hash")
        .withColumn("start", explode(sequence(col("anchor") - (stride - 1), "anchor")))
        .withColumn("width", explode(lit(sorted(widths))))
        .filter(col("start").between(0, size("words") - col("width")))
        .withColumn("window_hash", _template_hash("start", widths))
        .join(broadcast(index.select("window_hash").distinct()), "window_hash")
        .select(*KEY, "start", _window_words().alias("window"))
    )


def _window_words() -> Column:
    return F.slice("words", col("start") + 1, col("width"))


def _verbatim_key() -> Column:
    """Build a join key that matches windows on both their template (``shape``) and their lowercased tokens."""
    return concat("shape", lit("="), lower(array_join("window", " ")))


def _join_index(
    df: DataFrame, index: DataFrame, join_key: str, spread_by: Sequence[str]
) -> DataFrame:
    matched_entries = index.join(df.groupBy(join_key).count(), join_key)
    row_bytes = 256 + 2 * octet_length(to_json(struct("*")))
    lookup = Lookup.store(
        matched_entries, [join_key], uses=col("count"), row_bytes=row_bytes
    )
    return lookup.join(df, spread_by=spread_by).drop("count")


def _add_placeholder_windows(
    matches: DataFrame, hits: DataFrame, placeholder_windows: DataFrame
) -> DataFrame:
    """Add placeholder-only windows whose template matches at the position implied by an existing alignment.

    If their slots have changed, these windows can only extend an alignment seeded by other windows. The join key
    therefore includes their position, which avoids pairing every table in the corpus with every table in the benchmark.
    """
    offset = (col("start") - col("item_start")).alias("offset")
    alignments = materialize(matches.select(*KEY, "item_hash", offset).distinct())
    expected = _join_index(
        alignments, placeholder_windows, "item_hash", spread_by=[*KEY, "offset"]
    )
    expected = expected.withColumn("start", col("offset") + col("item_start"))
    # Struct comparison is null-safe for fields, so null ids still match.
    join_key = struct(*KEY, "start", "shape").alias("site")
    placeholder_matches = expected.select("*", join_key).join(
        hits.select(join_key, "window").hint("merge"), "site"
    )
    return matches.union(placeholder_matches.select(*matches.columns))


def _is_placeholder(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)


def _is_unspaced_char(token: Column) -> Column:
    return token.rlike(f"^[{_UNSPACED_SCRIPT_RANGES}]")


def _expand_item_variants(benchmark: DataFrame) -> DataFrame:
    """Expand each item into its original form and the variants that would produce a different template.

    The variants are lowercase and title case, since names are detected by case, and one with currencies and amounts
    swapped, so that "$5" also matches "7 euros". ``is_titled`` flags a title-case variant that differs from the
    original.
    """
    original = tokens(col("text"))
    currency_swapped = tokens(regexp_replace("text", _MONEY_PATTERN, " $2 $1 $4 $3 "))
    variants = array(
        original,
        transform(original, lower),
        transform(original, initcap),
        currency_swapped,
    )
    words = explode(
        array_distinct(
            F.filter(variants, lambda variant: size(variant) == size(original))
        )
    )
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    is_title_case = (col("words") == transform(original, initcap)) & (
        col("words") != original
    )
    expanded = items.withColumn("words", words).withColumn("is_titled", is_title_case)
    return _with_template(
        expanded.select(
            "item_id", xxhash64("text").alias("item_hash"), "words", "is_titled"
        )
    )


def _build_item_windows(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Build each item's windows with their slots and the join ``key`` used to seed an alignment.

    The key is the template, provided it has at least one literal word. Placeholder-only windows must match verbatim to
    seed an alignment. So must the title-case variant, in which ordinary words would be mistaken for names.
    """
    widths = range(min(rules.shortest_item, rules.window), rules.window + 1)
    is_placeholder_only = forall("template", _is_placeholder)
    is_title_case = col("is_titled")

    def build_slot(token: Column, position: Column) -> Column:
        value = lower(get("window", position)).alias("value")
        return when(
            _is_placeholder(token),
            struct(position.alias("place"), value, (token == NAME).alias("is_name")),
        )

    return (
        items.withColumn(
            "width", greatest(least(size("words"), lit(widths[-1])), lit(widths[0]))
        )
        .withColumn("start", _explode_window_starts(col("width")))
        .withColumn("window_hash", _template_hash("start", widths))
        .select(
            "*", size("words").alias("item_tokens"), _window_words().alias("window")
        )
        .withColumn("template", F.slice("template", col("start") + 1, col("width")))
        .withColumn("shape", array_join("template", " "))
        .select(
            *_ITEM_COLUMNS,
            "window_hash",
            "width",
            col("start").alias("item_start"),
            "shape",
            (is_placeholder_only & ~is_title_case).alias("is_bare"),
            when(is_placeholder_only | is_title_case, _verbatim_key())
            .otherwise(col("shape"))
            .alias("key"),
            array_compact(transform("template", build_slot)).alias("slots"),
        )
        .distinct()
    )


def _build_alignments(matches: DataFrame, rules: LeakRules) -> DataFrame:
    """Group matching windows by document, item and offset. Group size is bounded by the item's length."""
    item_start = col("item_start")

    def bind_slot(slot: Column) -> Column:
        document_value = lower(get("window", slot["place"]))
        return slot.withField("place", item_start + slot["place"]).withField(
            "found", document_value
        )

    def is_changed(binding: Column) -> Column:
        return binding["value"] != binding["found"]

    def collect_union(arrays: Column) -> Column:
        return array_distinct(flatten(collect_set(arrays)))

    def count_distinct_bindings(*fields: str) -> Column:
        return size(
            array_distinct(arrays_zip(*(col("bindings")[field] for field in fields)))
        )

    positions = sequence(item_start, item_start + col("width") - 1)
    unspaced_positions = F.filter(
        positions, lambda _, i: _is_unspaced_char(get("window", i))
    )
    n_conflicts = count_distinct_bindings("value", "found") - least(
        count_distinct_bindings("value"), count_distinct_bindings("found")
    )
    is_consistent = size("bindings") - n_conflicts >= rules.min_consistency * size(
        "bindings"
    )
    n_literals = size("matched") - size(
        F.filter("bindings", lambda binding: is_changed(binding) | ~binding["is_name"])
    )
    is_template_match = is_consistent & (n_literals >= rules.min_literals)
    return (
        matches.withColumn("bindings", transform("slots", bind_slot))
        .groupBy(*KEY, *_ITEM_COLUMNS, (col("start") - item_start).alias("offset"))
        .agg(
            collect_union(positions).alias("matched"),
            collect_union(unspaced_positions).alias("characters"),
            collect_union(when(~exists("bindings", is_changed), positions)).alias(
                "unchanged"
            ),
            collect_union(col("bindings")).alias("bindings"),
        )
        .select(
            *KEY,
            *_ITEM_COLUMNS,
            "offset",
            "characters",
            when(is_template_match, col("matched"))
            .otherwise(col("unchanged"))
            .alias("places"),
            when(is_template_match, size(F.filter("bindings", is_changed)))
            .otherwise(0)
            .alias("changed_slots"),
        )
    )


def _summarize_alignments(alignments: DataFrame, rules: LeakRules) -> DataFrame:
    """Aggregate alignments per document and item, since each inserted or deleted word starts a new alignment."""
    unspaced_position = when(array_contains("characters", col("place")), col("place"))
    n_weighted_tokens = col("matched_tokens") - col("matched_characters") / 2
    return (
        alignments.withColumn("place", explode("places"))
        .groupBy(*KEY, *_ITEM_COLUMNS)
        .agg(
            count_distinct("place").alias("matched_tokens"),
            size(collect_set(unspaced_position)).alias("matched_characters"),
            F.max("changed_slots").alias("changed_slots"),
            F.min(col("offset") + col("place")).alias("first_token"),
        )
        .withColumn("coverage", col("matched_tokens") / col("item_tokens"))
        .filter(
            (n_weighted_tokens >= rules.min_tokens)
            | (col("coverage") >= rules.min_coverage)
        )
        .select(
            *KEY,
            "item_id",
            "matched_tokens",
            "coverage",
            "changed_slots",
            "first_token",
        )
    )
