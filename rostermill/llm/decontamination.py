"""Detect benchmark contamination in a corpus, including copies with changed numbers, names or units.

Items and documents are normalized to templates in which numbers, names and units are replaced with
typed placeholders. Sliding windows (word n-grams) of the templates are hash-joined. A modified passage
counts only if it fills the item's placeholders consistently. Only DataFrame operations are used.

Names are detected by capitalization, so the plain lowercased words are joined as well to catch copies
whose case was changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    lower,
    ltrim,
    pmod,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    xxhash64,
)

from rostermill.llm.frames import row_key, materialize, text_or_empty, with_findings
from rostermill.operators.lookup import lookup_join_materialized
from rostermill.session import get_partition_count

# A word, a number with its separators, or a currency or percent sign.
_TOKEN_PATTERN = r"\p{L}[\p{L}\p{M}]*|\p{N}+(?:[.,]\p{N}+)*+|[\p{Sc}%]"

# Units of length, mass, volume, time and money. Matched only after a number, with an optional plural s.
_UNITS = """
    mm cm m km millimeter centimeter meter metre kilometer kilometre inch inches ft foot feet yard mile
    mph mg g kg gram kilogram ton tonne oz ounce lb pound ml l liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro yen rupee usd eur gbp percent degree
""".split()

# Common English sentence starters, which are not treated as names despite being capitalized.
_SENTENCE_STARTERS = """
    A After All An And Are As At Before But By Calculate Can Did Do Does During Each Every Find For From
    Given He Her His How I If In Is It Its Let Of On One She Since So Suppose That The Their Then There
    These They This To Was We What When Where Which While Who Why With You
""".split()

# Each rule replaces one token, matched with its leading space, with one placeholder.
_PLACEHOLDERS = {
    r" \p{N}[^ ]*": " <number>",
    rf" <number> (?i:(?:{'|'.join(_UNITS)})s?)(?![^ ])": " <number> <unit>",
    r" [\p{Sc}%]": " <unit>",
    rf" (?=\p{{Lu}})(?!(?:{'|'.join(_SENTENCE_STARTERS)})(?![^ ]))[^ ]+": " <name>",
}

# A window with fewer non-placeholder words would match almost any text.
_MIN_FIXED_WORDS = 4

# Maximum row count of the broadcast Bloom filter, regardless of benchmark size.
_BLOOM_FILTER_SLOTS = 1 << 21


def find_benchmark_items(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = 8,
    min_words: int = 13,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Add ``leaks``, the items of ``benchmark_df`` (``item_id``, ``text``) found in each document.

    An item matches if windows of ``window_size`` words cover at least ``min_words`` of its words, or a
    ``min_coverage`` fraction of them. Punctuation and whitespace are ignored. Windows with the same
    document-to-item offset form a passage. If a passage maps one of the item's names, numbers or units
    to two values, or two different names to the same value, only its verbatim windows count.

    Each leak has ``item_id``, ``matched_words``, ``item_words`` and a ``reparameterised`` flag. Items
    shorter than the window must match in full, and items that are null or under four words never
    match. Duplicate items count once. Null or empty text has no leaks, and rows with a null or
    duplicate id get the leaks of their own text.
    """
    index_df = materialize(
        _build_benchmark_windows(benchmark_df, window_size), "benchmark-windows"
    )
    widths = index_df.agg(collect_set("width")).first()[0]
    views_df = _build_text_views(
        docs_df.select(row_key().alias("key"), text_or_empty().alias("text"))
    )
    windows_df = _explode_windows(
        views_df.withColumn("width", explode(lit(widths).cast("array<int>")))
    )
    candidates_df = materialize(
        _bloom_prefilter(
            windows_df.select("key", "hash", "position", "words"), index_df
        ),
        "likely-windows",
    )
    salt = pmod(F.hash("key"), lit(get_partition_count(docs_df.sparkSession)))
    matches_df = lookup_join_materialized(candidates_df, index_df, ["hash"], salt)

    # One row per item word covered by a passage, paired with the aligned document word.
    aligned_df = matches_df.selectExpr(
        "key",
        "item",
        "item_position",
        "position - item_position AS shift",
        "words = item_words AS verbatim",
        "posexplode(arrays_zip(form, item_words, words)) AS (step, pair)",
    ).selectExpr(
        "key",
        "item",
        "shift",
        "verbatim",
        "item_position + step AS place",
        "if(pair.form LIKE '<%', pair.form, NULL) AS slot",
        "pair.item_words AS original",
        "pair.words AS value",
    )
    matched_items_df = (
        _filter_consistent_matches(aligned_df.distinct())
        .groupBy("key", "item")
        .agg(
            size(collect_set("place")).alias("matched_words"),
            expr("any(value != original) AS reparameterised"),
        )
        .filter(
            col("matched_words")
            >= least(lit(min_words), col("item.length") * min_coverage)
        )
    )
    leak = expr(
        "struct(item.item_id, matched_words, item.length AS item_words, reparameterised)"
    )
    leaks_df = matched_items_df.groupBy("key").agg(
        sort_array(collect_list(leak)).alias("leaks")
    )
    return with_findings(docs_df, leaks_df, "leaks")


def _build_text_views(texts_df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``views``: a lowercase array of template tokens, a separator and plain tokens."""
    tokenized_text = concat(
        lit(" "), array_join(regexp_extract_all("text", lit(_TOKEN_PATTERN), 0), " ")
    )
    template = col("text")
    for pattern, placeholder in _PLACEHOLDERS.items():
        template = regexp_replace(template, pattern, placeholder)
    views = split(lower(concat(ltrim(template), lit(" |"), "text")), " ")
    return (
        texts_df.withColumn("text", tokenized_text)
        .withColumn("views", views)
        .drop("text")
    )


def _explode_windows(views_df: DataFrame) -> DataFrame:
    """Explode both views into ``width``-word windows with ``form``, ``hash``, ``position`` and ``words``."""
    return (
        views_df.selectExpr("*", "int(size(views) div 2) AS length")
        .selectExpr("*", "length - width + 1 AS per_view")
        .selectExpr(
            "*",
            "explode(if(per_view > 0, sequence(0, 2 * per_view - 1), NULL)) AS number",
        )
        .selectExpr("*", "if(number < per_view, number, number - per_view) AS position")
        .selectExpr(
            "*",
            "slice(views, position + if(number < per_view, 1, length + 2), width) AS form",
            "slice(views, position + length + 2, width) AS words",
        )
        .withColumn("hash", xxhash64("form"))
    )


def _build_benchmark_windows(benchmark_df: DataFrame, window_size: int) -> DataFrame:
    items_df = benchmark_df.select(
        "item_id",
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )
    views_df = _build_text_views(items_df).withColumn(
        "width", expr(f"least({window_size}, int(size(views) div 2))")
    )
    return (
        _explode_windows(views_df)
        .filter(
            f"size(filter(form, word -> word NOT LIKE '<%')) >= {min(_MIN_FIXED_WORDS, window_size)}"
        )
        .selectExpr(
            "hash",
            "width",
            "form",
            "struct(item_id, text_hash, length) AS item",
            "position AS item_position",
            "words AS item_words",
        )
        .distinct()
    )


def _bloom_prefilter(windows_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Keep the windows whose hash is in the index, plus a few false positives, without shuffling them.

    The index is aggregated into a blocked Bloom filter where each hash sets three bits of one 64-bit slot.
    """
    slot = expr(f"hash & {_BLOOM_FILTER_SLOTS - 1} AS slot")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in (32, 38, 44)
    )
    bloom_df = index_df.groupBy(slot).agg(expr(f"bit_or({mask_sql}) AS taken"))
    joined_df = windows_df.select("*", slot).join(broadcast(bloom_df), "slot")
    return joined_df.filter(f"(taken | {mask_sql}) = taken").drop("slot", "taken")


def _filter_consistent_matches(aligned_df: DataFrame) -> DataFrame:
    """Keep rows from verbatim windows and from passages that fill their placeholders consistently."""
    passage_key = ("key", "item", "shift")

    def has_multiple_values(column: str, group_by: str) -> Column:
        window_spec = Window.partitionBy(*passage_key, "slot", group_by)
        return F.min(column).over(window_spec) != F.max(column).over(window_spec)

    is_one_to_many = isnotnull("slot") & has_multiple_values(
        "value", group_by="original"
    )
    is_many_to_one = col("slot").eqNullSafe("<name>") & has_multiple_values(
        "original", group_by="value"
    )
    return (
        aligned_df.repartition("key", "item")
        .withColumn("conflict", is_one_to_many | is_many_to_one)
        .withColumn(
            "conflict", F.max("conflict").over(Window.partitionBy(*passage_key))
        )
        .filter("verbatim OR NOT conflict")
    )
