"""Detect leaked credentials by linking their components, using only DataFrame operations.

A credential has up to three components: an identifier, a secret and an endpoint. Strong matches are
always reported. A weak match, such as a short password, a username or a URL, is inconclusive on its
own. It is reported only if an interval join finds a complementary component nearby in the same scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rostermill.llm.frames import row_key, materialize, text_or_empty, with_findings
from rostermill.llm.spans import redact

STRONG_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

# Patterns applied to every document.
_PATTERNS = {
    "assign": _ASSIGNMENT_PATTERN,
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
    "url_password": r"://[^\s/:@]*+:[^\s/@]++@",
    # A maximal run of token characters that contains a digit and is not a URL host or path.
    "random": "(?<![A-Za-z0-9+/_.-])(?!//)(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+={0,2}",
}
# Applied only to documents matching a pattern above. Blank lines, [sections] and code fences end a scope.
_CONTEXT_PATTERNS = {
    "login": (
        r"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|uid|login|client_?id|app_?id|account_?(?:name|sid)|key_?id)"
        r"""["']? *[:=] *["']?[a-z0-9._@-]{2,}"""
    ),
    "endpoint": (
        r"""(?i)(?<![a-z])(?:(?:host(?:name)?|server|endpoint|url)["']? *[:=] *["']?(?=[a-z0-9-]+[.:])"""
        r"""|(?!http)[a-z][a-z0-9+]{1,15}://|https?://(?=[^\s/]*(?:api|auth|login|@|:[0-9])))[^\s"'<>]+"""
    ),
    "scope": r"(?m)\n[ \t\r]*\n|^\[[^\[\]\n]+\][ \t]*$|^```",
}

_KINDS_BY_ROLE = {
    "secret": ("assign", "hex", "short_assign", "url_password", "random"),
    "identifier": ("access", "login"),
    "endpoint": ("endpoint",),
}
_KIND_ORDER = (
    *STRONG_KINDS,
    "short_assign",
    "url_password",
    "random",
    "login",
    "endpoint",
)
_STRONG_VALUE_LENGTH, _WEAK_VALUE_LENGTH = 12, 4


def find_secrets(docs_df: DataFrame, max_distance: int = 200) -> DataFrame:
    """Add ``secrets``: (``kind``, ``start``, ``end``) spans in code points, sorted by start, then kind.

    Strong kinds are ``assign`` (a full assignment of 12 or more characters to a password, secret,
    token or API key), ``access`` (an access key id) and ``hex`` (16 or more hex digits). Weak secrets
    are ``short_assign``, ``url_password`` and ``random`` (a long mixed-case string with digits); they
    require an identifier or endpoint within ``max_distance`` characters. A ``login`` or ``endpoint``
    (a service address, not a web page) requires a nearby secret. Spans of different kinds may overlap.

    Null or empty text has no spans. Rows with a null or duplicate id get the spans of their own text.
    """
    candidates_df = materialize(_find_candidate_spans(docs_df), "credential-parts")
    is_strong = col("kind").isin(*STRONG_KINDS)
    findings_df = candidates_df.filter(is_strong).unionByName(
        _filter_linked_spans(
            candidates_df.filter(~is_strong), candidates_df, max_distance
        )
    )
    kind_rank = array_position(lit(list(_KIND_ORDER)), col("kind"))
    sorted_spans = sort_array(collect_list(struct("start", kind_rank, "kind", "end")))
    spans = transform(
        sorted_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return with_findings(
        docs_df, findings_df.groupBy("key").agg(spans.alias("secrets")), "secrets"
    )


def redact_secrets(
    docs_df: DataFrame, marker: str = "[REDACTED]", max_distance: int = 200
) -> DataFrame:
    """Run :func:`find_secrets` and replace the spans in ``text`` with ``marker``. Null text stays null."""
    return find_secrets(docs_df, max_distance).withColumn(
        "text", redact(col("text"), col("secrets"), marker)
    )


def _find_candidate_spans(docs_df: DataFrame) -> DataFrame:
    """Return one row per strong or weak match: ``key``, ``scope``, ``kind``, ``start``, ``end``."""

    def extract_matches(pattern: str) -> Column:
        return regexp_extract_all("text", lit(pattern), 0)

    def zip_with_gaps(name: str, pattern: str) -> Column:
        gaps = when(size(name) > 0, F.slice(split("text", pattern), 1, size(name)))
        matches_with_gaps = arrays_zip(col(name).alias("match"), gaps.alias("gap"))
        return struct(lit(name).alias("pattern"), matches_with_gaps.alias("found"))

    has_match = greatest(*map(size, _PATTERNS)) > 0
    matches_df = (
        docs_df.select(row_key().alias("key"), text_or_empty().alias("text"))
        .withColumns(
            {name: extract_matches(pattern) for name, pattern in _PATTERNS.items()}
        )
        .withColumns(
            {
                name: when(has_match, extract_matches(pattern))
                for name, pattern in _CONTEXT_PATTERNS.items()
            }
        )
    )
    lengths_df = (
        matches_df.select(
            "key",
            inline(
                array(
                    *(
                        zip_with_gaps(*item)
                        for item in (_PATTERNS | _CONTEXT_PATTERNS).items()
                    )
                )
            ),
        )
        .select("key", "pattern", posexplode("found").alias("number", "one"))
        .select(
            "key",
            "pattern",
            "number",
            _classify_match(col("pattern"), col("one.match")).alias("kind"),
            length("one.gap").alias("gap"),
            length("one.match").alias("length"),
        )
        .distinct()
        .repartition("key")
    )
    # A match's end offset is the running total of its pattern's match lengths and preceding gaps.
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("key", "pattern").orderBy("number")
    )
    scope_id = count_if(col("kind") == "scope").over(
        Window.partitionBy("key").orderBy("start")
    )
    return (
        lengths_df.select(
            "key", "kind", (end - col("length")).alias("start"), end.alias("end")
        )
        .withColumn("scope", scope_id)
        .filter(col("kind").isin(*_KIND_ORDER))
    )


def _classify_match(pattern_name: Column, match: Column) -> Column:
    """Return the kind of a match, or null if it does not qualify as a candidate."""
    value_length = length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
    assignment_kind = when(value_length >= _STRONG_VALUE_LENGTH, "assign").when(
        value_length >= _WEAK_VALUE_LENGTH, "short_assign"
    )
    has_mixed_chars = match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]")
    return when(pattern_name == "assign", assignment_kind).when(
        (pattern_name != "random") | has_mixed_chars, pattern_name
    )


def _filter_linked_spans(
    weak_df: DataFrame, candidates_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return the weak spans that have a complementary span within ``max_distance`` in the same scope.

    Spans are joined on fixed-width offset bins, after merging the spans of each role in a bin into one
    enclosing interval. Any gap within a bin is narrower than a weak span's search range, so merging
    does not affect the result, and even credential-dense text yields only a few rows per span.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return explode(
            sequence(floor(start / (max_distance + 1)), floor(end / (max_distance + 1)))
        )

    role = coalesce(
        *(
            when(col("kind").isin(*kinds), name)
            for name, kinds in _KINDS_BY_ROLE.items()
        )
    )
    search_start = col("start") - max_distance
    search_end = col("end") + max_distance
    intervals_df = (
        candidates_df.withColumn("cell", explode_bins(col("start"), col("end")))
        .groupBy("key", "scope", "cell", role.alias("other_role"))
        .agg(F.min("start").alias("other_start"), F.max("end").alias("other_end"))
    )
    return (
        weak_df.withColumn("cell", explode_bins(search_start, search_end))
        .join(intervals_df, ["key", "scope", "cell"])
        .filter((role == "secret") != (col("other_role") == "secret"))
        .filter((col("other_start") <= search_end) & (col("other_end") >= search_start))
        .select(*weak_df.columns)
        .distinct()
    )
