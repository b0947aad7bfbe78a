"""Detect credentials in text by linking their parts, using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Matches of *strong* patterns are always
reported. *Weak* patterns match too often for that, so they are reported only when a complementary part occurs nearby
in the same scope. A scope is a paragraph or a `[section]` of a configuration file.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tagcue.sources.scratch import store

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one credential part, matched left to right without overlaps.

    The reported span is capture group `group`, which must end the match, or the entire match if `whole` is set.
    Matches whose capture group has fewer than `shortest` characters are dropped.
    """

    name: str
    role: str
    pattern: str
    group: int = 0
    shortest: int = 1
    strong: bool = False
    whole: bool = False


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_NAME_START = "(?i)(?<![a-z])"
_ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"

# Patterns for credential parts. Spans with the same start offset are reported in this order.
SECRET_PATTERNS = (
    SecretPattern("assign", SECRET, _ASSIGNMENT_PATTERN, 2, 6, strong=True, whole=True),
    SecretPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", strong=True),
    SecretPattern("hex", SECRET, "[0-9a-f]{24,}", strong=True),
    SecretPattern(
        "key",
        SECRET,
        r"(?<![\w+/])(?=[A-Za-z0-9+/]{40}(?![\w+/=]))(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z]).{40}",
    ),
    SecretPattern(
        "pass",
        SECRET,
        rf"""{_NAME_START}(?:pass(?:word|wd|phrase)?|pwd|pin|secret){_ASSIGNMENT_OPERATOR}([^\s"',;]+)""",
        1,
        3,
    ),
    SecretPattern("userinfo", SECRET, r"://[^\s/:@]*:([^\s/@]+)(?=@)", 1),
    SecretPattern(
        "user",
        IDENTIFIER,
        rf"{_NAME_START}(?:user(?:_?name|_?id)?|login|account|client_?id){_ASSIGNMENT_OPERATOR}([\w.@+-]+)",
        1,
    ),
    SecretPattern("url", ENDPOINT, r"://(?:[^\s/@]*@)?([\w.-]*\w(?::\d+)?)", 1),
    SecretPattern(
        "host",
        ENDPOINT,
        rf"{_NAME_START}(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}((?>[\w.-]*\w)(?!://)(?::\d+)?)",
        1,
    ),
)
_SCOPE_BREAK = SecretPattern("break", "break", r"\n[\t\r ]*(?=\n|\[[^\]\n]+\])")


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    max_distance: int = 200,
) -> DataFrame:
    """Return `doc_id, spans` per row. Spans are `kind, start, end, strong, linked`, in code points, end exclusive.

    A secret and an identifier or endpoint are `linked` if they share a scope, do not overlap, and are at most
    `max_distance` characters apart. A weak span inside a strong span of the same role is suppressed.
    Null or empty text has no spans. Rows with null or duplicate ids are scanned independently. Texts are read once
    and only offsets are shuffled. The range join is binned, so the cost stays linear even for a text full of keys.
    """
    all_patterns = [*patterns, _SCOPE_BREAK]
    text = coalesce("text", lit(""))
    match_lengths = [
        _match_lengths(text, pattern, 0).alias(f"found_{index}")
        for index, pattern in enumerate(all_patterns)
    ]
    scanned = docs.select(
        monotonically_increasing_id().alias("row"), "doc_id", "text", *match_lengths
    )
    matches = [
        _match_segment_lengths(text, pattern, col(f"found_{index}"))
        for index, pattern in enumerate(all_patterns)
    ]
    # Materialize to keep the generated row ids stable.
    doc_matches = store(
        scanned.select("row", "doc_id", array(*matches).alias("matches"))
    ).rows
    findings = _with_linked_flag(_parts(doc_matches, all_patterns), max_distance).where(
        col("strong") | col("linked")
    )
    sorted_spans = sort_array(
        collect_list(struct("start", "order", "kind", "end", "strong", "linked"))
    )
    fields = ("kind", "start", "end", "strong", "linked")
    spans = transform(
        sorted_spans, lambda span: struct(*(span[name].alias(name) for name in fields))
    )
    spans_by_row = findings.groupBy("row").agg(spans.alias("spans"))
    return doc_matches.join(spans_by_row, "row", "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _match_lengths(text: Column, pattern: SecretPattern, group: int) -> Column:
    return _lengths(regexp_extract_all(text, lit(pattern.pattern), group))


def _lengths(strings: Column) -> Column:
    return transform(strings, lambda string: F.length(string))


def _match_segment_lengths(
    text: Column, pattern: SecretPattern, match_lengths: Column
) -> Column:
    """Return the lengths of each match, its capture group and the preceding gap, used to compute offsets."""
    gap_lengths = F.slice(
        _lengths(split(text, pattern.pattern)), 1, size(match_lengths)
    )
    group_lengths = (
        _match_lengths(text, pattern, pattern.group) if pattern.group else match_lengths
    )
    return when(
        size(match_lengths) > 0,
        arrays_zip(
            gap_lengths.alias("gap"),
            match_lengths.alias("length"),
            group_lengths.alias("span"),
        ),
    )


def _parts(doc_matches: DataFrame, patterns: Sequence[SecretPattern]) -> DataFrame:
    """Return `row, scope, order, kind, is_secret, strong, start, end` for each candidate credential part."""

    def get_pattern_field(field: str) -> Column:
        return lit([getattr(pattern, field) for pattern in patterns])[col("order")]

    by_pattern = doc_matches.select(
        "row", posexplode("matches").alias("order", "matches")
    )
    matches = by_pattern.select(
        "row", "order", posexplode("matches").alias("number", "match")
    ).repartition("row")
    end = F.sum(col("match.gap") + col("match.length")).over(
        Window.partitionBy("row", "order").orderBy("number")
    )
    length = when(get_pattern_field("whole"), col("match.length")).otherwise(
        col("match.span")
    )
    valid_matches = matches.withColumn("end", end).where(
        col("match.span") >= get_pattern_field("shortest")
    )
    spans = valid_matches.select(
        "row",
        "order",
        get_pattern_field("name").alias("kind"),
        (get_pattern_field("role") == SECRET).alias("is_secret"),
        get_pattern_field("strong").alias("strong"),
        (col("end") - length).alias("start"),
        "end",
    )
    is_break = get_pattern_field("role") == _SCOPE_BREAK.role
    max_strong_end = F.max(when(col("strong"), col("end")).otherwise(0))
    scoped_spans = spans.withColumns(
        {
            "scope": count_if(is_break).over(
                Window.partitionBy("row").orderBy("start")
            ),
            "strong_until": max_strong_end.over(
                Window.partitionBy("row", get_pattern_field("role")).orderBy("start")
            ),
        }
    )
    return scoped_spans.where(
        ~is_break & (col("strong") | (col("end") > col("strong_until")))
    ).drop("strong_until")


def _with_linked_flag(parts: DataFrame, max_distance: int) -> DataFrame:
    """Add `linked` using a range join, implemented as an equi-join on the offset bins that each span overlaps."""

    def explode_bins(margin: int) -> Column:
        first_bin, last_bin = (
            floor(bound / (max_distance + 1))
            for bound in (col("start") - margin, col("end") + margin)
        )
        return explode(sequence(first_bin, last_bin))

    left = parts.withColumn("stretch", explode_bins(max_distance))
    right = parts.withColumn("stretch", explode_bins(0))
    complements = right.select(
        "row",
        "scope",
        "stretch",
        (~col("is_secret")).alias("is_secret"),
        struct("start", "end").alias("other"),
    )
    distance = greatest(
        col("other.start") - col("end"), col("start") - col("other.end")
    )
    candidate_pairs = left.join(
        complements, ["row", "scope", "stretch", "is_secret"], "left"
    )
    return candidate_pairs.groupBy(*parts.columns).agg(
        (count_if(distance.between(0, max_distance)) > 0).alias("linked")
    )
