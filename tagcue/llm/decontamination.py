"""Detect and remove benchmark contamination by scanning each text with a suffix automaton of the test items.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word is a *hit* if it is
part of a match of `window` consecutive words of an item, or of an entire item shorter than `window`.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    length,
    lit,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from tagcue.llm.corpus import (
    with_join_hint,
    temp_column_name,
    encode_utf8,
    with_struct_fields,
)
from tagcue.llm.suffix_automaton import SuffixAutomaton
from tagcue.sources.scratch import store
from tagcue.tasks import make_row_udf

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces, preserving byte offsets.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_WORD_PATTERN = re.compile(rb"[^ ]+")

# Bytes of item text per automaton. The automaton uses about 150 times this much memory.
AUTOMATON_BYTES = 2**20

OVERLAP_FIELDS = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "longest_match": "bigint",
    "items": "array<string>",
    "spans": "array<struct<start: int, stop: int>>",
    "remainder": "string",
}


class Benchmark:
    """Test items (`item_id, text`), hash-partitioned so that each partition fits in one automaton.

    A single partition needs one corpus scan and no shuffle. Each additional partition adds a scan, from which only
    the hits are stored. Items with no words never match, duplicate items count once, and an item with a null id
    still matches but is not listed in the results.
    """

    def __init__(self, items: DataFrame, window: int = 10):
        self._items = store(
            items.select(col("item_id").cast("string"), "text")
            .dropna(subset="text")
            .distinct()
        )
        self._parts = int(self._items.size // AUTOMATON_BYTES) + 1
        self._window = window

    def with_findings(self, docs: DataFrame) -> DataFrame:
        """Add the `OVERLAP_FIELDS` columns, computed over each document's full `text`.

        `spans` are the maximal runs of hits, as word offsets; `items` are sorted as strings; `longest_match`
        is the longest run of words that is shared with an item and ends in a hit. `remainder` is the text with the
        spans removed, or null if there are none. Null or empty text has no words. Duplicate rows get the same results.
        """
        overlap_col = temp_column_name()
        return with_struct_fields(
            self._scanned(docs, col("text"), overlap_col),
            col(overlap_col),
            list(OVERLAP_FIELDS),
        ).drop(overlap_col)

    def decontaminate(self, docs: DataFrame, max_coverage: float = 0.5) -> DataFrame:
        """Remove matched spans from `text`, and update `n_chars` if that column exists.

        A document is dropped if the fraction of its words that are hits exceeds `max_coverage`, or if removing the
        spans creates a new match. Rows without hits are unchanged, including null or empty texts and duplicates.
        """
        overlap_col = temp_column_name()
        rescan_col = temp_column_name()
        df = self._scanned(docs, col("text"), overlap_col)
        df = df.where(col(overlap_col).n_hit <= max_coverage * col(overlap_col).n_words)
        remainder = col(overlap_col).remainder
        if self._parts == 1:
            df = df.where(~col(overlap_col).remainder_is_hit)
        else:
            df = self._scanned(store(df).rows, remainder, rescan_col).where(
                col(rescan_col).n_hit == 0
            )
        if "n_chars" in docs.columns:
            df = df.withColumn("n_chars", coalesce(length(remainder), "n_chars"))
        return df.withColumn("text", coalesce(remainder, "text")).drop(
            overlap_col, rescan_col
        )

    def _scanned(self, docs: DataFrame, text: Column, name: str) -> DataFrame:
        """Add the overlap results as a struct column. The first partition's scan merges in the hits of all others."""
        if self._parts == 1:
            return docs.withColumn(name, self._scan(0, text))
        key_col = temp_column_name()
        digest = unhex(sha2(text, 256))
        scans = (
            docs.select(digest.alias(key_col), self._scan(part, text).alias(name))
            for part in range(1, self._parts)
        )
        hits = [
            store(
                scan.where(col(name).n_hit > 0)
                .withColumn(name, col(name).dropFields("remainder"))
                .distinct()
            )
            for scan in scans
        ]
        hits_by_text = reduce(DataFrame.union, (part.rows for part in hits)).groupBy(
            key_col
        )
        other_hits = store(hits_by_text.agg(collect_list(name).alias(name)))
        joined = docs.join(with_join_hint(other_hits), digest == col(key_col), "left")
        return joined.withColumn(name, self._scan(0, text, col(name))).drop(key_col)

    def _scan(self, part: int, text: Column, *other_hits: Column) -> Column:
        items = self._items.rows.where(
            pmod(xxhash64("item_id", "text"), lit(self._parts)) == part
        )
        scanner = _OverlapScanner(tuple(map(tuple, items.collect())), self._window)
        schema = (
            ", ".join(f"{field} {dtype}" for field, dtype in OVERLAP_FIELDS.items())
            + ", remainder_is_hit boolean"
        )
        return make_row_udf(items.sparkSession, scanner.findings, schema)(
            encode_utf8(text), *other_hits
        )


@dataclass(frozen=True, eq=False)
class _OverlapScanner:
    items: tuple[tuple[str | None, str], ...]
    window: int

    def findings(self, text: bytes, other_hits: list[dict] | None = None) -> tuple:
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        longest_match, matches = _automaton(self).scan(words)
        spans = [(start, stop) for start, stop, _ in matches]
        items = set().union(*{item_ids for _, _, item_ids in matches})
        for overlap in other_hits or ():
            spans += [(span["start"], span["stop"]) for span in overlap["spans"]]
            items.update(overlap["items"])
            longest_match = max(longest_match, overlap["longest_match"])
        spans = _merge_spans(spans)
        hit_count = sum(stop - start for start, stop in spans)
        remainder = _remove_spans(spans, text, normalized) if spans else None
        remainder_is_hit = bool(
            spans and _automaton(self).scan(_tokenize(remainder))[1]
        )
        return (
            len(words),
            hit_count,
            longest_match,
            sorted(items - {None}),
            spans,
            remainder,
            remainder_is_hit,
        )


@lru_cache(maxsize=1)
def _automaton(scanner: _OverlapScanner) -> SuffixAutomaton:
    """Build the scanner's automaton. Each worker caches only the most recently used one."""
    return SuffixAutomaton(
        [(item_id, _tokenize(text)) for item_id, text in scanner.items], scanner.window
    )


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def _remove_spans(spans: list[tuple[int, int]], text: bytes, normalized: bytes) -> str:
    """Replace each span of words in the text with a newline."""
    word_offsets = [word.span() for word in _WORD_PATTERN.finditer(normalized)]
    starts = [0, *(word_offsets[stop - 1][1] for _, stop in spans)]
    stops = [*(word_offsets[start][0] for start, _ in spans), len(text)]
    return b"\n".join(text[start:stop] for start, stop in zip(starts, stops)).decode()
