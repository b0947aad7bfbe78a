"""Language identification using rank-order profiles (Cavnar and Trenkle 1994).

A profile ranks the most frequent character n-grams of length one to three. A text is assigned the language whose
profile has the smallest out-of-place distance to its own.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagcue.llm.corpus import temp_column_name, with_struct_fields
from tagcue.llm.hashing import count_unique
from tagcue.operators.ranking import ranking_order, top_k
from tagcue.tasks import chunks, map_partitions, make_row_udf

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Sizes in characters of a chunk for n-gram sorting and of a batch for pre-aggregating counts before the shuffle.
CHARACTERS_AT_ONCE = 2**16
CHARACTERS_PER_BATCH = 2**22

# Each n-gram is packed into one integer, using 21 bits per code point.
CODE_POINT_BITS = 21
SPACE_CODE_POINT = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted language labels and their profiles, stored as one entry per (n-gram, language) pair sorted by `grams`."""

    languages: list[str]
    size: int
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    text_size: int = 300

    def identify(self, text: str | None) -> tuple[str, float]:
        """Return the closest language and its score, 1 - (out-of-place distance / maximum possible distance)."""
        ngrams, counts = _count_text_ngrams(text or "")
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        top_indices = np.sort(
            (counts.max() - counts) * len(ngrams) + np.arange(len(ngrams))
        )[: self.text_size] % len(ngrams)
        profile = ngrams[top_indices]
        starts, stops = (
            np.searchsorted(self.grams, profile, side) for side in ("left", "right")
        )
        match_counts = stops - starts
        text_ranks = np.repeat(np.arange(len(profile)), match_counts)
        entry_indices = (
            np.arange(len(text_ranks)) + (stops - np.cumsum(match_counts))[text_ranks]
        )
        # An n-gram missing from a language's profile gets the maximum penalty, which is the profile size.
        ngram_scores = np.maximum(
            self.size - np.abs(self.ranks[entry_indices] - text_ranks), 0
        )
        language_scores = np.bincount(
            self.owners[entry_indices], ngram_scores, len(self.languages)
        )
        return self.languages[language_scores.argmax()], language_scores.max() / (
            self.size * len(profile)
        )


def fit_language_profiles(
    labelled_df: DataFrame, size: int = 2000, text_size: int = 300
) -> LanguageProfiles:
    """Build a profile of the `size` most frequent n-grams in `text` for each `lang`.

    Counts are pre-aggregated before the shuffle, so a dominant language does not become a hot key. Ties are broken
    by n-gram, shortest first. Duplicate rows are counted each time, and rows with a null `lang` or `text` are
    skipped. To bound the model size, more than `MAX_LANGUAGES` distinct labels raise a ValueError. `text_size` is
    the profile length used for input texts at prediction time.
    """
    partial_counts_df = map_partitions(
        labelled_df.select("lang", "text").dropna(),
        _count_partition_ngrams,
        "lang string, gram bigint, n bigint",
    )
    totals_df = partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top_ngrams_df = top_k(totals_df, ["lang"], ranking_order("n", "gram"), size)
    entries = top_ngrams_df.limit(MAX_LANGUAGES * size + 1).toArrow().sort_by("gram")
    languages, language_indices = np.unique(
        np.array(entries["lang"].to_pylist(), object), return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    ngrams = entries["gram"].to_numpy()
    ranks = entries["rank"].to_numpy() - 1
    return LanguageProfiles(
        list(languages), size, ngrams, language_indices, ranks, text_size
    )


def with_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1) based on the full `text`, without reading other columns or shuffling.

    Texts that are null or contain no letters get `und` and 0, as do all texts if `profiles` is empty. Ties go to the
    language that sorts first by name. Duplicate rows get identical results.
    """
    return with_struct_fields(
        docs, _predict_language(docs, profiles), ["lang_pred", "score"]
    )


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, for which `with_language` predicts a known language with at least `min_score`."""
    prediction_col = temp_column_name()
    is_known = (col(prediction_col).lang_pred != UNDETERMINED) & (
        col(prediction_col).score >= min_score
    )
    return (
        docs.withColumn(prediction_col, _predict_language(docs, profiles))
        .where(is_known)
        .drop(prediction_col)
    )


def _predict_language(docs: DataFrame, profiles: LanguageProfiles) -> Column:
    return make_row_udf(
        docs.sparkSession, profiles.identify, "lang_pred string, score double"
    )("text")


def _count_partition_ngrams(rows: Iterator[tuple[str, str]]) -> Iterator[dict]:
    for batch in chunks(rows, lambda row: len(row[1]) + 1, CHARACTERS_PER_BATCH):
        texts_by_language = defaultdict(list)
        for language, text in batch:
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            ngrams, counts = _count_text_ngrams(" ".join(texts))
            yield {"lang": [language] * len(ngrams), "gram": ngrams, "n": counts}


def _count_text_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text's lowercased, space-padded words, along with their counts."""
    padded = f" {text.lower()}  "
    starts = range(0, len(padded) - 2, CHARACTERS_AT_ONCE)
    chunk_counts = [
        count_unique(_extract_ngrams(padded[start : start + CHARACTERS_AT_ONCE + 2]))
        for start in starts
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


def _extract_ngrams(chunk: str) -> np.ndarray:
    """Return the packed n-grams that start before the last two characters of `chunk`."""
    code_points = (
        _build_letter_table()
        .take(np.frombuffer(chunk.encode("utf-32-le"), np.uint32))
        .astype(np.int64)
    )
    is_letter = code_points != SPACE_CODE_POINT
    first_is_letter = is_letter[:-2]
    second_is_letter = is_letter[1:-1]
    bigrams = code_points[:-2] << CODE_POINT_BITS | code_points[1:-1]
    trigrams = bigrams << CODE_POINT_BITS | code_points[2:]
    return np.concatenate(
        [
            code_points[:-2].compress(first_is_letter),
            bigrams.compress(first_is_letter | second_is_letter),
            trigrams.compress(second_is_letter),
        ]
    )


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.strings.isalpha(code_points.view("U1")), code_points, SPACE_CODE_POINT
    )
