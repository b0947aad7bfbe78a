"""Tokenisers.

Training and serving clean text differently, and stored models depend on both behaviours. Training splits on
Unicode whitespace, keeps underscores and drops URLs. Serving splits on ASCII whitespace, removes
underscores and keeps URLs. Both remove all non-ASCII letters.

The patterns use Java's named ASCII classes, which match several times faster than ranges such as A-Z.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    coalesce,
    col,
    exists,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    split,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tagcue.kinds import PLACEHOLDER

# A cleaned token that contains this substring is treated as a URL.
URL_MARKER = "http"


def clean_token(text: Column | str) -> Column:
    """Keep only ASCII letters, digits and underscores, and lowercase the result."""
    return lower(regexp_replace(text, r"\W+", ""))


def clean_live_word(text: Column | str) -> Column:
    """Keep only ASCII letters and digits, and lowercase the result."""
    return lower(regexp_replace(text, r"\P{Alnum}+", ""))


def remove_empty_tokens(tokens: Column | str) -> Column:
    """Remove null and empty tokens from an array. A null array becomes an empty array."""
    return coalesce(F.filter(tokens, lambda token: token != ""), array())


def placeholder_if_empty(tokens: Column) -> Column:
    """Replace an empty array with one containing only the placeholder."""
    return when(size(tokens) > 0, tokens).otherwise(array(lit(PLACEHOLDER)))


def cleaned_pieces(text: Column | str) -> Column:
    """Split on Unicode whitespace, clean each token and drop URLs. Tokens that become empty are kept."""
    raw_tokens = regexp_extract_all(text, lit(r"\P{IsWhite_Space}+"), 0)
    return F.filter(
        transform(raw_tokens, clean_token), lambda token: ~token.contains(URL_MARKER)
    )


def training_words(text: Column | str) -> Column:
    """Return the non-empty tokens from `cleaned_pieces`."""
    return array_remove(cleaned_pieces(text), "")


def training_tags(hashtags: Column | str) -> Column:
    """Clean hashtags and drop any that end up empty."""
    return remove_empty_tokens(transform(hashtags, clean_token))


def serving_words(text: Column | str) -> Column:
    """Clean the text, split on ASCII whitespace and drop empty tokens."""
    cleaned = lower(regexp_replace(text, r"[^\p{Alnum}\s]+", ""))
    return array_remove(split(cleaned, r"\s"), "")


def serving_tags(hashtags: Column | str) -> Column:
    """Lowercase hashtags and drop empty ones, with no other cleaning."""
    return remove_empty_tokens(transform(hashtags, lower))


def serving_line(text: Column | str) -> Column:
    """Return the cleaned tokens as a single line. A token that becomes empty keeps its separator."""
    collapsed = rtrim(regexp_replace(text, r"\s+", " "))
    return lower(regexp_replace(collapsed, r"[^\p{Alnum}\s]+", ""))


def query_words(text: Column | str) -> Column:
    """Lowercase a free-text query and split it on spaces, with no other cleaning."""
    return split(lower(text), " ")


def has_any_term(text: Column | str, terms: Sequence[str]) -> Column:
    """Check whether the text contains all words of at least one term. A term with no words never matches."""
    tokenized_terms = F.filter(
        array(*(serving_words(lit(term)) for term in terms)),
        lambda term: size(term) > 0,
    )
    return exists(
        tokenized_terms, lambda term: size(array_except(term, serving_words(text))) == 0
    )


def without_hashtags(text: Column | str) -> Column:
    """Remove tokens that start with '#' from the text."""
    return regexp_replace(text, r"(?<!\S)#\S*", "")


def bare_id(qualified_id: Column | str) -> Column:
    """Return the part after the last colon, or the whole id if there is no colon."""
    return substring_index(qualified_id, ":", -1)


def id_order(id_col: str) -> Column:
    """Return a numeric sort and lookup key that clusters ids issued around the same time."""
    return coalesce(col(id_col).try_cast("bigint"), xxhash64(id_col))


def id_number(text: Column) -> Column:
    """Parse an id of 1 to 18 ASCII digits as a bigint; null for any other input."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))
