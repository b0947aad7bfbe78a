"""Interaction downsampling (the "interaction cut" of Schelter, Boden and Markl 2012).

Very long rows and very frequent tokens are expensive and add little signal. Each is downsampled to about `limit`
pairs. Sampling is deterministic per pair, so reruns and task retries keep the same pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from tagcue.functions.statistics import deterministic_uniform
from tagcue.operators.joins import lookup
from tagcue.sources.scratch import Stored

# Downsampling defaults: pairs to keep per row and per token, and the sampling seed.
MAX_INTERACTIONS = 500
SEED = 1234


def with_token_pair_counts(
    pairs: Stored, tokens: Stored, by: Sequence[str] = (), above: int = 0
) -> DataFrame:
    """Join the `token_rows` count from `tokens` onto distinct pairs as `token_pairs`.

    Counts of `above` or less are left null, which limits the lookup table to frequent tokens.
    """
    frequent_tokens = tokens.part(tokens.rows.where(col("token_rows") > above)).renamed(
        token_rows="token_pairs"
    )
    return lookup(pairs, frequent_tokens, [*by, "kind", "token"], "left")


def is_in_downsample(limit: int = MAX_INTERACTIONS, seed: int = SEED) -> Column:
    """Check whether to keep a pair. Sampling is only evaluated if `row_pairs` or `token_pairs` exceeds `limit`."""
    max_count = greatest("row_pairs", "token_pairs", lit(limit))
    return (max_count == limit) | (
        deterministic_uniform(seed, "row_id", "token") <= limit / max_count
    )
