"""Quality-based data selection by importance resampling (Xie et al. 2023).

The target text and the raw corpus are each modelled as a bag of hashed unigrams and bigrams. A document's importance
weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the top k
yields a weighted sample without replacement.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tagcue.llm.corpus import encode_utf8
from tagcue.llm.hashing import hash_items, hash_ngrams
from tagcue.llm.ordering import with_rank
from tagcue.sources.scratch import store
from tagcue.tasks import chunks, map_partitions, make_row_udf

# Each model has 2^14 buckets regardless of corpus size. Many more buckets would overfit a small target dataset.
BUCKET_BITS = 14
BYTES_PER_BATCH = 2**21

# Matches words and runs of ASCII punctuation.
_TOKEN_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+|[!-/:-@\[-`{-~]+")


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratios of target probability to raw probability, one per n-gram hash bucket."""

    log_ratios: np.ndarray

    def log_weight(self, text: bytes) -> float | None:
        """Return the log importance weight of the full text, or None if it has no tokens."""
        buckets = ngram_buckets(text)
        return self.log_ratios.take(buckets).sum() if len(buckets) else None


def ngram_buckets(text: bytes) -> np.ndarray:
    """Return the hash bucket of each unigram and bigram in a UTF-8 text."""
    token_hashes = hash_items(_TOKEN_PATTERN.findall(text.lower()))
    return (
        np.concatenate([token_hashes, hash_ngrams(token_hashes, 2)])
        >> np.uint64(64 - BUCKET_BITS)
    ).astype(np.int64)


def fit_importance(
    target_df: DataFrame, raw_df: DataFrame, smoothing: float = 1.0
) -> ImportanceModel:
    """Fit an importance model on the n-gram counts of the `text` column in both DataFrames.

    Duplicate rows are counted each time, and null texts are ignored. The target counts are smoothed with an average
    of `smoothing` pseudocounts per bucket, following the raw distribution. A small target therefore has little
    influence, and an empty one gives every document the same weight.
    """
    raw_counts = _bucket_counts(raw_df) + 0.5
    target_counts = _bucket_counts(target_df)
    raw_probs = raw_counts / raw_counts.sum()
    smoothed_counts = target_counts + smoothing * len(raw_probs) * raw_probs
    return ImportanceModel(np.log(smoothed_counts / smoothed_counts.sum() / raw_probs))


def resample(
    docs: DataFrame, model: ImportanceModel, share: float, seed: int = 0
) -> DataFrame:
    """Rank rows by log weight plus Gumbel noise and flag the top `share` fraction as selected.

    Returns `doc_id, log_weight, priority, rank, selected` for each row. The noise is derived from a hash of the id
    and text, so results are reproducible. Duplicate rows tie and get consecutive ranks, and a null id is treated as
    a regular id. A text with no tokens has a null weight, ranks last and is never selected.
    """
    weight_udf = make_row_udf(docs.sparkSession, model.log_weight, "double")
    uniform = (
        shiftrightunsigned(xxhash64("doc_id", "text", lit(seed)), 12) + 0.5
    ) / 2**52
    weighted_df = docs.select(
        "doc_id",
        weight_udf(encode_utf8("text")).alias("log_weight"),
        (-log(-log(uniform))).alias("noise"),
    )
    priorities = store(
        weighted_df.select(
            "doc_id", "log_weight", (col("log_weight") + col("noise")).alias("priority")
        )
    )
    sort_key = struct(
        isnull("priority").alias("last"), (-col("priority")).alias("lag"), "doc_id"
    )
    is_selected = (col("rank") <= math.ceil(share * priorities.count)) & isnotnull(
        "priority"
    )
    return with_rank(priorities, sort_key).withColumn("selected", is_selected)


def _bucket_counts(docs: DataFrame) -> np.ndarray:
    partial_counts_df = map_partitions(
        docs.select(encode_utf8("text")), _count_partition, "bucket int, n bigint"
    )
    totals = partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["n"].to_numpy(), 2**BUCKET_BITS
    )


def _count_partition(rows: Iterator[tuple[bytes]]) -> Iterator[dict]:
    counts = np.zeros(2**BUCKET_BITS, np.int64)
    for texts in chunks((text for (text,) in rows if text), len, BYTES_PER_BATCH):
        counts += np.bincount(
            np.concatenate(list(map(ngram_buckets, texts))), minlength=len(counts)
        )
    nonzero_buckets = np.flatnonzero(counts)
    yield {"bucket": nonzero_buckets, "n": counts[nonzero_buckets]}
