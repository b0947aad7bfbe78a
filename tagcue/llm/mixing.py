"""Mix sources according to target weights, using balanced sampling within each source.

All documents in a source have the same expected number of copies. The integer part is always included, and the
fractional part is sampled with the cube method so that the source's word and document counts both match their
expected values. The flight phase runs on bounded-size blocks, and undecided units are regrouped into fewer blocks
for the next round. The landing phase runs once a source is down to one block, so even the largest source incurs
the rounding error of only a single landing phase.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tagcue.llm import cube
from tagcue.llm.corpus import row_key, with_join_hint, temp_column_name
from tagcue.llm.ordering import with_rank
from tagcue.operators.joins import lookup
from tagcue.sources.scratch import Stored, store
from tagcue.tasks import map_blocks

# Enough documents per block to balance out an outlier that is 100 times the typical length.
BLOCK_UNITS = 1024

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_UNIT_SCHEMA = (
    "stratum struct<source: string>, blocks bigint, draw bigint, key struct<doc_id: bigint, content: bigint>, "
    "size bigint, repeats bigint, chance double"
)

WeightFunction = Callable[[Stored], DataFrame]


def fixed_weights(weight: Column) -> WeightFunction:
    """Return a weight function based on an expression over `source`. Null and negative weights are treated as 0."""
    return lambda sources: sources.rows.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns `weights` round-robin to sources sorted by code point, nulls last."""
    sort_key = struct(isnull("source").alias("last"), "source")
    weight = lit(list(map(float, weights)))[(col("rank") - 1) % len(weights)]
    return lambda sources: with_rank(sources, sort_key).withColumn("weight", weight)


class SourceMixture:
    """Determines how many copies of each `doc_id, source, text` row to sample.

    Results are deterministic regardless of partitioning. Sizes are word counts, with 0 for null or empty text. A total
    of `budget` times the corpus word count is allocated to sources by weight. Each source is capped at `max_copies`
    times its own size, and the excess is redistributed to the others. Null is treated as a regular source, and sources
    with no words are not sampled. Rows with the same id, source and text get the same number of copies.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: WeightFunction,
        budget: float = 1.0,
        max_copies: int = 3,
        seed: int = 0,
    ):
        self._docs = docs
        self._key = row_key("source", "text")
        word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast(
            "bigint"
        )
        # Wrap the source in a struct to get a null-safe join key.
        keyed_df = docs.select(
            struct("source").alias("stratum"),
            self._key.alias("key"),
            word_count.alias("size"),
        )
        units = store(
            keyed_df.groupBy("stratum", "key", "size").agg(count("*").alias("repeats"))
        )
        sources_df = units.rows.groupBy("stratum").agg(
            F.sum(col("size") * col("repeats")).alias("source_size"),
            ceil(count("*") / BLOCK_UNITS).alias("blocks"),
        )
        weighted_df = weights(
            store(sources_df.withColumn("source", col("stratum.source")))
        )
        self._sources = _with_targets(weighted_df, budget, max_copies)
        undecided_df = lookup(
            units, self._sources.select("stratum", "blocks", "rate"), ["stratum"]
        ).withColumns({"draw": xxhash64("key", lit(seed)), "chance": col("rate") % 1})
        self._decided = Stored(_balanced_sample(undecided_df), units.count)

    def shares(self) -> DataFrame:
        """Return `doc_id, size, source_size, target, taken, copies, source` per input row. `taken` is a word count."""
        exploded_df = self._copies().withColumn(
            "repeat", explode(sequence(lit(1), "repeats"))
        )
        sampled_words = (col("copies") * col("size")).alias("taken")
        return exploded_df.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "stratum.source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset with all input columns, repeating each row once per sampled copy."""
        key_col = temp_column_name()
        copies_col = temp_column_name()
        copy_counts = store(
            self._copies()
            .where(col("copies") > 0)
            .select("key", "copies")
            .toDF(key_col, copies_col)
        )
        sampled_df = self._docs.join(
            with_join_hint(copy_counts), self._key == col(key_col)
        )
        return sampled_df.withColumn(
            copies_col, explode(sequence(lit(1), copies_col))
        ).drop(key_col, copies_col)

    def _copies(self) -> DataFrame:
        units_df = lookup(
            self._decided,
            self._sources.select("stratum", "source_size", "target", "rate"),
            ["stratum"],
        )
        return units_df.withColumn(
            "copies", floor("rate") + col("chance").cast("bigint")
        )


def _with_targets(sources_df: DataFrame, budget: float, max_copies: int) -> Stored:
    """Add `target` and `rate` by water-filling: raise the words per unit weight until no more sources hit their cap."""
    size = col("source_size")
    weight = col("weight")
    sources = store(
        sources_df.withColumn("weight", greatest(weight.cast("double"), lit(0.0))),
        words=F.sum(size),
    )
    cap = size * max_copies
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        capped_words, uncapped_weight = sources.rows.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_scale = (
            (budget * sources.metrics["words"] - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            break
        scale = next_scale
    target = least(cap, weight * scale)
    rate = coalesce(try_divide(target, size), lit(0.0))
    return store(
        sources.rows.select(
            "stratum",
            "source_size",
            "blocks",
            target.alias("target"),
            rate.alias("rate"),
        )
    )


def _balanced_sample(units_df: DataFrame) -> DataFrame:
    """Resolve each inclusion probability (`chance`) to 0 or 1. Each round leaves about 1/30 of its units undecided."""
    is_undecided = (col("chance") > 0) & (col("chance") < 1)
    rounds = []
    while not rounds or rounds[-1].metrics["undecided"]:
        block_id = pmod(xxhash64("draw", "blocks"), "blocks").alias("block")
        blocks_df = units_df.select(
            "stratum", "blocks", block_id, "draw", "key", "size", "repeats", "chance"
        )
        sampled_df = map_blocks(
            blocks_df,
            ["stratum", "block"],
            partial(_sample_block, BLOCK_UNITS),
            _UNIT_SCHEMA,
        )
        rounds.append(store(sampled_df, undecided=count_if(is_undecided)))
        units_df = rounds[-1].rows.where(is_undecided)
    return reduce(DataFrame.union, (result.rows for result in rounds)).where(
        ~is_undecided
    )


def _sample_block(block_units: int, block: list[tuple]) -> Iterator[tuple]:
    (stratum, *_), (num_blocks, *_), _, seeds, keys, sizes, repeats, inclusion_probs = (
        zip(*block)
    )
    balancing_vars = np.array([np.multiply(sizes, repeats), repeats], float)
    rng = np.random.default_rng([abs(seeds[0]), num_blocks])
    inclusion_probs = cube.run_flight_phase(
        np.array(inclusion_probs), balancing_vars, rng
    )
    if num_blocks == 1:
        inclusion_probs = cube.run_landing_phase(inclusion_probs, balancing_vars, rng)
    next_num_blocks = math.ceil(num_blocks * cube.MAX_LANDING_UNITS / block_units)
    return (
        (stratum, next_num_blocks, *unit)
        for unit in zip(seeds, keys, sizes, repeats, inclusion_probs)
    )
