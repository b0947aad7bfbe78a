"""Nearest neighbour search for sparse non-negative vectors and for sets.

A self-join on a common feature is quadratic, so each item is compared with only a few items per feature: those with
the highest values, or those adjacent to it in MinHash order.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tagcue.functions.statistics import round_half_up
from tagcue.operators.joins import lookup, tiled_join
from tagcue.operators.matrices import for_each_index
from tagcue.operators.products import top_k_dot_products
from tagcue.operators.ranking import ranking_order, top_k
from tagcue.sources.scratch import Stored, store

# Cosine: the initial number of top postings scanned per feature, and its growth factor per iteration.
LEADERS = 512
DEPTH_GROWTH_FACTOR = 4

# The pruned search shuffles its matches, so use it only if it cuts them by this factor or the vector is very long.
PRUNING_GAIN = 64
LONG_VECTOR_THRESHOLD = 1_000_000

# Jaccard: the number of LSH bands (sort orders), the neighbours per band, and the maximum bucket size for one task.
BANDS = 128
NEIGHBOURS_PER_BAND = 2
ITEMS_PER_TILE = 4096


def cosine_neighbours(vectors: DataFrame, count: int) -> DataFrame:
    """Return the exact nearest neighbours of `item, feature, value` vectors as `item, other, similarity, shared, rank`.

    Most items are compared with every item that shares a feature in a single task, which emits only the nearest.
    Items with very common features scan the highest-valued postings first.
    """
    entries = store(vectors)
    norms = entries.part(
        entries.rows.groupBy("item").agg(sqrt(F.sum(col("value") ** 2)).alias("norm"))
    )
    unit_value = (col("value") / col("norm")).alias("value")
    unit_vectors = store(
        lookup(entries, norms, ["item"]).select("item", "feature", unit_value)
    )
    pruning_items = _select_items_for_pruning(unit_vectors)
    full_scan_queries = replace(
        unit_vectors, rows=lookup(unit_vectors, pruning_items, ["item"], "anti")
    ).renamed(item="row")
    # Request one extra neighbour because each item matches itself.
    products = top_k_dot_products(
        full_scan_queries, unit_vectors.renamed(value="weight"), count + 1
    ).toDF("item", "other", "product", "shared")
    nearest = _select_most_similar(products.where(col("item") != col("other")), count)
    if not pruning_items.count:
        return nearest
    pruning_queries = store(lookup(unit_vectors, pruning_items, ["item"], "semi"))
    return nearest.union(
        _run_threshold_algorithm(
            pruning_queries,
            unit_vectors.renamed(item="other", value="other_value"),
            count,
        )
    )


def _select_items_for_pruning(unit_vectors: Stored) -> Stored:
    """Select items that are too long for one task, or have far more matches in total than in the top postings."""
    feature_counts = store(
        unit_vectors.rows.groupBy("feature")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    with_counts = lookup(
        unit_vectors.select("item", "feature"), feature_counts, ["feature"], "left"
    ).fillna(1, ["holders"])
    exceeds_min_gain = F.sum("holders") > PRUNING_GAIN * F.sum(
        least("holders", lit(LEADERS))
    )
    items = with_counts.groupBy("item").agg(
        (exceeds_min_gain | (F.count("*") > LONG_VECTOR_THRESHOLD)).alias("pruned")
    )
    return store(items.where("pruned").select("item"))


def _run_threshold_algorithm(
    queries: Stored, postings: Stored, count: int
) -> DataFrame:
    """Find the nearest neighbours of unit query vectors with the threshold algorithm (Fagin, Lotem and Naor 2003).

    Each query starts with the highest-valued postings of its features, and scans deeper only while an unseen item
    could still be among its nearest neighbours.
    """
    finalised, pending, depth = [], [], LEADERS
    while True:
        top_postings = top_k(
            postings.rows, ["feature"], ranking_order("other_value", "other"), depth + 1
        )
        ranked = store(top_postings, crowded=count_if(col("rank") > depth))
        prefixes = ranked.rows.where(col("rank") <= depth).drop("rank")
        products = _sum_partial_products(
            [
                _compute_partial_products(
                    tiled_join(queries.rows, prefixes, ["feature"])
                ),
                *pending,
            ]
        )
        if not ranked.metrics["crowded"]:
            return _select_most_similar(
                reduce(DataFrame.union, finalised, products), count
            )

        partial_scores = store(products)
        postings, frontier = _get_remaining_postings(
            postings, ranked.where(col("rank") > depth)
        )
        queries = store(lookup(queries, frontier, ["feature"]))
        bounds = store(
            _compute_bounds(queries.rows, partial_scores.rows, count),
            open=count_if("open"),
        )
        queries = queries.select("item", "feature", "value")
        with_bounds = lookup(partial_scores, bounds, ["item"], "left").fillna(
            {"open": False}
        )
        terminated = with_bounds.where(~col("open"))
        candidates = terminated.where(
            round_half_up(col("product") + col("slack")) >= col("to_beat")
        )
        probes = tiled_join(queries.rows, candidates.select("item", "other"), ["item"])
        finalised.append(
            _sum_partial_products(
                [
                    terminated,
                    _compute_partial_products(
                        lookup(probes, postings, ["other", "feature"])
                    ),
                ]
            )
        )
        if not bounds.metrics["open"]:
            return _select_most_similar(reduce(DataFrame.union, finalised), count)
        queries = store(lookup(queries, bounds.where("open"), ["item"], "semi"))
        pending = [with_bounds.where("open")]
        depth = depth * DEPTH_GROWTH_FACTOR


def jaccard_neighbours(
    item_features: DataFrame, count: int, min_size: int = 1
) -> DataFrame:
    """Return approximate nearest neighbours from distinct `item, feature` rows as `item, other, similarity, rank`.

    Only items with at least `min_size` features are considered. Candidates come from MinHash, as in an LSH forest
    (Bawa, Condie and Ganesan 2005): in each band, items with the same minimum hash are sorted by the following hashes
    and paired with adjacent items. True neighbours can be missed, but candidate similarities are exact.
    """
    entries = store(item_features)
    signature = for_each_index("min(xxhash64(feature, {i}))", BANDS + 2).alias(
        "signature"
    )
    signatures = entries.rows.groupBy("item").agg(F.count("*").alias("size"), signature)
    candidates = store(
        _generate_candidate_pairs(store(signatures.where(col("size") >= min_size)))
    )
    probes = tiled_join(candidates.rows, entries.rows, ["item"])
    shared_features = lookup(
        probes, entries.renamed(item="other"), ["other", "feature"], "semi"
    )
    similarity = (col("count") / (col("sizes") - col("count"))).alias("similarity")
    symmetric_pairs = array(
        struct("item", "other"),
        struct(col("other").alias("item"), col("item").alias("other")),
    )
    scored = (
        shared_features.groupBy("item", "other", "sizes")
        .count()
        .select(inline(symmetric_pairs), similarity)
    )
    return top_k(scored, ["item"], ranking_order("similarity", "other"), count)


def _generate_candidate_pairs(items: Stored) -> DataFrame:
    """Return distinct candidate pairs: the smaller `item`, the `other`, and the sum of their set `sizes`."""
    band = col("band")
    bands = items.rows.withColumn(
        "band", explode(sequence(lit(0), lit(BANDS - 1)))
    ).select(
        struct("size", "item").alias("member"),
        xxhash64(band, col("signature")[band]).alias("bucket"),
        F.slice("signature", band + 2, 2).alias("following"),
    )
    tile_counts = (
        bands.groupBy("bucket")
        .agg(ceil(F.count("*") / ITEMS_PER_TILE).alias("tiles"))
        .where("tiles > 1")
    )
    bucketed = lookup(
        Stored(bands, BANDS * items.count), store(tile_counts), ["bucket"], "left"
    )
    # Break ties differently in each band so that items with identical sets get enough distinct candidates.
    order = ["following", xxhash64("bucket", "member")]
    window = Window.partitionBy("bucket", pmod(xxhash64("following"), "tiles")).orderBy(
        *order
    )
    next_members = array(
        *(
            lead("member", offset + 1).over(window)
            for offset in range(NEIGHBOURS_PER_BAND)
        )
    )
    adjacent = bucketed.withColumn("ahead", next_members).select(
        "member", explode(array_compact("ahead")).alias("partner")
    )
    smaller = least("member", "partner")
    larger = greatest("member", "partner")
    pairs = adjacent.select(
        smaller["item"], larger["item"], smaller["size"] + larger["size"]
    )
    return pairs.toDF("item", "other", "sizes").distinct()


def _get_remaining_postings(
    postings: Stored, next_postings: Stored
) -> tuple[Stored, Stored]:
    """Return the unscanned postings and, per feature, the first unscanned posting and the next `lower_value`."""
    cursors = next_postings.select("feature", "other", "other_value").renamed(
        other="next", other_value="next_value"
    )
    is_lower = col("other_value") < col("next_value")
    is_tied = (col("other_value") == col("next_value")) & (col("other") >= col("next"))
    remaining = store(lookup(postings, cursors, ["feature"]).where(is_lower | is_tied))
    lower_value = F.max(when(is_lower, col("other_value")).otherwise(0.0)).alias(
        "lower_value"
    )
    frontier = remaining.rows.groupBy("feature", "next", "next_value").agg(lower_value)
    return remaining.select(*postings.rows.columns), store(frontier)


def _compute_bounds(queries: DataFrame, found: DataFrame, count: int) -> DataFrame:
    """Return each item's maximum remaining score (`slack`), similarity threshold (`to_beat`) and `open` flag.

    A search stays open while an unseen item could beat the threshold. An unseen item scores the full `slack` only if
    it ties with the next posting in every list, and it must then also win the tie-break by name.
    """
    unseen_bounds = queries.groupBy("item").agg(
        F.sum(col("value") * col("next_value")).alias("slack"),
        F.min(col("value") * (col("next_value") - col("lower_value"))).alias("step"),
        F.max("next").alias("first_tied"),
        sqrt(F.sum(col("value") ** 2)).alias("length"),
    )
    kth_nearest = (
        _select_most_similar(found, count)
        .where(col("rank") == count)
        .withColumnRenamed("similarity", "to_beat")
    )
    threshold = col("to_beat")
    upper_bound = round_half_up(col("slack"))
    can_enter_top_k = (
        (upper_bound > threshold)
        | ((upper_bound == threshold) & (col("first_tied") < col("other")))
        | (round_half_up(col("slack") - col("step")) >= threshold)
    )
    is_open = threshold.isNull() | (
        can_enter_top_k & (round_half_up(col("length")) >= threshold)
    )
    return unseen_bounds.join(kth_nearest, "item", "left").select(
        "item", "slack", "to_beat", is_open.alias("open")
    )


def _compute_partial_products(matches: DataFrame) -> DataFrame:
    product = (col("value") * col("other_value")).alias("product")
    return matches.where(col("item") != col("other")).select(
        "item", "other", product, lit(1).alias("shared")
    )


def _sum_partial_products(parts: list[DataFrame]) -> DataFrame:
    products = reduce(
        DataFrame.union,
        (part.select("item", "other", "product", "shared") for part in parts),
    )
    return products.groupBy("item", "other").agg(
        F.sum("product").alias("product"), F.sum("shared").alias("shared")
    )


def _select_most_similar(products: DataFrame, count: int) -> DataFrame:
    scored = products.select(
        "item", "other", round_half_up(col("product")).alias("similarity"), "shared"
    )
    return top_k(scored, ["item"], ranking_order("similarity", "other"), count)
