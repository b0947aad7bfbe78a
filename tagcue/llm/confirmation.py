"""Verify near-duplicate edges within candidate groups, in tiles of bounded size.

A small group is a single tile. A large group is split into blocks, and each block is compared with the group's
most representative texts. This connects most near-duplicates to the group's centre, so they need no pairwise
comparison. Each unmatched (`loose`) text is then compared only with candidates that pass a prefix filter on its
rarest shingles.

The output is `group, node, root`: star edges with the same connected components as the full similarity graph.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tagcue.llm.corpus import encode_utf8
from tagcue.llm.minhash import ShingleSimilarity, find_verified_roots
from tagcue.operators.joins import lookup
from tagcue.operators.ranking import top_k
from tagcue.sources.scratch import Stored, store
from tagcue.tasks import map_blocks

# Target shingles per block. Each text's weight includes a fixed overhead, which caps a block at about 512 texts.
BLOCK_SHINGLES = 2**19
SHINGLES_PER_TEXT = 2**10

_BUCKET_KEYS = ["group", "pooled", "bucket"]


def assign_blocks(groups: DataFrame, texts: Stored) -> Stored:
    """Enrich `group, node` rows with the node's `weight, popularity` and the group's `blocks` count and `centre`."""
    members = store(groups.join(texts.rows.drop("text"), "node"))
    centre = F.max(struct("popularity", "node")).node.alias("centre")
    group_stats = members.rows.groupBy("group").agg(
        ceil(F.sum("weight") / BLOCK_SHINGLES).alias("blocks"), centre
    )
    group_stats = store(group_stats, crowds=count_if(col("blocks") > 1))
    return Stored(
        lookup(members, group_stats, ["group"]),
        members.count,
        metrics=group_stats.metrics,
    )


def verify_small_groups(
    members: DataFrame, texts: Stored, similarity: ShingleSimilarity
) -> DataFrame:
    """Return star edges for groups that fit in a single block."""
    return _verify_tiles(
        members.withColumns({"tile": lit(0), "side": lit(0)}), texts, similarity
    )


def verify_with_prefix_filter(
    members: Stored, prefixes: DataFrame, texts: Stored, similarity: ShingleSimilarity
) -> DataFrame:
    """Return star edges for groups of any size.

    `prefixes` has `node, size, bucket, reach` for nodes in multi-block groups. Two nodes can only match if they
    share a bucket in which each node's `size` is at most the other's `reach`.
    """
    ranked = lookup(
        members, _select_representatives(members.rows), ["group", "node"], "left"
    )
    is_representative = isnotnull("rank")
    tile_ids = when(is_representative, _all_block_ids(col("blocks"))).otherwise(
        array(_hash_block_id(col("blocks")))
    )
    assignments = ranked.withColumn("tile", explode(tile_ids)).withColumn(
        "side", col("node") != col("centre")
    )
    edges = _verify_tiles(assignments, texts, similarity)

    remaining = ranked.where((col("blocks") > 1) & ~is_representative).join(
        edges, ["group", "node"], "left"
    )
    flagged = remaining.select(
        "group",
        "node",
        "weight",
        (~col("root").eqNullSafe(col("centre"))).alias("loose"),
    )
    candidates = _assign_join_sides(store(flagged.join(prefixes, "node")))
    return edges.union(
        _verify_tiles(_assign_tiles(candidates), texts, similarity, two_sided=True)
    )


def _select_representatives(members: DataFrame) -> Stored:
    """Select the top nodes by `popularity` in each multi-block group, up to about half a block."""
    order_by = [desc("popularity"), desc("node")]
    top_nodes = top_k(
        members.where("blocks > 1"),
        ["group"],
        order_by,
        BLOCK_SHINGLES // SHINGLES_PER_TEXT,
    )
    preceding_weight = F.sum("weight").over(
        Window.partitionBy("group").orderBy("rank")
    ) - col("weight")
    representatives = top_nodes.withColumn("ahead", preceding_weight).where(
        col("ahead") < BLOCK_SHINGLES / 2
    )
    return store(representatives.select("group", "node", "rank"))


def _assign_join_sides(entries: Stored) -> Stored:
    """Per bucket, put unmatched nodes that could match on the probe `side` and their candidates on the build side.

    Also emit a single `pooled` bucket per group that combines all of its buckets.
    """
    is_unmatched = col("loose")
    size = col("size")
    reach = col("reach")
    bounds = entries.rows.groupBy("group", "bucket").agg(
        count("*").alias("nodes"),
        F.min(size).alias("least_size"),
        F.max(reach).alias("most_reach"),
        F.min(when(is_unmatched, size)).alias("least_loose_size"),
        F.max(when(is_unmatched, reach)).alias("most_loose_reach"),
    )
    is_probe_side = (
        is_unmatched & (reach >= col("least_size")) & (size <= col("most_reach"))
    )
    is_build_side = (reach >= col("least_loose_size")) & (
        size <= col("most_loose_reach")
    )
    sides = array_compact(array(when(is_probe_side, False), when(is_build_side, True)))
    with_bounds = lookup(
        entries, store(bounds.where("nodes > 1").dropna()), ["group", "bucket"]
    )
    candidates = with_bounds.withColumn("side", explode(sides)).withColumn(
        "pooled", explode(lit([False, True]))
    )
    bucket = when(col("pooled"), 0).otherwise(col("bucket"))
    return store(
        candidates.withColumn("bucket", bucket)
        .select(*_BUCKET_KEYS, "side", "node", "weight")
        .distinct()
    )


def _assign_tiles(candidates: Stored) -> DataFrame:
    """Assign nodes to tiles so that every probe block is paired with every build block in its bucket.

    Buckets with identical nodes are deduplicated. Each group is compared per bucket or pooled, whichever shuffles
    less text.
    """
    probe_weight, build_weight = (
        F.sum(when(col("side") == side, col("weight"))) for side in (False, True)
    )
    grid_cols, grid_rows = ceil(build_weight / BLOCK_SHINGLES), ceil(
        probe_weight / BLOCK_SHINGLES
    )
    grids = candidates.rows.groupBy(_BUCKET_KEYS).agg(
        grid_cols.alias("across"),
        grid_rows.alias("down"),
        (
            probe_weight.cast("double") * grid_cols
            + build_weight.cast("double") * grid_rows
        ).alias("cost"),
        bit_xor(xxhash64("node", "side")).alias("nodes"),
    )
    grids = store(grids.dropna().dropDuplicates(["group", "pooled", "nodes", "cost"]))
    savings = grids.rows.groupBy("group").agg(
        F.sum(expr("if(pooled, -cost, cost)")).alias("saved")
    )
    strategies = store(savings.select("group", (col("saved") > 0).alias("pooled")))
    selected_grids = grids.part(lookup(grids, strategies, ["group", "pooled"]))

    grid_cols, grid_rows = col("across"), col("down")
    row_cells = transform(
        _all_block_ids(grid_cols),
        lambda column: _hash_block_id(grid_rows) * grid_cols + column,
    )
    column_cells = transform(
        _all_block_ids(grid_rows),
        lambda row: row * grid_cols + _hash_block_id(grid_cols),
    )
    cells = explode(when(col("side"), column_cells).otherwise(row_cells))
    return (
        lookup(candidates, selected_grids, _BUCKET_KEYS)
        .withColumn("cell", cells)
        .withColumn("tile", array("bucket", "cell"))
    )


def _verify_tiles(
    assignments: DataFrame,
    texts: Stored,
    similarity: ShingleSimilarity,
    two_sided: bool = False,
) -> DataFrame:
    tiles = assignments.join(texts.rows, "node").select(
        "group", "tile", "side", "node", encode_utf8("text").alias("text")
    )
    find_edges = partial(_find_star_edges, similarity, two_sided)
    return store(
        map_blocks(
            tiles,
            ["group", "tile"],
            find_edges,
            "group bigint, node bigint, root bigint",
        )
    ).rows


def _find_star_edges(
    similarity: ShingleSimilarity, two_sided: bool, tile: list[tuple]
) -> Iterator[tuple]:
    """Return an edge from each matched node in a tile to the first node of its connected component."""
    (group, *_), _, sides, nodes, texts = zip(*tile)
    probe_count = sides.count(False) if two_sided else len(tile)
    roots = find_verified_roots(
        texts, probe_count, probe_count if two_sided else 0, similarity
    )
    edges = {(node, nodes[root]) for node, root in zip(nodes, roots)}
    component_sizes = Counter(root for _, root in edges)
    return ((group, node, root) for node, root in edges if component_sizes[root] > 1)


def _hash_block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _all_block_ids(num_blocks: Column) -> Column:
    return sequence(lit(0), num_blocks - 1)
