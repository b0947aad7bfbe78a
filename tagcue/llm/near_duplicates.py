"""Near-duplicate detection using tensored MinHash LSH, with matches verified against full shingle sets.

Candidate pairs are never materialized, and each task receives at most two bounded blocks of texts.

1. Deduplicate rows with identical shingle sets into a single *node*.
2. Drop half keys that are unique to one node, and pair the remaining ones into LSH table keys.
3. Merge overlapping LSH buckets into candidate *groups*, so each text is shuffled about once, not once per table.
4. Regroup the groups that exceed one block, which mostly share boilerplate, by their rarest shingles. This prefix
   filtering does not lose any matches.
5. Verify the edges within each group. Their connected components are the duplicate groups.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from tagcue.llm.confirmation import (
    SHINGLES_PER_TEXT,
    verify_small_groups,
    verify_with_prefix_filter,
    assign_blocks,
)
from tagcue.llm.corpus import row_key, with_join_hint, temp_column_name, encode_utf8
from tagcue.llm.minhash import ShingleSimilarity
from tagcue.operators.graphs import connected_components
from tagcue.operators.joins import lookup, salted_join
from tagcue.sources.scratch import RollingScratch, Stored, store
from tagcue.tasks import make_row_udf

_SKETCH_SCHEMA = "n_shingles bigint, digest binary, halves array<bigint>"


class NearDuplicates:
    """Find groups of near-duplicate documents in a DataFrame of `doc_id, text`.

    A text that is null or has no words forms a singleton group. Each row is compared by its own text, even if its
    id is duplicated. Null ids sort last, so `component_id` is null only when every id in the group is null.
    """

    def __init__(
        self, docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
    ):
        self._docs = docs
        sketch_udf = make_row_udf(docs.sparkSession, similarity.sketch, _SKETCH_SCHEMA)
        sketches = docs.select(
            row_key("text").alias("key"),
            sketch_udf(encode_utf8("text")).alias("sketch"),
        )
        self._rows = store(sketches.select("key", "sketch.*"))
        scratch = RollingScratch(docs.sparkSession)
        with scratch.next():
            nodes = _deduplicate_shingle_sets(self._rows)
            star_edges = _find_duplicate_edges(docs, nodes, similarity)
        with scratch.next():
            self._keepers = _keepers(nodes, star_edges)

    def groups(self) -> DataFrame:
        """Return `doc_id, n_shingles, component_id, kept` per row. The smallest id labels its group and is kept."""
        component_id = col("keeper.doc_id")
        is_kept = component_id.eqNullSafe(col("key.doc_id"))
        return self._judged().select(
            "key.doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            is_kept.alias("kept"),
        )

    def survivors(self) -> DataFrame:
        """Return exactly one full row per group. Ties on id and text go to the smallest JSON representation."""
        key_col = temp_column_name()
        order_col = temp_column_name()
        by_key = self._judged().groupBy(
            col("key").alias(key_col), (col("key") == col("keeper")).alias("stays")
        )
        duplicate_keys = store(by_key.count().where(~col("stays") | (col("count") > 1)))
        tied_keys = store(duplicate_keys.rows.where("stays").select(key_col))
        keyed_docs = self._docs.withColumn(key_col, row_key("text"))
        row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(order_col))
        tied_docs = keyed_docs.join(
            with_join_hint(tied_keys), key_col, "semi"
        ).withColumn(order_col, to_json(struct("*")))
        deduplicated = (
            tied_docs.withColumn(order_col, row_number)
            .where(col(order_col) == 1)
            .drop(order_col)
        )
        return (
            keyed_docs.join(
                with_join_hint(duplicate_keys.select(key_col)), key_col, "anti"
            )
            .union(deduplicated)
            .drop(key_col)
        )

    def _judged(self) -> DataFrame:
        df = lookup(
            self._rows.select("key", "n_shingles", "digest"),
            self._keepers,
            ["digest"],
            "left",
        )
        return df.withColumn("keeper", coalesce("keeper", "key"))


def _deduplicate_shingle_sets(sketches: Stored) -> Stored:
    """Return one `node` per distinct shingle set, with its `first` row. Materialized to keep node ids stable."""
    by_shingle_set = sketches.rows.where(col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "halves"
    )
    first_row = F.min(struct(isnull("key.doc_id").alias("anonymous"), "key"))
    shingle_sets = by_shingle_set.agg(
        first_row.alias("first"), count("*").alias("copies")
    )
    return store(shingle_sets.withColumn("node", monotonically_increasing_id()))


def _find_duplicate_edges(
    docs: DataFrame, nodes: Stored, similarity: ShingleSimilarity
) -> DataFrame:
    """Return `node, root` star edges with the same connected components as the full similarity graph."""
    shared_half_keys = _find_shared_half_keys(nodes, similarity)
    texts = _get_candidate_texts(docs, nodes, shared_half_keys)
    members = assign_blocks(
        _group_candidates(_build_lsh_buckets(shared_half_keys)), texts
    )
    if not members.metrics["crowds"]:
        return verify_small_groups(members.rows, texts, similarity)
    prefixes = _build_large_group_prefixes(members, texts, similarity)
    return verify_with_prefix_filter(
        _split_large_groups(members, prefixes, texts), prefixes.rows, texts, similarity
    )


def _find_shared_half_keys(nodes: Stored, similarity: ShingleSimilarity) -> Stored:
    """Return nodes that share both left and right half keys with others, with those keys and their total frequency."""
    half_keys = nodes.rows.select("node", posexplode("halves").alias("place", "half"))
    key_counts = store(half_keys.groupBy("half").count().where(col("count") > 1))
    is_left = col("place") < similarity.halves
    by_node = salted_join(
        Stored(half_keys, 2 * similarity.halves * nodes.count),
        key_counts.rows,
        ["half"],
    ).groupBy("node")
    shared_half_keys = by_node.agg(
        collect_list(when(is_left, col("half"))).alias("left"),
        collect_list(when(~is_left, col("half"))).alias("right"),
        F.sum("count").alias("popularity"),
    )
    num_tables = size("left") * size("right")
    return store(shared_half_keys.where(num_tables > 0), keys=F.sum(num_tables))


def _build_lsh_buckets(shared_half_keys: Stored) -> Stored:
    key_pairs = shared_half_keys.rows.withColumn("left", explode("left")).withColumn(
        "right", explode("right")
    )
    return Stored(
        key_pairs.select("node", xxhash64("left", "right").alias("bucket")),
        shared_half_keys.metrics["keys"] or 0,
    )


def _get_candidate_texts(
    docs: DataFrame, nodes: Stored, shared_half_keys: Stored
) -> Stored:
    """Return `node, weight, popularity, text` for nodes that may have a near duplicate."""
    weight = (col("n_shingles") + SHINGLES_PER_TEXT).alias("weight")
    candidates = store(
        nodes.rows.join(shared_half_keys.rows, "node").select(
            "first.key", "node", weight, "popularity"
        )
    )
    texts = docs.select(row_key("text").alias("key"), "text").join(
        with_join_hint(candidates), "key"
    )
    return store(texts.drop("key").dropDuplicates(["node"]))


def _group_candidates(node_buckets: Stored) -> DataFrame:
    """Map `node, bucket` to `group, node` so that each multi-node bucket is fully contained in one group.

    A bucket's leader is its smallest node. All buckets with the same leader are assigned to the group labeled
    with the smallest leader of any of their nodes.
    """
    buckets = node_buckets.rows.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("nodes")
    )
    bucket_leaders = store(buckets.where(col("nodes") > 1).drop("nodes"))
    bucket_members = salted_join(node_buckets, bucket_leaders.rows, ["bucket"])
    by_node = bucket_members.groupBy("node").agg(collect_set("leader").alias("leaders"))
    node_leaders = store(
        by_node.select(
            "node",
            explode("leaders").alias("leader"),
            array_min("leaders").alias("home"),
        )
    )
    leader_groups = store(
        node_leaders.rows.groupBy("leader").agg(F.min("home").alias("group"))
    )
    return (
        lookup(node_leaders, leader_groups, ["leader"])
        .select("group", "node")
        .distinct()
    )


def _build_large_group_prefixes(
    members: Stored, texts: Stored, similarity: ShingleSimilarity
) -> Stored:
    """Return `node, size, bucket, reach` for the rarest shared shingles of each node in a large group.

    With shingles ordered rarest first, the overlap of two sets is bounded by the number of shingles either has
    from their first common one onward (Xiao et al. 2008). For a match, that shingle must therefore fall within a
    short prefix, and the other set's size must not exceed the shingle's `reach`.
    """
    shingle_udf = make_row_udf(
        texts.rows.sparkSession, similarity.shingle_hashes, "array<bigint>"
    )
    large_group_texts = texts.rows.join(
        members.rows.where("blocks > 1"), "node", "semi"
    )
    shingle_sets = large_group_texts.select(
        "node", shingle_udf(encode_utf8("text")).alias("set")
    )
    shingles = store(
        shingle_sets.select(
            "node",
            size("set").cast("bigint").alias("size"),
            explode("set").alias("bucket"),
        )
    )
    shared_shingles = store(
        shingles.rows.groupBy("bucket").count().where(col("count") > 1)
    )
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(desc("count"), "bucket"))
        .cast("bigint")
    )
    ranked_shingles = lookup(shingles, shared_shingles, ["bucket"]).withColumn(
        "onward", suffix_length
    )
    prefixes = ranked_shingles.where(
        100 * col("onward") >= similarity.percent * col("size")
    )
    max_match_size = floor(
        col("onward") * (100 + similarity.percent) / similarity.percent
    ) - col("size")
    return store(
        prefixes.select("node", "size", "bucket", max_match_size.alias("reach"))
    )


def _split_large_groups(members: Stored, prefixes: Stored, texts: Stored) -> Stored:
    """Regroup large groups by prefix shingle. New groups get negative ids to avoid colliding with existing ones."""
    regrouped = _group_candidates(prefixes.select("node", "bucket")).withColumn(
        "group", -1 - col("group")
    )
    return assign_blocks(
        regrouped.unionByName(members.rows.where("blocks = 1").select("group", "node")),
        texts,
    )


def _keepers(nodes: Stored, star_edges: DataFrame) -> Stored:
    """Return `digest, keeper` for shingle sets in multi-row groups. `keeper` is the key of the group's first row."""
    parents = store(star_edges.groupBy("node").agg(F.min("root").alias("parent")))
    root_edges = (
        star_edges.join(parents.rows, "node")
        .select("root", "parent")
        .where("root != parent")
        .distinct()
    )
    edges = root_edges.union(root_edges.select("parent", "root")).toDF(
        "source", "target"
    )
    components = store(
        connected_components(
            parents.rows.select(col("parent").alias("node")).distinct(), edges
        )
    )
    labels = lookup(parents, components.renamed(node="parent"), ["parent"])
    duplicates = nodes.rows.join(labels, "node", "left").where(
        isnotnull("label") | (col("copies") > 1)
    )
    duplicates = store(
        duplicates.select("digest", "first", coalesce("label", "node").alias("label"))
    )
    canonical_keys = store(
        duplicates.rows.groupBy("label").agg(F.min("first").key.alias("keeper"))
    )
    return store(
        lookup(duplicates, canonical_keys, ["label"]).select("digest", "keeper")
    )
