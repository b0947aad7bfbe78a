"""Graph analysis of hashtags and accounts: connected components, communities, related tags and PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    reverse,
    sort_array,
)

from tagcue.functions.statistics import round_half_up
from tagcue.functions.text import clean_token
from tagcue.kinds import TAG
from tagcue.operators import graphs
from tagcue.operators.cooccurrence import (
    Interactions,
    select_top_indicators,
    filter_significant,
)
from tagcue.operators.joins import lookup
from tagcue.operators.pairs import is_real_tag
from tagcue.operators.ranking import ranking_order, top_k
from tagcue.sources.scratch import store
from tagcue.sources.tables import read_pairs, read_table

FAMILY_LINKS = 3
EXPANSION_LINKS = 5
LABEL_PROPAGATION_ITERATIONS = 10
WALK_STEPS = 10
RELATED_TAGS = 10
RESTART_PROBABILITY = 0.15
PAGERANK_ITERATIONS = 20


def tag_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group closely related hashtags into families, to avoid recommending four tags for the same topic.

    Families are connected components. Two tags share an edge if each is among the other's top three
    significant positive associations.

    Reads `interactions`. Returns each `tag` with its `family`, named after the lexicographically smallest
    member, and the `family_size`.
    """
    interactions = _read_tag_interactions(spark, data_dir)
    top_associations = select_top_indicators(
        filter_significant(interactions.associations()), FAMILY_LINKS
    )
    endpoints = sort_array(array("item", "token")).alias("ends")
    mutual_pairs = top_associations.groupBy(endpoints).count().where(col("count") == 2)
    directed_pairs = mutual_pairs.select(
        explode(array("ends", reverse("ends"))).alias("edge")
    )
    edges = directed_pairs.select(
        col("edge")[0].alias("source"), col("edge")[1].alias("target")
    )
    members = _with_group_stats(
        graphs.connected_components(_build_nodes(interactions), edges)
    )
    return members.select("node", "least", "size").toDF("tag", "family", "family_size")


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hashtags into broad topics with ten iterations of label propagation.

    Reads `interactions`. Edges are significant associations, weighted by the number of shared posts. Returns
    `tag, community, community_size`.
    """
    interactions = _read_tag_interactions(spark, data_dir)
    edges = _build_edges(filter_significant(interactions.associations()))
    members = _with_group_stats(
        graphs.propagate_labels(
            _build_nodes(interactions), edges, LABEL_PROPAGATION_ITERATIONS
        )
    )
    return members.select("node", "label", "size").toDF(
        "tag", "community", "community_size"
    )


def keyword_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest keywords to track by traversing each tag's top five associations, starting from the tracked terms.

    Reads `interactions` and `track_terms`. Returns each reachable `tag` with the `hops` from its nearest `seed`.
    """
    interactions = _read_tag_interactions(spark, data_dir)
    edges = _build_edges(
        select_top_indicators(
            filter_significant(interactions.associations()), EXPANSION_LINKS
        )
    )
    seeds = _build_nodes(interactions).join(
        _read_tracked_nodes(spark, data_dir), "node", "semi"
    )
    return graphs.find_nearest_seeds(seeds, edges).withColumnRenamed("node", "tag")


def related_tags_by_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten directly or indirectly related hashtags per tracked tag using a random walk with restart.

    Reads `interactions` and `track_terms`. Edges are weighted by co-occurrence count, and the walk is computed
    exactly, not simulated. Returns `seed, tag`, the `probability` of being at that tag after ten steps, and its `rank`.
    """
    edges = _build_edges(_read_tag_interactions(spark, data_dir).cell_counts())
    probabilities = graphs.random_walk_with_restart(
        _read_tracked_nodes(spark, data_dir), edges, WALK_STEPS, RESTART_PROBABILITY
    )
    candidates = probabilities.where(col("node") != col("seed")).select(
        "seed",
        col("node").alias("tag"),
        round_half_up(col("probability"), 9).alias("probability"),
    )
    return top_k(
        candidates, ["seed"], ranking_order("probability", "tag"), RELATED_TAGS
    ).where(col("probability") > 0)


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the mention graph to identify accounts to suggest or follow.

    Reads `posts`. Edges are weighted by distinct post count. Returns every account with its `influence` after
    20 iterations (summing to 1 across accounts) and its in-degree, `mentioned_by`.
    """
    posts = read_table(spark, data_dir, "posts")
    mentions = posts.select(
        "post_id",
        col("author_id").alias("source"),
        explode("mention_ids").alias("target"),
    )
    mentions_by_edge = mentions.where(col("source") != col("target")).groupBy(
        "source", "target"
    )
    edges = store(mentions_by_edge.agg(count_distinct("post_id").alias("weight")))
    accounts = (
        posts.select(col("author_id").alias("node"))
        .union(mentions.select("target"))
        .dropna()
        .distinct()
    )
    ranks = graphs.page_rank(
        accounts, edges, PAGERANK_ITERATIONS, 1 - RESTART_PROBABILITY
    )
    in_degrees = edges.rows.groupBy(col("target").alias("node")).count()
    return (
        ranks.join(in_degrees, "node", "left")
        .fillna(0)
        .toDF("account_id", "influence", "mentioned_by")
    )


def _read_tag_interactions(spark: SparkSession, data_dir: str) -> Interactions:
    return Interactions(read_pairs(spark, data_dir).where(is_real_tag()), [TAG])


def _build_nodes(interactions: Interactions) -> DataFrame:
    return interactions.tokens.rows.select(col("token").alias("node"))


def _build_edges(cells: DataFrame) -> DataFrame:
    return cells.select("item", "token", "together").toDF("source", "target", "weight")


def _read_tracked_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "track_terms")
        .select(clean_token("term").alias("node"))
        .distinct()
    )


def _with_group_stats(labelled_nodes: DataFrame) -> DataFrame:
    """Add the node count (`size`) and the minimum node (`least`) of each label's group."""
    members = store(labelled_nodes)
    group_stats = members.rows.groupBy("label").agg(
        count("*").alias("size"), F.min("node").alias("least")
    )
    return lookup(members, members.part(group_stats), ["label"])
