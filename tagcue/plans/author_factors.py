"""Latent factors of author-hashtag usage, and recommendations based on them."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_join,
    col,
    count_distinct,
    explode,
    floor,
    inline,
    least,
    lit,
    log,
    log1p,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
)

from tagcue.kinds import TAG
from tagcue.operators.holdout import DEFAULT_SPLIT
from tagcue.operators.joins import lookup, tiled_join
from tagcue.operators.least_squares import fit_implicit_als
from tagcue.operators.matrices import dot, for_each_index
from tagcue.operators.pairs import archive_pairs
from tagcue.operators.ranking import ranking_order, top_k, with_ordinals
from tagcue.plans.recommendations import TAGS_PER_AUTHOR
from tagcue.sources.folders import VersionedFolder
from tagcue.sources.scratch import Stored, resolve_output_folder, store
from tagcue.sources.tables import read_table

# Most authors use few tags, so regularization must be strong. RIDGE close to CONFIDENCE would shrink the factors to 0.
FACTORS = 32
ITERATIONS = 6
RIDGE = 2.0
CONFIDENCE = 8.0

# The search is seeded with the top tags of each of an author's top factors.
TAGS_PER_FACTOR = 30
FACTORS_PER_AUTHOR = 4

# Tags are grouped by their top factors, and into bands whose L2 norms differ by at most BAND_RATIO.
FACTORS_PER_TAG = 3
BAND_RATIO = 1.25

FALLBACK_TAGS_PER_ROW = 1024

_USAGE_KEYS = ["author_id", "tag"]


def fit_factors(usage: DataFrame) -> dict[str, DataFrame]:
    """Fit non-negative implicit ALS (Hu, Koren and Volinsky 2008) on `author_id, tag, posts`.

    Returns the tables `authors` and `tags`, each with a zero-based `id` and its `features`.
    """

    def build_index(col_name: str) -> Stored:
        entries = with_ordinals(
            usage.select(
                lit(col_name).alias("kind"), col(col_name).alias("token")
            ).distinct()
        )
        return store(
            entries.select(col("token").alias(col_name), col("ordinal").alias("id"))
        )

    authors = build_index("author_id")
    tags = build_index("tag")
    if not authors.count:
        empty_features = array().cast("array<double>").alias("features")
        return {
            "authors": authors.rows.select("*", empty_features),
            "tags": tags.rows.select("*", empty_features),
        }
    indexed_usage = lookup(
        lookup(usage, authors.renamed(id="row"), ["author_id"]),
        tags.renamed(id="column"),
        ["tag"],
    )
    ratings = store(
        indexed_usage.select(
            "row", "column", (CONFIDENCE * log1p("posts")).alias("value")
        )
    )
    author_factors, tag_factors = (
        df.toDF("id", "features")
        for df in fit_implicit_als(ratings, FACTORS, RIDGE, ITERATIONS)
    )
    return {
        "authors": authors.rows.join(author_factors, "id"),
        "tags": tags.rows.join(tag_factors, "id"),
    }


def recommend_by_factors(
    usage: DataFrame, authors: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return each author's top ten unused tags by dot product of `features`, without scoring every tag.

    The top tags of an author's top factors set a score threshold. Tags are then grouped hierarchically by direction
    and norm, and a branch-and-bound search prunes the groups in which no tag can exceed the threshold.
    """

    def score_candidates(candidates: DataFrame) -> DataFrame:
        return candidates.select(
            "author_id", "tag", dot("features", "tag_features").alias("score")
        )

    def select_top_unused(scores: DataFrame) -> DataFrame:
        unused = (
            scores.groupBy(_USAGE_KEYS)
            .agg(F.max("score").alias("score"))
            .join(usage, _USAGE_KEYS, "anti")
        )
        return top_k(
            unused, ["author_id"], ranking_order("score", "tag"), TAGS_PER_AUTHOR
        )

    factor_order = _sort_factors_by_strength().factor.cast("array<bigint>")
    path = array_insert(
        F.slice(factor_order, 1, FACTORS_PER_TAG),
        2,
        floor(log(BAND_RATIO, _l2_norm("features"))),
    )
    catalogue = store(
        tags.select(
            "id", "tag", col("features").alias("tag_features"), path.alias("path")
        )
    )
    loadings = catalogue.rows.select(
        "tag", "tag_features", posexplode("tag_features").alias("factor", "loading")
    )
    positive_loadings = loadings.where(col("loading") > 0)
    top_tags_by_factor = store(
        top_k(
            positive_loadings,
            ["factor"],
            ranking_order("loading", "tag"),
            TAGS_PER_FACTOR,
        )
    )
    authors = authors.select("author_id", "features")
    seed_scores = score_candidates(
        lookup(_select_top_factors(authors), top_tags_by_factor, ["factor"])
    )
    initial_top = store(
        select_top_unused(
            seed_scores.union(
                score_candidates(_select_fallback_tags(usage, authors, catalogue))
            )
        )
    ).rows

    thresholds = initial_top.where(col("rank") == TAGS_PER_AUTHOR).select(
        "author_id", col("score").alias("bar")
    )
    leaf_tags = catalogue.rows.withColumn(
        "group", _group_key_at_depth(FACTORS_PER_TAG + 1)
    )
    candidate_tags = tiled_join(
        _find_candidate_groups(authors.join(thresholds, "author_id"), catalogue),
        leaf_tags,
        ["group"],
    )
    above_threshold = candidate_tags.where(dot("features", "tag_features") > col("bar"))
    return select_top_unused(
        initial_top.drop("rank").union(score_candidates(above_threshold))
    )


def learn_author_tag_factors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: datetime.datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Fit and store author and hashtag factors from posts before `split`, then recommend ten new tags per author.

    Reads `posts`. Returns `author_id, tag, score, rank` for the authors that used a tag before `split`.
    """
    posts = read_table(spark, data_dir, "posts").where(col("posted_at") < split)
    by_author_tag = archive_pairs(posts, "author_id", [TAG], keep=["post_id"]).groupBy(
        "row_id", "token"
    )
    usage = store(
        by_author_tag.agg(count_distinct("post_id")).toDF("author_id", "tag", "posts")
    ).rows
    factors = VersionedFolder(
        resolve_output_folder(spark, out_dir) / "factors"
    ).publish(**fit_factors(usage))
    return recommend_by_factors(usage, **factors)


def _sort_factors_by_strength() -> Column:
    factors = transform(
        "features",
        lambda x, i: struct(x.cast("double").alias("strength"), i.alias("factor")),
    )
    return sort_array(factors, asc=False)


def _select_top_factors(authors: DataFrame) -> DataFrame:
    """Return one row per author and top `factor`, with its `strength`."""
    return authors.select(
        "*", inline(F.slice(_sort_factors_by_strength(), 1, FACTORS_PER_AUTHOR))
    )


def _select_fallback_tags(
    usage: DataFrame, authors: DataFrame, catalogue: Stored
) -> DataFrame:
    """Pair each author with enough arbitrary tags that ten remain even if they have used all the seed candidates."""
    max_id = least(col("count") + TAGS_PER_AUTHOR, lit(catalogue.count)) - 1
    authors_with_counts = authors.join(usage.groupBy("author_id").count(), "author_id")
    chunks = authors_with_counts.withColumn(
        "id", explode(sequence(lit(0), max_id, lit(FALLBACK_TAGS_PER_ROW)))
    )
    tag_ids = explode(
        sequence("id", least(col("id") + FALLBACK_TAGS_PER_ROW - 1, max_id))
    )
    return lookup(
        chunks.repartition("author_id", "id").withColumn("id", tag_ids),
        catalogue,
        ["id"],
    )


def _find_candidate_groups(authors: DataFrame, catalogue: Stored) -> DataFrame:
    """Return one row per author and leaf `group` that may contain a tag scoring above their threshold (`bar`).

    A group's scores have two upper bounds: one from its element-wise maximum loadings, one from its maximum norm.
    """
    frontier = authors.withColumns({"length": _l2_norm("features"), "group": lit("")})
    max_loadings = for_each_index("max(tag_features[{i}])", FACTORS).alias("ceiling")
    for depth in range(FACTORS_PER_TAG + 1):
        subgroups = catalogue.rows.groupBy(
            _group_key_at_depth(depth).alias("group"),
            _group_key_at_depth(depth + 1).alias("subgroup"),
        )
        bounds = store(
            subgroups.agg(
                max_loadings, F.max(_l2_norm("tag_features")).alias("longest")
            )
        )
        may_exceed_threshold = (col("length") * col("longest") > col("bar")) & (
            dot("features", "ceiling") > col("bar")
        )
        candidate_groups = lookup(frontier, bounds, ["group"]).where(
            may_exceed_threshold
        )
        frontier = candidate_groups.withColumn("group", col("subgroup")).select(
            frontier.columns
        )
    return store(frontier).rows


def _group_key_at_depth(depth: int) -> Column:
    return array_join(F.slice("path", 1, depth).cast("array<string>"), " ", "none")


def _l2_norm(vector: str) -> Column:
    return sqrt(dot(vector, vector))
