"""Hashtag usage analytics on the post archive: co-occurrence, recent popularity and author concentration."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    count,
    explode,
    isnotnull,
    left,
    length,
    lit,
    sequence,
    struct,
    unix_date,
)

from tagcue.functions.statistics import (
    LLR_SIGNIFICANCE_THRESHOLD,
    attracts,
    log_likelihood_ratio,
    round_half_up,
)
from tagcue.functions.utc import utc_day
from tagcue.kinds import MENTION, MODEL_KINDS, TAG
from tagcue.operators.baskets import Baskets
from tagcue.operators.cooccurrence import score_cells, filter_significant
from tagcue.operators.itemsets import mine_association_rules
from tagcue.operators.joins import lookup
from tagcue.operators.pairs import archive_pairs, archive_tokens, explode_tokens
from tagcue.operators.ranking import ranking_order, top_k
from tagcue.sources.folders import VersionedFolder
from tagcue.sources.scratch import resolve_output_folder, store
from tagcue.sources.tables import read_table

# A tag set is frequent if it occurs in at least MIN_SUPPORT posts and at least 1 in POSTS_PER_SUPPORT tagged posts.
MIN_SUPPORT = 5
POSTS_PER_SUPPORT = 20_000

MAX_COMPLETIONS = 10
HALF_LIFE_DAYS = 7

_CELL_KEY = ["kind", "item", "token"]


def mine_tag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from frequent hashtag itemsets.

    Reads `posts`. Returns one rule per frequent itemset and consequent `tag`, with the antecedent `given_tags`, the
    itemset's `support`, the rule's `confidence` and `lift`, and a `productive` flag. A rule is productive if its
    confidence is higher than with any proper subset of its antecedent.
    """
    tags = archive_pairs(read_table(spark, data_dir, "posts"), "post_id", [TAG])
    post_tags = store(tags.select("row_id", col("token").alias("item")).distinct())
    num_posts = post_tags.rows.select("row_id").distinct().count()
    rules = mine_association_rules(
        post_tags, num_posts, max(MIN_SUPPORT, math.ceil(num_posts / POSTS_PER_SUPPORT))
    )
    formatted_rules = rules.withColumn("given", array_join("given", " "))
    return formatted_rules.withColumnsRenamed({"given": "given_tags", "item": "tag"})


def build_tag_completions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish an autocomplete table with the top 10 hashtags per prefix, ranked by time-decayed author count.

    Reads `posts`. Uses are deduplicated by author, tag and UTC day, and decay with a one-week half-life relative to
    the latest use of any tag. Returns each prefix `typed` with `tag, score, rank` and its total `candidates` count.
    """
    posts = (
        read_table(spark, data_dir, "posts")
        .dropna(subset="posted_at")
        .withColumn("day", utc_day("posted_at"))
    )
    uses = archive_pairs(posts, "author_id", [TAG], keep=["day"]).distinct()
    daily_counts = store(
        uses.groupBy(col("token").alias("tag"), "day").count(),
        latest=F.max(unix_date("day")),
    )
    weight = F.pow(
        0.5, (lit(daily_counts.metrics["latest"]) - unix_date("day")) / HALF_LIFE_DAYS
    )
    scores = daily_counts.rows.groupBy("tag").agg(
        round_half_up(F.sum(col("count") * weight)).alias("score")
    )
    prefix_lengths = scores.withColumn(
        "length", explode(sequence(lit(1), length("tag")))
    )
    prefixes = prefix_lengths.select(
        left("tag", "length").alias("typed"), "tag", "score"
    )
    top_tags = top_k(
        prefixes, ["typed"], ranking_order("score", "tag"), MAX_COMPLETIONS
    )
    completions = top_tags.join(
        prefixes.groupBy("typed").agg(count("*").alias("candidates")), "typed"
    )
    versions = VersionedFolder(resolve_output_folder(spark, out_dir) / "completions")
    return versions.publish(
        completions=completions.sortWithinPartitions("typed", "rank")
    )["completions"]


def audit_captured_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a leave-one-author-out audit to flag associations driven by a single spam or high-volume account.

    Reads `posts` that have a tag and an author, with no interaction cut. Returns each significant positive
    association as `kind, tag, token`, with its co-occurrence count (`together`), number of `authors`, the
    `top_author` by co-occurring posts, its `llr`, the score excluding all of that author's posts (`llr_without`),
    and whether it is then no longer positive and significant (`captured`).
    """
    # Append a null token so fetches with no tokens still supply the post's author. Basket aggregation drops the null.
    token_arrays = archive_tokens() | {
        MENTION: array_append(archive_tokens()[MENTION], lit(None).cast("string"))
    }
    pairs = explode_tokens(
        read_table(spark, data_dir, "posts"),
        "post_id",
        token_arrays,
        keep=["author_id"],
    )
    baskets = Baskets(pairs, MODEL_KINDS, least=["author_id"])
    is_eligible = col("has_item") & isnotnull("author_id")
    author_posts = store(
        baskets.rows().where(is_eligible).groupBy("author_id").count(),
        total=F.sum("count"),
    )
    author_tokens = store(
        baskets.pairs()
        .rows.where(is_eligible)
        .groupBy("author_id", "kind", "token")
        .count()
    )
    token_counts = store(
        author_tokens.rows.groupBy("kind", "token").agg(
            F.sum("count").alias("token_rows")
        )
    )

    author_cells = (
        baskets.matches(MODEL_KINDS)
        .dropna(subset="author_id")
        .groupBy(*_CELL_KEY, "author_id")
        .count()
    )
    top_author = F.min(struct((-col("count")).alias("lag"), "author_id"))
    cells = author_cells.groupBy(_CELL_KEY).agg(
        F.sum("count").alias("together"),
        count("*").alias("authors"),
        top_author.author_id.alias("author_id"),
        F.max("count").alias("own_together"),
    )
    significant = store(
        filter_significant(
            score_cells(
                cells.withColumn("total_rows", lit(author_posts.metrics["total"])),
                token_counts,
            )
        )
    )
    author_tags = (
        author_tokens.where(col("kind") == TAG)
        .select("author_id", "token", "count")
        .renamed(token="item")
    )
    for marginal, counts in {
        "item_rows": author_tags,
        "token_rows": author_tokens,
        "total_rows": author_posts,
    }.items():
        significant = lookup(
            significant,
            counts.renamed(count=f"own_{marginal}"),
            counts.rows.columns[:-1],
        )

    contingency_cols = ("together", "item_rows", "token_rows", "total_rows")
    other_counts = {
        f"other_{name}": col(name) - col(f"own_{name}") for name in contingency_cols
    }
    rescored = significant.withColumns(other_counts).withColumn(
        "llr_without", log_likelihood_ratio(*other_counts)
    )
    is_captured = (
        ~attracts(*other_counts) | (col("llr_without") < LLR_SIGNIFICANCE_THRESHOLD)
    ).alias("captured")
    report = rescored.select(
        *_CELL_KEY,
        "together",
        "authors",
        "author_id",
        "llr",
        "llr_without",
        is_captured,
    )
    return report.withColumnsRenamed({"item": "tag", "author_id": "top_author"})
