"""Jobs that train indicator models and publish them for serving."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    datediff,
    lit,
    regexp_extract,
    sha1,
    size,
    when,
)

from tagcue.functions.text import training_tags
from tagcue.functions.utc import utc_day
from tagcue.kinds import LOCATION, MODEL_KINDS, PLACEHOLDER, TAG, WORD
from tagcue.operators.cooccurrence import (
    MAX_INDICATORS,
    Interactions,
    TrainingSettings,
    select_top_indicators,
    score_cells,
    train_indicators,
)
from tagcue.operators.joins import lookup
from tagcue.operators.pairs import archive_pairs, explode_tokens, remove_placeholder_tag
from tagcue.operators.ranking import ranking_order, top_k, with_ordinals
from tagcue.operators.timelines import distinct_days, trailing_sum
from tagcue.sources.folders import Folder, VersionedFolder
from tagcue.sources.models import DailyModelStore, Model, ModelStore, read_serving_model
from tagcue.sources.pair_files import (
    pair_file_versions,
    read_lines,
    restore_pair_files,
    to_pairs,
)
from tagcue.sources.scratch import resolve_output_folder, store
from tagcue.sources.tables import read_interactions, read_pairs, read_table

# The token that marks a repost, and the document frequency (% of posts) above which a word is a stop word.
REPOST_MARKER = "rt"
STOP_WORD_PERCENT = 5

WINDOW_DAYS = 7
WEIGHT_TOLERANCE = 0.00001
KEYWORD_MODEL_SCHEMA = "search_term string, tag string, word string, llr double, rank bigint, keyword string"


def fit_model(
    pairs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> Model:
    """Train indicators on `row_id, kind, token` pairs and build a dictionary of all their tokens."""
    interactions = Interactions.for_training(pairs, settings)
    dictionary = with_ordinals(interactions.tokens.rows.select("kind", "token"))
    return Model(interactions.indicators(settings).drop("rank"), dictionary)


def train(
    base: Folder,
    settings: TrainingSettings = TrainingSettings(),
    pair_folder: Folder | None = None,
) -> Model:
    """Train on pair files (by default, the current version under `base`) and publish the model under `base`."""
    kinds = sorted({settings.primary, *settings.kinds})
    lines = read_lines(pair_folder or pair_file_versions(base).current(), kinds)
    return ModelStore(base).publish(fit_model(to_pairs(lines), settings))


def build_indicator_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on the pair files and publish the top 100 tag, word and mention indicators for each hashtag.

    Restores `pair_lines` as pair files under the base folder and runs `train` on them, with the interaction cut.
    Returns the published model, read back from storage: `kind, tag, token, llr, rank`.
    """
    base = resolve_output_folder(spark, out_dir)
    restore_pair_files(read_table(spark, data_dir, "pair_lines"), base)
    return _rank_indicators(train(base)).toDF("kind", "tag", "token", "llr", "rank")


def compare_models(old_indicators: DataFrame, new_indicators: DataFrame) -> DataFrame:
    """Full outer join two models' indicators, returning both weights and the `change` type for each."""
    joined = old_indicators.withColumnRenamed("weight", "old_weight").join(
        new_indicators.withColumnRenamed("weight", "new_weight"),
        ["kind", "item", "token"],
        "full",
    )
    change_type = (
        when(col("old_weight").isNull(), "added")
        .when(col("new_weight").isNull(), "removed")
        .when(
            F.abs(col("new_weight") - col("old_weight")) > WEIGHT_TOLERANCE, "changed"
        )
        .otherwise("same")
    )
    return joined.withColumn("change", change_type)


def refresh_stored_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain, publish the result as a new version, and compare it with the serving model.

    Reads `pair_lines` and the model tables. Returns each `kind, tag, token` in either model with both weights,
    labeled 'added', 'removed', 'changed' or 'same'.
    """
    old_indicators = read_serving_model(spark, data_dir).of_kinds(MODEL_KINDS)
    pairs = to_pairs(read_table(spark, data_dir, "pair_lines"))
    new_model = ModelStore(resolve_output_folder(spark, out_dir)).publish(
        fit_model(pairs)
    )
    return compare_models(old_indicators, new_model.indicators).withColumnRenamed(
        "item", "tag"
    )


def location_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and publish the location matrix, which holds the author locations associated with each hashtag.

    Reads `interactions` and trains with the interaction cut. Returns `tag, location, llr, rank`.
    """
    model = fit_model(read_pairs(spark, data_dir), TrainingSettings(kinds=[LOCATION]))
    published = ModelStore(resolve_output_folder(spark, out_dir) / "locations").publish(
        model
    )
    return (
        _rank_indicators(published).drop("kind").toDF("tag", "location", "llr", "rank")
    )


def stop_word_free_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word indicators, excluding stop words, repost markers, placeholder tags and negative associations.

    Reads `interactions`, with no interaction cut. Stop words are those in more than 5% of tagged posts. Returns
    `tag, word, together, llr, rank`.
    """
    interactions = Interactions(
        remove_placeholder_tag(read_pairs(spark, data_dir)), [WORD]
    )
    is_common = (
        col("token_rows") * 100
        > interactions.baskets.rows_with_items * STOP_WORD_PERCENT
    )
    stop_words = interactions.tokens.part(
        interactions.tokens.rows.where(is_common | (col("token") == REPOST_MARKER))
    )
    positive_associations = interactions.associations(without=stop_words).where(
        "attracts"
    )
    top_indicators = select_top_indicators(positive_associations).select(
        "item", "token", "together", "llr", "rank"
    )
    return top_indicators.withColumnsRenamed({"item": "tag", "token": "word"})


def author_level_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train indicators on co-occurrence per author rather than per post.

    Reads `posts`, groups them by author and trains with the interaction cut. Returns `kind, tag, token, llr,
    rank` for tags and words.
    """
    pairs = archive_pairs(
        read_table(spark, data_dir, "posts"), "author_id", [TAG, WORD]
    )
    return train_indicators(pairs, TrainingSettings(kinds=[TAG, WORD])).toDF(
        "kind", "tag", "token", "llr", "rank"
    )


def keyword_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and publish a separate word model for each search keyword in a single pass.

    Reads `posts`, with no interaction cut; untagged posts get the placeholder tag. Returns `search_term, tag, word,
    llr, rank`. Use `load_keyword_model` to load a single model.
    """
    posts = read_table(spark, data_dir, "posts")
    group_cols = ["search_term"]
    tag_flags = posts.groupBy("post_id", *group_cols).agg(
        bool_or(size(training_tags("hashtags")) > 0).alias("tagged")
    )
    placeholders = tag_flags.where(~col("tagged")).select(
        "post_id", *group_cols, lit(TAG), lit(PLACEHOLDER)
    )
    pairs = archive_pairs(posts, "post_id", [TAG, WORD], keep=group_cols).union(
        placeholders
    )
    indicators = train_indicators(
        pairs, TrainingSettings(kinds=[WORD], max_interactions=None), group_cols
    )
    models = indicators.drop("kind").toDF("search_term", "tag", "word", "llr", "rank")
    published = VersionedFolder(
        resolve_output_folder(spark, out_dir) / "keyword_models"
    ).publish(
        ["keyword"],
        models=models.withColumn("keyword", _keyword_folder_name(col("search_term"))),
    )
    return published["models"].drop("keyword")


def load_keyword_model(base: Folder, search_term: str) -> DataFrame:
    """Load one model published by `keyword_models`, using partition pruning to skip the others."""
    models = (VersionedFolder(base / "keyword_models").current() / "models").read(
        KEYWORD_MODEL_SCHEMA
    )
    return models.where(col("keyword") == _keyword_folder_name(lit(search_term))).drop(
        "keyword"
    )


def rolling_week_indicators(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    only_day: datetime.date | None = None,
) -> DataFrame:
    """Publish tag-to-tag indicators over a trailing 7-day window for each day, or just for `only_day`.

    Each post is counted once, on the day it was first collected. Window totals are summed from these daily counts.

    Reads `interactions`, with no interaction cut. Returns `day, tag, other_tag, together, llr, rank`.
    """
    tag_pairs = read_interactions(spark, data_dir, [TAG])
    post_days = store(
        tag_pairs.groupBy("row_id").agg(utc_day(F.min("collected_at")).alias("day"))
    )
    days = [day for day in distinct_days(post_days.rows) if only_day in (None, day)]
    if only_day:
        post_days = post_days.where(
            datediff(lit(only_day), "day").between(0, WINDOW_DAYS - 1)
        )
    daily_interactions = Interactions(
        lookup(tag_pairs.drop("collected_at"), post_days, ["row_id"]), [TAG], by=["day"]
    )

    def sum_over_window(counts: DataFrame, value_col: str) -> DataFrame:
        return trailing_sum(counts, value_col, range(WINDOW_DAYS)).where(
            col("day").isin(days)
        )

    totals = sum_over_window(
        post_days.rows.groupBy("day").agg(count("*").alias("total_rows")), "total_rows"
    )
    cells = lookup(
        sum_over_window(daily_interactions.cell_counts(), "together"),
        store(totals),
        ["day"],
    )
    scored = score_cells(
        cells,
        store(sum_over_window(daily_interactions.tokens.rows, "token_rows")),
        by=["day"],
    )
    top_indicators = select_top_indicators(scored, by=["day"]).select(
        "day",
        col("item").alias("tag"),
        col("token").alias("other_tag"),
        "together",
        "llr",
        "rank",
    )
    model_store = DailyModelStore(
        resolve_output_folder(spark, out_dir) / "weekly_models", top_indicators.schema
    )
    model_store.publish(top_indicators, days)
    return model_store.load(days)


def order_basket_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train indicators on order baskets to find the products and suppliers that co-occur with each product.

    Reads `lineitem` and `part`, with orders as rows, product names as items and no interaction cut. Returns `kind,
    product, token, llr, rank`.
    """
    product_names = store(read_table(spark, data_dir, "part").toDF("l_partkey", "name"))
    line_items = lookup(
        read_table(spark, data_dir, "lineitem"), product_names, ["l_partkey"], "left"
    )
    token_arrays = {
        "product": array("name"),
        "supplier": array(col("l_suppkey").cast("string")),
    }
    settings = TrainingSettings(
        primary="product", kinds=list(token_arrays), max_interactions=None
    )
    indicators = train_indicators(
        explode_tokens(line_items, "l_orderkey", token_arrays).dropna(), settings
    )
    return indicators.toDF("kind", "product", "token", "llr", "rank")


def _rank_indicators(model: Model) -> DataFrame:
    return top_k(
        model.indicators,
        ["item", "kind"],
        ranking_order("weight", "token"),
        MAX_INDICATORS,
    )


def _keyword_folder_name(search_term: Column) -> Column:
    """Build a readable, unique, path-safe folder name for a keyword of any length, case or script."""
    return concat_ws(
        "-", regexp_extract(search_term, r"\w{1,40}", 0), sha1(search_term)
    )
