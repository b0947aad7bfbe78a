"""Supervised alternatives to and refinements of the indicator model."""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, bool_or, col, inline, lit, struct

from tagcue.kinds import MENTION, MODEL_KINDS, PLACEHOLDER, TAG, WORD
from tagcue.operators.cooccurrence import Interactions
from tagcue.operators.holdout import (
    DEFAULT_SPLIT,
    build_dated_baskets,
    is_leaked_tag_word,
    remove_leaked_tag_words,
)
from tagcue.operators.joins import lookup
from tagcue.operators.model_layouts import PruningCriteria
from tagcue.operators.pairs import is_real_tag, remove_placeholder_tag
from tagcue.operators.ranking import ranking_order, top_k
from tagcue.operators.scoring import (
    TAGS_PER_MESSAGE,
    Scorer,
    sum_weights,
    with_used_flags,
)
from tagcue.sources.folders import VersionedFolder
from tagcue.sources.models import read_serving_model
from tagcue.sources.scratch import resolve_output_folder, store
from tagcue.sources.tables import read_interactions, read_pairs

# Kind weight regression: the divisor used for feature scaling, and the L2 penalty on the coefficients.
SCORE_SCALE = 100
RIDGE_PENALTY = 0.00001

# Classifier: the pseudo-count that smooths estimates for rare tokens, and the L1 penalty on every weight.
PRIOR_POSTS = 5
L1_PENALTY = 0.005
_BIAS = "bias"


def learn_kind_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression weights for the tag, word and mention scores, as an alternative to equal weighting.

    Each training example pairs a tagged post with a tag that the model scores for it. The label is positive if
    the post has that tag.

    Reads `interactions` and the model tables. Returns the `coefficient` of each kind and of the intercept, with
    the number of `examples`. The result is empty unless both classes are present.
    """
    indicators = read_serving_model(spark, data_dir).of_kinds(MODEL_KINDS)
    scorer = Scorer(with_used_flags(indicators.where(col("item") != PLACEHOLDER)))
    tagged_post_ids = store(
        read_pairs(spark, data_dir).where(is_real_tag()).select("row_id").distinct()
    )
    pairs = remove_leaked_tag_words(read_pairs(spark, data_dir))
    candidates = scorer.scores(
        lookup(pairs, tagged_post_ids, ["row_id"], "semi"),
        label=bool_or("used").cast("double"),
        unscored=bool_and("used"),
        **{
            kind: sum_weights(col("kind") == kind) / SCORE_SCALE for kind in MODEL_KINDS
        },
    )
    # Most examples come from a single cell and are therefore duplicates. Deduplicate them and weight by count.
    examples = store(
        candidates.where(~col("unscored")).groupBy(*MODEL_KINDS, "label").count(),
        both_labels=F.min("label") < F.max("label"),
    )
    coefficients = (
        _fit_regression_coefficients(examples.rows)
        if examples.metrics["both_labels"]
        else []
    )
    coefficient_array = array(
        *(struct(lit(term), lit(coefficient)) for term, coefficient in coefficients)
    )
    total_df = examples.rows.agg(F.sum("count").alias("examples"))
    return total_df.select(
        inline(
            coefficient_array.cast("array<struct<term: string, coefficient: double>>")
        ),
        "examples",
    )


def fit_classifier(pairs: DataFrame, sparsity: float = L1_PENALTY) -> DataFrame:
    """Fit a sparse linear model that predicts a post's tags from its words and mentions.

    A tag's score is its `prior` (the fraction of all posts that have it) plus the uplift over that prior from
    each token in the post. A bias token shared by all posts maps to the most common tags, so every post gets
    a prediction.

    `sparsity` is an L1 penalty: it is subtracted from every uplift, and non-positive weights are dropped.
    Returns `kind, token, item, weight, prior`.
    """
    interactions = Interactions(remove_placeholder_tag(pairs), [WORD, MENTION])
    prior = col("item_rows") / col("total_rows")
    uplift = (col("together") - col("token_rows") * prior) / (
        col("token_rows") + PRIOR_POSTS
    )
    weight = (uplift - sparsity).alias("weight")
    candidate_weights = interactions.associations().select(
        "kind", "token", "item", weight, prior.alias("prior")
    )
    weights = candidate_weights.where(col("weight") > 0)
    priors = interactions.with_total_rows(
        interactions.tokens.rows.where(col("kind") == TAG)
    ).select(
        lit(_BIAS).alias("kind"),
        lit("").alias("token"),
        col("token").alias("item"),
        lit(0.0).alias("weight"),
        (col("token_rows") / col("total_rows")).alias("prior"),
    )
    return weights.unionByName(
        priors.orderBy(*ranking_order("prior", "item")).limit(TAGS_PER_MESSAGE)
    )


def learn_tag_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: datetime.datetime = DEFAULT_SPLIT,
    sparsity: float = L1_PENALTY,
) -> DataFrame:
    """Train and publish a classifier on the posts before `split`, then predict four hashtags per holdout post.

    Reads `interactions`; see `fit_classifier`. Predictions use the published copy of the model. Returns `post_id,
    tag, score, rank`.
    """
    posts = build_dated_baskets(read_interactions(spark, data_dir))
    pairs = posts.pairs().rows.where(~is_leaked_tag_word())
    is_holdout = col("collected_at") >= split
    classifier_folder = VersionedFolder(
        resolve_output_folder(spark, out_dir) / "classifier"
    )
    weights = classifier_folder.publish(
        weights=fit_classifier(pairs.where(~is_holdout), sparsity)
    )["weights"]
    features = pairs.where(is_holdout).select("row_id", "kind", "token")
    bias_features = posts.rows().where(is_holdout).select("row_id", lit(_BIAS), lit(""))
    scores = Scorer(weights).scores(
        features.union(bias_features),
        PruningCriteria(best=TAGS_PER_MESSAGE, bias="prior", decimals=9),
    )
    predictions = top_k(
        scores, ["row_id"], ranking_order("score", "item"), TAGS_PER_MESSAGE
    )
    return predictions.toDF("post_id", "tag", "score", "rank")


def _fit_regression_coefficients(examples: DataFrame) -> list[tuple[str, float]]:
    """Fit a logistic regression and return `(term, coefficient)` for each kind and the intercept."""
    # MLlib's penalty is half of `regParam` times the squared coefficients.
    regression = LogisticRegression(
        weightCol="count",
        regParam=2 * RIDGE_PENALTY,
        standardization=False,
        tol=1e-12,
        maxIter=500,
    )
    model = regression.fit(
        examples.withColumn("features", array_to_vector(array(*MODEL_KINDS)))
    )
    return [
        *zip(MODEL_KINDS, model.coefficients.tolist()),
        ("intercept", model.intercept),
    ]
