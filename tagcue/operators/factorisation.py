"""Unsupervised learning on a sparse matrix of `row, column, value` entries.

MLlib's SVD, k-means and topic models keep a dense array over all columns in one process. Here the number
of columns (words or tags) grows with the data, so the models are also stored as distributed tables.
"""

import itertools
import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count_if,
    desc,
    exp,
    greatest,
    lit,
    log,
    transform,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tagcue.operators.matrices import (
    SparseMatrix,
    array_literal,
    for_each_index,
    orthonormalise,
    index_of,
)
from tagcue.operators.row_blocks import Block, aggregate_over_row, row_blocks
from tagcue.sources.scratch import RollingScratch, Stored, store

OVERSAMPLING_DIMENSIONS = 8
WORD_SMOOTHING = 0.1
WORDS_PER_BLOCK = 4_000_000

# k-means stops when reassignment would improve at most this fraction of rows by more than this distance.
CONVERGENCE_SHARE = 0.03
CONVERGENCE_DISTANCE = 0.0005

_log = logging.getLogger(__name__)


def compute_left_singular_vectors(entries: Stored, dimensions: int) -> DataFrame:
    """Return the leading left singular vectors as `row, vector`, fewer than `dimensions` if the rank is lower.

    Uses randomised subspace iteration (Halko, Martinsson and Tropp 2011), which needs O(log n) iterations.
    """
    width = dimensions + OVERSAMPLING_DIMENSIONS
    random_vector = for_each_index("xxhash64(row, {i}) / 9.3e18", width).alias("vector")
    basis = store(entries.rows.select("row").distinct().select("row", random_vector))
    checkpoints = RollingScratch(entries.rows.sparkSession)
    for _ in range(max(3, round(math.log10(basis.count))) if basis.count else 0):
        with checkpoints.next():
            matrix = SparseMatrix(entries, width)
            product = store(matrix.times(store(matrix.transposed_times(basis))))
            orthonormal, width = orthonormalise(product, width)
            basis = product.part(orthonormal)
    return basis.rows.withColumn("vector", F.slice("vector", 1, dimensions))


def k_means(entries: Stored, k: int) -> tuple[DataFrame, DataFrame]:
    """Cluster unit-norm rows. Return `row, cluster, distance` assignments and `column, vector` centroids.

    The `k` columns with the largest norms seed the clusters: each row starts in the cluster of its lowest-norm
    seed column. Lloyd's iterations follow. Distances are squared, to the exact means of the returned clusters.
    """
    squared_norms = entries.rows.groupBy("column").agg(
        F.sum(col("value") ** 2).alias("mass")
    )
    seeds = [
        row.column for row in squared_norms.orderBy(desc("mass"), "column").head(k)
    ]
    seed_index = (
        greatest(index_of(lit(seeds), col("column")), lit(0)) if seeds else lit(0)
    )
    state = store(
        entries.rows.groupBy("row").agg(F.max(seed_index).alias("nearest")),
        sizes=_cluster_sizes(k),
    )
    checkpoints = RollingScratch(entries.rows.sparkSession)
    for iteration in itertools.count(1):
        with checkpoints.next():
            state, centroids = _lloyd_step(SparseMatrix(entries, k), state)
        _log.info(
            "k-means iteration %d: %d of %d rows would move",
            iteration,
            state.metrics["unsettled"],
            state.count,
        )
        if state.metrics["unsettled"] <= CONVERGENCE_SHARE * state.count:
            return state.rows.select("row", "cluster", "distance"), centroids.rows


def fit_topic_mixture(
    entries: Stored, num_topics: int, iterations: int, relative: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Fit a mixture of unigrams by EM (Nigam et al. 2000): one topic per row, which suits short texts.

    If `relative` is set, values are first normalised by their row maximum.

    Returns `row, topic` assignments and each column's per-topic probabilities as `column, vector`.
    """
    value = (
        col("value") / aggregate_over_row(F.max("value")) if relative else col("value")
    )
    initial_counts = for_each_index(
        f"sum(if(pmod(xxhash64(row), {num_topics}) = {{i}}, value, 0))", num_topics
    )
    key_types = {name: entries.rows.schema[name].dataType for name in ("row", "column")}
    count_schema = (
        StructType()
        .add("column", key_types["column"])
        .add("vector", ArrayType(DoubleType()))
    )
    checkpoints = RollingScratch(entries.rows.sparkSession)
    log_weights = None
    with row_blocks(entries, value, num_topics, WORDS_PER_BLOCK) as blocks:
        for _ in range(iterations):
            with checkpoints.next():
                if log_weights is None:
                    expected = (
                        blocks.entries()
                        .groupBy("column")
                        .agg(initial_counts.alias("vector"))
                    )
                else:
                    per_block = blocks.apply(
                        log_weights, _expected_counts, count_schema
                    ).groupBy("column")
                    expected = per_block.agg(
                        for_each_index("sum(vector[{i}])", num_topics).alias("vector")
                    )
                counts = store(
                    expected,
                    totals=for_each_index("coalesce(sum(vector[{i}]), 0)", num_topics),
                )
                totals = array_literal(
                    np.array(counts.metrics["totals"]) + WORD_SMOOTHING * counts.count
                )
                log_probs = zip_with(
                    "vector",
                    totals,
                    lambda count, total: log((count + WORD_SMOOTHING) / total),
                )
                log_weights = counts.rows.withColumn("vector", log_probs)
        topic_schema = StructType().add("row", key_types["row"]).add("topic", "long")
        assignments = store(blocks.apply(log_weights, _predict_topics, topic_schema))
    return assignments.rows, log_weights.withColumn("vector", transform("vector", exp))


def _lloyd_step(matrix: SparseMatrix, state: Stored) -> tuple[Stored, Stored]:
    """Assign each row to its `nearest` cluster. Return the rows with updated distances, and the new centroids."""
    sizes = array_literal(np.array(state.metrics["sizes"]))
    members = state.rows.select(
        "row", col("nearest").alias("cluster"), sizes[col("nearest")].alias("size")
    )
    weights = members.select(
        "row",
        for_each_index("if(cluster = {i}, 1 / size, 0)", matrix.width).alias("vector"),
    )
    squared_norms = for_each_index(
        "coalesce(sum(pow(vector[{i}], 2)), 0)", matrix.width
    )
    centroids = store(matrix.transposed_times(store(weights)), norms=squared_norms)
    # Empty clusters have no centroid. Use a sentinel above any unit vector's squared distance to a real centroid.
    offsets = array_literal(
        np.where(state.metrics["sizes"], 1 + np.array(centroids.metrics["norms"]), 5.0)
    )
    distances = zip_with(
        offsets,
        "vector",
        lambda offset, product: greatest(offset - 2 * product, lit(0.0)),
    )
    with_distances = (
        matrix.times(centroids).join(members, "row").withColumn("distances", distances)
    )
    assignments = with_distances.select(
        "row",
        "cluster",
        col("distances")[col("cluster")].alias("distance"),
        array_min("distances").alias("least"),
        index_of(col("distances"), array_min("distances")).alias("nearest"),
    )
    unconverged_count = count_if(col("distance") - col("least") > CONVERGENCE_DISTANCE)
    return (
        store(
            assignments, sizes=_cluster_sizes(matrix.width), unsettled=unconverged_count
        ),
        centroids,
    )


def _cluster_sizes(k: int) -> Column:
    return for_each_index("count_if(nearest = {i})", k)


def _expected_counts(block: Block) -> pa.Table:
    log_likelihoods = block.times()
    log_likelihoods -= log_likelihoods.max(axis=0)
    posteriors = np.exp(log_likelihoods, out=log_likelihoods)
    posteriors /= posteriors.sum(axis=0)
    return block.transposed_times(posteriors)


def _predict_topics(block: Block) -> pa.Table:
    return pa.table({"row": block.rows, "topic": block.times().argmax(axis=0)})
