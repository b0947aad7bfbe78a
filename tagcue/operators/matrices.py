"""Products of a large sparse matrix and a tall-and-skinny dense matrix.

The sparse matrix is a `row, column, value` table. The dense matrix is a table with a short `vector` per row or
per column. Both are distributed; only aggregates of a few hundred numbers are collected to the driver.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_position,
    expr,
    from_json,
    lit,
    posexplode,
    transform,
    zip_with,
)

from tagcue.operators.joins import lookup
from tagcue.sources.scratch import Stored


@dataclass(frozen=True)
class SparseMatrix:
    """A matrix in coordinate format (`row, column, value`), for multiplication with vectors of length `width`."""

    entries: Stored
    width: int

    def times(self, column_vectors: Stored) -> DataFrame:
        """Return `row, vector`: for each row, the sum of the column vectors weighted by the row's values."""
        return self._product(column_vectors, inner="column", outer="row")

    def transposed_times(self, row_vectors: Stored) -> DataFrame:
        """Return `column, vector`: for each column, the sum of the row vectors weighted by the column's values."""
        return self._product(row_vectors, inner="row", outer="column")

    def _product(self, vectors: Stored, inner: str, outer: str) -> DataFrame:
        grouped = lookup(self.entries, vectors, [inner]).groupBy(outer)
        return grouped.agg(
            for_each_index("sum(value * vector[{i}])", self.width).alias("vector")
        )


def for_each_index(template: str, width: int) -> Column:
    """Build an array by expanding a SQL template for each `{i}`. Unlike `transform`, supports aggregates and codegen."""
    return expr(f"array({', '.join(template.format(i=i) for i in range(width))})")


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays. An unrolled expression would be too large for the JVM to compile."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def array_literal(values: np.ndarray) -> Column:
    """Convert a small vector or matrix of finite numbers to a single literal."""
    schema = "array<" * values.ndim + "double" + ">" * values.ndim
    return from_json(lit(json.dumps(values.tolist())), schema)


def index_of(vector: Column, value: Column) -> Column:
    """Return the zero-based index of the first occurrence of `value` in `vector`."""
    return array_position(vector, value) - 1


def gram_matrix(vectors: Stored, width: int) -> np.ndarray:
    """Compute the pairwise dot products of the columns of a tall matrix."""
    by_index = vectors.rows.select("vector", posexplode("vector")).groupBy("pos")
    gram_rows = by_index.agg(
        for_each_index("sum(col * vector[{i}])", width).alias("sums")
    ).orderBy("pos")
    return np.array([row.sums for row in gram_rows.head(width)])


def orthonormalise(vectors: Stored, width: int) -> tuple[DataFrame, int]:
    """Return an orthonormal basis for a tall matrix's columns, by descending singular value, and the basis width.

    Components that are numerically zero are dropped, so the returned width is the rank of the matrix.
    """
    eigvals, eigvecs = np.linalg.eigh(gram_matrix(vectors, width))
    nonzero = np.flatnonzero(eigvals > eigvals[-1] * 1e-12)[::-1]
    projection = array_literal((eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero])).T)
    return vectors.rows.withColumn(
        "vector", transform(projection, lambda weights: dot("vector", weights))
    ), len(nonzero)
