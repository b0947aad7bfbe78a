"""Non-negative alternating least squares for implicit feedback (Hu, Koren and Volinsky 2008).

MLlib's implementation keeps all ratings of a row in one block. To handle skew, this one splits long rows into parts
and sums their partial normal equations, so a tag used by a third of all authors is spread over many tasks. Ratings
stay in their blocks, and each factor vector is sent at most once per block instead of once per rating.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    concat_ws,
    count,
    pmod,
    posexplode,
    xxhash64,
)
from pyspark.sql.types import StructType

from tagcue.operators.joins import lookup
from tagcue.operators.matrices import for_each_index, gram_matrix
from tagcue.operators.row_blocks import Block, RowBlocks, row_blocks
from tagcue.sources.scratch import RollingScratch, Stored, store
from tagcue.tasks import map_blocks

RATINGS_PER_PART = 4096
RATINGS_PER_BLOCK = 400_000


def fit_implicit_als(
    ratings: Stored, rank: int, reg_param: float, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Factorise a non-empty `row, column, value` matrix with numeric keys into row and column factors (`row, vector`).

    Observed entries have preference 1 and confidence 1 + `value`; all other cells have preference 0 and confidence 1.
    Each factor vector's L2 penalty is `reg_param` scaled by its number of ratings.
    """
    by_row = _split_long_rows(ratings)
    by_column = _split_long_rows(
        ratings.part(ratings.rows.toDF("column", "row", "value"))
    )
    initial_vector = for_each_index(
        f"abs(xxhash64(row, {{i}}) / 9.3e18) * sqrt(3 / {rank})", rank
    ).alias("vector")
    row_factors = store(
        ratings.rows.select("row").distinct().select("row", initial_vector)
    )
    scratch = RollingScratch(ratings.rows.sparkSession)
    with (
        row_blocks(by_row, col("value"), rank, RATINGS_PER_BLOCK) as blocks_by_row,
        row_blocks(
            by_column, col("value"), rank, RATINGS_PER_BLOCK
        ) as blocks_by_column,
    ):
        for _ in range(iterations):
            with scratch.next():
                column_factors = store(
                    _solve_factors(
                        blocks_by_column,
                        by_column.metrics["split"],
                        row_factors,
                        rank,
                        reg_param,
                    )
                )
                row_factors = store(
                    _solve_factors(
                        blocks_by_row,
                        by_row.metrics["split"],
                        column_factors,
                        rank,
                        reg_param,
                    )
                )
    return row_factors.rows, column_factors.rows


@dataclass(frozen=True)
class _NormalEquations:
    """Builds and solves per-row normal equations, stored as augmented matrices with the right-hand side last."""

    gram: np.ndarray
    ridge: float

    def of(self, values: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        lhs = (vectors.T * values) @ vectors + self.ridge * len(values) * np.eye(
            len(self.gram)
        )
        return np.column_stack([lhs, (1 + values) @ vectors])

    def solve(self, equations: np.ndarray) -> np.ndarray:
        """Solve by block pivoting: fix negative coordinates at 0 and free those with a negative gradient, until stable."""
        lhs = self.gram + equations[:, :-1]
        rhs = equations[:, -1]
        is_free = rhs > 0
        for _ in rhs:
            solution = np.zeros(len(rhs))
            solution[is_free] = np.linalg.solve(lhs[is_free][:, is_free], rhs[is_free])
            was_free = is_free
            is_free = np.where(is_free, solution > 0, lhs @ solution < rhs)
            if np.array_equal(was_free, is_free):
                break
        return np.maximum(solution, 0)

    def in_block(self, block: Block) -> pa.Table:
        """Return the solved `vector` of each unsplit (`whole`) row and the partial equations of each split row part."""
        order = np.lexsort((block.columns.to_numpy()[block.column], block.row))
        vectors, results = block.vectors.T.copy(), []
        for row_key, rating_indices in zip(
            block.rows.to_pylist(), np.split(order, np.cumsum(np.bincount(block.row)))
        ):
            row, *part = row_key.split()
            terms = self.of(
                block.value[rating_indices], vectors[block.column[rating_indices]]
            )
            results.append(
                (int(row), not part, terms.ravel() if part else self.solve(terms))
            )
        return pa.table(dict(zip(("row", "whole", "vector"), zip(*results))))

    def solve_summed(self, terms: list[tuple]) -> Iterator[tuple]:
        yield terms[0][0], self.solve(
            np.array([term for *_, term in terms]).reshape(len(self.gram), -1)
        )


def _split_long_rows(ratings: Stored) -> Stored:
    """Convert `row` to a string key, salted with a part number for long rows."""
    part_counts = ratings.rows.groupBy("row").agg(
        ceil(count("*") / RATINGS_PER_PART).alias("parts")
    )
    with_part_counts = lookup(
        ratings, store(part_counts.where("parts > 1")), ["row"], "left"
    )
    salt = pmod(xxhash64("column"), "parts")
    salted = with_part_counts.select(
        concat_ws(" ", "row", salt).alias("row"), "column", "value"
    )
    return store(salted, split=bool_or(col("row").contains(" ")))


def _solve_factors(
    ratings: RowBlocks, split: bool, fixed_factors: Stored, rank: int, reg_param: float
) -> DataFrame:
    equations = _NormalEquations(gram_matrix(fixed_factors, rank), reg_param)
    schema = StructType.fromDDL("row bigint, whole boolean, vector array<double>")
    results = ratings.apply(
        fixed_factors.renamed(row="column").rows, equations.in_block, schema
    )
    if not split:
        return results.drop("whole")
    results = store(results).rows
    term_sums = (
        results.where(~col("whole"))
        .select("row", posexplode("vector"))
        .groupBy("row", "pos")
        .sum("col")
    )
    split_row_factors = map_blocks(
        term_sums, ["row"], equations.solve_summed, "row bigint, vector array<double>"
    )
    return results.where("whole").drop("whole").union(split_row_factors)
