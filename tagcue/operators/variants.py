"""Helpers for running several variants of a job in one pass, with the variant as a column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit


def explode_literals(values: Sequence[str] | Sequence[int]) -> Column:
    """Explode a short list of string or integer literals into one row per value."""
    return explode(
        lit(list(values)).cast(
            "array<string>" if isinstance(values[0], str) else "array<bigint>"
        )
    )


def build_variant_report(
    variants: Mapping[str, Sequence], *count_dfs: DataFrame
) -> DataFrame:
    """Build a report with one row per variant, filling missing counts with 0."""
    report = count_dfs[0].sparkSession.range(1, numPartitions=1).select()
    for name, values in variants.items():
        report = report.withColumn(name, explode_literals(values))
    for counts in count_dfs:
        report = report.join(counts, list(variants), "left")
    return report.fillna(0)
