"""Time-series operators that avoid sorting all rows for a key in a single task."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    explode,
    last,
    max_by,
    struct,
    when,
)


def distinct_days(df: DataFrame) -> list[datetime.date]:
    """Collect the distinct `day` values in ascending order. The result is bounded by date range, not data volume."""
    return sorted(row.day for row in df.select("day").distinct().collect())


def trailing_sum(daily: DataFrame, value_col: str, days_back: range) -> DataFrame:
    """Sum `value_col` over the trailing `days_back` offsets from each `day`, grouped by all other columns."""
    group_keys = [name for name in daily.columns if name != value_col]
    target_day = explode(array(*(date_add("day", offset) for offset in days_back)))
    return (
        daily.withColumn("day", target_day)
        .groupBy(*group_keys)
        .agg(F.sum(value_col).alias(value_col))
    )


def with_previous_value(
    df: DataFrame,
    by: Sequence[str],
    period: Column,
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the last non-null `value` from an earlier row in the same group. Scans the input twice.

    `period` must be non-decreasing when sorted by `order_cols`. Rows are sorted only within their period; values
    from earlier periods are carried forward through a summary with one row per period.
    """
    df = df.withColumns({"_period": period, "_value": value})

    def previous_non_null(
        col_name: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(col_name, ignorenulls=True).over(window)

    period_keys = [*by, "_period"]
    sort_key = when(col("_value").isNotNull(), struct(*order_cols))
    carried_forward = (
        df.groupBy(*period_keys)
        .agg(max_by("_value", sort_key).alias("_closing"))
        .select(
            *period_keys,
            previous_non_null("_closing", by, ["_period"]).alias("_carried")
        )
    )
    return (
        df.join(carried_forward.hint("merge"), period_keys)
        .withColumn(
            output_col,
            coalesce(previous_non_null("_value", period_keys, order_cols), "_carried"),
        )
        .drop("_period", "_value", "_carried")
    )
