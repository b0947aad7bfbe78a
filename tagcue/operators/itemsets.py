"""Level-wise frequent itemset and association rule mining (Agrawal and Srikant 1994; Zaki 2000).

Itemsets are arrays in ascending order. No level is collected to the driver, and a tiled join handles rows
with very many items.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    call_function,
    col,
    concat,
    count,
    element_at,
    explode,
    greatest,
    lit,
    size,
    transform,
)

from tagcue.operators.joins import lookup, tiled_join
from tagcue.sources.scratch import RollingScratch, Stored, store


def mine_frequent_itemsets(row_items: Stored, min_support: int) -> Iterator[Stored]:
    """Yield `items, support` for the frequent itemsets of each size from 1 upward, given distinct `row_id, item`.

    A row generates a candidate only if it contains two frequent itemsets that differ in just their last item.
    """
    checkpoints = RollingScratch(row_items.rows.sparkSession)
    candidates = row_items.part(
        row_items.rows.select("row_id", array("item").alias("items"))
    )
    while True:
        support_counts = candidates.rows.groupBy("items").agg(
            count("*").alias("support")
        )
        frequent = store(support_counts.where(col("support") >= min_support))
        yield frequent
        if frequent.count < 2:
            return
        with checkpoints.next():
            prefix, last = F.slice("items", 1, size("items") - 1), element_at(
                "items", -1
            )
            pruned = lookup(candidates, frequent, ["items"], "semi").select(
                "row_id", prefix.alias("stem"), last.alias("last")
            )
            pairs = tiled_join(
                pruned, pruned.withColumnRenamed("last", "next"), ["row_id", "stem"]
            ).where("last < next")
            candidates = store(
                pairs.select(
                    "row_id", concat("stem", array("last", "next")).alias("items")
                )
            )


def mine_association_rules(
    row_items: Stored, num_rows: int, min_support: int
) -> DataFrame:
    """Return `given, item, support, confidence, lift, productive` per item of each frequent itemset of size >= 2.

    A rule is productive if removing one or more items from its antecedent (`given`) always lowers its confidence.
    """
    singletons, *higher_levels = mine_frequent_itemsets(row_items, min_support)
    rules = singletons.part(
        _explode_antecedents(singletons).withColumns(
            {
                "share": col("support") / num_rows,
                "best": _exact_ratio(col("support"), lit(num_rows)),
            }
        )
    )
    rule_dfs = [
        rules.rows.withColumns(
            {"given_support": lit(num_rows), "productive": lit(False)}
        ).limit(0)
    ]
    for previous, current in zip([singletons, *higher_levels], higher_levels):
        counts = lookup(
            _explode_antecedents(current),
            previous.renamed(items="given", support="given_support"),
            ["given"],
        )
        subsets = counts.withColumn(
            "fewer", explode(transform("given", lambda x: array_remove("given", x)))
        )
        subrules = lookup(
            subsets,
            rules.select("given", "item", "share", "best").renamed(given="fewer"),
            ["fewer", "item"],
        )
        exact_conf = _exact_ratio(col("support"), col("given_support"))
        baselines = subrules.groupBy(*counts.columns, "share").agg(
            F.max("best").alias("rival")
        )
        rules = store(
            baselines.withColumns(
                {
                    "productive": exact_conf > col("rival"),
                    "best": greatest(exact_conf, "rival"),
                }
            )
        )
        rule_dfs.append(rules.rows.drop("rival"))
    confidence = col("support") / col("given_support")
    return reduce(DataFrame.unionByName, rule_dfs).select(
        "given",
        "item",
        "support",
        confidence.alias("confidence"),
        (confidence / col("share")).alias("lift"),
        "productive",
    )


def _explode_antecedents(itemsets: Stored) -> DataFrame:
    exploded = itemsets.rows.withColumn("item", explode("items"))
    return exploded.select(
        array_remove("items", col("item")).alias("given"), "item", "support"
    )


def _exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Encode a ratio of counts as two integers with 124 fractional bits, enough to distinguish unequal ratios."""
    scaled = numerator.cast("decimal(19,0)") * 2**62
    remainder = (scaled % denominator).cast("decimal(19,0)") * 2**62
    return array(
        call_function("div", scaled, denominator),
        call_function("div", remainder, denominator),
    )
