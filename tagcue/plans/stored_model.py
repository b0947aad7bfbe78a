"""Inspection and export of the serving model."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    format_string,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from tagcue.kinds import MODEL_KINDS, TAG
from tagcue.operators.ranking import ranking_order
from tagcue.plans.dictionaries import dictionary_size, store_with_kind_sizes
from tagcue.sources.folders import VersionedFolder
from tagcue.sources.models import decode_cells, read_serving_model
from tagcue.sources.scratch import resolve_output_folder
from tagcue.sources.tables import read_table


def load_stored_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the stored cells, rank them per kind and tag, and quarantine those with no dictionary match.

    Reads the model tables. Returns every cell with its `kind, tag, token` and a `status` of 'ok', 'unknown_tag'
    or 'unknown_token'. Only valid cells have a `rank`.
    """
    cells = decode_cells(
        read_table(spark, data_dir, "model_cells"),
        read_table(spark, data_dir, "model_dictionary"),
    )
    status = when(col("item").isNull(), "unknown_tag").when(
        col("token").isNull(), "unknown_token"
    )
    decoded = cells.select(
        "tag_ordinal",
        "token_ordinal",
        "kind",
        col("item").alias("tag"),
        "token",
        "weight",
        status.otherwise("ok").alias("status"),
    )
    is_valid = col("status") == "ok"
    audit_tables = VersionedFolder(
        resolve_output_folder(spark, out_dir) / "model_audit"
    ).publish(dangling_cells=decoded.where(~is_valid))
    rank = row_number().over(
        Window.partitionBy("kind", "tag").orderBy(*ranking_order("weight", "token"))
    )
    ranked = decoded.where(is_valid).withColumn("rank", rank.cast("bigint"))
    return ranked.unionByName(audit_tables["dangling_cells"], allowMissingColumns=True)


def export_model_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the model as one sparse row of 'token:weight' entries per tag and kind, including empty rows.

    Reads the model tables and partitions the output by kind. Returns `kind, tag, entries, cell_count` and the
    row's dimension, `dictionary_size`. Entries are sorted by token.
    """
    model = read_serving_model(spark, data_dir)
    dictionary = store_with_kind_sizes(model.dictionary)
    entry = struct(
        "token", format_string("%s:%.6f", "token", F.abs("weight")).alias("text")
    )
    non_empty_rows = model.indicators.groupBy("kind", col("item").alias("tag")).agg(
        array_join(sort_array(collect_list(entry)).text, " ").alias("entries"),
        count("*").alias("cell_count"),
    )
    row_keys = dictionary.rows.where(col("kind") == TAG).select(
        explode(lit(list(MODEL_KINDS))).alias("kind"), col("token").alias("tag")
    )
    sparse_rows = row_keys.join(non_empty_rows, ["kind", "tag"], "left").fillna(
        {"entries": "", "cell_count": 0}
    )
    output_folder = VersionedFolder(
        resolve_output_folder(spark, out_dir) / "model_rows"
    )
    return output_folder.publish(
        ["kind"], rows=sparse_rows.select("*", dictionary_size(dictionary))
    )["rows"]
