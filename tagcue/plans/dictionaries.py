"""Build, extend and apply bidirectional token dictionaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    sort_array,
    when,
)

from tagcue.functions.utc import utc_day
from tagcue.kinds import ALL_KINDS
from tagcue.operators.joins import lookup
from tagcue.operators.pairs import explode_tokens, live_tokens
from tagcue.operators.ranking import with_ordinals
from tagcue.sources.feed import live_messages
from tagcue.sources.folders import VersionedFolder
from tagcue.sources.scratch import Stored, resolve_output_folder, store
from tagcue.sources.tables import read_pairs, read_table

_ENTRY_KEYS = ["kind", "token"]


def store_with_kind_sizes(entries: DataFrame) -> Stored:
    """Store dictionary entries, recording the count per kind for `dictionary_size`."""
    return store(entries, **{kind: count_if(col("kind") == kind) for kind in ALL_KINDS})


def dictionary_size(entries: Stored) -> Column:
    """Return a column with the number of dictionary entries for each row's `kind`."""
    return _lookup_by_kind(entries.metrics).alias("dictionary_size")


def token_dictionaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign zero-based ordinals to the tokens of each kind and store the dictionaries, with each token's post count.

    Reads `interactions`. Returns the stored entries: `kind, token, ordinal, post_count, dictionary_size`.
    """
    tokens = store_with_kind_sizes(_post_counts(read_pairs(spark, data_dir)))
    entries = with_ordinals(tokens.rows).select(
        *_ENTRY_KEYS, "ordinal", "post_count", dictionary_size(tokens)
    )
    return VersionedFolder(
        resolve_output_folder(spark, out_dir) / "dictionaries"
    ).publish(["kind"], entries=entries)["entries"]


def merge_new_tokens(dictionary: DataFrame, tokens: DataFrame) -> DataFrame:
    """Merge distinct tokens into a dictionary. New tokens get consecutive ordinals after the maximum `old_ordinal`."""
    is_new = col("old_ordinal").isNull()
    merged = store(
        dictionary.withColumnRenamed("ordinal", "old_ordinal").join(
            tokens, _ENTRY_KEYS, "full"
        ),
        next_ordinal=coalesce(F.max("old_ordinal") + 1, lit(0)),
        **{kind: count_if(is_new & (col("kind") < kind)) for kind in ALL_KINDS},
    )
    kind_offset = merged.metrics["next_ordinal"] + _lookup_by_kind(merged.metrics)
    new_entries = with_ordinals(merged.rows.where(is_new)).withColumn(
        "ordinal", col("ordinal") + kind_offset
    )
    return (
        merged.rows.where(~is_new)
        .withColumn("ordinal", col("old_ordinal"))
        .unionByName(new_entries)
    )


def extend_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add new tokens to a copy of the stored dictionary. Ordinals are preserved, so existing matrices stay valid.

    Reads `interactions`, and `model_dictionary` unless a previous run has published a copy. Returns all entries with
    their `post_count`; `old_ordinal` is null for new entries.
    """
    versions = VersionedFolder(
        resolve_output_folder(spark, out_dir) / "extended_dictionary"
    )
    dictionary = versions.current_table(
        "entries", read_table(spark, data_dir, "model_dictionary")
    )
    merged = merge_new_tokens(dictionary, _post_counts(read_pairs(spark, data_dir)))
    entries = merged.select(
        *_ENTRY_KEYS, "ordinal", "old_ordinal", "post_count"
    ).fillna(0, ["post_count"])
    return versions.publish(entries=entries)["entries"]


def encode_post_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each post as one sparse multi-hot vector per kind, bounded by the dictionary size.

    Reads `interactions` and `model_dictionary`. Returns one row per post and kind with the known `ordinals` as a string
    in ascending order, the known and unknown token counts, and the vector length (`dictionary_size`).
    """
    dictionary = store_with_kind_sizes(read_table(spark, data_dir, "model_dictionary"))
    encoded = lookup(
        read_pairs(spark, data_dir).distinct(), dictionary, _ENTRY_KEYS, "left"
    )
    return encoded.groupBy(col("row_id").alias("post_id"), "kind").agg(
        array_join(
            sort_array(collect_list("ordinal")).cast("array<string>"), " "
        ).alias("ordinals"),
        count("ordinal").alias("known_count"),
        count_if(col("ordinal").isNull()).alias("unknown_count"),
        dictionary_size(dictionary),
    )


def encode_live_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each live message's distinct tokens as at serving time. Out-of-vocabulary tokens get a null `ordinal`.

    Reads `live_feed` and `model_dictionary`. Returns `record_id, received_at, kind, token, ordinal`.
    """
    dictionary = store(read_table(spark, data_dir, "model_dictionary"))
    messages = live_messages(read_table(spark, data_dir, "live_feed"))
    pairs = explode_tokens(messages, "record_id", live_tokens(), keep=["received_at"])
    encoded = lookup(pairs, dictionary, _ENTRY_KEYS, "left")
    return encoded.select(
        col("row_id").alias("record_id"), "received_at", *_ENTRY_KEYS, "ordinal"
    )


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-vocabulary tokens in the live feed per day and kind, to help decide when to retrain.

    Reads `live_feed` and `model_dictionary`. Returns counts per UTC arrival day and kind: total and unknown token
    occurrences, distinct unknown tokens, records, and records with only unknown tokens (`blind_records`).
    """
    day = utc_day("received_at").alias("day")
    unknown_token = when(col("ordinal").isNull(), col("token"))
    occurrences = store(
        encode_live_messages(spark, data_dir).select(
            day, "kind", "record_id", unknown_token.alias("unknown")
        )
    ).rows
    counts_per_record = occurrences.groupBy("day", "kind", "record_id").agg(
        count("*").alias("uses"), count("unknown").alias("misses")
    )
    daily_counts = counts_per_record.groupBy("day", "kind").agg(
        F.sum("uses").alias("token_uses"),
        F.sum("misses").alias("unknown_uses"),
        count("*").alias("record_count"),
        count_if(col("misses") == col("uses")).alias("blind_records"),
    )
    unknown_counts = occurrences.groupBy("day", "kind").agg(
        count_distinct("unknown").alias("unknown_tokens")
    )
    return daily_counts.join(unknown_counts, ["day", "kind"]).select(
        "day",
        "kind",
        "token_uses",
        "unknown_uses",
        "unknown_tokens",
        "record_count",
        "blind_records",
    )


def _post_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_ENTRY_KEYS).agg(count_distinct("row_id").alias("post_count"))


def _lookup_by_kind(values_by_kind: dict[str, int]) -> Column:
    return coalesce(
        *(when(col("kind") == kind, values_by_kind[kind]) for kind in ALL_KINDS)
    ).cast("bigint")
