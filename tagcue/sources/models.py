"""Storage for indicator models.

A model consists of one sparse matrix per kind, with a row per tag and a column per token, and the dictionaries
that map between tokens and matrix ordinals.
"""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_position, col, count_if, lit
from pyspark.sql.types import StructType

from tagcue.kinds import ALL_KINDS, TAG
from tagcue.operators.joins import lookup
from tagcue.sources.folders import Folder, VersionedFolder
from tagcue.sources.scratch import Stored, store
from tagcue.sources.tables import read_table

DICTIONARY_SCHEMA = "kind string, token string, ordinal bigint"
MATRIX_SCHEMA = "kind string, tag_ordinal bigint, token_ordinal bigint, weight double"


@dataclass(frozen=True)
class Model:
    """A model's `indicators` (`kind, item, token, weight`) and token `dictionary` (`kind, token, ordinal`)."""

    indicators: DataFrame
    dictionary: DataFrame

    @classmethod
    def from_cells(cls, cells: DataFrame, dictionary: DataFrame) -> "Model":
        """Build a model from matrix cells, dropping cells whose ordinals are missing from the dictionary."""
        decoded = decode_cells(cells, dictionary).where(
            col("item").isNotNull() & col("token").isNotNull()
        )
        return cls(decoded.select("kind", "item", "token", "weight"), dictionary)

    def of_kinds(self, kinds: Sequence[str]) -> DataFrame:
        """Return the indicators of the given kinds."""
        return self.indicators.where(col("kind").isin(*kinds))


def read_serving_model(spark: SparkSession, data_dir: str) -> Model:
    """Read the serving model from the `model_cells` and `model_dictionary` tables."""
    return Model.from_cells(
        read_table(spark, data_dir, "model_cells"),
        read_table(spark, data_dir, "model_dictionary"),
    )


def write_serving_model(model: Model, data_folder: Folder) -> None:
    """Write a model as the two tables that `read_serving_model` reads. The tables must not already exist."""
    global_ordinal = col("ordinal") * len(ALL_KINDS) + array_position(
        lit(list(ALL_KINDS)), col("kind")
    )
    dictionary = model.dictionary.select(
        global_ordinal.alias("ordinal"), "kind", "token"
    )
    dictionary.write.parquet((data_folder / "model_dictionary.parquet").path)
    encode_cells(model.indicators, dictionary).drop("kind").write.parquet(
        (data_folder / "model_cells.parquet").path
    )


def decode_cells(cells: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add `item`, `kind` and `token` to cells, with nulls for ordinals missing from the dictionary.

    Ordinals are unique per kind if `cells` has a `kind` column, and unique across all kinds otherwise.
    """
    join_keys = (
        ["kind", "token_ordinal"] if "kind" in cells.columns else ["token_ordinal"]
    )
    tags, tokens = _build_lookup_tables(dictionary)
    return lookup(
        lookup(cells, tags, ["tag_ordinal"], "left"), tokens, join_keys, "left"
    )


def encode_cells(indicators: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Encode indicators as matrix cells, with null ordinals for tags or tokens missing from the dictionary."""
    tags, tokens = _build_lookup_tables(dictionary)
    cells = lookup(
        lookup(indicators, tags, ["item"], "left"), tokens, ["kind", "token"], "left"
    )
    return cells.select("kind", "tag_ordinal", "token_ordinal", "weight")


class ModelStore:
    """Versioned model storage under a base folder. Each version contains both matrices and dictionaries."""

    def __init__(self, base: Folder):
        self.versions = VersionedFolder(base / "model")

    def publish(self, model: Model) -> Model:
        """Publish a model as the current version if its dictionary resolves every cell, then reload and return it."""
        with self.versions.publishing() as staging:
            dictionary = (
                (staging / "dictionaries")
                .write(model.dictionary, ["kind"])
                .read(DICTIONARY_SCHEMA)
            )
            observation = Observation()
            is_dangling = col("tag_ordinal").isNull() | col("token_ordinal").isNull()
            cells = encode_cells(model.indicators, dictionary).observe(
                observation, count_if(is_dangling).alias("dangling")
            )
            (staging / "matrices").write(cells, ["kind"])
            if observation.get.get("dangling"):
                raise ValueError(
                    "the model has cells that its dictionaries do not resolve"
                )
        return self.load()

    def load(self, version: int | None = None) -> Model:
        """Load a published model, defaulting to the current version."""
        folder = (
            self.versions.current()
            if version is None
            else self.versions.version(version)
        )
        return Model.from_cells(
            (folder / "matrices").read(MATRIX_SCHEMA),
            (folder / "dictionaries").read(DICTIONARY_SCHEMA),
        )


class DailyModelStore:
    """Indicator storage partitioned by `day`. Republishing a day replaces only that day's model."""

    def __init__(self, folder: Folder, schema: StructType | str):
        self.versions = VersionedFolder(folder)
        self.schema = schema

    def publish(self, indicators: DataFrame, days: Sequence[datetime.date]) -> None:
        """Publish the models for the given days as one version. Days with no indicators get an empty model."""
        with self.versions.publishing() as staging:
            writer = indicators.withColumn("model", col("day")).write.mode("append")
            writer.partitionBy("model").parquet(staging.path)
            for day in {day.isoformat() for day in days} - set(
                staging.values_of("model")
            ):
                (staging / f"model={day}").create()

    def days(self) -> set[datetime.date]:
        """Return the days that have a published model."""
        return set(self._current_paths())

    def load(self, days: Sequence[datetime.date]) -> DataFrame:
        """Load the latest indicators for the given days."""
        paths = [path for day, path in self._current_paths().items() if day in days]
        return self.versions.folder.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _current_paths(self) -> dict[datetime.date, str]:
        return {
            datetime.date.fromisoformat(day): (folder / f"model={day}").path
            for folder in map(self.versions.version, self.versions.numbers())
            for day in folder.values_of("model")
        }


def _build_lookup_tables(dictionary: DataFrame) -> tuple[Stored, Stored]:
    """Build tag and token lookup tables with size statistics, since a token shared by every tag can skew the join."""
    entries = store(dictionary.select("kind", "token", "ordinal"))
    tags = entries.where(col("kind") == TAG).select("token", "ordinal")
    return tags.renamed(token="item", ordinal="tag_ordinal"), entries.renamed(
        ordinal="token_ordinal"
    )
