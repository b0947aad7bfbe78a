"""Five-stage pipeline that turns raw documents into token files for training.

Each stage consumes the previous stage's output. Results are written as Parquet to the shared checkpoint folder and
read back, so losing an executor recomputes at most part of one stage.

Null ids, duplicate rows and extra columns get no special handling in any stage, and empty input produces empty
output. See the operators' docstrings for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagcue.llm.corpus import read_corpus
from tagcue.llm.decontamination import Benchmark
from tagcue.llm.jobs import SOURCE_WEIGHTS, encode_corpus, token_checksums
from tagcue.llm.language import filter_known_languages, fit_language_profiles
from tagcue.llm.mixing import SourceMixture, round_robin_weights
from tagcue.llm.near_duplicates import NearDuplicates
from tagcue.sources.scratch import RollingScratch, store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in `lang`."""
    return filter_known_languages(docs, fit_language_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster (5-word shingle similarity >= 0.8)."""
    return NearDuplicates(docs).survivors()


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the `benchmark` table, and drop documents that are mostly contaminated."""
    return Benchmark(read_corpus(spark, sf_dir, "benchmark")).decontaminate(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, preserving the total word count and using each row up to three times."""
    return SourceMixture(docs, round_robin_weights(SOURCE_WEIGHTS)).documents()


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, as token ids. Return each row's location, checksum and `folder`."""
    token_files = encode_corpus(docs)
    return token_checksums(token_files).withColumn(
        "folder", lit(token_files.folder.path)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("source_mixing", mix_to_weights),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output."""
    docs = read_corpus(spark, sf_dir)
    checkpoints = RollingScratch(spark)
    for _, stage in STAGES:
        with checkpoints.next():
            docs = store(stage(spark, docs, sf_dir)).rows
    return docs
