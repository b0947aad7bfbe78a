"""Jobs that run each corpus operator on the full tables in a data directory and return one row per input row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    count_if,
    crc32,
    sha2,
    size,
)

from tagcue.llm.corpus import read_corpus, with_join_hint, get_tokenizer_path
from tagcue.llm.decontamination import Benchmark
from tagcue.llm.fingerprints import with_fingerprint
from tagcue.llm.importance import fit_importance, resample
from tagcue.llm.language import fit_language_profiles, with_language
from tagcue.llm.minhash import ShingleSimilarity
from tagcue.llm.mixing import SourceMixture, round_robin_weights
from tagcue.llm.near_duplicates import NearDuplicates
from tagcue.llm.secrets import SECRET_PATTERNS, find_secrets, format_spans
from tagcue.llm.token_counts import UnigramVocabulary, with_token_count
from tagcue.llm.token_files import TokenFiles, WordEncoder, write_token_files
from tagcue.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rule_table
from tagcue.sources.scratch import resolve_output_folder, store

SOURCE_WEIGHTS = (1, 2, 3)
END_ID = 1
DEFAULT_URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Lempel-Ziv phrase fingerprint of each document."""
    return with_fingerprint(read_corpus(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, words: int = 3, percent: int = 85
) -> DataFrame:
    """Group documents into connected components by shingle similarity, and mark the first in each group as kept."""
    return NearDuplicates(
        read_corpus(spark, data_dir), ShingleSimilarity(words, percent)
    ).groups()


def select_by_importance(
    spark: SparkSession, data_dir: str, share: float | None = None
) -> DataFrame:
    """Sample a `share` fraction of documents, weighted by similarity to those labelled good and non-toxic.

    `share` defaults to the fraction of labelled documents that are good, or 1.0 if there are no labels. Weights are
    computed over the full text, so they do not detect a few toxic words in an otherwise good document.
    """
    docs = read_corpus(spark, data_dir)
    labels_by_doc = (
        read_corpus(spark, data_dir, "labels")
        .dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
    )
    consensus_df = labels_by_doc.agg(
        (F.min("quality") == 1).alias("good"),
        F.max("toxic").eqNullSafe(1).alias("toxic"),
    )
    doc_labels = store(consensus_df, good=count_if("good"))
    target_df = docs.join(
        with_join_hint(doc_labels.where("good AND NOT toxic").select("doc_id")),
        "doc_id",
        "semi",
    )
    if share is None:
        share = (
            doc_labels.metrics["good"] / doc_labels.count if doc_labels.count else 1.0
        )
    return resample(docs, fit_importance(target_df, docs), share)


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in each document, with counts and a digest for the strong (standalone) secret types."""
    strong_spans = F.filter("spans", lambda span: span.strong)
    count_cols = [
        (size("spans") - size(array_remove("spans.kind", pattern.name)))
        .cast("bigint")
        .alias(f"n_{pattern.name}")
        for pattern in SECRET_PATTERNS
        if pattern.strong
    ]
    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *count_cols,
        sha2(format_spans(strong_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token ids, then read them back to report each one's offset and checksum."""
    return token_checksums(
        encode_corpus(read_corpus(spark, data_dir), out_dir, tokenizer_dir)
    )


def count_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return with_token_count(read_corpus(spark, data_dir), vocabulary).select(
        "doc_id", "n_tokens"
    )


def filter_urls(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = DEFAULT_URL_RULES,
) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL. Unmatched pages are allowed."""
    return apply_url_rules(
        read_corpus(spark, data_dir, "pages"), create_rule_table(spark, rules)
    )


def find_benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, and summarize the matching items."""
    benchmark = Benchmark(read_corpus(spark, data_dir, "benchmark"), window)
    return benchmark.with_findings(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def mix_sources(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Report the number of words sampled from each document, with `weights` assigned to sources round-robin."""
    return SourceMixture(
        read_corpus(spark, data_dir), round_robin_weights(weights)
    ).shares()


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training to measure accuracy."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus(spark, data_dir)
    predictions_df = with_language(
        docs, fit_language_profiles(docs.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def encode_corpus(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> TokenFiles:
    """Write documents as word-level BPE token ids, by default to a new subdirectory of the shared directory."""
    encoder = WordEncoder.from_file(
        get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), END_ID
    )
    return write_token_files(
        docs, encoder, resolve_output_folder(docs.sparkSession, out_dir)
    )


def token_checksums(token_files: TokenFiles) -> DataFrame:
    """Decode the token files and return `doc_id, start, n_tokens, ids_crc32` for each document."""
    return token_files.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
