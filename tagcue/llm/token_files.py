"""Store the token ids of a corpus as grammar-compressed shards that support random access.

Each published version is two Parquet tables, so Spark's commit protocol handles executor loss on any file system:

    shards/   one row per shard: its document ids and lengths, and the binary sections of its `Grammar`
    parts/    one row per write task: the global token offset of its first shard
"""

import re
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path
from typing import Self

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, isnull, least, lit, xxhash64
from tokenizers import Tokenizer
from tokenizers.models import Model

from tagcue.llm import grammar
from tagcue.llm.corpus import encode_utf8
from tagcue.llm.grammar import Grammar
from tagcue.llm.memo import WordCache
from tagcue.llm.word_table import ID_DTYPE, WordIdCache
from tagcue.sources.folders import Folder, VersionedFolder
from tagcue.tasks import chunks, map_partitions

BYTES_PER_BATCH = 2**18
SHARDS_PER_FILE = 16
SHARD_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint, "
    f"doc_ids array<bigint>, doc_lengths array<bigint>, grammar struct<{grammar.GRAMMAR_SCHEMA}>"
)
PART_SCHEMA = "part int, part_start bigint, part_tokens bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Byte-level vocabularies map bytes that are not printable in Latin-1 to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}


@dataclass(frozen=True)
class Encoder:
    """A text encoder defined by any `tokenizers` JSON definition and an end-of-document token id.

    The tokenizer adds no special tokens. Any that appear literally in the text map to their ids, the library default.
    """

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Self:
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as token ids followed by `end_id`, packed as little-endian uint32 values."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode a batch of texts in the same format as `encode`."""
        packed_end_id = _pack_ids([self.end_id])
        return [ids + packed_end_id for ids in self._ids_of_all(texts)]

    def _ids_of_all(self, texts: Sequence[bytes]) -> list[bytes]:
        return list(map(self._ids, texts))

    def _ids(self, text: bytes) -> bytes:
        return _pack_ids(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class WordEncoder(Encoder):
    """A much faster `Encoder` for byte-level tokenizers that lowercase text and treat each run of letters as a word.

    These tokenizers never look across whitespace, so encoding each distinct word once and caching it gives the same ids.
    """

    _ATTACHED_MARKS = {
        b" .": re.compile(rb"\.(?<=[a-z]\.)"),
        b" ,": re.compile(rb",(?<=[a-z],)"),
    }
    # Latin-1 letters, which no Unicode normalization form composes, followed by optional ASCII punctuation.
    _PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")

    def _ids_of_all(self, texts: Sequence[bytes]) -> list[bytes]:
        for replacement, pattern in self._ATTACHED_MARKS.items():
            texts = [pattern.sub(replacement, text) for text in texts]
        return self._table.encode(texts)

    def _word_ids(self, word: bytes) -> bytes:
        """Encode one word. Plain words bypass the normalizer and pre-tokenizer, which dominate tokenization time."""
        match = self._PLAIN_WORD.fullmatch(word.decode())
        if not match:
            return self._ids(word)
        letters = match[1].lower()
        byte_symbols = (
            letters
            if letters.isascii()
            else letters.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        )
        return (
            _pack_ids([token.id for token in self._model.tokenize(byte_symbols)])
            + self._known_marks[match[2]]
        )

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    @cached_property
    def _known_marks(self) -> WordCache:
        return WordCache(
            lambda punctuation: self._ids(punctuation.encode()), capacity=10_000
        )

    @cached_property
    def _table(self) -> WordIdCache:
        return WordIdCache(self._word_ids)


@dataclass(frozen=True)
class TokenFiles:
    """A reader for one published version. Token `ids` are returned as packed little-endian uint32 values."""

    folder: Folder

    def shards(self) -> DataFrame:
        """Return the stored shards, each with its global token offset as `start`."""
        partition_offsets = broadcast((self.folder / "parts").read(PART_SCHEMA))
        shards = (
            (self.folder / "shards").read(SHARD_SCHEMA).join(partition_offsets, "part")
        )
        return shards.withColumn("start", col("part_start") + col("offset"))

    def documents(self, between: tuple[int, int] | None = None) -> DataFrame:
        """Return `doc_id, start, n_tokens, ids` per document, optionally filtered to the inclusive id range `between`."""
        shards = self.shards()
        if between:
            within_upper_bound = isnull("first_doc_id") | (
                col("first_doc_id") <= between[1]
            )
            shards = shards.where(
                within_upper_bound & (col("last_doc_id") >= between[0])
            )
        encoded_shards = shards.select("start", "doc_ids", "doc_lengths", "grammar")
        return map_partitions(
            encoded_shards, partial(_decode_documents, between), DOCUMENT_SCHEMA
        )

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Return `start, ids` for the token range `[start, stop)`, with one row per overlapping shard."""

        def decode(shards: Iterator[tuple]) -> Iterator[dict]:
            for shard_start, length, packed_grammar in shards:
                ids = Grammar.unpack(packed_grammar).extract(
                    max(start - shard_start, 0), min(stop - shard_start, length)
                )
                yield {"start": [max(start, shard_start)], "ids": [ids.tobytes()]}

        overlaps_range = greatest("start", lit(start)) < least(
            col("start") + col("n_tokens"), lit(stop)
        )
        shards = (
            self.shards().where(overlaps_range).select("start", "n_tokens", "grammar")
        )
        return map_partitions(shards, decode, "start bigint, ids binary")


def write_token_files(
    docs: DataFrame, encoder: Encoder, folder: Folder, shard_tokens: int = 2**19
) -> TokenFiles:
    """Tokenize each full `text` and publish the token ids, in ascending `doc_id` order, as a new version in `folder`.

    Null or empty text encodes to just the end-of-document id. Null ids sort first, ties on id are ordered by text
    hash, and duplicate rows are all written. Documents are never split across shards, so a task holds `shard_tokens`
    ids plus one text of any length. Empty input produces a version with no shards.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("bigint"), encode_utf8("text").alias("text"))
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = map_partitions(
        sorted_texts,
        partial(_encode_shards, spark.sparkContext.broadcast(encoder), shard_tokens),
        SHARD_SCHEMA,
    )
    versions = VersionedFolder(folder)
    with versions.publishing() as staging:
        shards.write.option("maxRecordsPerFile", SHARDS_PER_FILE).parquet(
            (staging / "shards").path
        )
        partition_sizes = (
            (staging / "shards")
            .read(SHARD_SCHEMA)
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("part_tokens"))
        )
        partition_start = F.sum("part_tokens").over(Window.orderBy("part")) - col(
            "part_tokens"
        )
        (staging / "parts").write(
            partition_sizes.withColumn("part_start", partition_start)
        )
    return TokenFiles(versions.current())


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_shards(
    encoder: Broadcast, shard_tokens: int, rows: Iterator[tuple]
) -> Iterator[dict]:
    column_batches = (
        zip(*batch)
        for batch in chunks(rows, lambda row: len(row[1]) + 1, BYTES_PER_BATCH)
    )
    encoded_rows = (
        row
        for doc_ids, texts in column_batches
        for row in zip(doc_ids, encoder.value.encode_all(texts))
    )
    offset = 0
    for shard in chunks(
        encoded_rows, lambda row: len(row[1]), shard_tokens * ID_DTYPE.itemsize
    ):
        doc_ids, encoded_docs = zip(*shard)
        ids = np.frombuffer(b"".join(encoded_docs), ID_DTYPE)
        row = {
            "part": TaskContext.get().partitionId(),
            "offset": offset,
            "n_tokens": len(ids),
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
            "doc_ids": doc_ids,
            "doc_lengths": [
                len(encoded_doc) // ID_DTYPE.itemsize for encoded_doc in encoded_docs
            ],
            "grammar": Grammar.of(ids).pack(),
        }
        yield {name: [value] for name, value in row.items()}
        offset += len(ids)


def _decode_documents(
    between: tuple[int, int] | None, shards: Iterator[tuple]
) -> Iterator[dict]:
    for shard_start, doc_ids, doc_lengths, packed_grammar in shards:
        selected_indices = [
            index
            for index, doc_id in enumerate(doc_ids)
            if not between
            or (doc_id is not None and between[0] <= doc_id <= between[1])
        ]
        if selected_indices:
            start = selected_indices[0]
            stop = selected_indices[-1] + 1
            offsets = np.cumsum([0, *doc_lengths])[start : stop + 1]
            ids = Grammar.unpack(packed_grammar).extract(offsets[0], offsets[-1])
            yield {
                "doc_id": doc_ids[start:stop],
                "start": shard_start + offsets[:-1],
                "n_tokens": doc_lengths[start:stop],
                "ids": [
                    doc_tokens.tobytes()
                    for doc_tokens in np.split(ids, offsets[1:-1] - offsets[0])
                ],
            }
