"""Count tokens for a unigram tokenizer (Kudo 2018) using a Viterbi search that never materializes the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text. For each position, the search keeps only the
score and token count of the best segmentation ending there. No shuffle is required.
"""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tagcue.llm.memo import WordCache
from tagcue.tasks import make_row_udf

# Unigram tokenizers replace spaces with this marker and score unknown characters as the lowest score minus this penalty.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """The pieces, scores and segmentation rules of a unigram tokenizer.

    Scores are summed in double precision. Ties go to the segmentation whose last piece starts earliest.
    With `byte_fallback`, an out-of-vocabulary character counts as one token per UTF-8 byte; otherwise, a run of such
    characters is one token. Text is normalized by the SentencePiece `model` if set, or else only gets a leading space.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = True
    model: SentencePieceProcessor | None = None

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load pieces, scores and normalization rules from a model file. Control and byte pieces never match text.

        BPE models are also loaded as unigram models, so counts may differ from those of their own encoder.
        """
        model = SentencePieceProcessor(model_file=path)
        piece_ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in piece_ids
            if not any(check(i) for check in reserved_checks)
        }
        return cls(scores, any(map(model.is_byte, piece_ids)), model)

    def count(self, text: str | None) -> int:
        """Return the number of tokens in the full text."""
        if not text:
            return 0
        normalized = (
            SPACE_MARKER + text.replace(" ", SPACE_MARKER)
            if self.model is None
            else self.model.normalize(text)
        )
        return sum(
            map(self._known_counts.__getitem__, self._segments.findall(normalized))
        )

    def _search(self, segment: str) -> int:
        matches_by_end = [[] for _ in segment]
        for end_index, match in self._automaton.iter(segment):
            matches_by_end[end_index].append(match)
        # Best path to each position: (score, token count, whether it ends with an unknown character).
        paths = [(0.0, 0, False)]
        for character, matches in zip(segment, matches_by_end):
            best = (-math.inf, 0, False)
            # The automaton reports the longest piece first, so a strict comparison breaks ties in its favor.
            for length, score in matches:
                prev_score, token_count, _ = paths[-length]
                if prev_score + score > best[0]:
                    best = (prev_score + score, token_count + 1, False)
            if character not in self.scores:
                prev_score, token_count, in_unknown_run = paths[-1]
                if prev_score + self._unknown_score > best[0]:
                    added_tokens = (
                        len(character.encode())
                        if self.byte_fallback
                        else int(not in_unknown_run)
                    )
                    best = (
                        prev_score + self._unknown_score,
                        token_count + added_tokens,
                        True,
                    )
            paths.append(best)
        return paths[-1][1]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _segments(self) -> re.Pattern:
        """Regex that splits text only at boundaries no vocabulary piece can span, so segment counts can be summed."""
        spans_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.scores
        )
        if spans_words or SPACE_MARKER not in self.scores:
            return re.compile(".+", re.DOTALL)
        if self.byte_fallback and not any("\n" in piece for piece in self.scores):
            return re.compile(
                f"{SPACE_MARKER}*+[^{SPACE_MARKER}\n]+|{SPACE_MARKER}+|\n"
            )
        return re.compile(f"{SPACE_MARKER}*+[^{SPACE_MARKER}]+|{SPACE_MARKER}+")

    @cached_property
    def _unknown_score(self) -> float:
        return min(self.scores.values()) - UNKNOWN_PENALTY

    @cached_property
    def _known_counts(self) -> WordCache:
        return WordCache(self._search)


def with_token_count(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add `n_tokens` for each full `text`. Null or empty text counts as 0, and duplicate rows get the same count.

    Only the vocabulary is broadcast, and its size is independent of the corpus.
    """
    return docs.withColumn(
        "n_tokens", make_row_udf(docs.sparkSession, vocabulary.count, "bigint")("text")
    )
