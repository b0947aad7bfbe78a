"""Shingle sets and their tensored MinHash LSH keys (Andoni and Indyk 2006; Christiani 2019).

Standard banding needs independent MinHash values for every table. With tensoring, each text has two collections of
m *half keys*, and each of the m * m tables combines one half key from each collection. As a result, 169 tables with
six hashes per key need only 78 hashes instead of 1,014.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
from xxhash import xxh3_128_digest

from tagcue.llm.hashing import count_unique, hash_items, hash_ngrams, mix64

SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches texts whose sets of `words`-word shingles have a Jaccard similarity of at least `percent` percent.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than `words` words forms a single
    shingle; a text with no words has no shingles and never matches. The number of LSH tables is chosen so that the
    false negative probability is at most `miss` for a pair exactly at the threshold. That probability drops sharply
    above the threshold.
    """

    words: int = 5
    percent: int = 80
    miss: float = 2e-5
    hashes_per_half: int = 3

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100 or not 0 < self.miss < 1:
            raise ValueError(f"no texts can be compared with {self}")

    @cached_property
    def halves(self) -> int:
        """The number of half keys in each of the two collections."""
        mismatch_prob = 1 - (self.percent / 100) ** self.hashes_per_half
        return next(
            size for size in count(1) if (1 - mismatch_prob**size) ** 2 >= 1 - self.miss
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the full shingle set as 64-bit hashes in ascending order."""
        word_hashes = hash_items(text.lower().split())
        return count_unique(
            hash_ngrams(word_hashes, min(self.words, len(word_hashes)) or 1).view(
                np.int64
            )
        )[0]

    def sketch(self, text: bytes) -> tuple[int, bytes, np.ndarray]:
        """Return the size and 128-bit digest of a text's shingle set, along with both collections of half keys."""
        shingles = self.shingle_hashes(text)
        return (
            len(shingles),
            xxh3_128_digest(shingles.tobytes()),
            self.half_keys(shingles),
        )

    def half_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return both collections of half keys in one array, salted by index so keys at different positions differ."""
        min_hashes = np.full(len(self._multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(shingles), SHINGLES_PER_BATCH):
            permuted = self._multipliers * shingles[
                start : start + SHINGLES_PER_BATCH
            ].astype(np.uint32)
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        keys = mix64(np.arange(2 * self.halves, dtype=np.uint64))
        for hash_row in min_hashes.reshape(self.hashes_per_half, -1):
            keys = mix64(keys + hash_row)
        return keys.view(np.int64)

    def links(
        self, overlaps: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether a set meets the Jaccard threshold with each of the others, given the intersection sizes."""
        return 100 * overlaps >= self.percent * (size + other_sizes - overlaps)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = [b"%d" % i for i in range(2 * self.halves * self.hashes_per_half)]
        return (hash_items(seeds).astype(np.uint32) | 1)[:, None]


def find_verified_roots(
    texts: list[bytes],
    num_queries: int,
    candidate_start: int,
    similarity: ShingleSimilarity,
) -> np.ndarray:
    """For each text in a bounded-size tile, return the lowest index in its connected component of verified matches.

    Each of the first `num_queries` texts is compared with the later texts, from index `candidate_start` onward, that
    share an LSH key with it and are not already in its component. Overlaps are computed on the full shingle sets.
    """
    shingle_sets = list(map(similarity.shingle_hashes, texts))
    sizes = np.array(list(map(len, shingle_sets)))
    keys = np.array(list(map(similarity.half_keys, shingle_sets))).reshape(
        len(texts), 2, -1
    )
    # Only shingles that occur in at least two texts can overlap, so their count is an upper bound on the overlap.
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    shared_ids = [
        ids[doc_freqs[ids] > 1] for ids in np.split(shingle_ids, np.cumsum(sizes)[:-1])
    ]
    shared_counts = np.array(list(map(len, shared_ids)))
    roots = np.arange(len(texts))
    in_query = np.zeros(len(doc_freqs), bool)
    for query in range(num_queries):
        start = max(query + 1, candidate_start)
        is_candidate = (roots != roots[query]) & similarity.links(
            np.minimum(shared_counts, shared_counts[query]), sizes[query], sizes
        )
        candidates = start + np.flatnonzero(is_candidate[start:])
        candidates = candidates[
            (keys[candidates] == keys[query]).any(axis=2).all(axis=1)
        ]
        if len(candidates):
            in_query[shared_ids[query]] = True
            hits = in_query.take(
                np.concatenate([shared_ids[candidate] for candidate in candidates])
            )
            in_query[shared_ids[query]] = False
            overlaps = np.add.reduceat(
                hits,
                np.cumsum(shared_counts[candidates]) - shared_counts[candidates],
                dtype=np.int64,
            )
            roots_to_merge = roots[
                [
                    query,
                    *candidates[
                        similarity.links(overlaps, sizes[query], sizes[candidates])
                    ],
                ]
            ]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots
