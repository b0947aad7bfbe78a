"""Batch encoding of words to token IDs, using a cache with vectorised lookups."""

from collections.abc import Callable, Sequence

import numpy as np

from tagcue.llm.hashing import mix64

ID_DTYPE = np.dtype("<u4")
SLOT_BITS = 21
MOST_IDS = 2**23

# Words of up to 16 bytes are used directly as cache keys, padded with 0xFF, which never occurs in UTF-8.
KEY_BYTES = 16
_PADDING_MASKS = (
    (255 * (np.arange(KEY_BYTES) >= np.arange(KEY_BYTES + 1)[:, None]))
    .astype(np.uint8)
    .view(np.int64)
)


class WordIdCache:
    """Bounded-memory cache of token IDs for words delimited by ASCII whitespace.

    The cache is direct-mapped: each slot holds the last word that hashed to it and the location of its IDs
    in a shared pool. The whole cache is cleared when the pool is full.
    """

    def __init__(self, encode_word: Callable[[bytes], bytes]):
        self._ids_of = encode_word
        self._slots = np.full((2**SLOT_BITS, 3), -1, np.int64)
        self._pool = bytearray()

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the concatenated token IDs of the words in each text."""
        if len(self._pool) > MOST_IDS * ID_DTYPE.itemsize:
            self._slots.fill(-1)
            self._pool.clear()
        joined = b" ".join([b"", *texts, b" " * KEY_BYTES])
        data = np.frombuffer(joined, np.uint8)
        is_whitespace = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
        starts, stops = (
            (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1)
            .reshape(-1, 2)
            .T
        )
        extents, cached_size = self._extents(joined, starts, stops)

        counts = extents & 0xFFFFFFFF
        offsets = np.concatenate([[0], np.cumsum(counts)])
        ids = np.frombuffer(self._pool, ID_DTYPE).take(
            np.repeat((extents >> 32) - offsets[:-1], counts) + np.arange(offsets[-1])
        )
        del self._pool[cached_size:]
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        return [
            text_ids.tobytes()
            for text_ids in np.split(ids, offsets[np.searchsorted(starts, text_ends)])[
                :-1
            ]
        ]

    def _extents(
        self, text: bytes, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return each word's packed pool offset and ID count, and the pool size excluding uncached long words."""

        def add_to_pool(indices: np.ndarray) -> np.ndarray:
            words = [
                text[start:stop]
                for start, stop in zip(
                    starts[indices].tolist(), stops[indices].tolist()
                )
            ]
            ids_by_word = {word: self._ids_of(word) for word in set(words)}
            encoded = [ids_by_word[word] for word in words]
            counts = (
                np.fromiter(map(len, encoded), np.int64, len(encoded))
                // ID_DTYPE.itemsize
            )
            offsets = len(self._pool) // ID_DTYPE.itemsize + np.cumsum(counts) - counts
            self._pool += b"".join(encoded)
            return offsets << 32 | counts

        lengths = stops - starts
        byte_windows = np.ndarray(
            len(text) - KEY_BYTES, f"V{KEY_BYTES}", text, strides=1
        )
        keys = byte_windows[starts].view(np.int64).reshape(-1, 2) | _PADDING_MASKS.take(
            lengths, axis=0, mode="clip"
        )
        low, high = keys.view(np.uint64).T
        slots = (mix64(mix64(low) + high) >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        cached = self._slots.take(slots, axis=0)
        extents = cached[:, 2].copy()
        is_cacheable = lengths <= KEY_BYTES
        misses = np.flatnonzero(
            is_cacheable & ((cached[:, 0] != keys[:, 0]) | (cached[:, 1] != keys[:, 1]))
        )
        extents[misses] = add_to_pool(misses)
        self._slots[slots[misses]] = np.column_stack([keys[misses], extents[misses]])
        cached_size = len(self._pool)
        uncacheable = np.flatnonzero(~is_cacheable)
        extents[uncacheable] = add_to_pool(uncacheable)
        return extents, cached_size
