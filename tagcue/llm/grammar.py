"""Re-Pair compression of one shard of token ids (Larsson and Moffat 1999), with random access.

Frequent symbol pairs are repeatedly replaced with new symbols. Each pass replaces many of the most frequent pairs
at once, so it needs only a few vectorized operations. When two pairs overlap, the more frequent one takes precedence.
"""

from dataclasses import dataclass

import numpy as np

from tagcue.llm.hashing import GOLDEN_RATIO_64, count_unique

# A rule takes as much space as four 2-byte symbols, so it must be used more than four times to save space.
MIN_PAIR_COUNT = 5
# Stop once a pass shortens the sequence by less than this fraction.
MIN_COMPRESSION_GAIN = 0.03
SYMBOLS_PER_CHECKPOINT = 256
# Use 2-byte symbols if that leaves room for this many rules, and 4-byte symbols otherwise.
MIN_RULE_CAPACITY = 4096
HASH_TABLE_BITS = 19

GRAMMAR_SCHEMA = "symbol_bytes int, first_rule bigint, rules binary, rule_lengths binary, symbols binary, marks binary"


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids.

    Symbol `first_rule + r` represents the pair `rules[r]` and expands to `rule_lengths[r]` ids. Symbols below
    `first_rule` are terminals (token ids). `marks` holds the checkpoint offsets: `marks[m]` is the number of ids
    before `symbols[m * SYMBOLS_PER_CHECKPOINT]`.
    """

    first_rule: int
    rules: np.ndarray
    rule_lengths: np.ndarray
    symbols: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "Grammar":
        """Compress a non-empty array of token ids."""
        first_rule = int(ids.max()) + 1
        symbols = ids.astype(
            "<u2" if first_rule + MIN_RULE_CAPACITY <= 2**16 else "<u4"
        )
        rules = np.empty((0, 2), symbols.dtype)
        lengths = np.ones(first_rule, "<u4")
        gain = 1.0
        while gain >= MIN_COMPRESSION_GAIN:
            rule_capacity = min(np.iinfo(symbols.dtype).max + 1 - len(lengths), 2**16)
            compressed, pairs = _replace_pairs(
                symbols, len(lengths), rule_capacity // 3
            )
            rules = np.concatenate([rules, pairs])
            lengths = np.concatenate(
                [lengths, lengths[pairs[:, 0]] + lengths[pairs[:, 1]]]
            )
            symbols, gain = compressed, 1 - len(compressed) / len(symbols)
        block_lengths = np.add.reduceat(
            lengths.take(symbols),
            np.arange(0, len(symbols), SYMBOLS_PER_CHECKPOINT),
            dtype="<i8",
        )
        return cls(
            first_rule,
            rules,
            lengths[first_rule:],
            symbols,
            np.cumsum(block_lengths) - block_lengths,
        )

    @classmethod
    def unpack(cls, packed: dict) -> "Grammar":
        """Deserialize a grammar from the little-endian buffers produced by `pack`."""
        symbol_dtype = f"<u{packed['symbol_bytes']}"
        return cls(
            packed["first_rule"],
            np.frombuffer(packed["rules"], symbol_dtype).reshape(-1, 2),
            np.frombuffer(packed["rule_lengths"], "<u4"),
            np.frombuffer(packed["symbols"], symbol_dtype),
            np.frombuffer(packed["marks"], "<i8"),
        )

    def pack(self) -> dict:
        """Serialize the grammar to a dict matching `GRAMMAR_SCHEMA`."""
        buffers = {
            name: getattr(self, name).tobytes()
            for name in ("rules", "rule_lengths", "symbols", "marks")
        }
        return {
            "symbol_bytes": self.symbols.itemsize,
            "first_rule": self.first_rule,
            **buffers,
        }

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in `[start, stop)`, expanding only the rules that overlap that range."""
        start_block = np.searchsorted(self.marks, start, "right") - 1
        stop_block = np.searchsorted(self.marks, stop)
        symbols = self.symbols[
            start_block * SYMBOLS_PER_CHECKPOINT : stop_block * SYMBOLS_PER_CHECKPOINT
        ]
        lengths = np.concatenate(
            [np.ones(self.first_rule, np.int64), self.rule_lengths]
        )
        sizes = lengths.take(symbols)
        offsets = np.cumsum(sizes) - sizes + (self.marks[start_block] - start)
        ids = np.empty(stop - start, "<u4")
        while len(symbols):
            in_range = (offsets < len(ids)) & (offsets + lengths.take(symbols) > 0)
            is_rule = symbols >= self.first_rule
            terminal_indices = np.flatnonzero(in_range & ~is_rule)
            rule_indices = np.flatnonzero(in_range & is_rule)
            ids[offsets.take(terminal_indices)] = symbols.take(terminal_indices)
            left, right = self.rules.take(
                symbols.take(rule_indices) - self.first_rule, axis=0
            ).T
            offsets = offsets.take(rule_indices)
            symbols = np.concatenate([left, right])
            offsets = np.concatenate([offsets, offsets + lengths.take(left)])
        return ids


def _replace_pairs(
    symbols: np.ndarray, next_symbol: int, max_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one pass and return the compressed sequence and the new rules, numbered from `next_symbol`."""
    bits = 8 * symbols.itemsize
    pairs = symbols[1:].astype(f"<u{2 * symbols.itemsize}") << bits | symbols[:-1]
    unique_pairs, counts = count_unique(pairs)
    frequent_indices = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    candidates = unique_pairs[
        frequent_indices[
            np.argsort(-counts[frequent_indices], kind="stable")[:max_rules]
        ]
    ]
    ranks = _lookup_pair_ranks(candidates, pairs)
    positions = np.flatnonzero(_find_non_overlapping_positions(ranks, len(candidates)))
    selected_ranks = ranks.take(positions)
    # Skip pairs that no longer occur often enough to justify a rule once overlaps are resolved.
    meets_min_count = (
        np.bincount(selected_ranks, minlength=len(candidates)) >= MIN_PAIR_COUNT
    )
    replace_mask = meets_min_count.take(selected_ranks)
    positions = positions.compress(replace_mask)
    selected_ranks = selected_ranks.compress(replace_mask)
    replaced = symbols.copy()
    keep_mask = np.ones(len(symbols), bool)
    replaced[positions] = (next_symbol - 1 + np.cumsum(meets_min_count)).take(
        selected_ranks
    )
    keep_mask[positions + 1] = False
    return replaced.compress(keep_mask), candidates[meets_min_count].view(
        symbols.dtype
    ).reshape(-1, 2)


def _lookup_pair_ranks(candidates: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in `candidates`, or `len(candidates)` if it is missing.

    On a hash collision, the less frequent candidate is deferred to the next pass.
    """
    bits = 8 * pairs.itemsize
    multiplier = pairs.dtype.type(GOLDEN_RATIO_64 >> (64 - bits))
    missing_rank = np.uint16(len(candidates))
    table = np.full(2**HASH_TABLE_BITS, missing_rank)
    slots, first_indices = np.unique(
        candidates * multiplier >> (bits - HASH_TABLE_BITS), return_index=True
    )
    table[slots] = first_indices
    ranks = table.take(pairs * multiplier >> (bits - HASH_TABLE_BITS))
    return np.maximum(
        ranks, (np.pad(candidates, (0, 1)).take(ranks) != pairs) * missing_rank
    )


def _find_non_overlapping_positions(ranks: np.ndarray, missing_rank: int) -> np.ndarray:
    """Return a mask of the positions that outrank both neighbours. In a run of one symbol, ties go to even positions."""
    order = np.full(len(ranks) + 2, 2 * missing_rank, np.uint16)
    order[1:-1] = 2 * ranks
    order[::2] += 1
    return (
        (ranks < missing_rank) & (order[1:-1] < order[:-2]) & (order[1:-1] < order[2:])
    )
