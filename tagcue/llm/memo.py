"""Per-word memoization, which is effective because a small set of words accounts for most of a text."""

from collections.abc import Callable

# Clear the cache once misses exceed this multiple of its capacity, in case the word distribution has shifted.
STALE_AFTER = 16


class WordCache(dict):
    """A bounded cache for the results of a per-word function.

    Frequent words tend to appear early, so the first words seen are retained. Words longer than `longest` are not
    cached.
    """

    __slots__ = ("function", "capacity", "longest", "misses")

    def __init__(self, function: Callable, capacity: int = 340_000, longest: int = 64):
        self.function = function
        self.capacity = capacity
        self.longest = longest
        self.misses = 0

    def __missing__(self, word):
        result = self.function(word)
        self.misses += 1
        if self.misses <= self.capacity:
            if len(word) <= self.longest:
                self[word] = result
        elif self.misses > STALE_AFTER * self.capacity:
            self.clear()
            self.misses = 0
        return result
