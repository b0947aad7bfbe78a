"""Lempel-Ziv phrase fingerprints (Raff and Nicholas 2017).

Texts that compress well together share many phrases in their Lempel-Ziv dictionaries. A fingerprint is a MinHash
signature of that phrase set, so comparing two fingerprints estimates the Jaccard similarity of the sets. No shuffle
is required.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tagcue.llm.hashing import hash_items
from tagcue.tasks import make_row_udf

# A signature has 2^8 one-byte slots, which limits the standard error of a similarity estimate to 0.03.
SLOT_BITS = 8


def with_fingerprint(
    docs: DataFrame, text: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add a binary fingerprint of each row's full text as `output_col`.

    The fingerprint depends only on the text, so identical texts and duplicate rows get the same value. Null text is
    treated as empty and gets an all-zero fingerprint. Memory usage scales only with the phrase count of a single text.
    """
    return docs.withColumn(
        output_col, make_row_udf(docs.sparkSession, signature, "binary")(col(text))
    )


def with_similarity(
    df: DataFrame, **column_pairs: tuple[Column | str, Column | str]
) -> DataFrame:
    """Add a similarity column (0 to 1) for each pair of fingerprint columns, named after its keyword argument.

    Two empty texts have similarity 1. The result is null if either fingerprint is null.
    """
    similarity_udf = make_row_udf(df.sparkSession, likeness, "double")
    return df.withColumns(
        {name: similarity_udf(*pair) for name, pair in column_pairs.items()}
    )


def extract_lz78_phrases(text: str) -> set[str]:
    """Return the LZ78 dictionary of a text, where each phrase is the shortest unseen prefix of the remaining input."""
    phrases = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def signature(text: str | None) -> bytes:
    """Compute a MinHash signature using one-permutation hashing.

    The top bits of each hash select a slot. Each slot stores one byte derived from its minimum hash, or 0 if empty.
    """
    sorted_hashes = np.sort(
        hash_items(list(map(str.encode, extract_lz78_phrases(text or ""))))
    )
    occupied_slots, min_indices = np.unique(
        sorted_hashes >> np.uint64(64 - SLOT_BITS), return_index=True
    )
    slots = np.zeros(2**SLOT_BITS, np.uint8)
    slots[occupied_slots] = sorted_hashes[min_indices] % 255 + 1
    return slots.tobytes()


def likeness(first: bytes | None, second: bytes | None) -> float | None:
    """Estimate Jaccard similarity as the fraction of matching slots among those occupied in either signature."""
    if first is None or second is None:
        return None
    left = np.frombuffer(first, np.uint8)
    right = np.frombuffer(second, np.uint8)
    num_occupied = np.count_nonzero(left | right)
    return 1.0 - np.count_nonzero(left != right) / max(num_occupied, 1)
