"""Text normalization, word splitting and hashing shared by the corpus operators.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return,
consistent with ``bytes.split`` and Arrow's ASCII kernels. Null text is treated as empty.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

WORD = r"[^\x20\x09-\x0D]+"
HASH_SEED = 42


def text_or_empty(column: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, or an empty string if it is null."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def text_bytes(column: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, or empty bytes if it is null."""
    return text_or_empty(column).cast("binary")


def text_words(column: Column | str = "text") -> Column:
    """Return the words of a text."""
    return F.regexp_extract_all(text_or_empty(column), F.lit(WORD), 0)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[non_empty]
    return words.filter(non_empty), np.bincount(text_indices, minlength=len(texts))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the XXH64 of each word, hashing each distinct word only once."""
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, distinct), np.uint64, len(distinct))[
        encoded.indices.to_numpy()
    ]


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """Return the XXH64 of each shingle of ``size`` words, ASCII-lowercased and joined by single spaces.

    A text with fewer words yields one shingle, and a text with no words yields none.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(size, len(words)))))
    )
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
