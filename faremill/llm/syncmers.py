"""Document fingerprints from closed syncmers, using only Spark SQL functions.

A k-mer is a closed syncmer if its smallest s-mer by hash is its first or its last (Edgar, "Syncmers are more
sensitive than minimizers", 2021). Selection depends only on the k-mer, so a passage yields the same anchors at any
position, and any shared passage of ``2k - s - 1`` symbols contains at least one. Symbols are words, or single
characters in scripts written without spaces and in runs too long to be a word, such as base64. Short texts also get
character-level syncmers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.llm.frames import let
from faremill.llm.text import text_or_empty

# Thai, Lao, and the Chinese and Japanese blocks.
_UNSPACED = r"\x{0E00}-\x{0EFF}\x{3000}-\x{9FFF}"
_IN_WORD = rf"[^\x20\x09-\x0D{_UNSPACED}]"
MAX_WORD_LENGTH = 32
SYMBOL = (
    rf"(?<!{_IN_WORD}){_IN_WORD}{{1,{MAX_WORD_LENGTH}}}+(?!{_IN_WORD})|[^\x20\x09-\x0D]"
)


@dataclass(frozen=True)
class SyncmerSettings:
    """The lengths of k-mers and s-mers. About ``2 / (k - s + 1)`` of all positions are anchors."""

    k: int = 5
    s: int = 2

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and smaller than k")

    def anchors(self, text: Column | str) -> Column:
        """Return all syncmers of a text in order, as structs of ``offset`` (in symbols) and ``hash``.

        If the text is so short that a quarter of it may contain no syncmer, character-level syncmers are added, each
        at the offset of the symbol it starts in. A text with no syncmers gets one anchor that hashes the whole text.
        """

        def extract_anchors(symbols: Column) -> Column:
            def add_char_anchors_if_short(anchors: Column) -> Column:
                combined = F.sort_array(
                    F.array_union(anchors, self._of_characters(symbols))
                )
                return F.when(
                    F.size(symbols) < 4 * (2 * self.k - self.s - 1), combined
                ).otherwise(anchors)

            syncmers = let(self._of(symbols), add_char_anchors_if_short)
            fallback = F.array(_make_anchor(F.lit(0), F.hash(symbols)))
            return let(
                syncmers,
                lambda anchors: F.when(F.size(anchors) > 0, anchors).otherwise(
                    fallback
                ),
            )

        return let(
            F.regexp_extract_all(text_or_empty(text), F.lit(SYMBOL), 0), extract_anchors
        )

    def _of(self, symbols: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(symbols) - self.s)
        smers = F.transform(
            starts, lambda start: F.hash(*_slice_elements(symbols, start, self.s))
        )
        return F.when(F.size(symbols) >= self.k, let(smers, self._closed)).otherwise(
            F.array()
        )

    def _of_characters(self, symbols: Column) -> Column:
        """Return character-level syncmers at their symbol offsets, prefixing each symbol with one space."""
        characters = F.regexp_extract_all(
            F.concat_ws(" ", F.lit(""), symbols), F.lit("(?s)."), 0
        )
        symbol_indices = F.flatten(
            F.transform(
                symbols, lambda symbol, i: F.array_repeat(i, F.length(symbol) + 1)
            )
        )

        def map_to_symbol_offsets(indices: Column) -> Column:
            return F.transform(
                self._of(characters),
                lambda anchor: _make_anchor(indices[anchor["offset"]], anchor["hash"]),
            )

        return let(symbol_indices, map_to_symbol_offsets)

    def _closed(self, smers: Column) -> Column:
        smers_per_kmer = self.k - self.s + 1

        def is_closed(offset: Column) -> Column:
            first, *inner, last = _slice_elements(smers, offset, smers_per_kmer)
            return (
                F.least(first, last) <= F.least(last, *inner) if inner else F.lit(True)
            )

        offsets = F.filter(
            F.sequence(F.lit(0), F.size(smers) - smers_per_kmer), is_closed
        )
        return F.transform(
            offsets,
            lambda offset: _make_anchor(
                offset, F.hash(*_slice_elements(smers, offset, smers_per_kmer))
            ),
        )


def fingerprint_documents(
    docs: DataFrame, settings: SyncmerSettings = SyncmerSettings()
) -> DataFrame:
    """Return ``doc_id``, ``anchors`` and ``fingerprint`` for every row, without a shuffle.

    Null text is treated as empty and has one anchor, like any very short text. A k-mer whose smallest s-mer occurs
    both at an edge and inside is an anchor. Duplicate rows and rows with a null id are processed normally, other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    with_anchors = docs.select("doc_id", settings.anchors("text").alias("anchors"))
    return with_anchors.withColumn("fingerprint", fingerprint(F.col("anchors")))


def fingerprint(anchors: Column) -> Column:
    """Concatenate the distinct anchor hashes in order of appearance, as eight hexadecimal digits each."""
    # Adding 2**33 pads every 32-bit value to nine hex digits without changing the last eight.
    hex_hashes = F.transform(
        F.array_distinct(anchors["hash"]),
        lambda value: F.substring(F.hex(value + 2**33), 2, 8),
    )
    return F.array_join(hex_hashes, "")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchor hashes, from 0 to 1."""
    intersection = F.array_intersect(left["hash"], right["hash"])
    union = F.array_union(left["hash"], right["hash"])
    return F.size(intersection) / F.size(union)


def matching_offsets(left: Column, right: Column) -> Column:
    """Return the first occurrence of each shared anchor in two texts, as ``left`` and ``right`` offsets.

    The difference between the two offsets is constant within a copied passage.
    """

    def tag_side(anchors: Column, sign: int) -> Column:
        # Negating one side's offsets makes the two first occurrences of a hash adjacent after sorting.
        return F.transform(
            anchors,
            lambda anchor: F.struct(
                anchor["hash"], (sign * (anchor["offset"] + 1)).name("at")
            ),
        )

    def match_pair(first: Column, second: Column) -> Column:
        offsets = F.struct(
            (-first["at"] - 1).alias("left"), (second["at"] - 1).alias("right")
        )
        return F.when(
            (first["hash"] == second["hash"]) & (first["at"] < 0) & (second["at"] > 0),
            offsets,
        )

    def find_matches(merged: Column) -> Column:
        return F.sort_array(
            F.array_compact(
                F.zip_with(merged, F.slice(merged, 2, F.size(merged)), match_pair)
            )
        )

    return let(
        F.sort_array(F.concat(tag_side(left, -1), tag_side(right, 1))), find_matches
    )


def _slice_elements(values: Column, start: Column, length: int) -> list[Column]:
    return [values[start + offset if offset else start] for offset in range(length)]


def _make_anchor(offset: Column, hash_value: Column) -> Column:
    return F.struct(offset.alias("offset"), hash_value.alias("hash"))
