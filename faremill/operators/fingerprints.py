"""A blocked Bloom filter over row hashes, used to shuffle only candidate rows for an exact comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.session import materialize

FINGERPRINT = "_fingerprint"
SUSPECT = "_suspect"
# Maximum number of 64-bit words in the broadcast bitmap, regardless of the number of fingerprints.
BITMAP_WORDS = 2**20
# Each fingerprint sets several bits in its word to keep false positives rare even when every word is in use.
_BIT_SHIFTS = (40, 46, 52, 58)


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a deterministic row hash. Spark's hash functions skip nulls, so null indicators are hashed too."""
    return F.xxhash64(*columns, *map(F.isnull, columns)).alias(FINGERPRINT)


def mark_candidates(
    df: DataFrame, columns: Sequence[str], fingerprints: DataFrame
) -> DataFrame:
    """Add ``SUSPECT`` without shuffling ``df``: true for all rows in ``fingerprints`` and a few false positives."""
    word_index = F.pmod(FINGERPRINT, BITMAP_WORDS)
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({FINGERPRINT}, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    bitmap = materialize(
        fingerprints.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
    )
    return (
        df.select("*", fingerprint(columns))
        .join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
        .withColumn(SUSPECT, F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask)
        .drop(FINGERPRINT, "_word", "_bits")
    )


def filter_candidates(
    df: DataFrame, columns: Sequence[str], fingerprints: DataFrame
) -> DataFrame:
    """Return all rows whose hash is in ``fingerprints``, plus a few false positives."""
    return mark_candidates(df, columns, fingerprints).where(SUSPECT).drop(SUSPECT)
