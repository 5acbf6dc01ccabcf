"""Joins on taxi ID, the shared broadcast size check, and salted joins for skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from faremill.functions.logic import flag, sum_or_zero
from faremill.schema import TAXI

MAX_BROADCAST_BYTES = 64 * 2**20
# A key is hot if its row count exceeds both ROWS_PER_SALT and the total row count / MAX_HOT_KEYS.
ROWS_PER_SALT = 2**14
MAX_HOT_KEYS = 2**16
KEY_ROWS = "key_rows"
# When key counts are unavailable, sample one in SAMPLE_STRIDE rows to detect hot keys.
SAMPLE_STRIDE = 64


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Runs its plan, so materialize expensive inputs first."""
    return df.agg(_total_bytes(df)).first()[0] <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if its estimated size is within the limit.

    Larger tables use a shuffle join, where adaptive query execution (AQE) handles skew. The size check runs the
    table's plan, so materialize expensive inputs first.
    """
    return F.broadcast(df) if is_broadcastable(df) else df


def skew_join_with_counts(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` to a lookup whose ``key_rows`` column holds each key's row count in ``df``.

    A small lookup is broadcast. Otherwise hot keys are salted with a hash of the ``spread_by`` columns, and their
    lookup rows are replicated for each salt. This needs neither AQE nor an extra pass over ``df``.
    The lookup is scanned more than once, so materialize it first if it is expensive.
    """
    key = _validate_join_key(df, lookup, key)
    lookup_data = lookup.drop(KEY_ROWS)
    lookup_bytes, total_rows = lookup.agg(_total_bytes(lookup), F.sum(KEY_ROWS)).first()
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_data), key, how)

    rows_per_salt = max(ROWS_PER_SALT, total_rows / MAX_HOT_KEYS)
    hot_keys = lookup.where(F.col(KEY_ROWS) > rows_per_salt).groupBy(_checksum(key))
    salt_counts = hot_keys.agg(F.ceil(F.max(KEY_ROWS) / rows_per_salt).alias("_salts"))
    return _salted_join(df, lookup_data, salt_counts, key, spread_by, how)


def skew_join_with_sampling(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join like ``skew_join_with_counts``, but detect hot keys by sampling ``df``.

    Sampling uses a hash of ``spread_by``, so it is deterministic even after executor loss. The sample only affects
    partitioning: every row is joined. A hot null key is salted like any other key.
    ``df`` is scanned twice, so materialize it first if it is expensive or non-deterministic.
    """
    key = _validate_join_key(df, lookup, key)
    sample = df.where(F.hash(*spread_by) % SAMPLE_STRIDE == 0)
    num_salts = F.least(
        F.ceil(F.count("*") * SAMPLE_STRIDE / ROWS_PER_SALT), F.lit(MAX_HOT_KEYS)
    )
    hot_keys = (
        sample.groupBy(_checksum(key))
        .agg(num_salts.alias("_salts"))
        .where("_salts > 1")
    )
    salt_counts = hot_keys.orderBy(F.desc("_salts"), "_checksum").limit(MAX_HOT_KEYS)
    return _salted_join(df, lookup, salt_counts, key, spread_by, how)


def keep_taxis(df: DataFrame, taxis: DataFrame) -> DataFrame:
    """Return the rows whose taxi ID is in ``taxis``."""
    return df.join(taxis.select(TAXI).distinct(), TAXI, "left_semi")


def drop_taxis(df: DataFrame, taxis: DataFrame) -> DataFrame:
    """Drop rows whose taxi ID is in ``taxis``. Null, duplicate and unmatched IDs in ``taxis`` have no effect."""
    return df.join(taxis.select(TAXI).distinct(), TAXI, "left_anti")


def mark_taxis(df: DataFrame, taxis: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` indicating whether the row's taxi ID is in ``taxis``."""
    indicators = taxis.select(TAXI).distinct().withColumn(name, F.lit(True))
    return df.join(indicators, TAXI, "left").withColumn(name, F.col(name).isNotNull())


def with_cohorts(df: DataFrame, excluded_taxis: DataFrame) -> DataFrame:
    """Return every row in ``cohort`` 'all', and again in 'kept' unless its taxi is excluded.

    This lets a single aggregation score both cohorts without computing the input twice.
    """
    all_cohort = F.lit("all")
    kept_cohort = F.lit("kept")
    cohorts = F.when(F.col("_excluded"), F.array(all_cohort)).otherwise(
        F.array(all_cohort, kept_cohort)
    )
    return (
        mark_taxis(df, excluded_taxis, "_excluded")
        .withColumn("cohort", F.explode(cohorts))
        .drop("_excluded")
    )


def join_feature_blocks(blocks: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Full outer join feature tables on ``key``.

    A block's columns are null for keys it lacks; ``blocks_present`` counts the blocks that contain each key.
    """
    features = [name for block in blocks for name in block.columns if name not in key]
    if len(features) != len(set(features)):
        raise ValueError("feature blocks must not share columns other than their key")
    indicators = [f"_in_block_{index}" for index in range(len(blocks))]
    marked = (
        block.withColumn(name, F.lit(True)) for block, name in zip(blocks, indicators)
    )
    joined = reduce(lambda left, right: left.join(right, list(key), "full"), marked)
    return joined.select(
        *key,
        *features,
        sum(flag(F.col(name)) for name in indicators).alias("blocks_present"),
    )


def _validate_join_key(
    df: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> list[str]:
    if df.select(*key).dtypes != lookup.select(*key).dtypes:
        raise TypeError(f"{key} must have the same types on both sides")
    return list(key)


def _checksum(key: Sequence[str]) -> Column:
    return F.xxhash64(*key).alias("_checksum")


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    salt_counts: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Join on a salted key. ``salt_counts`` is broadcast: at most ``MAX_HOT_KEYS`` (key hash, salt count) rows."""

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        keyed = (
            side.select("*", _checksum(key))
            .join(F.broadcast(salt_counts), "_checksum", "left")
            .fillna(1, ["_salts"])
        )
        return keyed.withColumn("_salt", salt).drop("_checksum", "_salts")

    row_salt = F.pmod(F.xxhash64(*spread_by), "_salts")
    all_salts = F.expr("explode(sequence(0, _salts - 1))")
    return (
        add_salt(df, row_salt)
        .join(add_salt(lookup, all_salts), [*key, "_salt"], how)
        .drop("_salt")
    )


def _total_bytes(df: DataFrame) -> Column:
    return sum_or_zero(_estimate_bytes(F.struct("*"), df.schema))


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType | BinaryType):
        return 16 + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            F.lit(16),
        )
    if isinstance(kind, ArrayType):
        header_bytes = F.lit(24).cast("long")
        array_bytes = F.aggregate(
            value,
            header_bytes,
            lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
        )
        return F.coalesce(array_bytes, header_bytes)
    return F.lit(8)
