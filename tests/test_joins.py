import pytest
from pyspark.sql import functions as F

from faremill.operators import joins
from faremill.operators.joins import (
    KEY_ROWS,
    skew_join_with_counts,
    skew_join_with_sampling,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one hot key, and a lookup missing a fifth of the other keys."""
    key = F.when(F.col("id") % 3 > 0, F.col("id"))
    df = spark.range(6000).withColumn("key", F.struct(key.alias("number")))
    key_counts = df.groupBy("key").agg(
        F.count("*").alias(KEY_ROWS), F.max("id").alias("last")
    )
    return df, key_counts.where("key.number IS NULL OR key.number % 5 > 0")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_with_counts_salts_hot_key_without_aqe(
    skewed, settings, monkeypatch, how
):
    df, lookup = skewed
    expected = sorted(map(str, df.join(lookup.drop(KEY_ROWS), "key", how).collect()))
    assert (
        sorted(
            map(str, skew_join_with_counts(df, lookup, ["key"], ["id"], how).collect())
        )
        == expected
    )

    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    joined = skew_join_with_counts(df, lookup, ["key"], ["id"], how)
    assert sorted(map(str, joined.collect())) == expected
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < len(expected) / 5


@pytest.mark.parametrize(
    ("how", "key"),
    [("inner", "key"), ("left", "key.number")],
    ids=["hot value", "hot null"],
)
def test_skew_join_with_sampling_salts_hot_key_and_matches_plain_join(
    skewed, settings, monkeypatch, how, key
):
    df, lookup = (side.withColumn("key", F.col(key)).drop(KEY_ROWS) for side in skewed)
    expected = sorted(map(str, df.join(lookup, "key", how).collect()))
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    joined = skew_join_with_sampling(df, lookup, ["key"], ["id"], how)
    assert sorted(map(str, joined.collect())) == expected
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < len(expected) / 5


def test_mismatched_join_key_types_raise(spark):
    lookup = spark.range(3).select(F.col("id").cast("int"), F.lit(1).alias(KEY_ROWS))
    with pytest.raises(TypeError, match="same types"):
        skew_join_with_counts(spark.range(3), lookup, ["id"], ["id"])
