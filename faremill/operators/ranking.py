"""Distributed row numbering that avoids moving a whole table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faremill.operators.joins import broadcast_if_small
from faremill.session import materialize


def with_position(
    rows: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add ``position``, the zero-based row number within the group, and ``group_size``.

    ``weight`` optionally names a column of row frequencies. Rows are range-partitioned and numbered within
    each partition, then offset by the group's cumulative size in the preceding partitions.
    """
    row_weight = F.lit(1) if weight is None else F.col(weight)
    partition_key = F.struct(F.spark_partition_id().alias("_range"), *by)
    # Range boundaries are sampled, so materialize to ensure both branches see the same partitioning.
    partitioned = materialize(
        rows.repartitionByRange(*by, *order).withColumn("_piece", partition_key)
    )

    # This window processes one row per range partition, regardless of group size.
    group_window = Window.partitionBy(*(f"_piece.{name}" for name in by))
    offsets = (
        partitioned.groupBy("_piece")
        .agg(F.sum(row_weight).alias("_size"))
        .select(
            "_piece",
            (
                F.sum("_size").over(group_window.orderBy("_piece._range"))
                - F.col("_size")
            ).alias("_offset"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    cumulative_window = (
        Window.partitionBy("_piece")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(broadcast_if_small(offsets), "_piece")
        .withColumn(
            "position",
            F.col("_offset") + F.sum(row_weight).over(cumulative_window) - row_weight,
        )
        .drop("_piece", "_offset")
    )
