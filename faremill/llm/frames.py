"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.session import make_scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared scratch directory and read it back.

    Like a checkpoint, this survives executor loss, but it is also compressed and supports column pruning.
    """
    path = make_scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def range_partition_id(key: Column, bounds: Sequence, key_type: str) -> Column:
    """Return the range partition id: the number of sorted ``bounds`` less than ``key``, found by binary search."""
    bounds_array = F.from_json(F.lit(json.dumps(list(bounds))), f"array<{key_type}>")
    strides = F.lit(
        [2**power for power in reversed(range(len(bounds).bit_length() + 1))]
    )

    def advance_index(index: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(bounds_array, index + stride) < key, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance_index)
