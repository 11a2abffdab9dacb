"""Join and union helpers for DataFrames with skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, allowing skewed partitions to be split.

    Adaptive query execution (AQE) splits a skewed join only if both sides come straight from a
    shuffle and nothing downstream relies on the join's partitioning. Neither holds for the usual
    "aggregate by key, join back, aggregate by key again". Adding a hash of the key to the join keys
    gives the join its own partitioning, which meets both conditions. Spark's size check still
    decides whether to broadcast the lookup table instead.
    """
    key_hash = xxhash64(*on)
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup_df.withColumn("_key_hash", key_hash), ["_key_hash", *on], how
    )
    return joined.drop("_key_hash")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    A union followed by a group-by can replace a join, with partial aggregation before the shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
