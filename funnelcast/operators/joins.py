"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle and
    no downstream operator relies on the join's partitioning. With plain equality, a lookup just grouped by the
    join key meets neither condition. Null-safe keys are hashed differently, which restores both.
    Spark still broadcasts the lookup table if it is small enough.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())
