"""Helpers for joining small results back to wide DataFrames without column collisions or unnecessary text shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Bloom filter is broadcast as at most 2^20 rows of two integers, regardless of input size.
_FILTER_BITS = 1 << 26


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended as needed to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's data type as a string for use in a DDL schema."""
    return df.schema[column].dataType.simpleString()


def fingerprint(*columns: Column | str) -> Column:
    """Return a 16-byte hash of the given columns."""
    halves = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *columns)), 16, "0") for seed in (1, 2)
    )
    return F.unhex(F.concat(*halves))


def split_by_filter(
    df: DataFrame, key: Column, filter_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in the single-column ``filter_keys`` and rows where it definitely is not.

    Uses a fixed-size, single-hash Bloom filter to avoid shuffling ``df``. More keys only raise the false positive rate.
    """

    def get_word_and_mask(value: Column) -> tuple[Column, Column]:
        bit = F.pmod(F.xxhash64(value), F.lit(_FILTER_BITS))
        return F.shiftright(bit, 6), F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (bit % 64).cast("int")
        )

    word_column = unused_column_name(df, "_word")
    bits_column = unused_column_name(df, "_bits")
    word_index, mask = get_word_and_mask(filter_keys[0])
    bitmap = F.broadcast(
        filter_keys.groupBy(word_index.alias(word_column)).agg(
            F.bit_or(mask).alias(bits_column)
        )
    )
    word_index, mask = get_word_and_mask(key)
    might_contain = (word_index == F.col(word_column)) & (
        mask.bitwiseAND(F.col(bits_column)) != 0
    )
    return df.join(bitmap, might_contain, "left_semi"), df.join(
        bitmap, might_contain, "left_anti"
    )


def with_lookup(df: DataFrame, key: Column, lookup: DataFrame, name: str) -> DataFrame:
    """Left join ``lookup`` on its ``key`` column (null-safe) as the struct ``name``. Spark may split a skewed key."""
    lookup_structs = lookup.select(F.struct("*").alias(name))
    key_column = unused_column_name(df, f"{name}_key")
    # Compute the join key before the shuffle, so its source columns can be pruned if they are unused downstream.
    keyed = df.withColumn(key_column, key)
    return keyed.join(
        lookup_structs, F.col(key_column).eqNullSafe(F.col(name)["key"]), "left"
    ).drop(key_column)
