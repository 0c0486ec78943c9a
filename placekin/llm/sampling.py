"""Deterministic, size-bounded training samples that are independent of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_fraction(key: str) -> Column:
    """Hash the key to a deterministic pseudo-random number in [0, 1)."""
    return F.expr(f"shiftrightunsigned(xxhash64({key}, 'lot'), 11) / pow(2, 53)")


def bounded_sample(df: DataFrame, key: str, limit: int, total: int) -> DataFrame:
    """Return the `limit` rows with the lowest key hashes, given an input of `total` rows.

    A pre-filter leaves only about twice the limit to be sorted, regardless of the input size.
    """
    fraction = (2 * limit + 64) / max(total, 1)
    return (
        df.filter(hash_fraction(key) < fraction)
        .orderBy(hash_fraction(key))
        .limit(limit)
    )
