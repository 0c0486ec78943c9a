"""Join strategies for very large tables and skewed keys."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.operators.staging import stage
from placekin.session import task_count

# Broadcast memory limit, and the estimated overhead per key.
BROADCAST_BYTES_SETTING = "spark.placekin.broadcastBytes"
BROADCAST_BYTES = 256 << 20
ENTRY_BYTES = 64

# Bloom filter size in 64-bit words. The false positive rate is about 1% at 8 million keys.
SIEVE_WORDS = 1 << 21

STREAM_SALTS = 16

BLOCK_ROWS = 1024


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    Spark broadcasts the table if it is below the session's size threshold. Otherwise adaptive query
    execution (AQE) splits skewed partitions. Streams cannot rely on AQE, so they are salted.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if not rows.isStreaming:
        return rows.join(_force_shuffle(table, join_keys[0]), join_keys, how)
    salted = rows.selectExpr("*", f"pmod(hash(*), {STREAM_SALTS}) as _salt")
    replicated = table.selectExpr(
        "*", f"explode(sequence(0, {STREAM_SALTS - 1})) as _salt"
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def block_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join on keys that may be skewed on both sides, adding a `block` column.

    AQE detects skew from a join's input size, not its output cardinality. Rows are therefore
    counted per key and hashed into blocks of about `BLOCK_ROWS` by `BLOCK_ROWS`, which are
    distributed across all tasks. Both sides are read twice.
    """
    sides = {"_across": left, "_down": right}
    block_counts = (
        rows.groupBy(*keys).agg(F.expr(f"ceil(count(*) / {BLOCK_ROWS}) as {name}"))
        for name, rows in sides.items()
    )
    grid_sizes = stage(DataFrame.join(*block_counts, list(keys)))
    salted_sides = []
    for (axis, rows), other_axis in zip(sides.items(), reversed(sides)):
        salt_exprs = {
            axis: f"pmod(hash(*), {axis})",
            other_axis: f"explode(sequence(0, {other_axis} - 1))",
        }
        salted = lookup_join(rows, grid_sizes, keys).selectExpr(
            *rows.columns, *(f"{expr} as {name}" for name, expr in salt_exprs.items())
        )
        salted_sides.append(
            salted.withColumn("block", F.struct(*keys, *sides)).drop(*keys, *sides)
        )
    num_partitions = task_count(left.sparkSession)
    left, right = (rows.repartition(num_partitions, "block") for rows in salted_sides)
    return left.join(right.hint("merge"), "block")


def broadcast_if_small(rows: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint if `at_most` rows fit the broadcast limit. Assumes narrow rows."""
    return (
        F.broadcast(rows)
        if at_most * 2 * ENTRY_BYTES <= _get_broadcast_limit(rows)
        else rows
    )


class KeySet:
    """The non-null values of a key column, used for membership tests on much larger tables.

    The set is broadcast if its measured size is within the limit. Otherwise a fixed-size Bloom
    filter is broadcast, and a shuffle join removes the false positives.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._key = key
        self._keys = rows.select(key).filter(f"{key} is not null")
        size_bytes = self._keys.selectExpr(
            f"sum(octet_length(string({key})) + {ENTRY_BYTES})"
        ).first()[0]
        self._fits = (size_bytes or 0) <= _get_broadcast_limit(rows)

    def keep(
        self,
        rows: DataFrame,
        pre_aggregate: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Return the rows whose key is in the set, optionally aggregated within each key.

        `pre_aggregate` runs before any shuffle join, so the join only shuffles its output.
        """
        aggregated = pre_aggregate(self._sift(rows))
        if self._fits:
            return aggregated
        matched = lookup_join(aggregated, self._keys.distinct(), self._key, "left_semi")
        return matched.select(*aggregated.columns)

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column `name` indicating whether the row's key is in the set."""
        flags = self._keys.distinct().selectExpr("*", f"true as {name}")
        if self._fits:
            flagged = rows.join(F.broadcast(flags), self._key, "left")
        else:
            flagged = lookup_join(rows, flags, self._key, "left")
        return flagged.fillna({name: False})

    def _sift(self, rows: DataFrame) -> DataFrame:
        """Pre-filter rows by key without a shuffle. Large sets may yield false positives."""
        if self._fits:
            table = self._keys.toDF("_member")
            condition = f"{self._key} = _member"
        else:
            word_index, mask = _bloom_position_sql(self._key)
            table = self._sieve
            condition = f"{word_index} = _word and ({mask} & ~_bits) = 0"
        return rows.join(F.broadcast(table), F.expr(condition), "left_semi")

    @cached_property
    def _sieve(self) -> DataFrame:
        word_index, mask = _bloom_position_sql(self._key)
        keys_by_word = self._keys.groupBy(F.expr(f"{word_index} as _word"))
        return stage(keys_by_word.agg(F.expr(f"bit_or({mask}) as _bits")))


def _bloom_position_sql(key: str) -> tuple[str, str]:
    """Build SQL for a key's Bloom filter word index and the mask of its three bits in that word."""
    mask = " | ".join(
        f"shiftleft(1L, int((xxhash64({key}) >> {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    return f"pmod(xxhash64({key}), {SIEVE_WORDS})", f"({mask})"


def _get_broadcast_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES))
    )


def _force_shuffle(table: DataFrame, key: str) -> DataFrame:
    """Force a shuffle by hiding the table's existing partitioning on `key` from the planner.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate on the
    join key would reuse its partitioning, leaving the hot key in a single task.
    """
    return table.withColumn(key, F.expr(f"explode(array({key}))"))
