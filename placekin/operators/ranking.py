"""Per-group and global ranking without moving a whole group or table into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placekin.operators.staging import stage


def top_per_group(
    df: DataFrame, partition_by: str, order: str, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with a 1-based `rank`.

    `partition_by` and `order` are comma-separated SQL expressions. Spark applies the limit in every
    task before the shuffle, so a skewed group sends its reducer at most `limit` rows per task.
    """
    rank = F.expr(f"row_number() over (partition by {partition_by} order by {order})")
    return df.withColumn("rank", rank).filter(f"rank <= {limit}")


def top_with_count(
    df: DataFrame, key: str, order: str, limit: int, count_col: str
) -> DataFrame:
    """Apply `top_per_group` and add each group's total row count. Scans the input twice."""
    counts = df.groupBy(key).agg(F.expr(f"count(*) as {count_col}"))
    # Both sides are already partitioned by the key, so the sort-merge join needs no extra shuffle.
    return top_per_group(df, key, order, limit).join(counts.hint("merge"), key)


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers in the given order, which must have no ties.

    Rows are range-sorted and checkpointed with their position within their partition. Only one
    count per partition is collected, to offset each partition by the rows that precede it.
    """
    indexed = stage(
        df.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() as _part",
            "monotonically_increasing_id() as _serial",
        )
    )
    offsets = [start] * max(indexed.rdd.getNumPartitions(), 1)
    if len(offsets) > 1:
        partition_stats = indexed.groupBy("_part").agg(
            F.expr("count(*)"), F.expr("min(_serial)")
        )
        for partition_id, row_count, first_serial in sorted(partition_stats.collect()):
            offsets[partition_id] = start - first_serial
            start += row_count
    offset_expr = f"array({', '.join(map(str, offsets))})[_part]"
    return indexed.selectExpr(
        "* except (_part, _serial)", f"_serial + {offset_expr} as {output_col}"
    )
