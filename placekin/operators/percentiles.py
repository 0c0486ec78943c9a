"""Equal-frequency binning of neighbor scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekin.functions.literals import double_array
from placekin.functions.rounding import SCORE_DECIMALS, quantize_sql
from placekin.operators.ranking import number_rows

BINS = 256

# The rank error of an approximate edge is at most 1 / SKETCH_ACCURACY of the number of scores.
SKETCH_ACCURACY = 10_000


def exact_edges(neighbors: DataFrame, num_bins: int = BINS) -> list[float]:
    """Return bin edges at linearly interpolated percentiles, starting at 0, or [] for empty input.

    Spark's percentile function would collect all scores in one task. This uses a distributed sort
    instead and fetches only the two scores around each edge.
    """
    sort_cols = ["score", "page", "rank"]
    ranked = number_rows(neighbors.select(*sort_cols), sort_cols, "pos", start=0)
    last_pos = ranked.count() - 1
    if last_pos < 0:
        return []
    edge_positions = [divmod(last_pos * edge, num_bins) for edge in range(1, num_bins)]
    fetch_positions = {
        min(pos + offset, last_pos) for pos, _ in edge_positions for offset in (0, 1)
    }
    edge_scores = ranked.filter(
        f"pos in ({', '.join(map(str, fetch_positions))})"
    ).select("pos", "score")
    score_by_pos = dict(edge_scores.collect())
    return [0.0] + [
        score_by_pos[pos]
        + (score_by_pos[min(pos + 1, last_pos)] - score_by_pos[pos])
        * remainder
        / num_bins
        for pos, remainder in edge_positions
    ]


def approximate_edges(neighbors: DataFrame, num_bins: int = BINS) -> DataFrame:
    """Return (bin, edge) from a mergeable quantile sketch, without sorting the scores."""
    quantiles = double_array(edge / num_bins for edge in range(num_bins))
    sketch = neighbors.selectExpr(
        f"percentile_approx(score, {quantiles}, {SKETCH_ACCURACY}) as edges"
    )
    edges = sketch.selectExpr("posexplode(edges) as (bin, edge)")
    return edges.selectExpr("bin", "if(bin = 0, 0D, edge) as edge")


def edge_table(spark: SparkSession, edges: Sequence[float]) -> DataFrame:
    """Return the edges as a DataFrame of (bin, edge)."""
    return spark.sql(f"select posexplode({double_array(edges)}) as (bin, edge)")


def quantise(neighbors: DataFrame, edges: Sequence[float]) -> DataFrame:
    """Add `bin` (the first with edge >= score, otherwise the last) and its edge as `quantised`."""
    edges = list(edges) or [0.0]
    scaled_edges = double_array(round(edge * 10.0**SCORE_DECIMALS) for edge in edges)
    last_bin = len(edges) - 1
    # Binary search: advance by each step size if the last edge it would skip is below the score.
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(max(last_bin.bit_length(), 1)))
    )
    can_advance = f"bin + step <= {last_bin} and get({scaled_edges}, bin + step - 1) < {quantize_sql('score')}"
    search_expr = f"aggregate(array({steps}), 0, (bin, step) -> if({can_advance}, bin + step, bin))"
    binned = neighbors.withColumn("bin", F.expr(search_expr))
    return binned.withColumn("quantised", F.expr(f"{double_array(edges)}[bin]"))
