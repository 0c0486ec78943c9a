"""Graph algorithms over `pages` (page) and `edges` (page, neighbor).

All use iterative message passing. Those that update every page in each step add self-loops, so
that a step references the previous result only once. Several steps then form a single query plan
that shuffles the edges once, and the result is staged after each such run.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.operators.joins import KeySet, broadcast_if_small, lookup_join
from placekin.operators.staging import stage, stage_table

STEPS_PER_RUN = 6

# Larger than any page ID, so a count and a page ID can be packed into a single sort key.
SPAN = 1 << 32


def connected_components(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (page, component, component_size), labeling each component by its lowest page ID.

    Edges are treated as undirected. Uses randomized contraction (Boegeholz, Brand and Todor, ICDE
    2020): every node merges into the nearby node that ranks first in a random order. The graph
    shrinks by a constant factor per round, regardless of its diameter.
    """
    assignments = pages.selectExpr("page", "page as leader")
    # Stage as a table to get accurate size statistics; estimates would compound across rounds.
    edges = stage_table(edges.select("page", "neighbor"))
    for seed in count():
        if edges.isEmpty():
            break
        leaders = stage(_find_leaders(edges, seed))
        assignments = _relabel(assignments, "leader", leaders)
        edges = stage_table(
            _relabel(_relabel(edges, "page", leaders), "neighbor", leaders)
            .filter("page != neighbor")
            .selectExpr(
                "least(page, neighbor) as page", "greatest(page, neighbor) as neighbor"
            )
            .distinct()
        )
    assignments = stage(assignments)
    components = assignments.groupBy("leader").agg(
        F.expr("min(page) as component"), F.expr("count(*) as component_size")
    )
    return lookup_join(assignments, components, "leader").drop("leader")


def propagate_labels(pages: DataFrame, edges: DataFrame, steps: int) -> DataFrame:
    """Return (page, community, community_size) for an undirected graph with low node degrees.

    In each step, every page adopts the most frequent label among itself and its neighbors. Ties go
    to the lowest label.
    """
    adjacency = _build_adjacency(pages, _symmetrize_edges(edges))
    labels = pages.selectExpr("page", "page as community")
    for _ in range(steps):
        labels = (
            join_adjacency(labels, adjacency)
            .selectExpr("explode(reach) as page", "community")
            .repartition("page")
            .groupBy("page", "community")
            .agg(F.expr("count(*) as votes"))
            .groupBy("page")
            .agg(F.expr(f"min_by(community, community - votes * {SPAN}) as community"))
        )
    labels = stage(labels)
    sizes = labels.groupBy("community").agg(F.expr("count(*) as community_size"))
    return lookup_join(labels, sizes, "community").select(
        "page", "community", "community_size"
    )


def shortest_paths(pages: DataFrame, edges: DataFrame, start: int) -> DataFrame:
    """Return (page, hops, via): the distance from `start` and the lowest shortest-path predecessor.

    Both are null for unreachable pages. Each level of the breadth-first search joins only its
    frontier to the edges, and looks up only the resulting candidates in the visited set.
    """
    edges = stage(edges.selectExpr("page as via", "neighbor as page"))
    origin = pages.filter(f"page = {start}").selectExpr(
        "page", "0 as hops", "int(null) as via"
    )
    levels = [stage(origin)]
    while frontier_size := levels[-1].count():
        frontier = broadcast_if_small(
            levels[-1].selectExpr("page as via"), frontier_size
        )
        candidates = stage(
            edges.join(frontier, "via").groupBy("page").agg(F.expr("min(via) as via"))
        )
        visited = KeySet(candidates, "page").keep(reduce(DataFrame.union, levels))
        unvisited = candidates.join(visited, "page", "left_anti")
        levels.append(
            stage_table(unvisited.selectExpr("page", f"{len(levels)} as hops", "via"))
        )
    return pages.select("page").join(reduce(DataFrame.union, levels), "page", "left")


def join_adjacency(state: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Hash-join page state to `adjacency`, reusing its partitioning without a sort or broadcast."""
    return adjacency.join(state.hint("shuffle_hash"), "page")


def _build_adjacency(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Return adjacency lists as (page, reach), including a self-loop for every page."""
    with_self_loops = edges.select("page", "neighbor").union(
        pages.select("page", "page")
    )
    return stage(
        with_self_loops.groupBy("page").agg(F.expr("collect_set(neighbor) as reach"))
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, page, neighbor, neighbor, page) as (page, neighbor)"
    )


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return (page, leader), choosing the node with the lowest hash within `STEPS_PER_RUN` hops."""
    # A contracted node has unbounded degree, so these edges are not collected into arrays.
    with_self_loops = _symmetrize_edges(edges).selectExpr(
        "page", "explode(array(page, neighbor)) as neighbor"
    )
    messages = with_self_loops.withColumn("leader", F.col("page"))
    for _ in range(STEPS_PER_RUN):
        leaders = messages.groupBy(F.expr("neighbor as page")).agg(
            F.expr(f"min_by(leader, xxhash64(leader, {seed})) as leader")
        )
        messages = join_adjacency(leaders, with_self_loops)
    return leaders


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    mapping = leaders.selectExpr(f"page as {column}", "leader as _leader")
    return lookup_join(df, mapping, column, "left").selectExpr(
        f"* except ({column}, _leader)", f"coalesce(_leader, {column}) as {column}"
    )
