"""Count exact Jaccard matches within candidate groups without materializing the pairs as rows.

Small groups are bucketed into tasks. Large groups are split into slices, and each task compares
one pair of slices (a tile) by matrix multiplication. The core of a large group, the texts within
half the maximum distance of its centroid, needs no pairwise comparison: Jaccard distance is a
metric, so the triangle inequality guarantees that these texts are similar to each other.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.llm.arrays import change_mask
from placekin.llm.components import find_local_components
from placekin.llm.scratch import ScratchSpace
from placekin.llm.shingles import shingle_sets
from placekin.operators.joins import lookup_join

LINKS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "leader": pa.int64(), "links": pa.int64()}
)

# Approximate maximum number of shingles per slice, and shingles per matrix multiplication.
SLICE_SHINGLES = 1 << 19
PRODUCT_SHINGLES = 4096


@dataclass(frozen=True)
class ComparisonConfig:
    """Shingle size in words, minimum Jaccard similarity and approximate maximum texts per slice."""

    shingle_words: int
    threshold: Fraction
    slice_texts: int


def find_exact_links(
    scratch: ScratchSpace, members: DataFrame, comparison: ComparisonConfig
) -> DataFrame:
    """Return (doc_id, leader, links) for group members (doc_id, group, copies, shingles, text).

    Summing `links` over a member's rows gives the total `copies` of all other members similar to
    it. The member-to-leader edges form the same connected components as the similar pairs.
    """
    min_shingles = SLICE_SHINGLES // comparison.slice_texts
    load_sql = f"greatest(shingles, {min_shingles}) / {SLICE_SHINGLES}"
    members = scratch.table(
        members.selectExpr("* except (shingles)", f"{load_sql} as load")
    )
    group_loads = scratch.table(
        members.groupBy("group").agg(F.expr("sum(load) as group_load"))
    )
    total_load, max_load = group_loads.selectExpr(
        "sum(least(group_load, 1))", "max(group_load)"
    ).first()
    members = lookup_join(members, group_loads, "group")
    num_buckets = int(total_load or 0) + scratch.spark.sparkContext.defaultParallelism
    assignments = members.filter("group_load <= 1").selectExpr(
        "*", "0L as slice", f"array(pmod(xxhash64(group), {num_buckets})) as tile"
    )
    links = []
    if (max_load or 0) > 1:
        large_groups = scratch.table(
            _with_core_flag(members.filter("group_load > 1"), comparison)
        )
        core_links, large_assignments = _tile_large_groups(large_groups)
        links = [core_links]
        assignments = assignments.unionByName(
            large_assignments.select(assignments.columns)
        )
    tile_links = assignments.groupBy("tile").applyInArrow(
        lambda tile: _compare_tile(tile, comparison),
        "doc_id bigint, leader bigint, links bigint",
    )
    return scratch.table(tile_links.union(*links) if links else tile_links)


def intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets.

    If `left is right`, the diagonal only counts elements that also occur in another set.
    """
    sets = left if left is right else left + right
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
        order
    ]
    is_run_start = change_mask(elements[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_indices = set_indices[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, PRODUCT_SHINGLES):
        chunk = slice(*columns.searchsorted([start, start + PRODUCT_SHINGLES]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        counts += (incidence[: len(left)] @ incidence[-len(right) :].T).astype(np.int64)
    return counts


def _meets_jaccard_threshold(overlap, size_sum, threshold: Fraction):
    """Check the Jaccard threshold, given the intersection size and the sum of both set sizes."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _with_core_flag(members: DataFrame, comparison: ComparisonConfig) -> DataFrame:
    """Add a `core` column that flags members close to their group's centroid.

    The centroid is the set of shingles found in a majority of the texts in a slice-sized sample.
    """
    centroids = (
        members.filter("doc_id = group or pmod(xxhash64(doc_id), ceil(group_load)) = 0")
        .groupBy("group")
        .applyInArrow(
            lambda sample: _compute_centre(sample, comparison),
            "group bigint, centre binary",
        )
    )
    schema = members.withColumn("core", F.lit(True)).schema.toNullable()
    mark_core_fn = partial(_mark_core, comparison=comparison)
    return lookup_join(members, centroids, "group").mapInArrow(mark_core_fn, schema)


def _compute_centre(sample: pa.Table, comparison: ComparisonConfig) -> pa.Table:
    sets = list(shingle_sets(sample["text"].combine_chunks(), comparison.shingle_words))
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    centroid = shingles[2 * counts > len(sets)].tobytes()
    return pa.table({"group": sample["group"][:1], "centre": [centroid]})


def _mark_core(
    batches: Iterator[pa.RecordBatch], comparison: ComparisonConfig
) -> Iterator:
    for batch in batches:
        sets = shingle_sets(batch["text"], comparison.shingle_words)
        is_core = []
        for shingles, serialized_centroid in zip(sets, batch["centre"]):
            centroid = np.frombuffer(serialized_centroid.as_py(), np.uint64)
            overlap = len(np.intersect1d(shingles, centroid, assume_unique=True))
            is_core.append(
                _meets_jaccard_threshold(
                    overlap,
                    len(shingles) + len(centroid),
                    (1 + comparison.threshold) / 2,
                )
            )
        yield batch.drop_columns("centre").append_column(
            "core", pa.array(is_core, pa.bool_())
        )


def _tile_large_groups(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the links within each core, and member assignments for tiles with a non-core slice."""
    group_stats = members.groupBy("group").agg(
        F.expr("ceil(sum(if(core, 0, load))) as rim_slices"),
        F.expr("ceil(sum(if(core, load, 0))) as core_slices"),
        F.expr("sum(copies) filter (where core) as core_copies"),
        F.expr("min(doc_id) filter (where core) as leader"),
    )
    members = lookup_join(members, group_stats, "group")
    core_links = members.filter("core").selectExpr(
        "doc_id", "leader", "core_copies - copies"
    )
    hash_sql = "xxhash64(doc_id, group)"
    assignments = (
        members.filter("rim_slices > 0")
        .selectExpr(
            "*",
            f"if(core, rim_slices + pmod({hash_sql}, core_slices), pmod({hash_sql}, rim_slices)) as slice",
            "explode(sequence(0, rim_slices + if(core, 0, core_slices) - 1)) as partner",
        )
        .selectExpr(
            "*", "array(group, least(slice, partner), greatest(slice, partner)) as tile"
        )
    )
    return core_links, assignments


def _compare_tile(tile: pa.Table, comparison: ComparisonConfig) -> pa.Table:
    """Compare texts across slices if the tile has two, otherwise within each of its groups."""
    is_cross_slice = len(set(tile["tile"][0].as_py()[1:])) == 2
    tile = tile.sort_by([("group", "ascending"), ("doc_id", "ascending")])
    column_names = ("doc_id", "group", "slice", "copies")
    doc_ids, groups, slices, copies = (tile[name].to_numpy() for name in column_names)
    sets = list(shingle_sets(tile["text"].combine_chunks(), comparison.shingle_words))
    sizes = np.array([len(shingles) for shingles in sets])
    leaders = np.arange(len(sets))
    link_counts = np.zeros(len(sets), np.int64)
    for start, end in pairwise([*np.flatnonzero(change_mask(groups)), len(sets)]):
        left = right = np.arange(start, end)
        if is_cross_slice:
            left, right = left[slices == slices[0]], right[slices != slices[0]]
        if not len(right):
            continue
        left_sets = [sets[row] for row in left]
        overlap = intersection_sizes(
            left_sets, [sets[row] for row in right] if is_cross_slice else left_sets
        )
        is_similar = _meets_jaccard_threshold(
            overlap, sizes[left, None] + sizes[right], comparison.threshold
        )
        is_similar = is_similar if is_cross_slice else np.triu(is_similar, 1)
        link_counts[left] += is_similar @ copies[right]
        link_counts[right] += copies[left] @ is_similar
        left_idx, right_idx = np.nonzero(is_similar)
        roots = find_local_components(
            end - start, left[left_idx] - start, right[right_idx] - start
        )
        leaders[start:end] = start + roots
    linked = np.flatnonzero(link_counts)
    return pa.table(
        [doc_ids[linked], doc_ids[leaders[linked]], link_counts[linked]],
        schema=LINKS_SCHEMA,
    )
