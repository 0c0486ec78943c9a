"""Tests for graph algorithms on topologies the wiki fixtures lack: long chains, stars, cycles."""

import random

import numpy as np
import pytest

from placekin.operators.graph import (
    connected_components,
    propagate_labels,
    shortest_paths,
)
from placekin.operators.pagerank import pagerank


def make_graph(spark, num_pages, edges):
    pages_df = spark.range(1, num_pages + 1).selectExpr("int(id) as page")
    weighted_edges = [(page, neighbor, 1.0 + neighbor % 3) for page, neighbor in edges]
    return pages_df, spark.createDataFrame(
        weighted_edges, "page int, neighbor int, score double"
    )


def test_connected_components_handle_long_chains_and_stars(spark):
    chain = random.Random(1).sample(range(1, 301), 300)
    star = [(400, leaf) for leaf in range(301, 400)]
    result_df = connected_components(
        *make_graph(spark, 401, [*zip(chain, chain[1:]), *star])
    )
    expected = [(1, 300)] * 300 + [(301, 100)] * 100 + [(401, 1)]
    assert [
        (row.component, row.component_size) for row in sorted(result_df.collect())
    ] == expected


def test_shortest_paths_have_no_depth_limit_and_break_ties_by_lowest_page_id(spark):
    chain = [(page, page + 1) for page in range(4, 22)]
    edges = [(1, 3), (1, 2), (3, 4), (2, 4), (2, 4), (22, 1), (23, 1), *chain]
    assert sorted(shortest_paths(*make_graph(spark, 23, edges), start=1).collect()) == [
        *[(1, 0, None), (2, 1, 1), (3, 1, 1), (4, 2, 2)],
        *((page, page - 2, page - 1) for page in range(5, 23)),
        (23, None, None),
    ]


def test_labels_propagate_one_hop_per_step(spark):
    chain = make_graph(spark, 6, [(1, 2), (2, 3), (3, 4), (4, 5)])
    labels = sorted(propagate_labels(*chain, steps=2).collect())
    assert [row.community for row in labels] == [1, 1, 1, 2, 3, 6]


def test_pagerank_matches_linear_system_solution(spark):
    num_pages = 150
    chain = [(page, page + 1) for page in range(1, 60)]
    edges = [
        *chain,
        (60, 55),
        *((leaf, 1) for leaf in range(61, 140)),
        (61, 145),
        (61, 62),
    ]
    adjacency = np.zeros((num_pages, num_pages))
    for page, neighbor in edges:
        adjacency[neighbor - 1, page - 1] = 1.0 + neighbor % 3
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_pages) - 0.85 * adjacency / adjacency.sum(axis=0)
    expected = np.linalg.solve(coefficients, np.full(num_pages, 0.15 / num_pages))
    actual = [
        row.centrality
        for row in sorted(pagerank(*make_graph(spark, num_pages, edges)).collect())
    ]
    assert actual == pytest.approx(expected, rel=1e-8)
