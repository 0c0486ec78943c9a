"""Tests for trained models against optima, baselines and held-out edits."""

import numpy as np
import pytest

from placekin.operators import regions
from tests.compare import reference_rows
from tests.sphere import unit_vectors, distances_km, places_table
from tests.wiki import read_rows, write_tables


@pytest.fixture(params=["sample_wiki", "odd_wiki"])
def wiki(request):
    return request.getfixturevalue(request.param)


def page_coordinates(folder):
    return {
        row["page"]: (row["lat"], row["lng"])
        for row in reference_rows("located_pages", folder)
    }


def assert_regions_converged(rows, coords_by_page, num_clusters):
    assert sorted(row.page for row in rows) == sorted(coords_by_page)
    centroids = {row.cluster_id: (row.centre_lat, row.centre_lng) for row in rows}
    assert len(centroids) == len({row[1:] for row in rows}) == num_clusters
    for cluster_id, centroid in centroids.items():
        pages = [row.page for row in rows if row.cluster_id == cluster_id]
        member_coords = [coords_by_page[page] for page in pages]
        assert cluster_id == min(pages)
        nearest_km = distances_km(member_coords, list(centroids.values())).min(axis=1)
        assert np.all(
            distances_km(member_coords, [centroid])[:, 0] <= nearest_km + 1e-3
        )
        mean = unit_vectors(member_coords).mean(axis=0)
        assert (
            np.linalg.norm(mean / np.linalg.norm(mean) - unit_vectors([centroid]))
            * 6373
            < 11
        )


def test_one_region_per_distinct_location_when_fewer_than_k(spark):
    coords = [(10, 190), (10, -170), (0, 0), (0, 0), (0, 1e-5)]
    rows = regions.cluster_places(places_table(spark, coords), 50).collect()
    assert_regions_converged(rows, dict(enumerate(coords, 1)), 3)


def test_reseeds_empty_clusters_after_training(spark, monkeypatch):
    monkeypatch.setattr(regions, "_train", lambda *_: unit_vectors([(0, 180), (0, 0)]))
    coords = [(0, 179), (0, -179), (20, 170), (21, 170), (-30, -160)]
    rows = regions.cluster_places(places_table(spark, coords), 3).collect()
    assert_regions_converged(rows, dict(enumerate(coords, 1)), 3)


def copy_wiki_with_coordinates(source, target, transform):
    """Copy a wiki, replacing each page's coordinates with `transform(page, lat, lng)`."""
    dense_ids = {
        row["rpageid"]: row["page"] for row in reference_rows("dense_page_ids", source)
    }
    coords = [
        (page_id, title, *transform(dense_ids[page_id], lat, lng))
        for page_id, title, lat, lng in map(dict.values, read_rows(source, "coords"))
        if page_id in dense_ids
    ]
    revisions = [tuple(row.values()) for row in read_rows(source, "revisions")]
    return write_tables(target, coords=coords, revisions=revisions)
