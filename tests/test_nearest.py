"""Tests for nearest-neighbor search against a brute-force reference."""

import numpy as np
import pytest

from placekin.operators.nearest import find_nearest_neighbors
from tests.sphere import distances_km, places_table

RNG = np.random.default_rng(3)
LAYOUTS = {
    "alone": [(1, 2)],
    "fewer than a list": [(0, 0), (0, 179), (45, -90), (45, 270.5)],
    "poles and date line": [
        *zip(
            RNG.uniform(89.9, 89.999, 80) * RNG.choice([-1, 1], 80),
            RNG.uniform(-180, 180, 80),
        ),
        *zip(
            RNG.normal(0, 0.1, 150),
            RNG.normal(180, 0.1, 150) - RNG.choice([0, 360], 150),
        ),
    ],
    "a crowded spot, a town and empty land": [
        *[(48.5, 2.25)] * 200,
        *RNG.normal((48.5, 2.25), 1e-4, (200, 2)),
        *RNG.uniform(-80, 80, (200, 2)),
    ],
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_nearest_neighbors_match_brute_force(spark, settings, layout):
    coords = np.random.default_rng(0).permutation(np.array(LAYOUTS[layout], np.float32))
    distances = distances_km(coords, coords)
    expected = [
        (page + 1, rank, neighbor + 1)
        for page, by_distance in enumerate(
            np.argsort(distances.round(6), kind="stable")
        )
        for rank, neighbor in enumerate(by_distance[by_distance != page][:20], 1)
    ]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        actual = sorted(
            find_nearest_neighbors(places_table(spark, coords), 20).collect()
        )
    assert [row[:3] for row in actual] == expected
    assert [row.km for row in actual] == pytest.approx(
        [distances[a - 1, b - 1] for a, _, b in expected]
    )
