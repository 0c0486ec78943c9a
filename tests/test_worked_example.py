"""Check job output against hand-computed values for a minimal wiki dataset.

Una edits page 1 three times and page 2 once; Vic edits page 1 once and, more recently, page 3 once.
Each user edits two pages, so if G is the weight of one edit, the page vectors are (2G, G), (G, 0)
and (0, G). Pages 2 and 3 are 1 and 90 degrees east of page 1. Users and titles are synthetic.
"""

from concurrent.futures import ThreadPoolExecutor
from math import exp, log, pi, sqrt

import pytest

from placekin.jobs import JOBS
from tests.compare import assert_same_rows
from tests.wiki import MARCH, write_tables

UNA = ("Una", "1", None)
VIC = ("Vic", "2", None)
HIDDEN = (None, None, None)
TABLES = {
    "revisions": [
        *(
            (rev_id, page_id, "0", "2020", *UNA, 1)
            for rev_id, page_id in enumerate("aaab")
        ),
        (4, "a", "0", "2020", *VIC, 1),
        (5, "c", "0", "2024-02-10", *VIC, 1),
        (6, "talk", "1", "2020", *HIDDEN, 1),
        (6, None, "1", "2020", *UNA, 1),
    ],
    "coords": [
        *[("a", "Lake Town", 0.0, 0.0)] * 2,
        ("b", "Lake", 0.0, 1.0),
        ("c", "Town", 0.0, 90.0),
        ("unedited", "Lake", None, 0.0),
    ],
    "title_searches": [(1, "Lake", MARCH), (2, "town LA", MARCH), (3, "to", MARCH)],
}

G = log(2) / 2 * exp(-(2046**2) / 7_000_000)
DEGREE_KM = 6373 * pi / 180
# The four scores in ascending order, named by page and neighbor.
S31 = G / sqrt(5)
S21 = 2 * G / sqrt(5)
S13 = G
S12 = 2 * G
BIN_ERRORS = [3 / 256, (S13 / S21 - 1) * 2 / 256, 1 / 256, 3 / 512]
LOG_ERRORS = [
    1.1**-25 / S31 - 1,
    1.1**-18 / S21 - 1,
    1.1**-17 / S13 - 1,
    1.1**-10 / S12 - 1,
]

# For jobs with large outputs, compare only the rows that have hand-computed values.
ROW_FILTERS = {
    "score_percentiles": "bin in (0, 64, 128, 255)",
    "geo_grid_density": "page_count > 0 or edits > 0 or top_page > 0",
    "build_prefix_completions": "length(prefix) in (1, 5) or prefix = 'lake'",
}
EXPECTED = {
    "score_percentiles": [
        (0, 0.0, 255),
        (64, 1.75 * S31, 19),
        (128, (S21 + S13) / 2, 17),
        (255, G * 509 / 256, 10),
    ],
    "quantise_scores": [
        (1, 1, 2, 255, G * 509 / 256),
        (1, 2, 3, 171, G * 257 / 256),
        (2, 1, 1, 86, S21 + (S13 - S21) * 2 / 256),
        (3, 1, 1, 1, S31 * 259 / 256),
    ],
    "encoding_error": [
        ("percentile", 4, 4, sum(BIN_ERRORS) / 4, 3 / 256),
        ("log", 4, 4, sum(LOG_ERRORS) / 4, LOG_ERRORS[0]),
    ],
    "matrix_totals": [(6, 3, 2, 4, 3, 4, 4, 4)],
    "namespace_yield": [("0", 6, 3, 2, 6, 3, 2), ("1", 2, 1, 2, 0, 0, 0)],
    "input_integrity_report": [
        ("revision_without_page", 1),
        ("revision_without_user", 1),
        ("repeated_revision", 1),
        ("article_without_revision", 1),
        ("repeated_article", 1),
        ("missing_coordinate", 1),
        ("coordinate_out_of_range", 0),
        ("unpackable_page", 0),
    ],
    "user_footprint": [
        ("Una/1/", 4, 1, DEGREE_KM, 0.0),
        ("Vic/2/", 2, 1, 90 * DEGREE_KM, 0.5),
    ],
    "geo_grid_density": [(18, 36, 2, 5, 1), (18, 54, 1, 1, 3)],
    "far_link_flows": [(18, 36, 18, 54, 1, 1, S13), (18, 54, 18, 36, 1, 1, S31)],
    "near_far_overlap": [(1, 2, 1, 1, 0.5), (2, 1, 0, 0, None), (3, 1, 1, 1, 1.0)],
    "neighbor_hubs": [
        *[("near", 1, 2, 2, 1.0), ("near", 2, 1, 1, 1.0), ("near", 3, 1, 0, 2.0)],
        *[("far", 1, 1, 1, 1.0), ("far", 2, 0, 0, None), ("far", 3, 1, 1, 1.0)],
    ],
    "explain_far_match": [(1, 1, 3, "Vic/2/", 1.0, 1), (3, 1, 1, "Vic/2/", 1.0, 1)],
    "snapshot_neighbor_churn": [
        ("a", 1, 1, 1, 1, 0),
        ("b", 2, 2, 1, 0, 0),
        ("c", 3, None, 0, 1, 0),
    ],
    "bell_sweep": [
        (centre, divisor, 4, 4, 3)
        for centre in (128, 2048)
        for divisor in (700_000, 7_000_000)
    ],
    "title_lookup": [(1, 2, 0.0, 1.0, 1)],
    "title_autocomplete": [
        *[(1, 1, 1, "Lake Town"), (1, 2, 2, "Lake")],
        *[(2, 1, 1, "Lake Town")],
        *[(3, 1, 1, "Lake Town"), (3, 2, 3, "Town")],
    ],
    "build_prefix_completions": [
        *[("l", 1, 1, 2), ("l", 2, 2, 2)],
        *[("lake", 1, 1, 2), ("lake", 2, 2, 2)],
        *[("t", 1, 1, 2), ("t", 2, 3, 2)],
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    folder = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)

    def run_job(name):
        return JOBS[name](spark, folder).filter(ROW_FILTERS.get(name, "true")).collect()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_computed_values(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
