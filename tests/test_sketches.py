"""Tests comparing sketch estimates with exact counts."""

import numpy as np
import pytest

from placekin.plans.encoding import approx_score_percentiles
from placekin.plans.sketches import approx_heavy_users, approx_page_users
from tests.compare import reference_rows, run_sql, to_tuples

USER_KEY_SQL = "concat(runm, '/', ruid, '/', ruip)"


@pytest.fixture(scope="module")
def crowded_wiki(spark, tmp_path_factory):
    """Create a wiki with more distinct users and pages than any sketch can count exactly."""
    input_dir = tmp_path_factory.mktemp("crowded")
    spark.range(300_000).selectExpr(
        "string(if(id % 3 = 0, 0, id % 20011)) as rpageid",
        "string(if(id % 2 = 0, id, -floor(1 / rand(1)))) as runm",
        "string(null) as ruid",
        "string(null) as ruip",
    ).write.parquet(str(input_dir / "revisions.parquet"))
    return str(input_dir)


@pytest.fixture(params=["sample_wiki", "odd_wiki", "crowded_wiki"])
def wiki(request):
    return request.getfixturevalue(request.param)


def exact_counts(input_dir, key, distinct_expr):
    query = f"select {key}, count(*), count(distinct {distinct_expr}) from revisions group by 1"
    return {row[0]: row[1:] for row in to_tuples(run_sql(query, input_dir))}


def test_approx_users_per_page_are_within_tolerance(spark, wiki):
    exact = exact_counts(wiki, "rpageid", USER_KEY_SQL)
    rows = approx_page_users(spark, wiki).collect()
    assert sorted(row.rpageid for row in rows) == sorted(exact.keys() - {None})
    for page, edits, users in rows:
        assert edits == exact[page][0] and users == pytest.approx(
            exact[page][1], rel=0.04, abs=1
        )


def test_approx_heavy_users_match_exact_heavy_hitters(spark, wiki):
    exact = exact_counts(wiki, USER_KEY_SQL, "rpageid")
    total_edits = sum(edits for edits, _ in exact.values())
    rows = approx_heavy_users(spark, wiki).collect()
    heavy_hitters = [
        user for user, (edits, _) in exact.items() if edits * 500 >= total_edits
    ]
    assert sorted(row.user_key for row in rows) == sorted(heavy_hitters)
    for user, edits, pages in rows:
        assert edits == exact[user][0] and pages == pytest.approx(
            exact[user][1], rel=0.04
        )


def test_approx_percentiles_give_equal_frequency_bins(spark, sample_wiki):
    scores = np.sort(
        [row["score"] for row in reference_rows("similar_pages", sample_wiki)]
    )
    bins, edges = np.array(
        sorted(approx_score_percentiles(spark, sample_wiki).collect())
    ).T
    assert (
        list(bins) == list(range(256)) and edges[0] == 0 and np.all(np.diff(edges) >= 0)
    )
    min_ranks, max_ranks = (
        np.searchsorted(scores, edges * (1 + eps)) for eps in (-1e-9, 1e-9)
    )
    assert np.all(min_ranks <= (bins / 256 + 0.001) * len(scores))
    assert np.all(max_ranks >= (bins / 256 - 0.001) * len(scores))
