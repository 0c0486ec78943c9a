"""Tests that jobs match their reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from placekin.definitions import SQL_FILES
from placekin.jobs import JOBS
from tests.compare import assert_matches_reference

WIKIS = ("sample_wiki", "odd_wiki", "empty_wiki")
JOBS_WITH_REFERENCE = [name for name in JOBS if name in SQL_FILES]
# The release manifest lists its exports even if they are empty.
JOBS_WITHOUT_REFERENCE = [
    name for name in JOBS if name not in SQL_FILES and name != "publish_export_manifest"
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected cases, run concurrently as small jobs leave cores idle."""
    folders = {wiki: request.getfixturevalue(wiki) for wiki in WIKIS}
    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected]

    def run_job(name, wiki):
        return JOBS[name](spark, folders[wiki]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {(case["name"], case["wiki"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("wiki", WIKIS)
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE)
def test_job_matches_reference_sql(request, results, name, wiki):
    assert_matches_reference(
        results[name, wiki].result(), name, request.getfixturevalue(wiki)
    )
