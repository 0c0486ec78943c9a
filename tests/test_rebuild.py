"""End-to-end and failure recovery tests for the monthly rebuild."""

from datetime import date

import pytest

from placekin.params import Params
from placekin.plans import release, serving, titles
from placekin.plans.ingest import select_geotagged_history
from placekin.plans.list_reports import mutual_far_pairs
from placekin.plans.rebuild import monthly_rebuild
from placekin.sinks.versions import Output
from tests.compare import assert_matches_reference, assert_same_rows, reference_rows
from tests.plain_dumps import article_records, history_records
from tests.stops import Stopped, fail_before_marker
from tests.wiki import MARCH, make_edge_case_tables, write_tables

OUTPUTS = {
    "select": ["coordinates", "page_id_set", "pruned"],
    "number": [
        "page_dictionary",
        "user_dictionary",
        "pages",
        "pages_dropped",
        "edit_counts",
    ],
    "titles": ["title_index", "prefix_completions", "pages.noindex"],
    "compare": ["lists"],
    "publish": [
        *["tops", "topsPacked", "topsFarPacked"],
        *["topsPacked.noindex", "topsFarPacked.noindex", "ranks"],
    ],
}


def parsed_wiki(dump_dir, target):
    """Build revision and coordinate tables from the dumps without using the code under test."""
    revisions = [(0, *record[2:], record[0]) for record in history_records(dump_dir)]
    articles = enumerate(article_records(dump_dir))
    article_texts = [(rid, *record[1:4], MARCH, record[-1]) for rid, record in articles]
    folder = write_tables(target, revisions=revisions, article_texts=article_texts)
    coords = [
        tuple(row.values())[1:] for row in reference_rows("extract_coordinates", folder)
    ]
    return write_tables(target, coords=coords)


def published_lists(folder):
    return [
        (
            variant,
            page,
            rank,
            neighbor,
            code,
            neighbor * 256 + code,
            title,
            neighbor_title,
        )
        for variant, page, rank, neighbor, code, _, title, neighbor_title, *_ in map(
            dict.values, reference_rows("decode_published_tops", folder)
        )
    ]


@pytest.fixture(scope="module")
def rebuilt(spark, sample_wiki, tmp_path_factory):
    """Run a full rebuild and return its output directory and result DataFrame."""
    output_dir = tmp_path_factory.mktemp("rebuilt")
    return output_dir, monthly_rebuild(
        spark, sample_wiki, str(output_dir), date(2024, 3, 20)
    )


def test_rebuild_publishes_expected_neighbor_lists(rebuilt, sample_wiki, tmp_path):
    output_dir, result_df = rebuilt
    assert_same_rows(
        result_df.collect(), published_lists(parsed_wiki(sample_wiki, tmp_path))
    )
    committed_outputs = [
        path.parts[-3] for path in output_dir.glob("20240301/*/0*/_COMPLETE")
    ]
    assert sorted(committed_outputs) == sorted(
        name for names in OUTPUTS.values() for name in names
    )


def test_reports_run_on_rebuild_output(spark, rebuilt, sample_wiki, tmp_path):
    pairs_df = mutual_far_pairs(spark, str(rebuilt[0] / "20240301"))
    assert_matches_reference(
        pairs_df.toArrow(), "mutual_far_pairs", parsed_wiki(sample_wiki, tmp_path)
    )


def test_searches_and_lookups_require_only_rebuild_output(
    spark, rebuilt, sample_wiki, tmp_path
):
    output_dir = str(rebuilt[0])
    wiki = parsed_wiki(sample_wiki, tmp_path)
    page_titles = [
        row["title"] for row in reference_rows("build_page_table", wiki) if row["title"]
    ]
    searches = [
        (n, title[: 2 + 3 * (n % 9)], MARCH) for n, title in enumerate(page_titles)
    ]
    write_tables(tmp_path, title_searches=searches)
    searches_dir = write_tables(tmp_path / "searches", title_searches=searches)
    search_jobs = (titles.title_lookup, titles.title_search, titles.title_autocomplete)
    for job in (*search_jobs, serving.serve_related_places):
        assert_matches_reference(
            job(spark, searches_dir, output_dir).toArrow(), job.__name__, wiki
        )
    lookup_df = serving.lookup_by_number(spark, f"{output_dir}/20240301")
    assert not any("pruned" in path for path in lookup_df.inputFiles())
    assert_matches_reference(lookup_df.toArrow(), "lookup_by_number", wiki)

    snapshot = Output(spark, output_dir) / "20240301"
    lookup_keys = [
        ("page", 1),
        ("page", 1),
        ("user", 0),
        ("user", 2**40),
        ("page", None),
        ("x", 1),
    ]
    matches_df = serving.look_up_dense_ids(
        snapshot, spark.createDataFrame(lookup_keys, "kind string, dense_id bigint")
    )
    assert sorted(row[:2] for row in matches_df.collect()) == [("page", 1), ("user", 0)]
    assert release.load_release(snapshot).count() == 43


def test_rerun_ingests_late_arriving_data_and_is_otherwise_a_noop(spark, tmp_path):
    tables = make_edge_case_tables()
    output_dir = tmp_path / "out"
    early_rows = [
        row for row in tables["history_dump"][::2] if "history27" not in row[1]
    ]
    late_rows = [row for row in tables["history_dump"] if row not in early_rows]
    for history, articles in (
        ([], []),
        (early_rows, tables["article_dump"]),
        (late_rows, []),
        ([], []),
    ):
        folder = write_tables(
            tmp_path / "in", history_dump=history, article_dump=articles
        )
        result_df = monthly_rebuild(spark, folder, str(output_dir))
    assert_same_rows(
        result_df.collect(), published_lists(parsed_wiki(folder, tmp_path))
    )
    assert len(list(output_dir.glob("20240301/lists/*/_COMPLETE"))) == 3


def test_rejects_restart_with_different_params(spark, rebuilt, sample_wiki):
    with pytest.raises(ValueError, match="far_km=500"):
        monthly_rebuild(spark, sample_wiki, str(rebuilt[0]), params=Params(far_km=100))


def test_run_resumed_after_stage_failures_matches_uninterrupted_run(
    spark, odd_wiki, tmp_path
):
    output_dir = str(tmp_path / "out")
    snapshot_dir = tmp_path / "out/20240301"
    failed_stages = ["select", "number", "compare", "publish"]
    for stage in failed_stages:
        with fail_before_marker(f"_finished/{stage}"), pytest.raises(Stopped):
            monthly_rebuild(spark, odd_wiki, output_dir)
        assert (snapshot_dir / "ranks").exists() == (stage == "publish")

    result_df = monthly_rebuild(spark, odd_wiki, output_dir)
    assert_same_rows(
        result_df.collect(), published_lists(parsed_wiki(odd_wiki, tmp_path))
    )
    for stage, outputs in OUTPUTS.items():
        version_counts = {
            len(list(snapshot_dir.glob(f"{output}/*/_COMPLETE"))) for output in outputs
        }
        assert version_counts == {2 if stage in failed_stages else 1}


def test_fails_before_publishing_when_shards_are_missing(spark, odd_wiki, tmp_path):
    with pytest.raises(FileNotFoundError, match="3 of 27"):
        monthly_rebuild(spark, odd_wiki, str(tmp_path), min_shards=27)
    assert [path.name for path in (tmp_path / "20240301").iterdir()] == ["_params"]


def test_geotagged_history_includes_only_articles_with_coordinates(
    spark, odd_wiki, tmp_path
):
    articles = reference_rows("extract_coordinates", parsed_wiki(odd_wiki, tmp_path))
    geotagged_ids = {row["id"] for row in articles} - {None}
    expected = [
        record for record in history_records(odd_wiki) if record[2] in geotagged_ids
    ]
    assert_same_rows(select_geotagged_history(spark, odd_wiki).collect(), expected)
