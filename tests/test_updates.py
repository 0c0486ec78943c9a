"""Tests that incremental merges are idempotent and independent of batching and failures."""

import pytest

from placekin.plans import updates
from placekin.sinks.keyed_table import KeyedTable
from placekin.sinks.versions import Output
from tests.compare import assert_matches_reference, assert_same_rows, reference_rows
from tests.stops import Stopped, fail_before_marker
from tests.wiki import make_edge_case_tables, write_tables


@pytest.fixture
def growing_wiki(spark, tmp_path):
    """Return the edge-case wiki with a partial edit feed, and a callback that appends the rest."""
    tables = make_edge_case_tables()
    feed = tables.pop("recent_edits")
    wiki = write_tables(tmp_path, **tables, recent_edits=feed[:60])
    return wiki, lambda: write_tables(tmp_path, recent_edits=feed[40:])


@pytest.mark.parametrize("stop_at", ["merged_edits", "current_edit_counts"])
def test_edits_are_counted_exactly_once(spark, growing_wiki, stop_at):
    (wiki, append_remaining_edits), output_dir = growing_wiki, Output(spark).path
    assert_matches_reference(
        updates.merge_edit_counts(spark, wiki, output_dir).toArrow(),
        "merge_edit_counts",
        wiki,
    )
    append_remaining_edits()
    with fail_before_marker(f"{stop_at}/.*_COMPLETE"), pytest.raises(Stopped):
        updates.merge_edit_counts(spark, wiki, output_dir)
    for _ in range(2):
        merged_df = updates.merge_edit_counts(spark, wiki, output_dir)
        assert_matches_reference(merged_df.toArrow(), "merge_edit_counts", wiki)


def test_dense_ids_are_stable_across_runs(spark, growing_wiki):
    (wiki, append_remaining_edits), output_dir = growing_wiki, Output(spark).path
    initial_rows = updates.extend_dense_ids(spark, wiki, output_dir).collect()
    append_remaining_edits()
    extended_rows = updates.extend_dense_ids(spark, wiki, output_dir).collect()
    assert set(initial_rows) < set(extended_rows)
    assert_same_rows(
        updates.extend_dense_ids(spark, wiki, output_dir).collect(), extended_rows
    )
    for kind in updates.DICTIONARY_COLUMNS:
        dense_ids = sorted(row.dense_id for row in extended_rows if row.kind == kind)
        assert dense_ids == list(range(1, len(dense_ids) + 1))


def test_refresh_persists_neighbors_and_rerun_writes_no_rows(spark, odd_wiki):
    output = Output(spark)
    schema = "page int, rank int, neighbor int, score double"
    table = KeyedTable(output / "similar_pages", schema, ["page", "rank"])
    for _ in range(2):
        refreshed_df = updates.refresh_similar_pages(spark, odd_wiki, output.path)
        assert_matches_reference(
            refreshed_df.toArrow(), "refresh_similar_pages", odd_wiki
        )
        assert_same_rows(
            table.read().collect(), refreshed_df.drop("previous_rank").collect()
        )
    assert table.output.read_table().isEmpty()


def test_empty_feed_leaves_neighbors_unchanged(spark, tmp_path):
    wiki = write_tables(tmp_path, **make_edge_case_tables() | {"recent_edits": []})
    expected = [
        (*row.values(), row["rank"]) for row in reference_rows("similar_pages", wiki)
    ]
    assert_same_rows(updates.refresh_similar_pages(spark, wiki).collect(), expected)


def test_coordinate_upsert_is_idempotent(spark, odd_wiki):
    output_dir = Output(spark).path
    with fail_before_marker("changes/_COMPLETE"), pytest.raises(Stopped):
        updates.upsert_coordinates(spark, odd_wiki, output_dir)
    first_df = updates.upsert_coordinates(spark, odd_wiki, output_dir)
    assert_matches_reference(first_df.toArrow(), "upsert_coordinates", odd_wiki)
    second_df = updates.upsert_coordinates(spark, odd_wiki, output_dir)
    assert_same_rows(
        second_df.drop("outcome").collect(), first_df.drop("outcome").collect()
    )


def test_recomputes_only_pages_sharing_a_user_with_changed_cells(spark):
    schema = "user_key string, page int, weight double, unit double"
    unchanged = [
        ("a", 1, 0.5, 0.5),
        ("b", 3, 0.5, 0.5),
        ("b", 4, 0.5, 0.5),
        ("c", 5, 0.5, 0.5),
    ]
    old_df = spark.createDataFrame(
        [*unchanged, ("a", 2, 0.5, 0.5), ("c", 6, 0.5, 0.5)], schema
    )
    new_df = spark.createDataFrame([*unchanged, ("a", 2, 0.5, 0.4)], schema)
    assert {
        row.page for row in updates.find_affected_pages(old_df, new_df).collect()
    } == {1, 2, 5, 6}
    assert updates.find_affected_pages(old_df, old_df).isEmpty()
