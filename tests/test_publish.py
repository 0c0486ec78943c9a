"""Tests for stored tables and published exports, read as a non-Spark client would read them."""

import gzip
import json
from functools import partial
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from placekin.functions import codes
from placekin.operators.title_search import indexed_titles, match_phrases, match_words
from placekin.params import Params
from placekin.plans import densify, encoding, publish, release, titles
from placekin.sinks import positional
from placekin.sinks.positional import write_positional
from placekin.sinks.versions import Output
from placekin.sources.tables import read_table
from tests.compare import assert_matches_reference, reference_rows
from tests.stops import Stopped, fail_before_marker
from tests.wiki import read_rows


def read_stored_table(folder):
    return pa.concat_tables(
        map(pq.read_table, sorted(max(folder.iterdir()).glob("*.parquet")))
    )


def read_export(folder):
    files = sorted(folder.glob("*.arrow"))
    return pa.concat_tables(pa.ipc.open_stream(path).read_all() for path in files)


def test_densify_writes_dictionaries_and_gzipped_json_lines(spark, odd_wiki, tmp_path):
    densify.densify_history(spark, odd_wiki, str(tmp_path))
    assert_matches_reference(
        read_stored_table(tmp_path / "page_dictionary"), "dense_page_ids", odd_wiki
    )
    assert_matches_reference(
        read_stored_table(tmp_path / "user_dictionary"), "dense_user_ids", odd_wiki
    )
    files = tmp_path.glob("dense_articles/*/*.json.gz")
    lines = [
        line
        for path in files
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]
    ids = [row["id"] for row in read_rows(odd_wiki, "coords")]
    assert sorted(json.loads(line)["id"] for line in lines) == sorted(ids)


def test_page_table_is_sorted_by_page_and_reports_dropped_records(
    spark, odd_wiki, tmp_path
):
    densify.build_page_table(spark, odd_wiki, str(tmp_path))
    pages = read_stored_table(tmp_path / "pages")["page"].to_pylist()
    assert pages == list(range(1, len(pages) + 1))
    ids = [row["id"] for row in read_rows(odd_wiki, "coords")]
    assert read_stored_table(tmp_path / "pages_dropped").to_pydict() == {
        "articles_without_revisions": [len(set(ids)) - len(pages)],
        "repeated_records": [len(ids) - len(set(ids))],
    }


def test_title_index_is_replaced_on_rerun_and_sorted_by_token(
    spark, sample_wiki, odd_wiki, tmp_path
):
    for wiki in (sample_wiki, odd_wiki):
        titles.build_title_index(spark, wiki, str(tmp_path))
    index = read_stored_table(tmp_path / "title_index")
    assert_matches_reference(index, "build_title_index", odd_wiki)
    assert index["token"].to_pylist() == sorted(index["token"].to_pylist())


def test_searches_require_only_stored_index(spark, odd_wiki):
    index_df = titles.build_title_index(spark, odd_wiki)
    searches_df = read_table(spark, odd_wiki, "title_searches")
    titles_df = indexed_titles(index_df, searches_df)
    assert_matches_reference(
        match_words(titles_df, searches_df).toArrow(), "title_search", odd_wiki
    )
    assert_matches_reference(
        match_phrases(titles_df, searches_df).toArrow(), "title_phrase_search", odd_wiki
    )


def test_each_rank_export_loads_independently(spark, odd_wiki, tmp_path):
    publish.publish_rank_files(spark, odd_wiki, str(tmp_path))
    outputs = {path.name: read_export(path) for path in tmp_path.glob("ranks/*/tops*")}
    assert len(outputs) == 40
    assert all(
        table.column_names == [name.split(".")[1]] for name, table in outputs.items()
    )
    expected = sorted(
        reference_rows("publish_packed_far_tops", odd_wiki), key=lambda row: row["pos"]
    )
    assert outputs["topsFarPacked.ps2"]["ps2"].to_pylist() == [
        row["ps2"] for row in expected
    ]


@pytest.mark.parametrize("job", [encoding.log_codes, publish.publish_packed_tops])
def test_job_fails_when_page_ids_overflow_packed_cell(
    spark, odd_wiki, monkeypatch, job
):
    monkeypatch.setattr(codes, "MAX_PACKED_PAGE", 50)
    with pytest.raises(OverflowError):
        job(spark, odd_wiki)


@pytest.mark.parametrize(
    "cells, complaint",
    [
        ([0, 513], "one row more"),
        ([0, 513, 769], "outside"),
        ([257, 513, 257], "row 0"),
    ],
)
def test_rejects_inconsistent_exports(spark, cells, complaint):
    output = Output(spark)
    pages_df = spark.range(1, 3).selectExpr("id page", "'A' title", "0F lat", "0F lng")
    publish.export_pages(pages_df, output)
    packed_df = spark.createDataFrame(list(enumerate(cells)), "pos bigint, ps1 int")
    for name in publish.PACKED_TABLES.values():
        (output / f"{name}.noindex").publish(partial(write_positional, packed_df))
    with pytest.raises(publish.InconsistentExportError, match=complaint):
        publish.decode_exports(output, Params(neighbors=1))


def load_through_manifest(folder):
    exports = json.loads((folder / "manifest.json").read_text())["exports"]
    return {
        export["name"]: pa.concat_tables(
            pa.ipc.open_stream(folder / file["path"]).read_all()
            for file in export["files"]
        )
        for export in exports
    }


def test_release_loads_from_manifest_and_is_replaced_atomically(
    spark, odd_wiki, empty_wiki, tmp_path
):
    empty_summary = release.publish_export_manifest(
        spark, empty_wiki, str(tmp_path)
    ).collect()
    assert {
        (row.first_page + row.row_count, row.checksum) for row in empty_summary
    } == {(1, 0)}
    with fail_before_marker("ranks/.*_COMPLETE"), pytest.raises(Stopped):
        release.publish_export_manifest(spark, odd_wiki, str(tmp_path))
    assert len(load_through_manifest(tmp_path)["pages.noindex"]) == 0

    summary = release.publish_export_manifest(spark, odd_wiki, str(tmp_path)).collect()
    exports = load_through_manifest(tmp_path)
    expected = sorted(
        reference_rows("publish_packed_far_tops", odd_wiki),
        key=lambda row: row.pop("pos"),
    )
    assert exports["topsFarPacked20.noindex"].to_pylist() == expected
    assert len(summary) == len(empty_summary) == len(exports) == 43
    for name, first_page, row_count, columns, checksum, _ in summary:
        values = [
            len((row["title"] or "").encode()) if first_page else sum(row.values())
            for row in exports[name].to_pylist()
        ]
        assert (first_page + row_count, columns) == (
            len(expected),
            ",".join(exports[name].column_names),
        )
        assert (
            checksum
            == sum(pos * value for pos, value in enumerate(values, 1)) % 1_000_000_007
        )


@pytest.mark.parametrize(
    "files, complaint",
    [
        ([(0, 0, 2), (2, 3, 1)], "gap or overlap"),
        ([(0, 0, 3), (2, 3, 1)], "gap or overlap"),
        ([(0, 0, 2), (9, 2, 2)], "missing"),
    ],
)
def test_rejects_release_inconsistent_with_manifest(spark, tmp_path, files, complaint):
    write_positional(
        spark.range(4).selectExpr("id pos", "1 ps1"), str(tmp_path), rows_per_file=2
    )
    file_entries = [
        {
            "path": positional.file_name(file_id),
            "first_position": first_pos,
            "row_count": row_count,
        }
        for file_id, first_pos, row_count in files
    ]
    export = {"name": "ps1", "first_page": 0, "row_count": 4, "files": file_entries}
    (tmp_path / "manifest.json").write_text(json.dumps({"exports": [export]}))
    with pytest.raises(
        (publish.InconsistentExportError, PythonException), match=complaint
    ):
        release.load_release(Output(spark, str(tmp_path))).collect()


def test_rejects_executor_local_export_path_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs://store/shared"
    )
    positional.require_shared_storage(
        SimpleNamespace(sparkContext=context), "hdfs://store/map"
    )
    with pytest.raises(ValueError, match="each executor"):
        positional.require_shared_storage(
            SimpleNamespace(sparkContext=context), "file:/map"
        )
