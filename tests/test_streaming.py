"""Streams end in the same tables whatever the order of arrival, the batches and the stops."""

import gzip

import pytest
from pyspark.errors import StreamingQueryException

from placekin.operators import sessions
from placekin.operators.staging import stage_table
from placekin.sources.tables import BATCH_BYTES_SETTING
from placekin.streaming import edits, records
from tests.compare import assert_matches_reference, reference_rows
from tests.stops import fail_before_marker
from tests.wiki import BOT, MARCH, minutes, make_edge_case_tables, write_tables

UPSERT_STREAMS = {
    edits.stream_edit_counts: "recent_edits",
    edits.stream_page_activity: "recent_edits",
    edits.stream_edit_sessions: "recent_edits",
    records.stream_latest_coordinates: "article_texts",
    records.stream_ingest_shards: "revision_lines",
}
STREAMS = {edits.stream_prune_edits: "recent_edits", **UPSERT_STREAMS}


@pytest.mark.parametrize("job", STREAMS)
def test_three_arrivals_and_a_stop_give_the_result_of_one_batch(spark, tmp_path, job):
    tables = make_edge_case_tables()
    output = str(tmp_path / "out")
    folder = write_tables(tmp_path / "in", coords=tables["coords"])

    def deliver(part):
        write_tables(tmp_path / "in", **{STREAMS[job]: tables[STREAMS[job]][part::3]})
        return job(spark, folder, output).toArrow()

    assert_matches_reference(deliver(2), job.__name__, folder)
    with fail_before_marker(r"out/\w+/\d+-changes/_COMPLETE"):
        if job in UPSERT_STREAMS:
            with pytest.raises(StreamingQueryException):
                deliver(0)
        else:
            deliver(0)
    assert_matches_reference(deliver(1), job.__name__, folder)


def test_a_backlog_is_worked_off_in_batches(spark, settings, tmp_path):
    tables = make_edge_case_tables()
    folder = write_tables(tmp_path / "in", coords=tables["coords"])
    for part in range(4):
        write_tables(tmp_path / "in", recent_edits=tables["recent_edits"][part::4])
    with settings({BATCH_BYTES_SETTING: "1"}):
        counts = edits.stream_edit_counts(spark, folder, str(tmp_path / "out"))
    assert_matches_reference(counts.toArrow(), "stream_edit_counts", folder)
    assert len(list(tmp_path.glob("out/live_edit_counts/*/_COMPLETE"))) == 4


def test_a_late_edit_joins_two_sittings_and_leaves_others_alone(spark, tmp_path):
    folder = write_tables(tmp_path, coords=[("1", None, None, None)])

    def sittings_after(*times):
        feed = [(at, "1", "0", MARCH + minutes(at), *BOT, MARCH) for at in times]
        write_tables(tmp_path, recent_edits=feed)
        rows = (
            edits.stream_edit_sessions(spark, folder, f"{folder}/out")
            .toArrow()
            .to_pylist()
        )
        return sorted(
            ((row["started_at"] - MARCH) / minutes(1), row["edits"]) for row in rows
        )

    assert sittings_after(0, 100, 160, 191) == [(0, 1), (100, 1), (160, 1), (191, 1)]
    assert sittings_after(130) == [(0, 1), (100, 3), (191, 1)]
    assert sittings_after(95) == [(0, 1), (95, 4), (191, 1)]


def test_visits_before_the_reopened_sittings_are_filtered_in_the_scan(
    spark, settings, capsys
):
    saves = [("1", MARCH + minutes(at), *BOT) for at in (-9000, -20, 0)]
    schema = "rpageid string, saved_at timestamp, runm string, ruid string, ruip string"
    visits = stage_table(
        sessions.aggregate_visits(spark.createDataFrame(saves, schema))
    )
    latest = visits.orderBy("slot", ascending=False).limit(1)
    stale, affected = sessions.find_affected_sessions(
        latest, visits, sessions.build_sessions(visits)
    )
    assert (stale.count(), affected.count()) == (1, 2)
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        affected.explain()
    assert "GreaterThanOrEqual(slot," in capsys.readouterr().out


def test_kept_lines_are_stored_by_shard_and_rejected_ones_with_status(
    spark, odd_wiki, tmp_path
):
    records.stream_ingest_shards(spark, odd_wiki, str(tmp_path))
    lines = spark.read.parquet(str(tmp_path / "lines/rows")).collect()
    expected = {
        row["line_id"]: row for row in reference_rows("read_revision_lines", odd_wiki)
    }
    assert sorted(line.line_id for line in lines) == sorted(expected)
    for line in lines:
        assert line.status == expected[line.line_id]["status"]
        assert line.rtime == (
            expected[line.line_id]["rtime"] if line.outcome == "kept" else None
        )
    assert "[1]" in {line.json_line for line in lines if line.outcome == "rejected"}
    assert (tmp_path / "lines/rows/outcome=kept/shard=1").is_dir()


def test_gzip_shards_are_picked_up_as_they_arrive(spark, tmp_path):
    folder = write_tables(tmp_path / "in", coords=[("1", None, None, None)])
    lines = b'{"rpageid": "1", "rtime": "2020-01-01T00:00:00Z"}\nnot a record'
    for shard in (3, 12):
        (tmp_path / f"in/{shard}.json.gz").write_bytes(gzip.compress(lines))
        account = records.stream_ingest_shards(spark, folder, str(tmp_path / "out"))
    assert sorted(account.collect()) == [(3, 2, 1, 1, 0), (12, 2, 1, 1, 0)]
