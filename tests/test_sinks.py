"""Tests for versioned outputs, keyed tables and positional exports."""

import pyarrow as pa
import pytest

from placekin.sinks import keyed_table
from placekin.sinks.keyed_table import KeyedTable
from placekin.sinks.positional import write_positional
from placekin.sinks.versions import FULL_TAG, Output
from placekin.sources.positional import read_positional
from tests.compare import assert_same_rows
from tests.stops import Stopped, fail_before_marker
from tests.wiki import INF, NAN


def test_readers_see_previous_version_until_new_one_is_committed(spark, tmp_path):
    output = Output(spark, str(tmp_path / "an output"))
    with pytest.raises(FileNotFoundError):
        output.current()
    output.write_table(spark.range(1))
    with fail_before_marker("_COMPLETE"), pytest.raises(Stopped):
        output.write_table(spark.range(2))
    assert output.read_table().count() == 1
    output.write_table(spark.range(3))
    assert output.read_table().count() == 3


def test_json_lines_round_trip_edge_case_values(spark):
    rows = [
        (None, None),
        ("", NAN),
        (' "\n\u2028\x00\U00010330', -INF),
        ("null", 0.1 + 0.2),
    ]
    stored_df = Output(spark).write_lines(
        spark.createDataFrame(rows, "text string, number double")
    )
    assert_same_rows(stored_df.collect(), rows)
    assert all(name.endswith(".json.gz") for name in stored_df.inputFiles())


def test_keyed_table_applies_upserts_and_deletes_across_compaction(spark, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", 3)
    table, expected = KeyedTable(Output(spark), "key string, value int", ["key"]), {}
    assert table.read().isEmpty()
    batches = [
        {"a": 1, "b": 1, "x": None},
        {"a": None},
        {"a": 3, "c": 3},
        {"b": None},
        {"c": 5},
    ]
    for changes in batches:
        table.merge(
            spark.createDataFrame(list(changes.items()), table.schema), "value is null"
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert [version.tag for version in table.output.versions()].count(FULL_TAG) == 2
    assert dict(table.original().collect()) == {"a": 1, "b": 1}


@pytest.mark.parametrize(
    "rows, rows_per_file, files", [(0, 7, 1), (100, 7, 15), (100, 100, 1)]
)
def test_file_name_order_matches_row_order(spark, tmp_path, rows, rows_per_file, files):
    shuffled_df = (
        spark.range(rows).selectExpr("id as pos", "string(id) as text").repartition(5)
    )
    assert (
        write_positional(shuffled_df, str(tmp_path), rows_per_file=rows_per_file)
        == rows
    )
    parts = [pa.ipc.open_stream(path).read_all() for path in sorted(tmp_path.iterdir())]
    assert len(parts) == files
    assert pa.concat_tables(parts).to_pydict() == {
        "text": [str(pos) for pos in range(rows)]
    }
    reloaded_df = read_positional(spark, str(tmp_path), "text string").select(
        "pos", "text"
    )
    assert sorted(reloaded_df.collect()) == [(pos, str(pos)) for pos in range(rows)]


@pytest.mark.parametrize("positions", [[0, 0], [1], [0, 1, 4, 5], [0, 2, 3]])
def test_export_rejects_missing_and_duplicate_positions(spark, tmp_path, positions):
    df = spark.createDataFrame([(pos, 1) for pos in positions], "pos bigint, value int")
    with pytest.raises(Exception, match="positions"):
        write_positional(df, str(tmp_path), rows_per_file=2)
