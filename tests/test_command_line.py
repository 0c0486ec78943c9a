"""Tests for the `python -m placekin` CLI."""

import pyarrow.parquet as pq
import pytest

from placekin import __main__ as command_line
from placekin.jobs import JOBS


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    return command_line.main


def test_options_are_passed_to_job(main, odd_wiki, tmp_path):
    options = [
        "--min-kms",
        "0",
        "70",
        "--neighbors",
        "1",
        "--save",
        str(tmp_path / "sweep"),
    ]
    main(["far_distance_sweep", odd_wiki, *options])
    saved = pq.read_table(tmp_path / "sweep").to_pydict()
    assert (
        sorted(saved["min_km"]) == [0, 70]
        and saved["list_rows"] == saved["listed_pages"]
    )


def test_day_option_selects_snapshot(main, odd_wiki, tmp_path, capsys):
    main(
        [
            "ingest_history_dump",
            odd_wiki,
            "--output",
            str(tmp_path),
            "--day",
            "2024-02-29",
        ]
    )
    assert "TidyBot" in capsys.readouterr().out
    assert [path.name for path in tmp_path.iterdir()] == ["20240201"]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
