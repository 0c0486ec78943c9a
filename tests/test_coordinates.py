"""Tests for extracting coordinates from synthetic wiki markup, some deliberately malformed."""

import pytest

from placekin.operators.coordinates import coordinate_records
from placekin.operators.infobox import own_coordinates
from placekin.plans.ingest import extract_infobox_coordinates, locate_place_articles
from tests.wiki import MARCH, write_tables

TEMPLATES = {
    "{{coord|12.5|-7.25}}": (12.5, -7.25),
    "{{COORD|12|30|N|7|15|W|type:city|display=title}}": (12.5, -7.25),
    "{{coord|1|30|36|S|2|E}}": (-1.51, 2),
    "{{\tcoord \n| format=dms | 14 | 03 | | N | 77 | 30 |\x0b| W\r\n}}": (14.05, -77.5),
    "{{coord|90|-180}}": (90, -180),
    "{{{coord|1|2}}}": (1, 2),
    "{{Infobox|at={{coord|3|4}}}} {{coord|5|6}}": (3, 4),
    "{{coord|91|0}} {{coord|1|60|N|1|E}} {{coord|5|6}} {{coord|7|8}}": (5, 6),
    "<!-- {{coord|1|1}} --> {{co<!-- x -->ord|2<!--\n-->0|3}}": (20, 3),
    "<!-- left open {{coord|1|1}}": (1, 1),
    "<!--> {{coord|1|1}} --> {{coord|2|2}}": (2, 2),
    "{{coord|90|0|1|N|0|E}}": None,
    "{{coord|1|n|2|e}}": None,
    "{{coord|-1|N|2|E}}": None,
    "{{coord|1|2|3|4|N|2|E}}": None,
    "{{coord|2|E|1|N}}": None,
    "{{coord|1|2|3}}": None,
    "{{coord|1 2|3}}": None,
    "{{coord|+1|2}} {{coord|1.|2}} {{coord|.5|2}} {{coord|1e1|2}}": None,
    "{{coord|\u0661|2}} {{coord|\u00a01|2}}": None,
    "{{coord missing|1|2}} {{coords|1|2}} {{coord}} {{coord|1|2}": None,
    "{{coord|1|2|name={{x}}}}": None,
    None: None,
}

ARTICLES = {
    "{{coord|1|1}} {{coord|2|2|display=inline,title}}": (2, 2, "title", 1),
    "Near {{coord|1|1}}.\n{{Infobox\n| coordinates = {{Coord|2|N|3|W}}\n}}": (
        2,
        -3,
        "infobox",
        1,
    ),
    "{{Infobox\n| latitude = -4.5\n| longitude = 6\n}}": (-4.5, 6, "fields", 0),
    "{{Infobox|latd=4|latm=30|latNS=S|longd=6|longm=15|longEW=W}}": (
        -4.5,
        -6.25,
        "fields",
        0,
    ),
    "* {{coord|1|1|display=title}}\nIt lies at {{coord|2|2}}.": (2, 2, "inline", 1),
    "{{coord|1|1|name=Another}} {{coord|2|2}}": (2, 2, "inline", 1),
    "{{coord|{{nowrap|5}}|6|notes={{cite|x}}}}": (5, 6, "inline", 0),
    "<ref>{{coord|1|1}}</ref> {{coord|2,5|n|3|e}}": (2.5, 3, "repaired", 0),
    "{{coord|1,5|1|display=title}} {{coord|2|2}}": (2, 2, "inline", 1),
    "{{Infobox\n| coordinates = {{coord|1|1 {{coord|2|2}}\n}}": (2, 2, "inline", 0),
    "{{Infobox|latitude = 33.9 S|longitude = 70.6 W}}": (-33.9, -70.6, "fields", 0),
    "{{Infobox|latitude=4°5′|longitude=-7°1′}}": (4 + 5 / 60, -7 - 1 / 60, "fields", 0),
    "{{Infobox|latitude=33°45′S|longitude=18° 30′ 36″ E}}": (
        -33.75,
        18.51,
        "fields",
        0,
    ),
    "{{ INFOBOX_lake|Latd=|latd=4 <!-- 5 -->|lats=36|longd=6}}": (4.01, 6, "fields", 0),
    "{{Infobox|latitude=-4 S|longitude=6|lat_deg=5|lon_deg=7}}": (5, 7, "fields", 0),
    "{{Infobox|in=[[A|lat=1]]|module={{Infobox|lat=4|long=6}}}}": (4, 6, "fields", 0),
    "{{Infobox\n|latitude=4\n|longitude=6\nNever closed.": (4, 6, "fields", 0),
    "{{Location map~|X|lat=1|long=1}} {{coord|2|2}}": (2, 2, "inline", 0),
    "{{efn|{{coord|1|1}}}} {{small|{{coord|2|2}}}}": (2, 2, "inline", 1),
    "{{coord|4°30′|N|7°|E}}": (4.5, 7, "repaired", 0),
    "{{Infobox|latitude=4|longitude=6|globe=moon}} {{coord|4|6}}": None,
    "{{Infobox|latitude=4}} {{Infobox|longitude=6}}": None,
    "{{Infobox|latitude=4 E|longitude=6 N}}": None,
    "{{Infobox|capital_coordinates={{coord|1|1}}|capital_latd=1|capital_longd=1}}": None,
    "* {{coord|1|1}}\n* {{coord|2|2}}": None,
    "{{coord|1|1|globe:mars}}": None,
    "{{Infobox\n| latitude = 4\n| longitude =\n}}": None,
    "{{coord missing|Somewhere}}": None,
    None: None,
}


def make_article_revisions(spark, texts, namespace="0"):
    rows = [(rid, str(rid), namespace, "Title", text) for rid, text in enumerate(texts)]
    schema = "rid bigint, rpageid string, rpagens string, rtitle string, rtext string"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize(
    "extract, cases", [(coordinate_records, TEMPLATES), (own_coordinates, ARTICLES)]
)
def test_extracts_coordinates_from_markup(spark, extract, cases):
    actual = {
        row.rid: tuple(row)[3:]
        for row in extract(make_article_revisions(spark, cases)).collect()
    }
    for rid, (text, expected) in enumerate(cases.items()):
        assert actual.get(rid) == (expected and pytest.approx(expected)), text


@pytest.mark.parametrize("extract", [coordinate_records, own_coordinates])
def test_extracts_coordinates_from_long_pathological_markup(spark, extract):
    fillers = ["word ", "<!-- ", "{{coord|", "{", "| ", "<ref>", "{{coord|99|0}}", "\n"]
    texts = [filler * 60_000 + "\n{{coord|1|2}}" for filler in fillers]
    texts.append("{{coord|1|2" + "|a=b| " * 60_000 + "}}")
    assert [
        (row.lat, row.lng)
        for row in extract(make_article_revisions(spark, texts)).collect()
    ] == [(1, 2)] * 9


@pytest.mark.parametrize("namespace", ["1", "00", " 0", None])
def test_ignores_non_article_namespaces(spark, namespace):
    assert coordinate_records(
        make_article_revisions(spark, ["{{coord|1|2}}"], namespace)
    ).isEmpty()


@pytest.mark.parametrize("job", [extract_infobox_coordinates, locate_place_articles])
def test_jobs_report_coordinate_source_per_article(spark, tmp_path, job):
    rows = [(rid, str(rid), "0", "Title", text) for rid, text in enumerate(ARTICLES)]
    dated_rows = [(*row[:4], MARCH, row[4]) for row in rows]
    actual = job(
        spark, write_tables(tmp_path, place_articles=rows, article_texts=dated_rows)
    ).collect()
    expected = {
        str(rid): place[2] for rid, place in enumerate(ARTICLES.values()) if place
    }
    assert {row.id: row.source for row in actual} == expected
