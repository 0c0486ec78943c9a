"""Tests for parsing XML dumps from tables and compressed files."""

import bz2
import gzip
import tracemalloc
from datetime import date

import pytest

from placekin.plans import ingest
from placekin.sinks.parsed_dump import ParsedDump
from placekin.sinks.versions import Output
from placekin.sources import page_xml as xml_source
from placekin.sources.dumps import ARTICLES, HISTORY, read_dump
from tests.compare import assert_same_rows
from tests.plain_dumps import article_records, history_records
from tests.stops import Stopped, fail_before_marker
from tests.wiki import BOT, article_path, history_path, page_xml, write_tables


def write_dump_file(folder, path, *pages):
    text = (
        '<mediawiki xml:lang="en">\n  <siteinfo/>\n  '
        + "\n  ".join(pages)
        + "\n</mediawiki>\n"
    )
    (folder / path).parent.mkdir(parents=True, exist_ok=True)
    (folder / path).write_bytes(
        (bz2 if path.endswith("bz2") else gzip).compress(text.encode())
    )


@pytest.mark.parametrize("wiki", ["sample_wiki", "odd_wiki"])
def test_records_match_reference_parser(request, spark, wiki):
    folder = request.getfixturevalue(wiki)
    assert_same_rows(
        ingest.ingest_history_dump(spark, folder).collect(), history_records(folder)
    )
    assert_same_rows(
        ingest.ingest_article_dump(spark, folder).collect(), article_records(folder)
    )


def test_decodes_entities_once_and_reads_only_direct_children(spark, tmp_path):
    xml = """<page xmlns="urn:example"><upload><id>9</id></upload><title> A&#233; </title><ns/>
        <revision><contributor deleted="deleted"/><text a="b">&amp;nbsp;<![CDATA[<i>]]></text>
        </revision><id>07</id></page>"""
    folder = write_tables(tmp_path, article_dump=[(1, article_path(1), xml)])
    assert ingest.ingest_article_dump(spark, folder).collect() == [
        (None, "07", None, " Aé ", None, None, None, None, "&nbsp;<i>")
    ]


@pytest.mark.parametrize(
    "kind, path_of", [(HISTORY, history_path), (ARTICLES, article_path)]
)
def test_selects_compressed_files_by_month_and_quarantines_only_truncated_page(
    spark, tmp_path, kind, path_of
):
    dump_dir = tmp_path / "dump files"
    truncated_page = page_xml(2, [BOT])[:-20]
    write_dump_file(
        dump_dir,
        path_of(1),
        page_xml(1, [BOT, BOT]),
        truncated_page,
        page_xml(3, [BOT]),
    )
    write_dump_file(dump_dir, path_of(12), page_xml(4, [BOT], "<page>"))
    write_dump_file(dump_dir, path_of(1, "20240201"), page_xml(5, [BOT]))

    parsed = ingest.ingest(str(dump_dir), Output(spark), kind, date(2024, 3, 17))
    assert sorted(row.rpageid for row in parsed.records().collect()) == [
        "1",
        "1",
        "3",
        "4",
    ]
    [bad_row] = parsed.quarantine().collect()
    assert (
        bad_row.page_xml == truncated_page
        and bad_row.problem
        and bad_row.dump_path.endswith(path_of(1))
    )


@pytest.mark.parametrize(
    "kind, path_of", [(HISTORY, history_path), (ARTICLES, article_path)]
)
def test_file_and_table_sources_match_on_edge_case_xml(spark, tmp_path, kind, path_of):
    embedded_xml = f"<![CDATA[{page_xml(9, [BOT])}]]><!-- <page> <![CDATA[ -->"
    pages = [
        page_xml(1, [BOT]).replace("<page>", '<page xml:lang="en">'),
        page_xml(2, [BOT], "x").replace(">x<", f">{embedded_xml}<"),
        page_xml(3, [BOT]).replace("<page>", "<page\n><pages/><pageid>7</pageid>"),
        page_xml(4, [BOT])[:40] + "<![CDATA[ broken off",
        page_xml(5, [BOT, BOT]),
    ]
    write_dump_file(tmp_path / "files", path_of(1), "<!-- one <page> each -->", *pages)
    write_tables(
        tmp_path / "table", **{kind.table: [(0, path_of(1), page) for page in pages]}
    )
    from_files, from_table = (
        ingest.ingest(str(tmp_path / source), Output(spark), kind, date(2024, 3, 1))
        for source in ("files", "table")
    )
    records = from_files.records().collect()
    assert sorted(row.rpageid for row in records) == ["1", "2", "3", "5", "5"]
    assert_same_rows(records, from_table.records().collect())
    assert [row.page_xml for row in from_files.quarantine().collect()] == [pages[3]]


def test_bzip2_splits_ignore_page_tags_inside_cdata(spark, settings, tmp_path):
    texts = [
        "".join(f"<page>{n * 7919 % 100_003 + offset}" for n in range(9000))
        for offset in range(30)
    ]
    pages = [
        page_xml(1, [BOT], "x").replace(">x<", f"><![CDATA[{text}]]><")
        for text in texts
    ]
    write_dump_file(tmp_path, article_path(1), *pages)
    with settings({"spark.sql.files.maxPartitionBytes": "100k"}):
        records = ingest.ingest_article_dump(spark, str(tmp_path)).collect()
    assert sorted(row.rtext for row in records) == sorted(texts)


def test_streams_long_history_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(xml_source, "STEP_CHARS", 10_000)
    xml = page_xml(None, [BOT] * 20_000).replace("</page>", "<id>7</id></page>")
    tracemalloc.start()
    revision_count = sum(record[0] == "7" for record in xml_source.revisions(xml))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert revision_count == 20_000 and peak_bytes < len(xml) / 4
    with pytest.raises(SyntaxError):
        xml_source.revisions(xml[:-1])


@pytest.mark.parametrize("source", ["files", "mixed table"])
def test_output_file_count_is_bounded_by_tasks_plus_shards(
    spark, settings, tmp_path, source
):
    for shard in (1, 2, 3) if source == "files" else ():
        write_dump_file(
            tmp_path, history_path(shard), *(page_xml(n, [BOT]) for n in range(80))
        )
    for part in range(80) if source != "files" else ():
        rows = [
            (part, history_path(shard), page_xml(part, [BOT])) for shard in (1, 2, 3)
        ]
        write_tables(tmp_path, history_dump=rows)
    with settings(
        {"spark.sql.shuffle.partitions": "24", "spark.sql.files.minPartitionNum": "20"}
    ):
        assert (
            ingest.ingest_history_dump(spark, str(tmp_path), f"{tmp_path}/out").count()
            == 240
        )
    assert 3 < len(list(tmp_path.glob("out/**/*.json.gz"))) <= 24 + 3


def test_oversized_records_round_trip(spark, tmp_path):
    valid_xml = page_xml(1, [BOT], "x" * 25_000_000)
    malformed_xml = "<page>" + "y" * 25_000_000
    rows = [(1, article_path(1), valid_xml), (2, article_path(1), malformed_xml)]
    folder = write_tables(tmp_path, article_dump=rows, history_dump=[])
    output = f"{tmp_path}/out"
    assert ingest.dump_quarantine_report(
        spark, folder, output
    ).first().xml_bytes == len(malformed_xml)
    records_df = ingest.ingest_article_dump(spark, folder, output)
    assert records_df.selectExpr("length(rtext)").collect() == [(25_000_000,)]


def test_resolves_redirect_chains_to_final_target(spark, tmp_path):
    pages = [(n, f"Step {n}", f"#REDIRECT [[Step {n + 1}]]") for n in range(1, 12)]
    pages += [
        (12, "Step 12", "{{coord|1|2}}"),
        (13, "Step 12", "#REDIRECT [[Plain]]"),
        (20, "Plain", " #REDIRECT [[Step 1]]"),
        (21, "Spelled", "#redirect\n[[ _Plain_#History|label]] {{coord|1|2}}"),
        (None, "Nameless", "#REDIRECT[[Dead end]]"),
        (23, "Dead end", "#REDIRECT [[plain]]"),
        (24, "Section", "#REDIRECT [[#Top]]"),
        *((n, f"Ring {n}", f"#REDIRECT [[Ring {30 + n % 3}_]]") for n in (29, 30)),
        *((n, f"Ring {n}", f"#REDIRECT [[Ring {63 - n}]]") for n in (31, 32)),
    ]
    dump = [
        (0, article_path(1), page_xml(n, [BOT], text, title))
        for n, title, text in pages
    ]
    output = Output(spark)
    folder = write_tables(tmp_path, article_dump=dump + dump[:1])
    place_redirects = [
        (f"Step {n}", str(n), "place", "12", "Step 12", 12 - n) for n in range(1, 12)
    ]
    unresolved = [
        ("Nameless", None, "broken"),
        ("Dead end", "23", "broken"),
        ("Section", "24", "broken"),
    ]
    unresolved += [(f"Ring {n}", str(n), "loop") for n in range(29, 33)]
    assert_same_rows(
        ingest.resolve_title_redirects(spark, folder, output.path).collect(),
        [
            *place_redirects,
            ("Spelled", "21", "other", "20", "Plain", 1),
            *(x + (None,) * 3 for x in unresolved),
        ],
    )
    assert (output / "20240301/other_names").read_table().count() == len(
        place_redirects
    )


def test_restart_parses_only_uncommitted_shards(spark, odd_wiki):
    parsed = ParsedDump(Output(spark), HISTORY, "20240301")
    dump = read_dump(spark, odd_wiki, HISTORY)
    with fail_before_marker("_done/2/"), pytest.raises(Stopped):
        parsed.ingest(dump, files_per_commit=1)
    assert {row.shard for row in parsed.records().collect()} == {1, 27}

    assert parsed.ingest(dump) == ["2"]
    assert parsed.ingest(dump) == []
    assert_same_rows(parsed.records().collect(), history_records(odd_wiki))
    assert parsed.quarantine().count() == 7


def test_quarantine_report_counts_bad_records_by_file_and_reason(spark, odd_wiki):
    report = ingest.dump_quarantine_report(spark, odd_wiki).collect()
    counts_by_reason = {
        "no element found": 2,
        "unclosed token": 1,
        "junk after document element": 2,
        "the root element is other": 1,
        "undefined entity": 1,
    }
    assert {row[:2]: row.records for row in report} == {
        (path, reason): count
        for path in (history_path(2), article_path(2))
        for reason, count in counts_by_reason.items()
    }


def test_selects_latest_complete_snapshot(spark, tmp_path):
    shard_counts = {"20240101": 27, "20240201": 27, "20240301": 26}
    paths = [
        history_path(n + 1, month)
        for month, count in shard_counts.items()
        for n in range(count)
    ]
    folder = write_tables(
        tmp_path, history_dump=[(n, path, "é") for n, path in enumerate(paths)]
    )
    report = ingest.snapshot_shard_check(spark, folder).collect()
    assert {row.snapshot for row in report if row.is_chosen} == {"20240201"}
    assert [(row.snapshot, row.shard) for row in report if row.xml_bytes != 2] == [
        ("20240301", 27)
    ]
