"""Reference reader for the dump tables that uses a different XML parser and no Spark."""

import fnmatch
from collections.abc import Iterator
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.wiki import read_rows


def history_records(data_dir: str) -> list[tuple]:
    """Return (shard, rid, rpageid, rpagens, rtime, runm, ruid, ruip) for each revision."""
    return [
        (shard, *record[:3], *record[4:-1])
        for row in read_rows(data_dir, "history_dump")
        for shard in range(1, 28)
        if row["dump_path"].endswith(f"-20240301-stub-meta-history{shard}.xml.gz")
        for record in _revisions(row["page_xml"])
    ]


def article_records(data_dir: str) -> list[tuple]:
    """Return (rid, rpageid, rpagens, rtitle, rtime, runm, ruid, ruip, rtext) for each revision."""
    return [
        record
        for row in read_rows(data_dir, "article_dump")
        if fnmatch.fnmatchcase(
            row["dump_path"], "*/20240301/*pages-articles-multistream*xml-*bz2"
        )
        for record in _revisions(row["page_xml"])
    ]


def _revisions(xml: str | None) -> Iterator[tuple]:
    try:
        document = minidom.parseString(xml or "")
    except ExpatError:
        return
    for page in _children(document, "page"):
        page_fields = [_text(page, tag) for tag in ("id", "ns", "title")]
        for revision in _children(page, "revision"):
            user_fields = [
                _text(revision, "contributor", tag) for tag in ("username", "id", "ip")
            ]
            rid, timestamp, text = (
                _text(revision, tag) for tag in ("id", "timestamp", "text")
            )
            yield rid, *page_fields, timestamp, *user_fields, text


def _children(node, tag: str) -> list:
    return [child for child in node.childNodes if child.nodeName == tag]


def _text(node, *path: str) -> str | None:
    if not path:
        return "".join(child.data for child in node.childNodes) or None
    matches = _children(node, path[0])
    return _text(matches[0], *path[1:]) if matches else None
