"""Split dump file text into page elements and parse the revisions of each page."""

import re
from collections import deque
from collections.abc import Iterable, Iterator
from xml.etree.ElementTree import Element, XMLPullParser, fromstring

# The declared schema: maps each string column to the path of its element in a page or revision.
PAGE_FIELDS = {"rpageid": "id", "rpagens": "ns", "rtitle": "title"}
REVISION_FIELDS = {"rid": "id", "rtime": "timestamp", "rtext": "text"}
CONTRIBUTOR_FIELDS = {"runm": "username", "ruid": "id", "ruip": "ip"}

PAGE_START = "<page"
AFTER_TAG_NAME = ("", *"> \t\r\n/")
FILE_START = re.compile(r"\uFEFF?\s*+(<\?xml|<mediawiki|<!|\Z)")
FILE_END = re.compile(r"</mediawiki\s*>(?:\s|<!--.*?-->)*+\Z", re.DOTALL)

# Opening and closing delimiters of the sections in which tags are literal text.
SECTION_DELIMITERS = {"<![CDATA[": "]]>", "<!--": "-->", "<?": "?>"}
SECTION_START = re.compile("|".join(map(re.escape, SECTION_DELIMITERS)))
# A section still open after this many characters is assumed to belong to a truncated page.
MAX_SECTION_CHARS = 1 << 28

# Longer pages are parsed in chunks of this size, so the full tree is never held in memory.
STEP_CHARS = 1 << 20


class SplitInsidePage(ValueError):
    """Raised when an input split appears to start or end in the middle of a page."""


def join_pages(
    fragments: Iterable[str], at_file_start: bool, at_file_end: bool
) -> Iterator[str]:
    """Reassemble page elements from text that was split at every occurrence of "<page".

    A record ends where the next page starts, so a truncated page does not consume later pages.
    """
    records = _reassemble_records(iter(fragments), at_file_end)
    if at_file_start and not FILE_START.match(header := next(records, "")):
        yield header
    for index, record in enumerate(records, at_file_start):
        if index == 0 and record[:1] not in AFTER_TAG_NAME:
            raise SplitInsidePage(PAGE_START + record[:40])
        footer_match = FILE_END.match(record, max(record.rfind("</mediawiki"), 0))
        yield PAGE_START + record[: footer_match and footer_match.start()].rstrip(
            " \t\r\n"
        )


def revisions(page_xml: str) -> Iterator[tuple]:
    """Return each revision's declared fields. A malformed record raises before any are yielded."""
    children = _parse_whole_page(page_xml) if len(page_xml) <= STEP_CHARS else None
    # A long page is parsed twice. The first pass validates it and collects the page-level fields,
    # which may come after the revisions.
    text_by_tag = {}
    for child in _parse_incrementally(page_xml) if children is None else children:
        text_by_tag.setdefault(child.tag, child.text or None)
    page_values = tuple(map(text_by_tag.get, PAGE_FIELDS.values()))
    return (
        page_values
        + _extract_fields(child, REVISION_FIELDS)
        + _extract_fields(_user(child), CONTRIBUTOR_FIELDS)
        for child in (_parse_incrementally(page_xml) if children is None else children)
        if child.tag == "revision"
    )


def _reassemble_records(fragments: Iterator[str], at_file_end: bool) -> Iterator[str]:
    """Rejoin fragments that were split anywhere other than at a page's start tag."""
    replay_queue = deque()
    record = []
    pending = []
    pending_chars = 0
    closing_delimiter = None
    while (
        fragment := replay_queue.popleft() if replay_queue else next(fragments, None)
    ) is not None or closing_delimiter:
        if fragment is None and not at_file_end:
            raise SplitInsidePage(f"no {closing_delimiter}")
        if fragment is None or pending_chars > MAX_SECTION_CHARS:
            replay_queue.extendleft(
                reversed(pending if fragment is None else [*pending, fragment])
            )
            pending = []
            pending_chars = 0
            closing_delimiter = None
            continue
        if closing_delimiter:
            pending.append(fragment)
            pending_chars += len(fragment)
        elif record and fragment[:1] in AFTER_TAG_NAME:
            yield PAGE_START.join(record)
            record = [fragment]
        else:
            record.append(fragment)
        if closing_delimiter and closing_delimiter in fragment:
            record += pending
            pending, pending_chars = [], 0
        closing_delimiter = _pending_closing_delimiter(fragment, closing_delimiter)
    if record:
        yield PAGE_START.join(record)


def _pending_closing_delimiter(text: str, closing_delimiter: str | None) -> str | None:
    """Return the closing delimiter still expected after `text`, given the one pending before it."""
    offset = 0
    while True:
        if closing_delimiter:
            if (offset := text.find(closing_delimiter, offset)) < 0:
                return closing_delimiter
            offset += len(closing_delimiter)
        if not (match := SECTION_START.search(text, offset)):
            return None
        offset = match.end()
        closing_delimiter = SECTION_DELIMITERS[match[0]]


def _parse_whole_page(page_xml: str) -> list[Element]:
    page = fromstring(page_xml)
    return _strip_namespace(page, list(page))


def _parse_incrementally(page_xml: str) -> Iterator[Element]:
    """Yield the page's children, removing each from the tree once the next one has started."""
    parser, page = XMLPullParser(["start"]), None
    for offset in range(0, len(page_xml) + STEP_CHARS, STEP_CHARS):
        if is_last := offset >= len(page_xml):
            parser.close()
        else:
            parser.feed(page_xml[offset : offset + STEP_CHARS])
        for _, element in parser.read_events():
            page = element if page is None else page
        if page is not None:
            completed_slice = slice(None if is_last else -1)
            yield from _strip_namespace(page, page[completed_slice])
            del page[completed_slice]


def _strip_namespace(page: Element, children: list[Element]) -> list[Element]:
    """Check that the root element is a page, and strip the XML namespace from its descendants.

    A page extracted by an XML tool redeclares the default namespace of its source file.
    """
    if (local_name := page.tag.rpartition("}")[2]) != "page":
        raise ValueError(f"the root element is {local_name}")
    if local_name != page.tag:
        for element in (element for child in children for element in child.iter()):
            element.tag = element.tag.rpartition("}")[2]
    return children


def _user(revision: Element) -> Element:
    contributor = revision.find("contributor")
    return Element("hidden") if contributor is None else contributor


def _extract_fields(parent: Element, fields: dict[str, str]) -> tuple[str | None, ...]:
    return tuple([parent.findtext(tag) or None for tag in fields.values()])
