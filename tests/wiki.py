"""Small wiki test datasets. All names, IP addresses and texts, valid or not, are synthetic."""

import json
import random
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placekin.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
MARCH = datetime(2024, 3, 9, 22, tzinfo=UTC)

USERS = [
    (None, None, None),
    ("", None, ""),
    ("a/", "1", None),
    ("a", "/1", None),
    ("Zoë", "0", ""),
    ("zoë ", None, None),
    ("\uffee", "8", None),
    ("\U00010330", "8", None),
    *((None, None, f"192.0.2.{n}") for n in range(12)),
    *((f"User{n}", str(100 + n), None) for n in range(25)),
]
BOT = ("TidyBot", "1", None)

TITLES = [
    None,
    "",
    "!?",
    " Lake  View ",
    "Lake View",
    "Lake View",
    "View Lake lake LAKE",
    "Saint-Étienne",
    "saint_étienne",
    "São Paulo\u00a0Sul",
    "İzmir \U00010330\U00010331ia",
    "Llanfairpwllgwyngyll",
    "Lakeside OR Lakesidepark 100%",
    "e\u0301cole\nnord–sud",
]
SEARCH_QUERIES = [
    "lake",
    "LAKE la",
    "view lake",
    "lake lake",
    "lakesidep",
    "É",
    "\U00010330",
    "*",
]
SEARCH_QUERIES += ["llanfairpwllgwyn", "llanfairpwllgwx"]
COORDINATES = [
    (None, None),
    (10.0, None),
    (NAN, 3.0),
    (INF, 3.0),
    (4.0, -INF),
    (90.0, 0.0),
    (-95.0, 170.0),
    (0.0, 0.0),
    (-0.0, -0.0),
    (-1e-30, -1e-30),
    (12.0, 179.9),
    (12.0, -179.9),
    (12.0, 540.2),
    *[(48.5, 2.25)] * 25,
]
MARKUP = [
    None,
    "",
    "#REDIRECT [[Elsewhere]]",
    "<!-- {{coord|1|1}} --> {{ Coord\n|12|30|N|7|15|W|type:city|display=title}}",
    "{{coord|91|0}} {{coord|1|60|N|2|E}} {{coord|-5.5|170}}",
    "{{Infobox|coordinates={{coord|0|S|0|W}}}} & <b>",
    "{{coord|1|2|name={{lang|x}}}}",
]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Append one Parquet file to each given table under `folder` and return the folder path."""
    for table_name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        table_dir = folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def minutes(count: int) -> timedelta:
    return timedelta(minutes=count)


def history_path(shard, snapshot="20240301") -> str:
    return f"testwiki/{snapshot}/testwiki-{snapshot}-stub-meta-history{shard}.xml.gz"


def article_path(part, snapshot="20240301") -> str:
    return f"testwiki/{snapshot}/testwiki-{snapshot}-pages-articles-multistream{part}.xml-p1p9.bz2"


def page_xml(page_id, users, text=None, title="A & B", namespace="0") -> str:
    """Build a `<page>` XML element with one revision per user."""

    def build_element(tag, value):
        return "" if value is None else f"<{tag}>{escape(str(value))}</{tag}>"

    revisions = (
        f"<revision><id>{rev_id}</id><timestamp>2020-01-01T00:00:00Z</timestamp><contributor>"
        + "".join(map(build_element, ("username", "id", "ip"), user))
        + f"</contributor>{build_element('text', text)}</revision>"
        for rev_id, user in enumerate(users)
    )
    header = (
        build_element("title", title)
        + build_element("ns", namespace)
        + build_element("id", page_id)
    )
    return f"<page>{header}{''.join(revisions)}</page>"


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all tables with nulls, duplicates, ties, a bot, page skew and co-located pages."""
    rng = random.Random(seed)
    page_ids = ["", "07", " 7", "\uffee", "\U00010330", *map(str, range(1, 106))]
    points = COORDINATES + [(rng.gauss(45, 4), rng.gauss(10, 9)) for _ in page_ids]
    coords = [
        (page_id, rng.choice(TITLES), *point)
        for page_id, point in zip(page_ids[:100], points)
    ]
    coords += [
        (page_id, rng.choice(TITLES), *rng.choice(points))
        for page_id in page_ids[40:100:4]
    ]
    coords += coords[:5] + [("unedited", "Lake", 1.0, 1.0)]

    def sample_edit():
        page_id = rng.choice(["1", rng.choice([None, *page_ids]), rng.choice(page_ids)])
        user = rng.choice([BOT, rng.choice(USERS), rng.choice(USERS)])
        return page_id, rng.choice(["0", "0", "1", " 0", None]), user

    timestamps = [
        None,
        "",
        "yesterday",
        "2019-07-04T16:20:05Z",
        "2021-01-01T00:00:00Z",
        "2024-02-01",
    ]
    revisions = []
    for rev_id in range(800):
        page_id, namespace, user = sample_edit()
        if page_id not in page_ids[90:96] and user not in USERS[-3:]:
            revisions.append(
                (
                    rev_id,
                    page_id,
                    namespace,
                    rng.choice(timestamps),
                    *user,
                    1 + rev_id % 3,
                )
            )

    recent_edits = []
    for rev_id in range(780, 1000):
        page_id, namespace, user = sample_edit()
        saved_at = MARCH + timedelta(
            minutes=15 * rng.randrange(90), microseconds=rng.randrange(2)
        )
        for _ in range(rng.randint(1, 3)):
            event_time = saved_at if rng.random() < 0.9 else None
            received_at = saved_at + timedelta(days=rng.randrange(3))
            recent_edits.append(
                (rev_id, page_id, namespace, event_time, *user, received_at)
            )

    edits = [
        (n, *sample_edit()[:2], rng.choice(TITLES), MARCH, rng.choice(MARKUP))
        for n in range(200)
    ]
    return {
        "revisions": revisions + revisions[::9],
        "coords": coords,
        "recent_edits": rng.sample(recent_edits, len(recent_edits)),
        "article_texts": rng.sample(edits, len(edits)) + edits[::5],
        "place_articles": [(*edit[:4], edit[5]) for edit in edits],
        "title_searches": [
            (n, query, MARCH) for n, query in enumerate((TITLES + SEARCH_QUERIES) * 2)
        ],
        "revision_lines": _make_revision_lines(revisions[:60]),
        **_make_dump_tables(rng),
    }


def _make_revision_lines(revisions: list[tuple]) -> list[tuple]:
    field_names = ("rpageid", "rpagens", "rtime", "runm", "ruid", "ruip")
    lines = [json.dumps(dict(zip(field_names, row[1:]))) for row in revisions]
    lines += [
        None,
        "",
        "{}",
        "[1]",
        '{"rpageid": 1}',
        '{"x": [1], "x": {}}',
        "{",
        "{} {}",
    ]
    return [(n, 1 + n % 2, line) for n, line in enumerate(lines + lines[:5])]


def _make_dump_tables(rng: random.Random) -> dict[str, list[tuple]]:
    history, articles = [], []
    for page_id in [None, 3, *range(40)]:
        coord_template = (
            f"{{{{coord|{rng.uniform(30, 50):.3f}|{rng.uniform(0, 20):.3f}}}}}"
        )
        text = rng.choice([coord_template, coord_template, rng.choice(MARKUP)])
        editors = rng.choices([BOT, *USERS[:15]], k=rng.randrange(8))
        history.append(
            (history_path(rng.choice([1, 2, 27])), page_xml(page_id, editors))
        )
        article_xml = page_xml(page_id, [BOT], text, rng.choice(TITLES))
        articles.append((article_path(rng.randint(1, 2)), article_xml))
    valid_xml = page_xml(1, [BOT], "{{coord|1|2}}")
    invalid_xmls = [
        None,
        "",
        valid_xml[:-9],
        valid_xml * 2,
        valid_xml + "x",
        "<other/>",
        "<page>&nbsp;</page>",
    ]
    history += [(history_path(2), xml) for xml in invalid_xmls]
    articles += [(article_path(2), xml) for xml in invalid_xmls]
    history += [
        (history_path(*args), valid_xml)
        for args in [[""], [28], ["07"], [1, "20240201"]]
    ]
    articles += [
        (article_path(1, "20240201"), valid_xml),
        (article_path(1) + ".tmp", valid_xml),
    ]
    return {
        "history_dump": [(n, *record) for n, record in enumerate(history)],
        "article_dump": [(n, *record) for n, record in enumerate(articles)],
    }
