"""Tests for JSON Lines validation using synthetic lines, most deliberately invalid."""

import gzip
import json
import random

from placekin.functions.strict_json import parse_members
from placekin.plans.ingest import read_revision_lines
from placekin.sinks.versions import Output
from placekin.sources import json_lines
from placekin.sources.json_lines import classify, field_statistics
from placekin.sources.tables import SCHEMAS

TIME = "2020-02-29T23:59:59Z"
FIELDS = f'"rpageid": "7", "rtime": "{TIME}"'
VALID_LINE = f"{{{FIELDS}}}"


def with_member(text):
    return f"{{{FIELDS}, {text}}}"


def with_time(timestamp):
    return with_member(f'"rtime": "{timestamp}"')


# JSON members exceeding Spark's parser limits on number, name and string length and nesting depth.
OVERSIZED_MEMBERS = [
    '"x": ' + "9" * 5000,
    f'"{"n" * 60_000}": true',
    '"x": ' + "[" * 50_000 + "]" * 50_000,
    f'"x": "{"s" * 21_000_000}"',
]

LINES = {
    "ok": [
        f" \t{VALID_LINE}\r",
        with_member('"runm": null, "RUID": 1, "x": {"ruip": 2}'),
        with_member('"ruid": 1, "ruid": "1"'),
        with_member('"x": 1e999, "y": -0.0, "z": 1' + "0" * 60),
        with_member('"x": "' + "long " * 100_000 + '"'),
        *map(with_member, OVERSIZED_MEMBERS),
        VALID_LINE.replace("rpageid", r"\u0072pageid"),
        with_time("1582-10-10T00:00:00Z"),
    ],
    "malformed": [
        *[None, "", " ", "null", "7", '"text"', f"[{VALID_LINE}]", "WARN retrying"],
        *[
            VALID_LINE[:-1],
            VALID_LINE * 2,
            f"{VALID_LINE},{VALID_LINE}",
            VALID_LINE + "]",
            VALID_LINE + " x",
            "\ufeff" + VALID_LINE,
        ],
        VALID_LINE.replace('"', "'"),
        with_member(OVERSIZED_MEMBERS[2][:-1]),
        *map(
            with_member, ["", '"x": NaN', '"x": 01', '"x": "\t"', r'"x": "\q"', "x: 1"]
        ),
    ],
    "bad_type": [
        with_member(f'"rpagens": {value}') for value in ("0", "true", "[]", "{}")
    ]
    + [with_member(OVERSIZED_MEMBERS[0].replace("x", "ruid"))],
    "no_page": ["{}", with_member('"rpageid": ""'), with_member('"rpageid": null')],
    "bad_time": [
        with_member('"rtime": null'),
        with_time("2019-02-29T00:00:00Z"),
        with_time("2019-01-01T24:00:00Z"),
        with_time("2019-01-01T23:59:60Z"),
        with_time("2019-01-01 00:00:00"),
        with_time(r"2019-01-01T00:00:00Z\n"),
    ],
}


def as_lines(spark, texts):
    rows = [(line_id, 1, text) for line_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMAS["revision_lines"])


def test_classify_assigns_first_matching_status(spark):
    expected = {line: status for status, lines in LINES.items() for line in lines}
    rows = classify(as_lines(spark, expected)).collect()
    assert {row.json_line: row.status for row in rows} == expected
    assert all(row.rpageid == ("7" if row.status == "ok" else None) for row in rows)


def plainly_judged(line):
    try:
        record = json.loads(line)
    except ValueError:
        return "malformed", None
    if not all(isinstance(record.get(name), str | None) for name in json_lines.FIELDS):
        return "bad_type", None
    if not record["rpageid"]:
        return "no_page", None
    return ("ok", record.get("runm")) if record["rtime"] == TIME else ("bad_time", None)


def test_classify_matches_stdlib_json_on_random_lines(spark):
    rng = random.Random(5)
    names = ["rpageid", "rtime", "runm", "ruip", "xrunm", "", "é"]
    values = [
        '"7"',
        '""',
        "null",
        "7",
        '"runm"',
        '"a,:{}é"',
        r'"\""',
        '{"runm":"x"}',
        '"\t"',
        '"',
    ]
    lines = []
    for _ in range(2000):
        extra_members = [
            f',"{rng.choice(names)}":{rng.choice(values)}'
            for _ in range(rng.randrange(4))
        ]
        lines.append(
            "{" + FIELDS + "".join(extra_members) + rng.choice(["}"] * 9 + ["}}"])
        )
    rows = sorted(classify(as_lines(spark, lines)).collect())
    assert [(row.status, row.runm) for row in rows] == list(map(plainly_judged, lines))
    assert {row.status for row in rows} == set(LINES)


def test_decodes_escapes_and_preserves_whitespace(spark):
    line = with_member(r'"runm": " \"A\\\u00e9\ud800\udf30 ", "ruid": "null"')
    row = classify(as_lines(spark, [line])).first()
    assert (row.runm, row.ruid, row.ruip) == (' "A\\é\U00010330 ', "null", None)


def test_field_statistics_use_last_value_for_duplicate_keys(spark):
    lines = [
        '{"a": 1, "a": "1", "A": null}',
        '{"a": [1], "": 1.5}',
        '{"a": true}',
        "{}",
    ]
    lines += ["[]", None]
    assert sorted(map(tuple, field_statistics(as_lines(spark, lines)).collect())) == [
        ("", 1, 0, 3, "number"),
        ("A", 1, 1, 3, ""),
        ("a", 3, 0, 1, "array,boolean,string"),
    ]


def test_field_statistics_include_oversized_lines(spark):
    lines = [
        f"{{{OVERSIZED_MEMBERS[0]}}}",
        f'{{"y": null, {OVERSIZED_MEMBERS[2]}}}',
        '{"x": "1"}',
    ]
    assert sorted(map(tuple, field_statistics(as_lines(spark, lines)).collect())) == [
        ("x", 3, 0, 0, "array,number,string"),
        ("y", 1, 1, 2, ""),
    ]


def test_parse_members_matches_stdlib_json_on_fuzzed_input():
    rng, accepted_count = random.Random(6), 0
    for _ in range(20_000):
        tokens = r'{ "a" : [ 1.5e3 , { "b" : null } , [ ] ] , "\u00e9" : "x" , "a" : { } }'.split()
        start = rng.randrange(1, len(tokens) + 1)
        tokens[start : start + rng.randrange(3)] = rng.choices(
            tokens, k=rng.randrange(3)
        )
        try:
            expected_keys = list(json.loads(" ".join(tokens)))
        except ValueError:
            expected_keys = None
        members = parse_members(" ".join(tokens), ())
        assert (members and list(members)) == expected_keys
        accepted_count += bool(expected_keys)
    assert 1000 < accepted_count < 10_000


def test_reads_all_gzip_shards_and_quarantines_invalid_lines(spark, tmp_path):
    for name, text in {
        "3.json.gz": f"{VALID_LINE}\noops\n",
        "pruned-12.json.gz": VALID_LINE,
    }.items():
        (tmp_path / name).write_bytes(gzip.compress(text.encode()))
    result_df = read_revision_lines(spark, str(tmp_path), str(tmp_path / "out"))
    assert result_df.select("line_id").distinct().count() == 3
    stored_df = Output(spark, str(tmp_path / "out/revision_lines")).read_table()
    assert set(
        stored_df.select("outcome", "shard", "status", "rpageid", "json_line").collect()
    ) == {
        ("good", 3, "ok", "7", None),
        ("good", 12, "ok", "7", None),
        ("quarantine", 3, "malformed", None, "oops"),
    }
