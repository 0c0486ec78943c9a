"""Fallback parser for JSON objects of any size or depth, for the rare lines that Spark rejects."""

import json
import re
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON tokens. Groups that start a value are named after that value's JSON type.
TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)
      | (?P<boolean>true|false) | (?P<null>null) | (?P<object>\{) | (?P<array>\[)
      | (?P<end_object>\}) | (?P<end_array>\]) | (?P<comma>,) | (?P<colon>:) | (?P<end>\Z)
    )""",
    re.VERBOSE,
)
VALUE_TYPES = {"string", "number", "boolean", "null", "object", "array"}
MEMBERS_TYPE = pa.map_(
    pa.string(), pa.struct({"json_type": pa.string(), "text": pa.string()})
)


def object_members(line: Column, text_keys: Collection[str] = ()) -> Column:
    """Map each top-level key to (json_type, text); null unless the line is a single JSON object.

    `text` is populated only for string values whose key is in `text_keys`.
    """

    @F.arrow_udf("map<string, struct<json_type string, text string>>")
    def members(lines: pa.Array) -> pa.Array:
        if lines.null_count == len(lines):
            return pa.nulls(len(lines), MEMBERS_TYPE)
        return pa.array(
            [parse_members(text or "", text_keys) for text in lines.to_pylist()],
            MEMBERS_TYPE,
        )

    return members(line)


def parse_members(line: str, text_keys: Collection[str]) -> dict[str, tuple] | None:
    """Parse one line as described in `object_members`. Duplicate keys keep their last value."""
    members, stack, key = {}, [], None
    allowed, expects_key, pos = {"object"}, False, 0
    while (token := TOKEN_PATTERN.match(line, pos)) and (
        kind := token.lastgroup
    ) in allowed:
        pos = token.end()
        is_key = expects_key and kind == "string"
        if kind == "end":
            return members
        if len(stack) == 1 and is_key:
            key = _decode_string(token[kind])
        elif len(stack) == 1 and kind in VALUE_TYPES:
            include_text = kind == "string" and key in text_keys
            members[key] = (kind, _decode_string(token[kind]) if include_text else None)
        if kind in ("object", "array"):
            stack.append(kind)
        elif kind in ("end_object", "end_array"):
            stack.pop()
        expects_key = kind in ("object", "comma") and stack[-1] == "object"
        if is_key:
            allowed = {"colon"}
        elif kind in ("object", "array", "comma", "colon"):
            allowed = ({"string"} if expects_key else VALUE_TYPES) | {f"end_{kind}"}
        else:
            allowed = {"comma", f"end_{stack[-1]}"} if stack else {"end"}
    return None


def _decode_string(string: str) -> str:
    # Replace unpaired surrogates with a question mark to match Spark.
    return json.loads(string).encode(errors="replace").decode()
