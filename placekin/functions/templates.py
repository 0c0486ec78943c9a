"""Extract coordinate templates and infoboxes from wiki markup, along with their context.

Templates can be nested to any depth, which a regular expression cannot handle, so a small scanner
matches the braces. Parameters are interpreted downstream in SQL.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Matches braces, pipes, links (whose pipes are not delimiters) and newlines with any list marker.
SYNTAX_PATTERN = re.compile(r"(\{\{(?!\{)|\}\}|\||\[\[[^\[\]{}]*+\]\]|\n[*#]?)")

# Name patterns for coordinate templates, infoboxes and formatting-only wrappers.
COORDINATE_PATTERN = re.compile(r"coord|coor (title |at )?dm?s?")
INFOBOX_PATTERN = re.compile(r"(infobox|geobox)\b.*", re.DOTALL)
WRAPPER_PATTERN = re.compile(r"nowrap|nobr|small|big")
NUMBER_FORMAT = "formatnum:"
COORDINATE_PARAMETER_PATTERN = re.compile(r"\s*coord(inate)?s?\s*=", re.IGNORECASE)

TEMPLATES_TYPE = pa.list_(
    pa.struct(
        {
            "name": pa.string(),
            "context": pa.string(),
            "positional": pa.list_(pa.string()),
            "named": pa.map_(pa.string(), pa.string()),
        }
    )
)


def extract_geo_templates(text: Column) -> Column:
    """Extract templates as an array of (name, context, positional, named), with lowercase names.

    `context` is 'text' for body text, 'list' for a list item, 'infobox' for the coordinates
    parameter of an infobox, and 'aside' for a note, a map or any other parameter.
    """

    @F.arrow_udf(from_arrow_type(TEMPLATES_TYPE))
    def templates(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(_parse_geo_templates(text or "")) for text in texts.to_pylist()],
            TEMPLATES_TYPE,
        )

    return templates(text)


@dataclass
class _Template:
    """A parsed template. `parts` holds the text fragments of its name and of each parameter."""

    parent: "_Template | None"
    in_list: bool
    is_coordinate_value: bool
    parts: list[list[str]] = field(default_factory=lambda: [[]])
    is_closed: bool = False
    name: str = ""
    context: str = "text"


def _scan_templates(text: str) -> list[_Template]:
    """Return all templates in opening order. An unclosed template extends to the end of input."""
    templates, current, in_list = [], None, False
    for token in SYNTAX_PATTERN.split(f"\n{text}"):
        if token.startswith("\n"):
            in_list = len(token) > 1
        if token == "{{":
            prefix = "".join(current.parts[-1][:3]) if current else ""
            current = _Template(
                current, in_list, bool(COORDINATE_PARAMETER_PATTERN.match(prefix))
            )
            templates.append(current)
        elif current and token == "}}":
            current.is_closed, closed, current = True, current, current.parent
            if current:
                current.parts[-1].append(_as_text(closed))
        elif current and token == "|":
            current.parts.append([])
        elif current:
            current.parts[-1].append(token)
    return templates


def _normalize_name(template: _Template) -> str:
    return "".join(template.parts[0]).replace("_", " ").strip().lower()


def _as_text(template: _Template) -> str:
    """Return the text that replaces a nested template in its enclosing parameter.

    Formatting wrappers leave their content. Coordinate templates leave their name, so the parameter
    no longer parses as a number. Other templates, such as notes, are removed.
    """
    name = _normalize_name(template)
    if WRAPPER_PATTERN.fullmatch(name) or name.startswith(NUMBER_FORMAT):
        return "".join(template.parts[-1]).removeprefix(NUMBER_FORMAT)
    return name if COORDINATE_PATTERN.fullmatch(name) else ""


def _classify_context(template: _Template) -> str:
    parent = template.parent
    if parent is None or not parent.is_closed:
        return "list" if template.in_list else "text"
    if COORDINATE_PATTERN.fullmatch(parent.name) or WRAPPER_PATTERN.fullmatch(
        parent.name
    ):
        return parent.context
    if INFOBOX_PATTERN.fullmatch(parent.name) and parent.context != "aside":
        if template.is_coordinate_value or INFOBOX_PATTERN.fullmatch(template.name):
            return "infobox"
    return "aside"


def _parse_geo_templates(text: str) -> Iterator[tuple]:
    for template in _scan_templates(text):
        template.name = _normalize_name(template)
        template.context = _classify_context(template)
        is_coordinate = template.is_closed and COORDINATE_PATTERN.fullmatch(
            template.name
        )
        if is_coordinate or INFOBOX_PATTERN.fullmatch(template.name):
            parameters = ["".join(part).partition("=") for part in template.parts[1:]]
            positional = [value.strip() for value, sep, _ in parameters if not sep]
            # Duplicate parameters keep their last value, as in MediaWiki.
            named = {
                key.strip().lower(): value.strip()
                for key, sep, value in parameters
                if sep
            }
            yield template.name, template.context, positional, named
