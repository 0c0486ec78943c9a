"""Parse coordinates from wiki markup."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"[0-9]++(?:\.[0-9]++)?+"
ANGLE_PATTERN = rf"({NUMBER_PATTERN})(?:\|({NUMBER_PATTERN}))?(?:\|({NUMBER_PATTERN}))?"

# Positional template fields: decimal "12.5|-7.25", or DMS "12|30|N|7|15|W" (1-3 numbers per angle).
DECIMAL_PATTERN = rf"\A(-?{NUMBER_PATTERN})\|(-?{NUMBER_PATTERN})\z"
HEMISPHERE_PATTERN = rf"\A{ANGLE_PATTERN}\|([NS])\|{ANGLE_PATTERN}\|([EW])\z"

COORD_TEMPLATE_PATTERN = r"\{\{\s*+(?i:coord)\s*+\|([^{}]*+)\}\}"
WHITE_SPACE = r"' \t\n\u000B\u000C\r'"


def strip_comments(text: str) -> Column:
    """Remove closed <!-- --> comments in a single pass, even if many comments are unclosed."""
    stripped = f"regexp_replace({text}, r'(?s)<!--.*?-->|(<!--.*)', '$1')"
    return F.expr(f"if(contains({text}, '<!--'), {stripped}, {text})")


def extract_first_coordinate(text: str) -> Column:
    """Return (lat, lng) from the first valid {{coord|...}} in comment-free text, or null."""
    bodies = f"regexp_extract_all({text}, r'{COORD_TEMPLATE_PATTERN}')"
    coords = parse_coordinates_sql(
        f"transform({bodies}, body -> {positional_fields_sql('body')})"
    )
    return F.expr(f"get(array_compact({coords}), 0)")


def positional_fields_sql(body: str) -> str:
    """Build SQL that joins a template's trimmed fields with '|', skipping empty and named ones."""
    trimmed = rf"transform(split({body}, r'\|'), field -> btrim(field, {WHITE_SPACE}))"
    return f"array_join(filter({trimmed}, field -> field != '' and field not rlike '[:=]'), '|')"


def parse_coordinates_sql(raw_coords: str) -> str:
    """Build SQL that parses each positional field string in an array to (lat, lng), or null."""
    # Normalise both formats to degrees, minutes, seconds and hemisphere for each of lat and lng.
    dms_parts = rf"""transform({raw_coords}, fields -> split(case
        when fields rlike r'{DECIMAL_PATTERN}'
        then regexp_replace(fields, r'{DECIMAL_PATTERN}', '$1|0|0|N|$2|0|0|E')
        when fields rlike r'{HEMISPHERE_PATTERN}'
        then regexp_replace(fields, r'{HEMISPHERE_PATTERN}', '$1|0$2|0$3|$4|$5|0$6|0$7|$8')
        end, r'\|'))"""
    lat, lng = (
        f"if(part[{i + 3}] in ('S', 'W'), -1, 1) * "
        f"(double(part[{i}]) + double(part[{i + 1}]) / 60 + double(part[{i + 2}]) / 3600)"
        for i in (0, 4)
    )
    minutes_seconds = ", ".join(f"double(part[{i}])" for i in (1, 2, 5, 6))
    is_valid = (
        f"greatest({minutes_seconds}) < 60 and abs({lat}) <= 90 and abs({lng}) <= 180"
    )
    coord = f"struct({lat} as lat, {lng} as lng)"
    return f"transform({dms_parts}, part -> if({is_valid}, {coord}, null))"
