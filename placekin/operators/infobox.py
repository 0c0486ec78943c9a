"""Extract an article's primary coordinate across notations, as distinct from places it mentions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.functions.markup import parse_coordinates_sql, strip_comments
from placekin.functions.templates import extract_geo_templates
from placekin.operators.coordinates import IS_ARTICLE

# Families of infobox parameters: degrees, minutes, seconds and hemisphere for each axis.
COORDINATE_PARAMETERS = (
    ("latitude", "longitude"),
    ("lat", "long"),
    ("lat", "lon"),
    ("lat", "lng"),
    ("latd latm lats latns", "longd longm longs longew"),
    ("latd latm lats latns", "lond lonm lons lonew"),
    ("lat_d lat_m lat_s lat_ns", "long_d long_m long_s long_ew"),
    ("lat_deg lat_min lat_sec lat_dir", "lon_deg lon_min lon_sec lon_dir"),
    ("lat_deg lat_min lat_sec lat_dir", "long_deg long_min long_sec long_dir"),
)

# Citations and verbatim markup never contain the article's primary coordinate.
IGNORED_TAGS_PATTERN = (
    r"(?i)<(ref|nowiki|pre)\b[^<>]*+(?<!/)>(?:[^<]++|<(?!/?\1\b))*+</\1\s*+>"
)
TITLE_DISPLAY_PATTERN = r"(?i)\b(title|t|it|ti)\b"
# Separators between degrees, minutes, seconds and hemisphere.
UNITS_PATTERN = r"(?:[|\s\u00A0°º′″\x27\x22]|&NBSP;)++|(?<=[0-9])(?=[NSEW])"

# Sources of an article's primary coordinate, in descending priority.
SOURCES = ("title", "infobox", "fields", "inline", "repaired")
EXCLUDED_CONTEXTS = "('list', 'aside', 'named')"


def own_coordinates(saves: DataFrame) -> DataFrame:
    """Return (rid, id, title, lat, lng, source, other_places) for each geotagged article.

    `source` is the first available of 'title' (a template displayed beside the title), 'infobox'
    (the template in the coordinates parameter), 'fields' (parameters of one infobox), 'inline' (the
    first template in body text) and 'repaired' (a template with corrected notation). Templates in
    lists, notes and maps refer to other places, as do those with their own name, unless no other
    coordinate exists ('named'). Articles located on a globe other than Earth are excluded.
    """
    articles = saves.filter(f"{IS_ARTICLE} and contains(rtext, '{{{{')")
    templates = extract_geo_templates(
        F.regexp_replace(strip_comments("rtext"), IGNORED_TAGS_PATTERN, "")
    )
    mentions_sql = f"if(it.name like 'coor%', array({_template_mention_sql()}), {_infobox_mentions_sql()})"
    is_off_earth = f"not it.on_earth and it.source in {SOURCES[:3]}"
    candidates = (
        articles.select("rid", "rpageid", "rtitle", templates.alias("templates"))
        .selectExpr(
            "*", f"flatten(transform(templates, it -> {mentions_sql})) as mentions"
        )
        .selectExpr("*", f"{parse_coordinates_sql('mentions.notation')} as place")
        .selectExpr(
            "*",
            "filter(zip_with(mentions, place, (it, place) -> "
            "if(it.on_earth, struct(it.source as source, place as place), null)), "
            "it -> it.place is not null) as found",
        )
    )
    source_filters = [
        f"filter(found, it -> it.source = '{source}')" for source in SOURCES
    ]
    source_filters.append(
        "filter(found, it -> it.source = 'named' and size(found) = 1)"
    )
    best_sql = f"slice(concat({', '.join(source_filters)}), 1, 1)"
    primary = F.expr(
        f"explode(if(exists(mentions, it -> {is_off_earth}), null, {best_sql}))"
    )
    return candidates.withColumn("own", primary).selectExpr(
        "rid",
        "rpageid as id",
        "rtitle as title",
        "own.place.*",
        "own.source",
        "size(array_distinct(found.place)) - 1 as other_places",
    )


def _template_mention_sql() -> str:
    """Build SQL for the (source, notation, on_earth) struct of the coordinate template `it`."""
    raw = "array_join(filter(it.positional, text -> text != '' and text not like '%:%'), '|')"
    swap_axes_args = r"r'\A([^A-Z]++[EW])\|([^A-Z]++[NS])\z', '$2|$1'"
    notation = f"regexp_replace({_normalize_notation_sql(raw)}, {swap_axes_args})"
    label = "nullif(it.named['name'], '')"
    context = f"""case
        when it.context in ('list', 'aside') then it.context
        when it.named['display'] rlike r'{TITLE_DISPLAY_PATTERN}' then 'title'
        when it.name rlike ' (title|at) ' then 'title'
        when it.context = 'infobox' then 'infobox'
        when not contains({label}, rtitle) then 'named'
        else 'inline' end"""
    source = f"if({context} not in {EXCLUDED_CONTEXTS} and {notation} != {raw}, 'repaired', {context})"
    return _mention_sql(source, notation)


def _infobox_mentions_sql() -> str:
    """Build SQL for the coordinate mentions in the infobox `it`, one per parameter family."""
    families = ", ".join(
        f"array({', '.join(_values_sql(axis.split()) for axis in family)})"
        for family in COORDINATE_PARAMETERS
    )
    lat_sql = _axis_sql("family[0]", "NS")
    lng_sql = _axis_sql("family[1]", "EW")
    notation = f"if(family[0][0] != '' and family[1][0] != '', {lat_sql} || '|' || {lng_sql}, null)"
    source = "if(it.context = 'aside', 'aside', 'fields')"
    return f"transform(array({families}), family -> {_mention_sql(source, notation)})"


def _mention_sql(source: str, notation: str) -> str:
    globes = "concat_ws(' ', it.positional, 'globe:' || nullif(it.named['globe'], ''))"
    on_earth = f"{globes} not rlike '(?i)globe:(?!earth)'"
    return f"struct({source} as source, {notation} as notation, {on_earth} as on_earth)"


def _values_sql(names: list[str]) -> str:
    return (
        "array("
        + ", ".join(rf"split_part(it.named['{name}'], '\n', 1)" for name in names)
        + ")"
    )


def _axis_sql(values: str, hemispheres: str) -> str:
    """Build SQL for "degrees|minutes|seconds|hemisphere". A sign plus a hemisphere is invalid."""
    degrees, minutes, seconds, hemisphere = (
        f"nullif(get({values}, {i}), '')" for i in range(4)
    )
    minutes = f"coalesce({minutes}, nvl2({seconds}, '0', null))"
    normalized = _normalize_notation_sql(
        f"concat_ws(' ', {degrees}, {minutes}, {seconds}, {hemisphere})"
    )
    positive, negative = hemispheres
    sign_replaced = (
        rf"regexp_replace({normalized}, r'\A-([0-9.|]++)\z', '$1|{negative}')"
    )
    return rf"regexp_replace({sign_replaced}, r'\A[0-9.|]++\z', '$0|{positive}')"


def _normalize_notation_sql(text: str) -> str:
    """Build SQL to normalize dashes, decimal commas and case, and replace unit symbols with "|"."""
    cleaned = f"upper(translate({text}, '−–,+', '--.'))"
    return f"btrim(regexp_replace({cleaned}, r'{UNITS_PATTERN}', '|'), '|')"
