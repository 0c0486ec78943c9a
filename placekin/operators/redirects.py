"""Resolution of redirect chains of any length."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.operators.coordinates import IS_ARTICLE, with_coordinate
from placekin.operators.joins import KeySet, lookup_join
from placekin.operators.staging import stage_table

REDIRECT_PATTERN = r"(?is)\A#redirect\s*+\[\[(.*?)\]\]"


def resolve_redirects(records: DataFrame) -> DataFrame:
    """Return (title, id, status, final_id, final_title, hops) for each redirect article.

    `status` is 'loop' if the chain runs into a cycle, 'broken' if it ends at a title without an
    article, 'place' if the final article has a coordinate, and 'other' otherwise. Records are
    deduplicated by title, keeping the smallest by `rpageid` and `rtext`, nulls last.
    """
    articles = _deduplicate_by_title(
        records.filter(f"{IS_ARTICLE} and rtitle is not null")
    )
    targets = articles.selectExpr(
        "title as target",
        "id as final_id",
        "if(target is not null, 'loop', if(is_place, 'place', 'other')) as status",
    )
    redirects = articles.filter("target is not null").selectExpr(
        "title", "id", "target", "1L hops"
    )
    chains = _resolve_chains(
        lookup_join(redirects, targets, "target", "left").fillna({"status": "broken"})
    )
    has_final_article = "status in ('place', 'other')"
    return chains.selectExpr(
        "title",
        "id",
        "status",
        f"if({has_final_article}, final_id, null) as final_id",
        f"if({has_final_article}, target, null) as final_title",
        f"if({has_final_article}, int(hops), null) as hops",
    )


def _resolve_chains(chains: DataFrame) -> DataFrame:
    """Resolve chains by pointer jumping, which doubles the hops covered in each iteration.

    A chain has status 'loop' until it resolves. If an iteration resolves none, no later one will.
    """
    chains = stage_table(chains)
    resolved = []
    previous_count = None
    while (pending_count := chains.filter("status = 'loop'").count()) not in (
        0,
        previous_count,
    ):
        next_hops = reduce(DataFrame.unionByName, resolved, chains).selectExpr(
            "title as via", "target", "hops as more_hops", "final_id", "status"
        )
        resolved.append(chains.filter("status != 'loop'"))
        pending = chains.filter("status = 'loop'").selectExpr(
            "title", "id", "target as via", "hops"
        )
        extended = lookup_join(pending, next_hops, "via").withColumn(
            "hops", F.expr("hops + more_hops")
        )
        chains = stage_table(extended.drop("via", "more_hops"))
        previous_count = pending_count
    return reduce(DataFrame.unionByName, resolved, chains)


def _deduplicate_by_title(records: DataFrame) -> DataFrame:
    """Return one (title, id, target, is_place) per title. Markup is shuffled only for duplicates."""
    titles = stage_table(
        _parse_articles(records)
        .groupBy("title")
        .agg(
            F.expr("min(struct(id, target, is_place)) as article"),
            F.expr("count(*) as records"),
        )
    )
    duplicate_titles = KeySet(
        titles.filter("records > 1").selectExpr("title as rtitle"), "rtitle"
    )
    min_record_expr = (
        "min(struct(rpageid is null, rpageid, rtext is null, rtext, rpagens)) as kept"
    )
    min_records = (
        duplicate_titles.keep(records).groupBy("rtitle").agg(F.expr(min_record_expr))
    )
    deduplicated = stage_table(_parse_articles(min_records.select("rtitle", "kept.*")))
    return titles.filter("records = 1").select("title", "article.*").union(deduplicated)


def _parse_articles(records: DataFrame) -> DataFrame:
    link = f"regexp_extract(rtext, r'{REDIRECT_PATTERN}')"
    title = rf"trim(translate(regexp_extract({link}, r'\A[^#|]*+', 0), '_', ' '))"
    with_target = records.selectExpr(
        "*", f"if(rtext rlike r'{REDIRECT_PATTERN}', {title}, null) as target"
    )
    return with_coordinate(with_target).selectExpr(
        "rtitle as title", "rpageid as id", "target", "lat is not null as is_place"
    )
