"""URL classification using explicit rules, with a naive Bayes fallback on host and path tokens."""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placekin.llm.scratch import ScratchSpace
from placekin.llm.segmentation import segment_names
from placekin.operators.joins import lookup_join

# Words that indicate advertising, spam, gambling, drug sales and adult sites.
BLOCKLIST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "gambling",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)
# The corpus may lack blocklist words, so segmentation boosts each by this fraction of its size.
BLOCKLIST_WORD_FRACTION = 1e-4

# Runs of letters are segmented in chunks of at most 63 characters, the DNS label length limit.
URL_NAMES_SQL = r"regexp_extract_all(lower(concat(host, path)), '\\p{L}{1,63}', 0)"
URL_HASH_SQL = "unhex(md5(concat(host, path)))"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    word_counts: DataFrame,
    rules: Sequence[Rule] = (),
    examples: DataFrame | None = None,
    blocklist: Sequence[str] = BLOCKLIST_WORDS,
) -> DataFrame:
    """Add or replace `host`, `path`, `rule`, `block_score` and `verdict` for every `url`.

    The longest matching rule applies, with ties broken by rule order. If none matches, a page is
    blocked when its `block_score` exceeds 0.5. The score is a multinomial naive Bayes probability
    based on the words in the host and path, segmented using `word_counts` (see `count_words`).
    The model is trained on `examples` (url, blocked) if given. Otherwise it is trained on the
    pages themselves, labeling a URL as blocked if any of its words is in `blocklist`.

    URLs are deduplicated by host and path for training. A null url, or one without "://", has an
    empty host and path. If the host and path contain no letters, the score is the class prior.
    """
    scratch = ScratchSpace(pages.sparkSession)
    pages = split_urls(pages)
    urls = pages.select("host", "path")
    if examples is not None:
        examples = split_urls(
            examples.select("url", "blocked").filter("blocked is not null")
        )
        urls = urls.union(examples.select("host", "path"))
    words = _extract_url_words(
        scratch, urls, _build_vocabulary(scratch, word_counts, blocklist)
    )
    if examples is None:
        labels = words.select(
            "address", F.col("word").isin(*blocklist).alias("blocked")
        )
    else:
        labels = examples.selectExpr(
            f"{URL_HASH_SQL} as address", "boolean(blocked) as blocked"
        )
    labels = scratch.table(
        labels.groupBy("address").agg(F.expr("any(blocked) as blocked"))
    )
    prior, weights = _fit_naive_bayes(scratch, words, labels)
    scores = scratch.result(
        lookup_join(words, weights, "word")
        .groupBy("address")
        .agg(F.expr("sum(weight) as odds"))
    )
    log_odds = prior + F.coalesce(scores["odds"].cast("double"), F.lit(0.0))
    scored = (
        pages.join(scores, F.expr(URL_HASH_SQL) == scores["address"], "left")
        .withColumns(
            {
                "rule": _match_longest_rule(rules),
                "block_score": 1 / (1 + F.exp(-log_odds)),
            }
        )
        .drop(scores["address"], scores["odds"])
    )
    verdict = F.expr("coalesce(rule.verdict, if(block_score > 0.5, 'block', 'allow'))")
    return scored.withColumns({"rule": F.col("rule.name"), "verdict": verdict})


def split_urls(pages: DataFrame) -> DataFrame:
    """Add `host` (ASCII-lowercased) and `path` (without the query string or fragment)."""
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    return pages.withColumns({"host": host, "path": path})


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.expr("concat('.', host)")
    cases = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        is_match = dotted_host.endswith(f".{host}") & F.col("path").startswith(path)
        rule = F.struct(
            F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")
        )
        cases.append(F.when(is_match, rule))
    return F.coalesce(*cases, F.lit(None).cast("struct<name string, verdict string>"))


def _build_vocabulary(
    scratch: ScratchSpace, word_counts: DataFrame, blocklist: Sequence[str]
) -> DataFrame:
    counts = scratch.table(word_counts.select("word", "occurrences"))
    boost = counts.selectExpr(
        f"1 + bigint(sum(occurrences) * {BLOCKLIST_WORD_FRACTION}D) as extra"
    )
    pseudocounts = boost.select(
        F.explode(F.lit(list(blocklist)).cast("array<string>")),
        F.expr("coalesce(extra, 1)"),
    )
    return (
        counts.union(pseudocounts)
        .groupBy("word")
        .agg(F.expr("sum(occurrences) as occurrences"))
    )


def _extract_url_words(
    scratch: ScratchSpace, urls: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return distinct (address, word), so repeats add no weight. Each name is segmented once."""
    names = scratch.table(
        urls.distinct()
        .selectExpr(f"{URL_HASH_SQL} as address", f"{URL_NAMES_SQL} as names")
        .selectExpr("address", "explode(names) as name")
    )
    segmented = lookup_join(names, segment_names(names, vocabulary), "name")
    return scratch.table(
        segmented.selectExpr("address", "explode(words) as word").distinct()
    )


def _fit_naive_bayes(
    scratch: ScratchSpace, words: DataFrame, labels: DataFrame
) -> tuple[float, DataFrame]:
    """Return the prior log-odds of being blocked and the log-likelihood ratios as (word, weight).

    Smoothing splits one pseudocount per word between the classes in proportion to their sizes.
    Unlike an equal split, this never gives a positive weight to a word seen only in allowed URLs.
    """
    count_exprs = [
        F.expr("count_if(blocked) as blocked"),
        F.expr("count_if(not blocked) as allowed"),
    ]
    num_blocked, num_allowed = labels.agg(*count_exprs).first()
    counts = scratch.table(
        words.join(labels, "address").groupBy("word").agg(*count_exprs)
    )
    blocked_fraction = (
        counts.selectExpr("(sum(blocked) + 1) / (sum(blocked + allowed) + 2)").first()[
            0
        ]
        or 0.5
    )
    weight_sql = f"log1p(blocked / {blocked_fraction!r}D) - log1p(allowed / {1 - blocked_fraction!r}D)"
    # Use decimals so that sums do not depend on row order.
    weights = counts.selectExpr(
        "word", f"cast({weight_sql} as decimal(12, 9)) as weight"
    )
    return math.log((num_blocked + 1) / (num_allowed + 1)), weights
