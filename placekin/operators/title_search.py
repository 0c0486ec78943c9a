"""Inverted index and batch search over page titles.

Titles are (page, title) and searches are (search_id, typed_text). A lower page number means more
edits, so matches are ranked by ascending page number.

Equivalent searches are deduplicated into one query. Each query is joined only to the titles that
contain its rarest word, and then checked against the full title, so a common word adds no cost if
the query also has a rarer one. Otherwise, that word's titles are distributed across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placekin.functions.tokens import tokenize
from placekin.operators.joins import KeySet, block_join, lookup_join
from placekin.operators.ranking import top_per_group, top_with_count
from placekin.operators.staging import stage

MAX_RESULTS = 10

# Maximum prefix length used as a lookup key. Candidates are then checked against the full prefix.
LOOKUP_CHARACTERS = 12


def title_postings(titles: DataFrame) -> DataFrame:
    """Return (token, page, pos) for every occurrence of a token."""
    postings = titles.select(
        "page", F.posexplode(tokenize("title")).alias("pos", "token")
    )
    return postings.select("token", "page", "pos")


def indexed_titles(postings: DataFrame, searches: DataFrame) -> DataFrame:
    """Reconstruct from the stored index the tokenized titles that share a word with any search.

    `match_words` and `match_phrases` return the same results on this subset as on all titles.
    """
    query_tokens = KeySet(
        searches.select(F.explode(tokenize("typed_text")).alias("token")), "token"
    )
    pages = query_tokens.keep(postings).select("page")
    ordered_tokens = "sort_array(collect_list(struct(pos, token))).token"
    return (
        postings.join(pages, "page", "left_semi")
        .groupBy("page")
        .agg(F.expr(f"array_join({ordered_tokens}, ' ') as title"))
    )


def prefix_completions(titles: DataFrame, limit: int = MAX_RESULTS) -> DataFrame:
    """Return (prefix, rank, page, matches) with the top pages for every token prefix."""
    words = titles.select(
        "page", F.sort_array(F.array_distinct(tokenize("title"))).alias("words")
    )
    # Words are sorted, so a prefix is a duplicate exactly when the previous word starts with it.
    prefixes = (
        stage(words)
        .selectExpr("*", "posexplode(words) as (pos, word)")
        .selectExpr("page", "word", "get(words, pos - 1) as before")
        .selectExpr("*", "explode(sequence(1, length(word))) as characters")
        .selectExpr("left(word, characters) as prefix", "page", "before")
        .filter("before is null or not startswith(before, prefix)")
    )
    ranked = top_with_count(prefixes, "prefix", "page", limit, "matches")
    return ranked.select("prefix", "rank", "page", "matches")


def match_words(
    titles: DataFrame, searches: DataFrame, limit: int = MAX_RESULTS
) -> DataFrame:
    """Return (search_id, rank, page, matches) for titles with all query words, in any order."""
    queries = _normalise_queries(
        searches, F.sort_array(F.array_distinct(tokenize("typed_text")))
    )
    matches = _find_candidates(titles, queries).filter(
        "size(array_except(words, title_words)) = 0"
    )
    # Count and truncate matches within each task, so only the top results are shuffled.
    ranked = (
        matches.groupBy("block", "question")
        .agg(
            F.expr(f"slice(sort_array(collect_list(page)), 1, {limit}) as pages"),
            F.count("*"),
        )
        .toDF("block", "question", "pages", "matches")
        .groupBy("question")
        .agg(
            F.expr("flatten(collect_list(pages)) as pages"),
            F.expr("sum(matches) as matches"),
        )
        .selectExpr(
            "*", f"posexplode(slice(sort_array(pages), 1, {limit})) as (pos, page)"
        )
        .selectExpr("question", "pos + 1 as rank", "page", "matches")
    )
    return lookup_join(queries, ranked, "question").select(
        "search_id", "rank", "page", "matches"
    )


def match_phrases(
    titles: DataFrame, searches: DataFrame, limit: int = MAX_RESULTS
) -> DataFrame:
    """Return (search_id, rank, page, pos) for titles containing the query phrase at `pos`."""
    queries = _normalise_queries(searches, tokenize("typed_text"))
    is_phrase_start = (
        "word = words[0] and slice(title_words, at + 1, size(words)) = words"
    )
    pos = f"int(array_position(transform(title_words, (word, at) -> {is_phrase_start}), true)) - 1"
    candidates = _find_candidates(titles, queries).selectExpr(
        "question", "page", f"{pos} as pos"
    )
    ranked = top_per_group(candidates.filter("pos >= 0"), "question", "page", limit)
    return lookup_join(queries, ranked, "question").select(
        "search_id", "rank", "page", "pos"
    )


def complete_titles(
    titles: DataFrame, searches: DataFrame, limit: int = MAX_RESULTS
) -> DataFrame:
    """Like `match_words`, but the last word is a prefix. Return (search_id, rank, page, title)."""
    queries = _normalise_queries(searches, tokenize("typed_text"))
    full_words = "slice(words, 1, size(words) - 1)"
    prefix = "element_at(words, -1)"
    # Prefix keys end in '*', which no token contains, to distinguish them from whole-word keys.
    lengths = f"sequence(1, least(length(word), {LOOKUP_CHARACTERS}))"
    prefix_keys = f"transform({lengths}, characters -> left(word, characters) || '*')"
    candidates = _find_candidates(
        titles,
        queries,
        title_keys=f"concat(title_words, flatten(transform(title_words, word -> {prefix_keys})))",
        question_keys=f"array_append({full_words}, left({prefix}, {LOOKUP_CHARACTERS}) || '*')",
    )
    matches = candidates.filter(
        f"size(array_except({full_words}, title_words)) = 0 "
        f"and exists(title_words, word -> startswith(word, {prefix}))"
    )
    ranked = top_per_group(
        matches.select("question", "page", "title"), "question", "page", limit
    )
    return lookup_join(queries, ranked, "question").select(
        "search_id", "rank", "page", "title"
    )


def complete_from_index(
    postings: DataFrame, completions: DataFrame, searches: DataFrame
) -> DataFrame:
    """Return the (search_id, rank, page) of `complete_titles` using only the two stored tables.

    A single-word search is one prefix lookup. Longer searches contain at least one complete word,
    which can be looked up in the index.
    """
    tokenized = searches.select(
        "search_id", "typed_text", tokenize("typed_text").alias("typed")
    )
    single_word = tokenized.filter("size(typed) = 1").selectExpr(
        "search_id", "get(typed, 0) as prefix"
    )
    multi_word = tokenized.filter("size(typed) > 1")
    results = (
        lookup_join(single_word, completions, "prefix"),
        complete_titles(indexed_titles(postings, multi_word), multi_word),
    )
    return DataFrame.union(*(df.select("search_id", "rank", "page") for df in results))


def _normalise_queries(searches: DataFrame, words: Column) -> DataFrame:
    return stage(
        searches.select("search_id", F.array_join(words, " ").alias("question"))
    )


def _find_candidates(
    titles: DataFrame,
    queries: DataFrame,
    title_keys: str = "title_words",
    question_keys: str = "words",
) -> DataFrame:
    """Join each distinct query, split into `words`, to the titles that may contain all its keys.

    The query's rarest key is the join key; the others are checked with a 64-bit Bloom filter.
    """
    keyed = titles.select(
        "page", "title", tokenize("title").alias("title_words")
    ).selectExpr("*", f"array_distinct({title_keys}) as keys")
    bloom_bits = f"aggregate(keys, 0L, (bits, key) -> bits | {_bloom_bit_sql('key')}) as title_bits"
    postings = stage(keyed.selectExpr("*", bloom_bits)).selectExpr(
        "* except (keys)", "explode(keys) as key"
    )
    frequencies = postings.groupBy("key").agg(F.expr("count(*) as titles"))

    words = "split(question, ' ') as words"
    distinct_queries = (
        queries.select("question").distinct().selectExpr("question", words)
    )
    keys = distinct_queries.selectExpr("question", f"explode({question_keys}) as key")
    rarest_keys = (
        lookup_join(keys, frequencies, "key", "left")
        .groupBy("question")
        .agg(
            F.expr("min(struct(coalesce(titles, 0), key)).key as key"),
            F.expr(f"bit_or({_bloom_bit_sql('key')}) as bits"),
        )
    )
    candidates = block_join(
        postings, stage(rarest_keys).selectExpr("*", words), ["key"]
    )
    return candidates.filter("(title_bits & bits) = bits")


def _bloom_bit_sql(key: str) -> str:
    return f"shiftleft(1L, hash({key}) & 63)"
