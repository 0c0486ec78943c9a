"""Index and search page titles.

Searches use an existing index, such as a rebuild's, from `stored` or the input folder. If there is
none, they fall back to deriving the titles from the history.
"""

from pyspark.sql import DataFrame, SparkSession

from placekin.operators import title_search as search
from placekin.operators.history import compute_marginals
from placekin.operators.joins import lookup_join
from placekin.operators.staging import repartition_for_parsing
from placekin.plans.snapshot import EditMatrix, Snapshot
from placekin.plans.stored import find_complete_output
from placekin.sinks.versions import Output
from placekin.sources.tables import read_table

INDEXES = ("title_index", "prefix_completions")


def build_title_index(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build and write the inverted index of page titles."""
    return store_title_index(Snapshot.read(spark, folder).pages, Output(spark, output))


def store_title_index(pages: DataFrame, output: Output) -> DataFrame:
    """Write the title index sorted by token, so lookups skip unrelated files and row groups."""
    postings = search.title_postings(pages).orderBy("token", "page", "pos")
    return (output / "title_index").write_table(postings)


def build_prefix_completions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute and write the ten most edited pages per word prefix, sorted for prefix lookups."""
    return store_prefix_completions(
        Snapshot.read(spark, folder).pages, Output(spark, output)
    )


def store_prefix_completions(pages: DataFrame, output: Output) -> DataFrame:
    """Write the completions sorted by prefix, so lookups skip unrelated files and row groups."""
    completions = search.prefix_completions(pages).orderBy("prefix", "rank")
    return (output / "prefix_completions").write_table(completions)


def read_title_indexes(stored: Output) -> list[DataFrame]:
    """Read the title index and the prefix completions."""
    return [(stored / name).read_table() for name in INDEXES]


def title_lookup(spark: SparkSession, folder: str, stored: str = "") -> DataFrame:
    """Return exact title matches for each search, with coordinates and user counts."""
    searches = read_table(spark, folder, "title_searches").withColumnRenamed(
        "typed_text", "title"
    )
    if existing_output := find_complete_output(
        spark, ("pages", "edit_counts"), stored, folder
    ):
        user_counts = compute_marginals(
            (existing_output / "edit_counts").read_table(), "page", "users"
        )
        pages = (existing_output / "pages").read_table().join(user_counts, "page")
    else:
        pages = EditMatrix.read(spark, folder).pages
    return searches.join(pages, "title").select(
        "search_id", "page", "lat", "lng", "users"
    )


def title_search(spark: SparkSession, folder: str, stored: str = "") -> DataFrame:
    """For each search, return the ten most edited pages whose title contains every query term."""
    return search.match_words(*_read_titles_and_searches(spark, folder, stored))


def title_phrase_search(
    spark: SparkSession, folder: str, stored: str = ""
) -> DataFrame:
    """For each search, return the ten most edited pages whose title contains the query phrase."""
    return search.match_phrases(*_read_titles_and_searches(spark, folder, stored))


def title_autocomplete(spark: SparkSession, folder: str, stored: str = "") -> DataFrame:
    """Return the ten most edited pages that complete each partial title."""
    searches = repartition_for_parsing(read_table(spark, folder, "title_searches"))
    existing_output = find_complete_output(spark, (*INDEXES, "pages"), stored, folder)
    if not existing_output:
        return search.complete_titles(Snapshot.read(spark, folder).pages, searches)
    matches = search.complete_from_index(*read_title_indexes(existing_output), searches)
    matches_with_titles = lookup_join(
        matches, (existing_output / "pages").read_table(), "page"
    )
    return matches_with_titles.select("search_id", "rank", "page", "title")


def _read_titles_and_searches(
    spark: SparkSession, folder: str, stored: str
) -> list[DataFrame]:
    searches = repartition_for_parsing(read_table(spark, folder, "title_searches"))
    if existing_output := find_complete_output(spark, ["title_index"], stored, folder):
        return [
            search.indexed_titles(
                (existing_output / "title_index").read_table(), searches
            ),
            searches,
        ]
    return [Snapshot.read(spark, folder).pages, searches]
