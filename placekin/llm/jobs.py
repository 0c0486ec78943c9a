"""Jobs that run each operator on a full table from a data folder, using production settings.

Outputs are compact: transformed texts are hashed so that two runs are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession

from placekin.llm.chat import (
    digest_conversations,
    format_conversations,
    decode_conversations,
)
from placekin.llm.decontamination import find_contamination
from placekin.llm.jaccard_join import cluster_near_duplicates
from placekin.llm.language_id import fit_languages, identify_languages
from placekin.llm.line_dedup import drop_frequent_lines
from placekin.llm.packing import pack_documents
from placekin.llm.permutation_index import build_index
from placekin.llm.quality import fit_quality, score_quality
from placekin.llm.rule_ensemble import RuleEnsemble
from placekin.llm.segmentation import count_words
from placekin.llm.substring_dedup import drop_repeated_substrings
from placekin.llm.tables import read_table
from placekin.llm.url_filter import Rule, classify_urls

# Hold out a quarter of the documents from training for model evaluation.
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"
MIN_QUALITY = 0.7

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

QUERY_EVERY, NEIGHBORS = 50, 5


def train_quality_model(
    spark: SparkSession, folder: str, documents: DataFrame
) -> RuleEnsemble:
    """Train the quality model on `documents` using the folder's labels, excluding the holdout."""
    return fit_quality(
        documents, read_table(spark, folder, "labels").filter(f"not {IS_HELD_OUT}")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the cutoff."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_quality(
        documents, train_quality_model(spark, folder, documents)
    ).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} as held_out",
        "score",
        f"int(score >= {MIN_QUALITY}D) as predicted",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by URL, segmenting names with word counts from the page text."""
    pages = read_table(spark, folder, "pages")
    word_counts = count_words(
        pages.selectExpr("regexp_replace(html, '<[^<>]*>', ' ') as text")
    )
    classified = classify_urls(pages.select("page_id", "url"), word_counts, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in at least ten documents; return line counts and a cleaned-text hash."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_frequent_lines(documents).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) as kept_sha256"
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Drop spans of 50+ bytes seen in earlier documents; return counts and a cleaned-text hash."""
    return drop_repeated_substrings(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) as n_removed",
        "bigint(size(removed)) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as text and token ids, with a loss mask over assistant turns."""
    return format_conversations(read_table(spark, folder, "conversations"))


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, decode them from their token ids and loss masks, and hash the result."""
    return digest_conversations(decode_conversations(format_conversations(turns)))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    item_ids_sql = "array_join(sort_array(cast(item_ids as array<string>)), ',')"
    return find_contamination(*tables).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        f"sha2({item_ids_sql}, 256) as items_sha256",
        "contaminated",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of at most 1024 tokens and return each piece's placement."""
    return with_checksums(pack_documents(read_table(spark, folder, "documents"))).drop(
        "ids"
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids so a data loader can verify them."""
    leading_cols = ("doc_id", "start", "length")
    return pieces.selectExpr(
        *leading_cols,
        "crc32(ids) as ids_crc32",
        f"* except ({', '.join(leading_cols)})",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the non-holdout documents."""
    documents = read_table(spark, folder, "documents")
    model = fit_languages(documents.filter(f"not {IS_HELD_OUT}"))
    return identify_languages(documents.select("doc_id", "text"), model).selectExpr(
        "doc_id", f"{IS_HELD_OUT} as held_out", "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th embedding by cosine similarity."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.filter(f"vec_id % {QUERY_EVERY} = 0")
    return build_index(vectors, NEIGHBORS).search(queries, NEIGHBORS)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster id and link count (5-word shingles, Jaccard >= 0.8)."""
    clusters = cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.select("doc_id", "class_id", "n_links")


JOBS = {
    job.__name__: job
    for job in (
        quality_scores,
        url_verdicts,
        boilerplate_lines,
        repeated_substrings,
        formatted_conversations,
        benchmark_overlap,
        packed_sequences,
        document_languages,
        nearest_embeddings,
        near_duplicate_classes,
    )
}
