"""Near-duplicate detection using a Jaccard similarity self-join on word n-grams.

Documents with identical shingle sets are deduplicated first. The Chosen Path algorithm then finds
candidate groups, and the links within each group are verified against the full shingle sets.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.llm.arrays import record_batch
from placekin.llm.chosen_path import (
    ChosenPathConfig,
    find_candidate_links,
    minhash_signature,
)
from placekin.llm.components import find_components
from placekin.llm.exact_links import ComparisonConfig, find_exact_links
from placekin.llm.scratch import ScratchSpace
from placekin.llm.shingles import shingle_sets
from placekin.operators.joins import broadcast_if_small, lookup_join
from placekin.operators.staging import repartition_for_parsing

SKETCH_TYPE = pa.struct(
    {"digest": pa.binary(), "shingles": pa.int64(), "tokens": pa.binary()}
)


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    paths: ChosenPathConfig = ChosenPathConfig(),
) -> DataFrame:
    """Cluster documents (doc_id, text) and return (doc_id, class_id, n_links, copy_of) for each.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    `paths.threshold`. A shingle is `shingle_words` consecutive words. Words are runs of letters,
    digits and non-ASCII characters, with A-Z lowercased. `n_links` is the number of linked
    documents, `class_id` is the lowest id in the connected component, and `copy_of` is the lowest
    id with an identical shingle set. There are no false positives, and `paths` bounds the
    probability of a false negative.

    A text shorter than `shingle_words` forms a single shingle. A text without words only matches
    identical texts, and null is treated as empty. Duplicate rows produce one output row, rows with
    a null `doc_id` are dropped, and other columns are ignored.
    """
    scratch = ScratchSpace(documents.sparkSession)
    texts = documents.selectExpr("bigint(doc_id) as doc_id", "text").filter(
        "doc_id is not null"
    )
    sketches = scratch.table(
        repartition_for_parsing(texts)
        .mapInArrow(
            partial(_compute_sketches, shingle_words=shingle_words),
            "doc_id bigint, sketch struct<digest binary, shingles bigint, tokens binary>",
        )
        .groupBy("doc_id")
        .agg(F.expr("min(sketch) as sketch"))
        .select("doc_id", "sketch.*")
    )
    distinct_sets = scratch.table(
        sketches.groupBy("digest", "shingles", "tokens").agg(
            F.expr("min(doc_id) as doc_id"), F.expr("count(*) as copies")
        )
    )
    candidate_links = find_candidate_links(
        scratch, distinct_sets.select("doc_id", "tokens"), paths
    )
    candidate_groups = find_components(scratch, candidate_links).toDF("doc_id", "group")
    members = (
        texts.join(
            broadcast_if_small(candidate_groups, candidate_groups.count()), "doc_id"
        )
        .groupBy("doc_id")
        .agg(F.expr("min(group) as group"), F.expr("min(text) as text"))
        .join(distinct_sets.select("doc_id", "copies", "shingles"), "doc_id")
    )
    threshold = Fraction(paths.threshold).limit_denominator()
    links = find_exact_links(
        scratch, members, ComparisonConfig(shingle_words, threshold, paths.bucket_size)
    )
    clusters = find_components(scratch, links.select("doc_id", "leader")).toDF(
        "doc_id", "class_id"
    )
    clusters_by_digest = (
        distinct_sets.join(clusters, "doc_id", "left")
        .join(
            links.groupBy("doc_id").agg(F.expr("sum(links) as links")), "doc_id", "left"
        )
        .selectExpr(
            "digest",
            "coalesce(class_id, doc_id) as class_id",
            "coalesce(links, 0) + copies - 1 as n_links",
            "doc_id as copy_of",
        )
    )
    clustered_docs = lookup_join(
        sketches.select("doc_id", "digest"), clusters_by_digest, "digest"
    )
    return scratch.result(clustered_docs.drop("digest"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    paths: ChosenPathConfig = ChosenPathConfig(),
) -> DataFrame:
    """Return the rows with the lowest `doc_id` in each cluster or a null `doc_id`, unchanged."""
    clusters = cluster_near_duplicates(documents, shingle_words, paths)
    duplicate_ids = clusters.filter("doc_id != class_id").select("doc_id")
    return documents.join(
        broadcast_if_small(duplicate_ids, duplicate_ids.count()), "doc_id", "left_anti"
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketches = [
            (
                blake2b(shingles, digest_size=16).digest(),
                len(shingles),
                minhash_signature(shingles),
            )
            for shingles in shingle_sets(batch["text"], shingle_words)
        ]
        yield record_batch(
            doc_id=batch["doc_id"], sketch=pa.array(sketches, SKETCH_TYPE)
        )
