"""Segment concatenated names, such as "cheappillsonline", into their most likely words."""

import math
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.llm.arrays import record_batch
from placekin.operators.joins import lookup_join

MAX_WORD_CHARS = 24
# Per-character factor by which an out-of-vocabulary word is less likely than a word seen once.
UNKNOWN_PENALTY = 10


def count_words(texts: DataFrame) -> DataFrame:
    """Return (word, occurrences) for the lowercased letter sequences in the `text` column."""
    words = texts.selectExpr(
        r"explode(regexp_extract_all(lower(text), '\\p{L}+', 0)) as word"
    )
    return words.groupBy("word").agg(F.expr("count(*) as occurrences"))


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return (name, words) for each distinct non-empty `name`, using a unigram model of the counts.

    The vocabulary can be any size because each name is joined only to the words it contains.
    """
    total = word_counts.selectExpr("sum(occurrences)").first()[0] or 1
    max_length_sql = f"least(length(name) - start + 1, {MAX_WORD_CHARS})"
    substrings = (
        names.select("name")
        .filter("name != ''")
        .distinct()
        .selectExpr("name", "explode(sequence(1, length(name))) as start")
        .selectExpr("name", "start", f"explode(sequence(1, {max_length_sql})) as size")
        .selectExpr("name", "substring(name, start, size) as word")
    )
    known_words_sql = (
        "collect_set(struct(word, occurrences)) filter (where occurrences > 0)"
    )
    return (
        lookup_join(
            substrings, word_counts.select("word", "occurrences"), "word", "left"
        )
        .groupBy("name")
        .agg(F.expr(f"map_from_entries({known_words_sql}) as known"))
        .mapInArrow(
            partial(_segment_batches, total=total), "name string, words array<string>"
        )
    )


def viterbi(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Return the most probable unigram segmentation, breaking ties by the longer last word."""

    def cost(word: str) -> float:
        if word in counts:
            return math.log((total + 1) / counts[word])
        return math.log(total + 1) + len(word) * math.log(UNKNOWN_PENALTY)

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            min((best[start][0] + cost(name[start:end]), start) for start in range(end))
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _segment_batches(
    batches: Iterator[pa.RecordBatch], total: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [
            viterbi(row["name"], dict(row["known"]), total) for row in batch.to_pylist()
        ]
        yield record_batch(
            name=batch["name"], words=pa.array(words, pa.list_(pa.string()))
        )
