"""Remove boilerplate lines shared by many documents, using only built-in Spark functions."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.llm.scratch import ScratchSpace
from placekin.operators.joins import lookup_join

LINES_SQL = r"split(coalesce(text, ''), '\n', -1)"


def drop_frequent_lines(
    documents: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Remove lines that occur in at least `min_documents` documents from each `text`.

    Lines are normalized by trimming whitespace and lowercasing A-Z, then compared by a 128-bit
    hash. Lines shorter than `min_chars` code points after normalization are always kept.

    Returns every input row with the cleaned `text` and its other columns, and adds or replaces
    `n_lines`, `n_dropped` and `dropped_lines` (zero-based positions). A null text is treated as one
    empty line. Duplicate rows count as one document, and rows with a null `doc_id` keep all lines.
    """
    scratch = ScratchSpace(documents.sparkSession)
    line_hashes = scratch.table(_hash_lines(documents, min_chars))
    # Both stages of a distinct count aggregate map-side before shuffling, so even a line that
    # occurs in every document does not cause skew.
    frequent_hashes = (
        line_hashes.groupBy("high", "low")
        .agg(F.expr("count(distinct doc_id) as documents"))
        .filter(f"documents >= {min_documents}")
        .drop("documents")
    )
    dropped_positions = scratch.result(
        lookup_join(line_hashes, frequent_hashes, ["high", "low"])
        .groupBy("doc_id")
        .agg(F.expr("sort_array(collect_set(position)) as dropped_lines"))
    )
    dropped_sql = "coalesce(dropped_lines, array())"
    retained_sql = f"transform(array_except(sequence(0, size(lines) - 1), {dropped_sql}), at -> lines[at])"
    return (
        documents.drop("dropped_lines")
        .join(dropped_positions.hint("shuffle_hash"), "doc_id", "left")
        .withColumns(
            {
                # The outer lambda only binds `lines`, to avoid re-splitting the text for each line.
                "text": F.expr(
                    rf"transform(array({LINES_SQL}), lines -> array_join({retained_sql}, '\n'))[0]"
                ),
                "n_lines": F.expr(f"bigint(size({LINES_SQL}))"),
                "n_dropped": F.expr(f"bigint(size({dropped_sql}))"),
                "dropped_lines": F.expr(dropped_sql),
            }
        )
    )


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return (doc_id, position, high, low) for each line eligible for removal.

    `high` and `low` are the two 64-bit halves of the normalized line's hash.
    """
    lines = documents.filter("doc_id is not null").selectExpr(
        "doc_id", f"posexplode({LINES_SQL}) as (position, line)"
    )
    stripped = F.btrim("line", F.lit(whitespace))
    return (
        lines.filter(F.length(stripped) >= min_chars)
        .withColumn("key", F.translate(stripped, ascii_uppercase, ascii_lowercase))
        .selectExpr(
            "doc_id", "position", "xxhash64(0, key) as high", "xxhash64(1, key) as low"
        )
    )
