import random

from placekin.llm.decontamination import drop_contaminated, find_contamination
from placekin.llm.jobs import benchmark_overlap
from placekin.llm.tables import SCHEMAS
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_rows,
    make_dataframe,
    prose,
    tokenise,
)


def brute_force(documents, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenise(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    for doc_id, text in documents:
        words = tokenise(text)
        overlap = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)) if doc_id is not None else ():
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    overlap.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        contaminated = bool(overlap) and 20 * len(overlap) >= len(words)
        yield doc_id, len(words), len(overlap), sorted(overlap), sorted(
            matched_ids
        ), contaminated


def test_edge_cases_and_short_items_match_brute_force(spark):
    rng = random.Random(0)
    # A two-word vocabulary produces chance n-gram repeats and frequent ties between minima.
    binary_texts = [
        " ".join(rng.choices("xy", k=rng.randint(9, 90))) for _ in range(120)
    ]
    passage = prose(1, 40).split()
    short_texts = [prose(size, size) for size in (1, 2, 3, 7, 12)]
    items = [
        *enumerate(
            [*binary_texts[:15], " ".join(passage), *short_texts, "z " * 30, None, "?!"]
        )
    ]
    items += [(None, prose(8, 14)), items[15], (0, prose(9, 13))]
    texts = [
        *binary_texts[15:],
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(50 + n, 5)}, {' - '.join(passage[n : 2 * n]).title()}!"
            for n in range(11, 16)
        ),
        *(
            f"{prose(20, 30)} {text}"
            for text in [*short_texts, prose(8, 14), prose(9, 13), "z " * 500]
        ),
        " ".join(passage[:8]),
        " ".join(passage[8:16]),
        f"{prose(21, 60_000)} {' '.join(passage)}",
    ]
    documents = [*enumerate(texts), (3, texts[3]), (None, " ".join(passage))]
    result_df = find_contamination(
        make_dataframe(spark, documents),
        make_dataframe(spark, items, SCHEMAS["benchmark"]),
    )
    actual = [
        (*row[:3], [pos for span in row.spans for pos in range(*span)], *row[4:])
        for row in result_df.collect()
    ]
    assert_same_rows(actual, brute_force(documents, items))


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = prose(1, 13)
    df = make_dataframe(
        spark, [(size, f"{prose(2, size - 13)} {item}") for size in (260, 261)]
    )
    clean_df = drop_contaminated(
        df, make_dataframe(spark, [("q1", item)], "item_id string, text string")
    )
    assert clean_df.collect() == df.filter("doc_id = 261").collect()
    assert (
        drop_contaminated(df, make_dataframe(spark, [], SCHEMAS["benchmark"])).count()
        == 2
    )


def test_job_matches_reference(spark, sample_corpus):
    actual = benchmark_overlap(spark, sample_corpus).collect()
    assert any(row.contaminated for row in actual)
    assert_same_rows(actual, reference_rows("benchmark_overlap", sample_corpus))
