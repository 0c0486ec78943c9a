import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from placekin.llm.chosen_path import ChosenPathConfig
from placekin.llm.components import find_components
from placekin.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from placekin.llm.jobs import near_duplicate_classes
from placekin.llm.scratch import ScratchSpace
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe, prose, read_rows, tokenise


def brute_force(rows):
    """Return (doc_id, class_id, n_links) using exact Jaccard on all pairs that share a shingle."""
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        words = tokenise(text) or [text or ""]
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    degrees = Counter()
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {pair for ids in posting_lists for pair in combinations(ids, 2)}:
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]):
            degrees.update((a, b))
            if clusters[a] is not clusters[b]:
                clusters[a] |= clusters[b]
                clusters.update(dict.fromkeys(clusters[a], clusters[a]))
    return [(doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in shingles]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_large_clusters_chains_and_edge_cases_match_brute_force(spark):
    words = prose(3, 400).split()
    texts = [
        *(apply_random_edits(prose(1, 200), i, i % 7) for i in range(200)),
        *(f"{prose(2, 300)} copy{i}" for i in range(150)),
        *(" ".join(words[i : i + 100]) for i in range(0, 300, 5)),
        *(f"{prose(4, 40)} {prose(100 + i, 40)}" for i in range(150)),
        *[prose(5, 30), prose(5, 30).upper().replace("É", "é") + "!"] * 20,
        *["two words", "Two, words.", "words two"],
        *[prose(6, 30_000), apply_random_edits(prose(6, 30_000), 1, 100)],
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts, -5), (0, texts[5]), (None, texts[0])]
    clusters_df = cluster_near_duplicates(
        make_dataframe(spark, rows), paths=ChosenPathConfig(bucket_size=32)
    )
    assert_same_rows(clusters_df.drop("copy_of").collect(), brute_force(rows))


def test_recall_at_threshold_and_no_matches_below_it(spark):
    # Sharing 40 of 50 shingles is exactly at the Jaccard threshold; 39 of 50 is below it.
    rows = [(i, prose(i, 54)) for i in range(1200)]
    rows += [(i + 1200, prose(i, 44 if i < 1000 else 43)) for i in range(1200)]
    documents_df = make_dataframe(spark, [*rows, (None, rows[0][1])])
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    dropped_ids = set(range(2400)) - {row.doc_id for row in deduped_df.collect()}
    assert dropped_ids <= set(range(1200, 2200)) and len(dropped_ids) >= 990
    assert deduped_df.filter("doc_id is null").count() == 1


def test_runs_needed_increases_with_bucket_depth_and_recall():
    default_config = ChosenPathConfig()
    assert (
        default_config.runs_needed(1)
        < default_config.runs_needed(6)
        < ChosenPathConfig(recall=0.999).runs_needed(6)
    )
    assert ChosenPathConfig(threshold=1).runs_needed(9) == 1
    with pytest.raises(ValueError):
        ChosenPathConfig(recall=1)


def test_connected_components_of_chains_too_large_for_one_task(spark):
    chains = np.random.default_rng(0).permutation(120).reshape(3, 40).tolist()
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    result_df = find_components(
        ScratchSpace(spark), spark.createDataFrame(edges, "a bigint, b bigint"), 40
    )
    assert dict(result_df.collect()) == {
        node: min(chain) for chain in chains for node in chain
    }


def test_job_matches_brute_force(spark, sample_corpus):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_corpus, "documents")
    ]
    assert_same_rows(
        near_duplicate_classes(spark, sample_corpus).collect(), brute_force(rows)
    )
