import numpy as np
import pytest

from placekin.llm.jobs import nearest_embeddings
from placekin.llm.permutation_index import InvertedFiles, build_index
from tests.compare import assert_same_rows
from tests.llm.corpus import make_dataframe, read_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def measure_recall(results, vectors: dict, query_ids, k: int) -> float:
    """Validate scores and ranks, then return recall@k against brute-force nearest neighbors."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        cosines = dict(zip(ids, matrix @ matrix[ids.index(query_id)]))
        del cosines[query_id]
        rows = sorted(
            (row for row in results if row.query_id == query_id), key=lambda x: -x.score
        )
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert all(abs(row.score - cosines[row.vec_id]) < 1e-12 for row in rows)
        hits += len(
            {row.vec_id for row in rows} & {*sorted(cosines, key=cosines.get)[-k:]}
        )
    return hits / k / len(query_ids)


def test_inverted_files_compute_spearman_footrule_distance():
    rng = np.random.default_rng(0)
    permutations = np.array([rng.permutation(12) for _ in range(50)])
    ranks = np.minimum(np.argsort(permutations), 4)
    distances = InvertedFiles.of(permutations[:, :4], 12).footrule(permutations[0, :4])
    assert distances.tolist() == np.abs(ranks - ranks[0]).sum(1).tolist()


def test_recall_across_multiple_shards_and_blocks(spark):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(2400, 16)).tolist()))
    df = make_dataframe(spark, vectors.items(), VECTORS_SCHEMA)
    index = build_index(df, 3, pivots=96, prefix=16, shard_size=700)
    queries_df = df.filter("vec_id < 800")
    assert index.shard_count == 4 and index.reranked < 0.25
    recall = measure_recall(
        index.search(queries_df, 3).collect(), vectors, range(800), 3
    )
    assert recall >= 0.9 and index.recall(queries_df, 3) == pytest.approx(recall)


def test_breaks_ties_by_id_and_ignores_invalid_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0],
    ]
    duplicates = [(i, [3.0, 4.0]) for i in range(100, 400)]
    extra_rows = [duplicates[0], (None, [3.0, 4.0]), (50, [-2.0, 0.0])]
    df = make_dataframe(
        spark, [*enumerate(invalid), *duplicates, *extra_rows], VECTORS_SCHEMA
    )
    actual = (
        build_index(df, 2, shard_size=128)
        .search(df.filter("vec_id <= 101"), 2)
        .collect()
    )
    expected = [(50, 1, 100, -0.6), (50, 2, 101, -0.6)]
    expected += [
        (100, 1, 101, 1.0),
        (100, 2, 102, 1.0),
        (101, 1, 100, 1.0),
        (101, 2, 102, 1.0),
    ]
    assert_same_rows(actual, expected)


def test_search_with_fewer_than_k_candidates(spark):
    df = make_dataframe(spark, [(0, [1.0, 0.0]), (1, [0.0, 2.0])], VECTORS_SCHEMA)
    actual = build_index(df, 5).search(df, 5).collect()
    assert_same_rows(actual, [(0, 1, 1, 0.0), (1, 1, 0, 0.0)])


def test_recall_on_sample_corpus(spark, sample_corpus):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_rows(sample_corpus, "embeddings")
    }
    results = nearest_embeddings(spark, sample_corpus).collect()
    assert (
        measure_recall(results, vectors, [key for key in vectors if key % 50 == 0], 5)
        >= 0.9
    )
