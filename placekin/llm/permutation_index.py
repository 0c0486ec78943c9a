"""Approximate nearest neighbor search by cosine similarity, using a permutation index.

Each vector is represented by a ranked list of its nearest pivots (Amato and Savino, 2008). Each
index shard stores a posting list per pivot, with the vectors that reference the pivot and its rank
in each. A query reads the posting lists of its nearest pivots, ranks the shard by Spearman's
footrule, and reranks the top candidates using the original vectors. Every query block is searched
against every shard.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.llm.arrays import sizes_to_offsets, change_mask
from placekin.llm.sampling import bounded_sample
from placekin.operators.ranking import top_per_group
from placekin.operators.staging import stage_table

SHARD_SCHEMA = (
    "shard bigint, vec_ids array<bigint>, vectors array<double>, "
    "bounds array<bigint>, members array<int>, places array<smallint>"
)
MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Approximate limit on the total vector components in a shard, query block or training sample.
MAX_COMPONENTS = 1 << 21
NUM_PROBES = 256
MIN_RERANKED_PER_NEIGHBOR = 10


@dataclass(frozen=True)
class InvertedFiles:
    """Per-pivot posting lists in CSR layout.

    For `bounds[p] <= i < bounds[p + 1]`, pivot p has rank `places[i]` for vector `members[i]`.
    """

    bounds: np.ndarray
    members: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, permutations: np.ndarray, pivots: int) -> "InvertedFiles":
        """Build posting lists from a matrix of ranked nearest pivots, one row per vector."""
        members, ranks = np.divmod(
            np.argsort(permutations, axis=None, kind="stable"), permutations.shape[1]
        )
        offsets = sizes_to_offsets(np.bincount(permutations.ravel(), minlength=pivots))
        return cls(offsets, members.astype(np.int32), ranks.astype(np.int16))

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance to `order`. Missing pivots rank `len(order)`."""
        prefix = len(order)
        spans = [slice(self.bounds[pivot], self.bounds[pivot + 1]) for pivot in order]
        query_ranks = np.repeat(
            np.arange(prefix, dtype=np.int16), np.diff(self.bounds)[order]
        )
        weights = prefix - np.maximum(
            np.concatenate([self.places[span] for span in spans]), query_ranks
        )
        members = np.concatenate([self.members[span] for span in spans])
        overlap = np.bincount(members, weights, len(self.members) // prefix)
        return prefix * (prefix + 1) - 2 * overlap.astype(np.int64)


@dataclass(frozen=True)
class PermutationIndex:
    """An index with one `shards` row per shard. `reranked` is the fraction reranked per shard."""

    shards: DataFrame
    shard_count: int
    shard_size: int
    pivots: np.ndarray
    prefix: int
    reranked: float

    def search(self, queries: DataFrame, num_neighbors: int) -> DataFrame:
        """Return nearest neighbors (query_id, rank, vec_id, score) for queries (vec_id, embedding).

        The vector with the query's own id is excluded. `score` is the cosine similarity in double
        precision, with ties broken by lowest id. Queries that fail the index's vector validation
        return no matches.
        """
        pivots = self.pivots
        prefix = self.prefix
        rerank_fraction = self.reranked
        valid_queries = _filter_valid_vectors(queries).filter(
            f"size(embedding) = {pivots.shape[1]}"
        )
        num_blocks = valid_queries.count() // self.shard_size + 1
        replicated_queries = valid_queries.selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {num_blocks}) as block",
            f"explode(sequence(0L, {self.shard_count - 1})) as shard",
        )
        replicated_shards = self.shards.selectExpr(
            "*", f"explode(sequence(0L, {num_blocks - 1})) as block"
        )
        matches = (
            replicated_shards.groupBy("shard", "block")
            .cogroup(replicated_queries.groupBy("shard", "block"))
            .applyInArrow(
                lambda shard, block: _search_shard(
                    shard, block, pivots, prefix, rerank_fraction, num_neighbors
                ),
                "query_id bigint, vec_id bigint, score double",
            )
        )
        top_matches = top_per_group(
            matches, "query_id", "score desc, vec_id", num_neighbors
        )
        return top_matches.select("query_id", "rank", "vec_id", "score")

    def recall(self, queries: DataFrame, num_neighbors: int) -> float:
        """Return the recall of `search` measured against exact brute-force nearest neighbors."""
        approximate = self.search(queries, num_neighbors).selectExpr(
            "query_id", "vec_id", "1 as found"
        )
        exact = replace(self, reranked=1.0).search(queries, num_neighbors)
        joined = exact.join(approximate, ["query_id", "vec_id"], "left")
        return joined.selectExpr("coalesce(avg(coalesce(found, 0)), 1D)").first()[0]


def build_index(
    vectors: DataFrame,
    num_neighbors: int,
    target_recall: float = 0.98,
    pivots: int = 512,
    prefix: int = 64,
    shard_size: int = 8192,
) -> PermutationIndex:
    """Index vectors (vec_id, embedding) for searches that return about `num_neighbors` results.

    At most `shard_size` vectors are sampled by id hash and collected to the driver. The sample is
    used to select pivots and to estimate, by comparison with brute-force search, the rerank
    fraction needed to reach `target_recall`.

    Rows are skipped if the id or vector is null, or if the vector is all zeros, has a null or
    non-finite component, or does not have the most common dimension. Rows are deduplicated by id.
    Other columns are ignored, and an empty index returns no matches.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dim_counts = valid_vectors.groupBy(F.expr("size(embedding) as length")).count()
    dim, num_vectors = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    valid_vectors = valid_vectors.filter(f"size(embedding) = {dim}")
    shard_size = max(min(shard_size, MAX_COMPONENTS // dim), 1)
    _, sample = _to_matrix(
        bounded_sample(valid_vectors, "vec_id", shard_size, num_vectors).toArrow(), dim
    )
    sample = _normalize(sample)
    pivot_vectors = np.random.default_rng(0).permutation(np.unique(sample, axis=0))[
        :pivots
    ]
    prefix, shard_count = min(prefix, len(pivot_vectors)), num_vectors // shard_size + 1
    shards = stage_table(
        valid_vectors.withColumn(
            "shard", F.expr(f"pmod(xxhash64(vec_id), {shard_count})")
        )
        .groupBy("shard")
        .applyInArrow(
            lambda rows: _build_shard(rows, pivot_vectors, prefix), SHARD_SCHEMA
        )
    )
    rerank_fraction = _estimate_rerank_fraction(
        sample, pivot_vectors, prefix, num_neighbors, target_recall
    )
    return PermutationIndex(
        shards, shard_count, shard_size, pivot_vectors, prefix, rerank_fraction
    )


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Return the indices of each vector's `prefix` nearest unit-norm pivots, nearest first."""
    chunks = np.array_split(vectors, len(vectors) // 1024 + 1)
    return np.concatenate(
        [np.argsort(-chunk @ pivots.T)[:, :prefix].copy() for chunk in chunks]
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr(
        "bigint(vec_id) vec_id", "cast(embedding as array<double>) embedding"
    )
    is_finite_sql = "forall(embedding, x -> abs(x) < double('infinity'))"
    return rows.filter(
        f"vec_id is not null and {is_finite_sql} and exists(embedding, x -> x != 0)"
    )


def _to_matrix(rows: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and the matrix of their vectors."""
    ids = rows["vec_id"].to_numpy()
    vectors = rows["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
    order = np.lexsort((vectors.sum(1), ids))
    order = order[change_mask(ids[order])]
    return ids[order], vectors[order]


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(1))


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / _norms(vectors)[:, None]


def _estimate_rerank_fraction(
    sample: np.ndarray,
    pivots: np.ndarray,
    prefix: int,
    num_neighbors: int,
    target_recall: float,
) -> float:
    """Estimate the fraction of the sample's footrule ranking to rerank to reach `target_recall`."""
    if len(sample) <= num_neighbors + 1:
        return 1.0
    permutations = nearest_pivots(sample, pivots, prefix)
    postings = InvertedFiles.of(permutations, len(pivots))
    depths = []
    for probe in np.random.default_rng(1).permutation(len(sample))[:NUM_PROBES]:
        nearest = np.argsort(-(sample @ sample[probe]), kind="stable")
        ranks = np.argsort(
            np.argsort(postings.footrule(permutations[probe]), kind="stable")
        )
        depths.append(ranks[nearest[nearest != probe][:num_neighbors]] + 1)
    return float(np.quantile(depths, target_recall)) / len(sample)


def _build_shard(rows: pa.Table, pivots: np.ndarray, prefix: int) -> pa.Table:
    ids, vectors = _to_matrix(rows, pivots.shape[1])
    postings = InvertedFiles.of(nearest_pivots(vectors, pivots, prefix), len(pivots))
    arrays = {"vec_ids": ids, "vectors": vectors.ravel(), **vars(postings)}
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(x)], x) for name, x in arrays.items()
    }
    return pa.table({"shard": rows["shard"][:1], **list_columns})


def _search_shard(
    shard: pa.Table,
    query_block: pa.Table,
    pivots: np.ndarray,
    prefix: int,
    rerank_fraction: float,
    num_neighbors: int,
) -> pa.Table:
    """Return the top matches in one shard for each query in the block."""
    if not shard.num_rows or not query_block.num_rows:
        return MATCH_SCHEMA.empty_table()
    column_names = ("vec_ids", "vectors", "bounds", "members", "places")
    ids, vectors, *posting_arrays = (
        shard[name][0].values.to_numpy() for name in column_names
    )
    vectors = vectors.reshape(len(ids), -1)
    postings = InvertedFiles(*posting_arrays)
    query_ids, queries = _to_matrix(query_block, pivots.shape[1])
    permutations = nearest_pivots(queries, pivots, prefix)
    norms = _norms(vectors)
    matches = []
    min_depth = MIN_RERANKED_PER_NEIGHBOR * num_neighbors
    rerank_depth = min(max(math.ceil(rerank_fraction * len(ids)), min_depth), len(ids))
    for query_id, query, query_norm, order in zip(
        query_ids, queries, _norms(queries), permutations
    ):
        sort_keys = postings.footrule(order) * len(ids) + np.arange(len(ids))
        candidates = np.sort(
            np.argpartition(sort_keys, rerank_depth - 1)[:rerank_depth]
        )
        candidates = candidates[ids[candidates] != query_id]
        scores = (vectors[candidates] * query).sum(1) / (norms[candidates] * query_norm)
        top_k = np.argsort(-scores, kind="stable")[:num_neighbors]
        matches.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)], schema=MATCH_SCHEMA
    )
