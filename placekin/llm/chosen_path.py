"""Find similar-set candidates with Chosen Path (Christiani, Pagh and Sivertsen, ICDE 2018).

Each set is first embedded as a fixed number of MinHash tokens. A run starts with all sets in one
bucket. An oversized bucket samples about 1 / threshold token positions and assigns each set to one
child bucket per sampled token, so a pair at the threshold is expected to collide in one child.
Small buckets are compared by brute force. A dense bucket (one whose sets are mostly similar) would
never shrink enough, so it is emitted as one group. Runs repeat until the target recall is reached.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.llm.arrays import sizes_to_offsets, mix64, record_batch
from placekin.llm.components import find_local_components
from placekin.llm.scratch import ScratchSpace
from placekin.llm.texts import Texts
from placekin.operators.joins import broadcast_if_small, lookup_join

NUM_PERMUTATIONS = 128
MINHASH_DTYPE = np.dtype("<u4")
MULTIPLIERS = (mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)) | 1).astype(
    MINHASH_DTYPE
)[:, None]

# Number of tokens, one bit from each, used to estimate the mean similarity within a bucket.
DENSITY_BITS = 32
# Depth that sets the initial number of runs; more are added only if a bucket splits deeper.
EXPECTED_DEPTH = 6


@dataclass(frozen=True)
class ChosenPathConfig:
    """Search settings: pairs at or above `threshold` are found with probability >= `recall`."""

    threshold: float = 0.8
    recall: float = 0.99
    bucket_size: int = 512

    def __post_init__(self):
        if not (
            0.25 <= self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_size > 1
        ):
            raise ValueError(
                "need a threshold from 0.25 to 1, a recall below 1 and buckets of two"
            )

    @property
    def min_agreement(self) -> int:
        """Minimum matching tokens per pair; this cutoff uses 10% of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreements()), (1 - self.recall) / 10, "right"
            )
        )

    def runs_needed(self, depth: int) -> int:
        """Return the number of runs needed to reach the target recall after `depth` splits."""
        match_fraction = np.arange(NUM_PERMUTATIONS + 1) / NUM_PERMUTATIONS
        extra_prob, branches = math.modf(1 / self.threshold)
        collision_prob = np.arange(NUM_PERMUTATIONS + 1) >= self.min_agreement
        for _ in range(depth):
            split_prob = 1 - match_fraction * collision_prob
            collision_prob = 1 - split_prob**branches * (
                1 - extra_prob + extra_prob * split_prob
            )
        pmf = self._agreements()
        miss_prob = 1 - collision_prob
        return next(
            runs for runs in count(1) if pmf @ miss_prob**runs <= 1 - self.recall
        )

    def _agreements(self) -> np.ndarray:
        """Return the binomial PMF of the matching token count for a pair at the threshold."""
        return np.array(
            [
                math.comb(NUM_PERMUTATIONS, k)
                * self.threshold**k
                * (1 - self.threshold) ** (NUM_PERMUTATIONS - k)
                for k in range(NUM_PERMUTATIONS + 1)
            ]
        )


def minhash_signature(shingles: np.ndarray) -> bytes:
    """Return the MinHash signature of shingle hashes: the minimum under each permutation."""
    values = (shingles >> 32).astype(MINHASH_DTYPE)
    chunks = (values[start : start + 2048] for start in range(0, len(values), 2048))
    return reduce(
        np.minimum, ((MULTIPLIERS * chunk).min(1) for chunk in chunks)
    ).tobytes()


def find_candidate_links(
    scratch: ScratchSpace, signatures: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return edges (doc_id, leader) linking candidate matches among signatures (doc_id, tokens).

    Each group found in a bucket is emitted as a star graph rather than as all of its pairs.
    """
    links = []
    completed_runs = 0
    depth = EXPECTED_DEPTH
    while completed_runs < (required_runs := config.runs_needed(depth)):
        new_links, reached_depth = _run_repetitions(
            scratch, signatures, range(completed_runs, required_runs), config
        )
        links.append(new_links)
        completed_runs = required_runs
        depth = max(depth, reached_depth)
    return reduce(DataFrame.union, links)


def _run_repetitions(
    scratch: ScratchSpace, signatures: DataFrame, runs: range, config: ChosenPathConfig
) -> tuple[DataFrame, int]:
    """Execute the runs level by level and return their links and the maximum bucket depth."""
    roots = signatures.selectExpr(
        "*", f"explode(sequence({runs.start}L, {runs.stop - 1})) as path"
    )
    # The first split leaves most sets in singleton buckets. Drop those before shuffling tokens.
    assignments = _split_buckets(roots, config).drop("tokens")
    shared_paths = assignments.groupBy("path").count().filter("count > 1").drop("count")
    assignments = lookup_join(assignments, shared_paths, "path").join(
        signatures, "doc_id"
    )
    small_buckets = []
    star_edges = []
    temp_tables = []
    for depth in count(1):
        assignments = scratch.table(assignments.select("path", "doc_id", "tokens"))
        large_buckets = scratch.table(_find_large_buckets(assignments, config))
        temp_tables += [assignments, large_buckets]
        num_large, num_to_split = large_buckets.selectExpr(
            "count(*)", "count_if(not alike)"
        ).first()
        assignments = lookup_join(
            assignments, broadcast_if_small(large_buckets, num_large), "path", "left"
        )
        small_buckets.append(assignments.filter("alike is null"))
        star_edges.append(
            assignments.filter("alike and doc_id != leader").select("doc_id", "leader")
        )
        if not num_to_split:
            break
        assignments = _split_buckets(assignments.filter("not alike"), config)
    brute_force_edges = (
        reduce(DataFrame.union, small_buckets)
        .groupBy("path")
        .agg(F.expr("sort_array(collect_list(struct(doc_id, tokens))) as members"))
        .filter("size(members) > 1")
        .select("members")
        .mapInArrow(
            partial(_brute_force, least=config.min_agreement),
            "doc_id long, leader long",
        )
    )
    links = scratch.table(
        reduce(DataFrame.union, star_edges, brute_force_edges).distinct()
    )
    scratch.release(*temp_tables)
    return links, depth


def _split_buckets(assignments: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Assign each set to its child buckets. A bucket's path determines the positions it samples."""
    branches_sql = f"int({1 / config.threshold!r}D + pmod(xxhash64(path), 1024) / 1024)"
    position_sql = f"pmod(xxhash64(path, branch), {NUM_PERMUTATIONS})"
    token_sql = f"substring(tokens, 1 + {MINHASH_DTYPE.itemsize} * {position_sql}, {MINHASH_DTYPE.itemsize})"
    return assignments.selectExpr(
        "*", f"explode(sequence(1, {branches_sql})) as branch"
    ).selectExpr(f"xxhash64(path, branch, {token_sql}) as path", "doc_id", "tokens")


def _find_large_buckets(assignments: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return (path, leader, alike) for oversized buckets, using partially aggregable sums.

    With one token bit mapped to +1 or -1, its squared mean estimates the fraction of pairs that
    match at that position. Once mean similarity exceeds the threshold squared, the child buckets
    would hold more sets in total than their parent.
    """
    token_exprs = (
        f"substring(tokens, {1 + MINHASH_DTYPE.itemsize * i}, 4)"
        for i in range(DENSITY_BITS)
    )
    similarity_sql = " + ".join(
        f"pow(sum(hash({token}) & 2) / count(*) - 1, 2)" for token in token_exprs
    )
    return (
        assignments.groupBy("path")
        .agg(
            F.expr("count(*) as size"),
            F.expr("min(doc_id) as leader"),
            F.expr(
                f"({similarity_sql}) / {DENSITY_BITS} >= {config.threshold**2!r}D as alike"
            ),
        )
        .filter(f"size > {config.bucket_size}")
        .drop("size")
    )


def _brute_force(
    batches: Iterator[pa.RecordBatch], least: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket on one byte per token, which can only overcount matches."""
    for batch in batches:
        doc_ids, tokens = batch["members"].flatten().flatten()
        sketches = (
            np.frombuffer(Texts.of(tokens).data, MINHASH_DTYPE)
            .astype(np.uint8)
            .reshape(-1, NUM_PERMUTATIONS)
        )
        leaders = np.arange(len(sketches))
        for start, end in pairwise(
            sizes_to_offsets(batch["members"].value_lengths().to_numpy())
        ):
            bucket = sketches[start:end]
            match_counts = (
                (bucket[:, None] == bucket).view(np.uint8).sum(2, dtype=np.uint8)
            )
            similar_pairs = np.nonzero(match_counts >= least)
            leaders[start:end] = start + find_local_components(
                len(bucket), *similar_pairs
            )
        non_leaders = np.flatnonzero(leaders != np.arange(len(sketches)))
        yield record_batch(
            doc_id=doc_ids.take(non_leaders), leader=doc_ids.take(leaders[non_leaders])
        )
