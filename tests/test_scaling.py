"""Cluster scalability tests: skew handling, no single-node bottlenecks, and task retries."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from placekin.jobs import JOBS
from placekin.operators import joins, neighbors
from placekin.operators.feed import thin_copies
from placekin.operators.joins import BROADCAST_BYTES_SETTING, KeySet, broadcast_if_small
from placekin.operators.ranking import number_rows, top_per_group
from placekin.operators.staging import shared_folder, repartition_for_parsing
from placekin.operators.tiles import (
    STRAND_CELLS_SETTING,
    Grid,
    PageVectors,
    shares_across_strands,
)
from placekin.operators.weighting import with_document_frequency, with_numbered_users
from placekin.plans.snapshot import Snapshot
from placekin.session import LOCAL_DEFAULTS, apply_runtime_defaults
from tests.compare import assert_matches_reference

# Make Spark plan a few megabytes of data as it would plan terabytes.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def skewed_cells(spark, settings):
    """Yield skewed cells where one user has a third of the rows and one page another third."""
    with settings(LARGE_SCALE_SETTINGS):
        yield spark.range(120_000, numPartitions=12).selectExpr(
            "if(id % 3 = 0, 'hot', string(id)) as rpageid",
            "if(id % 3 = 1, 'bot', string(id)) as user_key",
            "md5(string(id)) as payload",
        )


def final_plan(df):
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_document_frequency_uses_skew_join(skewed_cells):
    assert "skew=true" in final_plan(with_document_frequency(skewed_cells))


def test_user_numbering_assigns_unique_ids_with_skew_join(skewed_cells):
    numbered_df = with_numbered_users(
        skewed_cells.withColumn("name", F.col("user_key"))
    )
    assert "skew=true" in final_plan(numbered_df)
    users = numbered_df.groupBy("name", "user_key", "df").count().toArrow().to_pydict()
    assert (
        len(users["name"])
        == len(set(users["name"]))
        == len(set(users["user_key"]))
        == 80_001
    )
    assert users["df"] == users["count"]


def test_key_set_results_match_with_and_without_broadcast(
    spark, settings, skewed_cells
):
    ids_df = spark.range(1000).selectExpr("if(id < 400, 'hot', string(id)) as rpageid")
    broadcast_keys = KeySet(ids_df, "rpageid")
    with settings({BROADCAST_BYTES_SETTING: "1000"}):
        shuffled_keys = KeySet(ids_df, "rpageid")
    assert "Exchange hashpartitioning" not in final_plan(
        broadcast_keys.keep(skewed_cells)
    )
    assert "skew=true" in final_plan(shuffled_keys.keep(skewed_cells))
    for keys in (broadcast_keys, shuffled_keys):
        assert keys.keep(skewed_cells).count() == 40_400
        match_counts_df = keys.mark(skewed_cells, "found").groupBy("found").count()
        assert dict(match_counts_df.collect()) == {True: 40_400, False: 79_600}


def test_large_key_set_prefilters_most_unmatched_rows_before_shuffle(
    spark, settings, monkeypatch
):
    # Match the keys-per-word ratio of a full-size filter holding 8 million keys.
    monkeypatch.setattr(joins, "SIEVE_WORDS", 256)
    with settings({BROADCAST_BYTES_SETTING: "0"}):
        keys = KeySet(spark.range(1000), "id")
    prefiltered_dfs = []

    def capture_prefiltered(df):
        prefiltered_dfs.append(df)
        return df

    assert keys.keep(spark.range(101_000), capture_prefiltered).count() == 1000
    assert "Exchange hashpartitioning" not in final_plan(prefiltered_dfs[0])
    assert 1000 < prefiltered_dfs[0].count() < 2500


@pytest.mark.parametrize("rows, broadcast", [(10**6, True), (10**7, False)])
def test_broadcasts_only_small_tables(skewed_cells, rows, broadcast):
    joined_df = skewed_cells.join(
        broadcast_if_small(skewed_cells, rows), "payload", "left_semi"
    )
    assert ("Broadcast" in final_plan(joined_df)) == broadcast


def test_block_join_splits_key_skewed_on_both_sides(spark, settings, monkeypatch):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 50)
    left, right = (
        spark.range(900).selectExpr("if(id < 600, 0, id) k", f"id {x}") for x in "ab"
    )
    with settings(LARGE_SCALE_SETTINGS):
        pairs_df = joins.block_join(left, right, ["k"]).select(
            "a", "b", F.spark_partition_id()
        )
        rows = pairs_df.toArrow().to_pandas()
    assert len(rows.drop_duplicates(["a", "b"])) == len(rows) == 600 * 600 + 300
    assert rows.iloc[:, 2].value_counts().max() < len(rows) / 10


def test_strand_replication_for_skewed_user_is_spread_across_tasks(spark, settings):
    df = spark.range(3200).selectExpr(
        "'bot' user_key", "int(id) page", "1D weight", "1D unit"
    )
    with settings(LARGE_SCALE_SETTINGS):
        replicated_df = shares_across_strands(PageVectors(df, Grid(32, 32)))
        row_counts = Counter(replicated_df.select(F.spark_partition_id()).collect())
    assert (
        row_counts.total() == 2 * 32 * 32
        and max(row_counts.values()) <= row_counts.total() / 6
    )


def test_distance_sweep_needs_one_shuffle_and_no_join_after_search(
    spark, settings, odd_wiki
):
    with settings(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_BYTES_SETTING: "0"}
    ):
        sweep_df = JOBS["far_distance_sweep"](spark, odd_wiki)
        post_search_plan = final_plan(sweep_df).split("MapInArrow")[0]
        assert_matches_reference(sweep_df.toArrow(), "far_distance_sweep", odd_wiki)
    assert "Join" not in post_search_plan and post_search_plan.count("Exchange") == 1


def test_snapshot_comparison_uses_numeric_user_keys_in_both_searches(
    spark, monkeypatch, odd_wiki
):
    key_types, map_tiles = [], neighbors.map_tiles

    def spy_map_tiles(vectors, tile_fn, schema):
        key_types.append(dict(vectors.cells.dtypes)["user_key"])
        return map_tiles(vectors, tile_fn, schema)

    monkeypatch.setattr(neighbors, "map_tiles", spy_map_tiles)
    churn_df = JOBS["snapshot_neighbor_churn"](spark, odd_wiki)
    assert_matches_reference(churn_df.toArrow(), "snapshot_neighbor_churn", odd_wiki)
    assert key_types == ["bigint", "bigint"]


def test_local_defaults_are_not_applied_on_cluster():
    applied = {}
    conf = SimpleNamespace(get=applied.get, set=applied.__setitem__)
    apply_runtime_defaults(
        SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"), conf=conf)
    )
    assert applied and not applied.keys() & LOCAL_DEFAULTS.keys()


def test_top_per_group_applies_partial_limit_before_shuffle(skewed_cells):
    plan = final_plan(top_per_group(skewed_cells, "rpageid", "payload", 10))
    assert "Partial" in plan.split("Exchange")[1].split("WindowGroupLimit")[1]


def test_removes_most_duplicates_without_shuffle(spark):
    result_df = thin_copies(
        spark.range(80_000).selectExpr("id % 2 as rid", "string(null) as runm")
    )
    assert "Exchange" not in final_plan(result_df)
    assert result_df.count() < 1000 and set(result_df.collect()) == {
        (0, None),
        (1, None),
    }


def test_repartitions_only_when_partitions_are_too_few_or_uneven(spark):
    cores = spark.sparkContext.defaultParallelism
    single_partition_df, parallel_df = (
        spark.range(100, numPartitions=n) for n in (1, cores)
    )
    assert repartition_for_parsing(single_partition_df).rdd.getNumPartitions() == cores
    assert "Exchange" not in final_plan(repartition_for_parsing(parallel_df))
    assert "Exchange" in final_plan(
        repartition_for_parsing(parallel_df, even_parts=False)
    )


def test_row_numbering_is_distributed_and_survives_task_failure(skewed_cells):
    def fail_once(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 3
        ):
            raise OSError("the executor is gone")

    flaky_df = skewed_cells.mapInArrow(fail_once, skewed_cells.schema)
    numbered_df = number_rows(flaky_df, ["rpageid", "payload"], "nth")
    rows = numbered_df.withColumn("task", F.spark_partition_id()).toArrow()
    sorted_rows = rows.sort_by([("rpageid", "ascending"), ("payload", "ascending")])
    assert sorted_rows["nth"].to_pylist() == list(range(1, 120_001))
    assert max(rows["task"].value_counts().field("counts").to_pylist()) < 12_000


def test_edit_counts_read_only_required_columns(spark, sample_wiki, settings):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(Snapshot.read(spark, sample_wiki).cells)
    assert (
        "ReadSchema: struct<rpageid:string,runm:string,ruid:string,ruip:string>" in plan
    )
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_count" in plan


def test_staging_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in shared_folder(spark)


def test_staging_on_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "name",
    [
        "similar_far_pages",
        "merge_edit_counts",
        "stream_edit_counts",
        "stream_ingest_shards",
    ],
)
def test_jobs_match_reference_with_small_tiles_and_no_broadcast(
    spark, settings, odd_wiki, name
):
    low_size_limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_BYTES_SETTING: "0",
        STRAND_CELLS_SETTING: "100",
    }
    with settings(low_size_limits):
        assert_matches_reference(JOBS[name](spark, odd_wiki).toArrow(), name, odd_wiki)
