"""Helpers for checkpoints that survive executor loss and for parallelizing work across all cores."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from placekin.session import is_local, task_count

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory. It must be configured except in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not checkpoint_dir and not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="placekin-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a reliable checkpoint."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_table(df: DataFrame, compact: bool = False) -> DataFrame:
    """Materialize the DataFrame as Parquet. Unlike `stage`, this gives the planner its actual size.

    `compact` uses zstd compression, trading a little CPU for less disk space.
    """
    spark = df.sparkSession
    path = new_staging_path(spark, "table")
    df.write.parquet(path, compression="zstd" if compact else None)
    return spark.read.schema(df.schema).parquet(path)


def repartition_for_parsing(df: DataFrame, even_parts: bool = True) -> DataFrame:
    """Repartition across all cores before costly parsing, unless there are enough balanced partitions."""
    if not even_parts:
        return df.repartition(task_count(df.sparkSession))
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], max_workers: int = 8
) -> list:
    """Run independent Spark actions concurrently; return their results or raise the first error."""
    shared_folder(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
