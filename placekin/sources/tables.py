"""The input tables: Parquet files or folders named <table>.parquet, read with declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from placekin.files import Folder
from placekin.session import apply_runtime_defaults

SCHEMAS = {
    "revisions": "rid bigint, rpageid string, rpagens string, rtime string, "
    "runm string, ruid string, ruip string, shard int",
    "coords": "id string, title string, lat double, lng double",
    "revision_lines": "line_id bigint, shard int, json_line string",
    "recent_edits": "rid bigint, rpageid string, rpagens string, saved_at timestamp, "
    "runm string, ruid string, ruip string, received_at timestamp",
    "article_texts": "rid bigint, rpageid string, rpagens string, rtitle string, "
    "saved_at timestamp, rtext string",
    "place_articles": "rid bigint, rpageid string, rpagens string, rtitle string, rtext string",
    "title_searches": "search_id bigint, typed_text string, searched_at timestamp",
    "history_dump": "record_id bigint, dump_path string, page_xml string",
    "article_dump": "record_id bigint, dump_path string, page_xml string",
}

# Process a backlog in bounded micro-batches so that an interruption loses little work.
# The default limit scales with the number of cores.
BATCH_BYTES_SETTING = "spark.placekin.batchBytes"
BATCH_BYTES_PER_CORE = 128 << 20


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the named table exists in `folder`."""
    return bool(Folder(spark, folder).find(f"{name}.parquet"))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table from `folder` with its declared schema."""
    return (
        apply_runtime_defaults(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{folder}/{name}.parquet")
    )


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table as a stream that picks up files as they arrive."""
    # Use a glob so that the path can match either a single file or a folder.
    return (
        file_stream_reader(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{folder}/{{{name}}}.parquet")
    )


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader with a byte limit per micro-batch."""
    default_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    max_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes))
    return apply_runtime_defaults(spark).readStream.option(
        "maxBytesPerTrigger", max_bytes
    )
