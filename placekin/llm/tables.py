"""Schemas and reader for corpus tables: Parquet files or directories named <table>.parquet."""

from pyspark.sql import DataFrame, SparkSession

from placekin.session import apply_runtime_defaults

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`. It may have more columns or wider types than in `SCHEMAS`."""
    return apply_runtime_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")
