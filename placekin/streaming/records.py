"""Tables maintained incrementally from incoming JSON-line shards and article revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekin.operators.coordinates import get_latest_coordinates
from placekin.operators.history import geotagged_ids
from placekin.sinks.versions import Output
from placekin.sources import json_lines
from placekin.sources.tables import read_table, stream_table
from placekin.streaming.runner import append_rows, upsert_rows


def stream_ingest_shards(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate and prune JSON lines as they arrive, maintaining running counts per shard.

    Lines are parsed once into the `lines` table, partitioned by outcome and shard. Kept lines store
    their fields, rejected lines their raw text, and pruned lines only their ID. The counts are
    streamed from that table.
    """
    target = Output(spark, output)
    classified_df = json_lines.classify(json_lines.stream_lines(spark, folder))
    page_ids = geotagged_ids(read_table(spark, folder, "coords"))
    lines_df = page_ids.mark(classified_df, "geotagged").selectExpr(
        "line_id",
        "status",
        *(f"if(geotagged, {name}, null) as {name}" for name in json_lines.FIELDS),
        "if(status = 'ok', null, json_line) as json_line",
        "if(status = 'ok', if(geotagged, 'kept', 'pruned'), 'rejected') as outcome",
        "shard",
    )
    append_rows(lines_df, target / "lines", ["outcome", "shard"])
    stored_df = spark.readStream.schema(lines_df.schema).parquet(
        (target / "lines" / "rows").path
    )
    count_exprs = (
        f"count_if(outcome = '{name}') as {name}"
        for name in ("rejected", "kept", "pruned")
    )
    shard_counts_df = stored_df.groupBy("shard").agg(
        F.expr("count(*) as total_lines"), *map(F.expr, count_exprs)
    )
    return upsert_rows(shard_counts_df, target / "shard_account", ["shard"])


def stream_latest_coordinates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the title and coordinates of each page's latest revision, in any arrival order."""
    latest_df = get_latest_coordinates(stream_table(spark, folder, "article_texts"))
    return upsert_rows(latest_df, Output(spark, output) / "live_coordinates", ["id"])
