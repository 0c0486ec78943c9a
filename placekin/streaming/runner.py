"""Write streams to tables with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from placekin.sinks.keyed_table import KeyedTable
from placekin.sinks.versions import Output


def append_rows(
    df: DataFrame, output: Output, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append to the output's `rows` Parquet table, whose metadata log hides uncommitted batches."""
    path = (output / "rows").path
    _run_available_now(
        df.writeStream.format("parquet").partitionBy(*partition_by), output, path
    )
    return output.spark.read.schema(df.schema).parquet(path)


def upsert_rows(df: DataFrame, output: Output, key_columns: Sequence[str]) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into a keyed table."""
    table = KeyedTable(output, df.schema.toNullable().toDDL(), key_columns)
    apply_updates(df, output, table.merge)
    return table.read()


def apply_updates(
    df: DataFrame, output: Output, process_batch: Callable[[DataFrame], None]
) -> None:
    """Call `process_batch` with the updated rows of each micro-batch.

    The callback must be idempotent, because the last batch may be replayed after a restart.
    """
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    _run_available_now(writer, output)


def _run_available_now(
    writer: DataStreamWriter, output: Output, path: str | None = None
) -> None:
    checkpoint = (output / "checkpoint").path
    writer.trigger(availableNow=True).start(
        path, checkpointLocation=checkpoint
    ).awaitTermination()
