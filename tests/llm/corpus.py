"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placekin.definitions import build_query
from placekin.llm.tables import SCHEMAS

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "\n\n", "!!!", "\x00", "é", "İ ſ K", "a" * 300]
EDGE_CASE_TEXTS += ["😀 日本語 \u00a0\u2003 x"]

# Column names that operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "key",
    "words",
    "path",
    "group",
    "n_lines",
    "dropped_lines",
    "rest",
    "a.b",
)


def prose(seed: int, words: int, letters: str = "abcdefghiklmnoprstué") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)
    )


def tokenise(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns that may collide with operators' internal columns."""
    extra_columns = (f"'extra' as `{name}`" for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(arrow_table(rows, schema), schema).selectExpr(
        "*", *extra_columns
    )


def write_corpus(folder: Path, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def reference_rows(name: str, folder: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"create view {table} as from '{folder}/{table}.parquet'"
            )
        return connection.sql(build_query(name)).fetchall()
