"""Build packed training sequences from raw documents: python corpus_pipeline.py FOLDER OUTPUT.

Each stage takes the session, the previous stage's output and the input table directory. All stages
except the last preserve the input columns, including any extra ones. Empty input produces empty
output. The first stage drops null and blank texts. Rows with a null `doc_id` are excluded from
comparisons and retained. Rows with the same id count as one document and are kept or dropped
together.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekin.llm.decontamination import drop_contaminated
from placekin.llm.jaccard_join import drop_near_duplicates
from placekin.llm.jobs import MIN_QUALITY, train_quality_model, with_checksums
from placekin.llm.line_dedup import drop_frequent_lines
from placekin.llm.packing import pack_documents
from placekin.llm.quality import drop_low_quality
from placekin.llm.scratch import ScratchSpace
from placekin.llm.tables import read_table
from placekin.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labels table and filter out low-quality documents."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir, docs), MIN_QUALITY)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten documents. Documents left empty are retained."""
    nested_df = docs.selectExpr("doc_id", "text", "struct(* except (text)) as rest")
    overrides = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    columns = (
        overrides.get(name, F.col("rest")[name]).alias(name) for name in docs.columns
    )
    return drop_frequent_lines(nested_df).select(*columns)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words come from the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning one row per chunk with its token ids and checksum."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materialising each stage's output as Parquet."""
    scratch = ScratchSpace(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.result(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "folder", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.folder).write.parquet(options.output)
