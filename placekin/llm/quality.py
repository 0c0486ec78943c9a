"""A document quality classifier built from a few interpretable rules over text statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from placekin.llm.sampling import bounded_sample
from placekin.llm.text_statistics import FEATURE_NAMES, text_statistics
from placekin.operators.staging import repartition_for_parsing


def fit_quality(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> RuleEnsemble:
    """Train a quality classifier on labels (doc_id, quality) and the matching document texts.

    At most `max_examples` labeled documents are sampled by id hash, and their features are
    collected to the driver. Labels other than 0 and 1, and labels for missing or blank texts, are
    ignored. If a document has multiple labels, the lowest is used. If no example has label 0, the
    model accepts all texts.
    """
    valid_labels = (
        labels.filter("quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("int(min(quality)) as quality"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = bounded_sample(
        valid_labels, "doc_id", max_examples, valid_labels.count()
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", text_statistics("text").alias("statistics"))
        .groupBy("doc_id", "quality")
        .agg(F.expr("min(statistics) as statistics"))
        .select("doc_id", "quality", "statistics.*")
        .filter("words > 0")
        .toArrow()
        .sort_by("doc_id")
    )
    features = {name: examples[name].to_numpy() for name in FEATURE_NAMES}
    return fit_rule_ensemble(features, examples["quality"].to_numpy())


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add or replace `statistics`, computed over the full `text`, and a `score` from 0 to 1.

    Scores depend only on the text, so duplicate rows get the same score. Null, empty and blank
    texts score 0.
    """
    score = F.when(
        F.expr("statistics.words > 0"), model.probability("statistics")
    ).otherwise(0.0)
    featurized = repartition_for_parsing(documents).withColumn(
        "statistics", text_statistics("text")
    )
    return featurized.withColumn("score", score)


def drop_low_quality(
    documents: DataFrame, model: RuleEnsemble, min_score: float
) -> DataFrame:
    """Return the rows that score at least `min_score`, with their original columns unchanged."""
    scored = score_quality(
        documents.select("text", F.struct("*").alias("original")), model
    )
    return scored.filter(F.col("score") >= min_score).select("original.*")
