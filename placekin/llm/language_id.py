"""Language identification with a byte-level convolutional network."""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.llm.byte_network import ByteNetwork, train_network
from placekin.llm.sampling import hash_fraction
from placekin.llm.texts import Texts, iter_text_batches
from placekin.operators.staging import repartition_for_parsing

UNDETERMINED = "und"
HAS_LETTER = r"coalesce(text rlike '\\p{L}', false)"
EXCERPT_BYTES = 1024


@dataclass(frozen=True)
class LanguageModel:
    """A network and its language labels in class order. An untrained model has neither."""

    languages: tuple[str, ...]
    network: ByteNetwork | None


def fit_languages(
    examples: DataFrame,
    max_examples: int = 12_000,
    filters_per_width: int = 16,
    steps: int = 400,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, skipping rows with a null `lang` or no letters.

    Collects at most `max_examples` rows to the driver, roughly balanced across languages. Each row
    contributes an excerpt of up to `EXCERPT_BYTES` from a hash-based offset. Sampling is
    deterministic and depends only on the texts.
    """
    valid_examples = examples.select("lang", "text").filter(
        f"lang is not null and {HAS_LETTER}"
    )
    lang_counts = valid_examples.groupBy("lang").count().take(max_examples + 1)
    if len(lang_counts) > max_examples:
        raise ValueError(f"there are more languages than max_examples = {max_examples}")
    if not lang_counts:
        return LanguageModel((), None)
    lang_count_map = F.create_map(*map(F.lit, chain.from_iterable(lang_counts)))
    max_per_lang = max_examples // len(lang_counts)
    start_sql = (
        f"1 + pmod(hash(text), greatest(octet_length(text) - {EXCERPT_BYTES} + 1, 1))"
    )
    # Duplicate texts share a hash, so oversample before applying the exact per-language limit.
    sample = (
        valid_examples.withColumn("lot", hash_fraction("text"))
        .filter(F.col("lot") * lang_count_map[F.col("lang")] < 2 * max_per_lang + 64)
        .selectExpr(
            "lang",
            "lot",
            f"substring(binary(text), {start_sql}, {EXCERPT_BYTES}) as excerpt",
        )
        .distinct()
        .withColumn(
            "place", F.expr("row_number() over (partition by lang order by lot)")
        )
        .filter(f"place <= {max_per_lang}")
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )
    if not sample.num_rows:
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    texts = Texts.of(sample["excerpt"].combine_chunks())
    network = train_network(texts, labels, len(languages), filters_per_width, steps)
    return LanguageModel(tuple(languages), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and its probability `score`, using all windows of each `text`.

    Returns "und" with a score of 0 if the text is null or has no letters, or if the model is
    untrained. Ties are broken alphabetically. Predictions depend only on the text, so duplicate
    rows get the same result.
    """
    if model.network is None:
        return documents.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )

    @F.arrow_udf("struct<language string, score double>")
    def predict_language(column: pa.Array) -> pa.Array:
        labels = np.zeros(len(column), np.int64)
        scores = np.zeros(len(column))
        for rows, texts in iter_text_batches(column):
            probabilities = model.network.classify(texts)
            labels[rows], scores[rows] = probabilities.argmax(1), probabilities.max(1)
        fields = [pa.array(model.languages).take(labels), scores]
        return pa.StructArray.from_arrays(fields, ["language", "score"])

    predictions = repartition_for_parsing(documents).withColumn(
        "lang_pred", predict_language("text")
    )
    return predictions.withColumns(
        {
            "lang_pred": F.expr(
                f"if({HAS_LETTER}, lang_pred.language, '{UNDETERMINED}')"
            ),
            "score": F.expr(f"if({HAS_LETTER}, lang_pred.score, 0D)"),
        }
    )
