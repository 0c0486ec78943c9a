import numpy as np
import pyarrow as pa
import pytest

from placekin.llm.jobs import train_quality_model, quality_scores
from placekin.llm.quality import drop_low_quality, fit_quality, score_quality
from placekin.llm.rule_ensemble import fit_rule_ensemble, lasso_logistic
from placekin.llm.text_statistics import FEATURE_NAMES, measure
from placekin.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    prose,
    read_rows,
    write_corpus,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_low_quality_text(seed: int) -> str:
    return (
        prose(seed, 40).upper().replace(" ", "$$$ ")
        if seed % 2
        else (prose(seed, 2) + " ") * 30
    )


def test_text_statistics_match_hand_computed_values():
    features = measure(
        Texts.of(pa.array(["Go go go é1.\nGo go go é1.\n# end", None]))
    ).T
    actual = dict(zip(FEATURE_NAMES, features[0]))
    expected = {
        "words": 10,
        "upper_case_share": 2 / 31,
        "symbol_share": 1 / 31,
        "stutter_share": 0.4,
        "top_word_share": 0.6,
        "repeated_word_share": 0.6,
        "repeated_trigram_share": 0.2,
        "finished_line_share": 2 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not features[1].any()


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    design = np.vstack([np.ones(2000, bool), rng.random((12, 2000)) < 0.4])
    labels = rng.random(2000) < 1 / (1 + np.exp(1 - 3 * design[1] + 2 * design[2]))
    weights = lasso_logistic(design, labels.astype(int), penalty=25)
    gradient = design @ (1 / (1 + np.exp(-weights @ design)) - labels)
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert gradient[:3] == pytest.approx([0, -25, 25], abs=0.1)
    assert np.abs(gradient[3:]).max() <= 25


def test_rules_learn_a_conjunction_and_compile_to_a_column(spark):
    features = dict(zip("abc", np.random.default_rng(2).random((3, 3000))))
    labels = (features["a"] > 0.3) & (features["b"] <= 0.6)
    model = fit_rule_ensemble(
        {name: x[:2000] for name, x in features.items()}, labels[:2000] * 1
    )
    test_df = spark.createDataFrame(pa.table(features)[2000:]).selectExpr(
        "struct(*) as measured"
    )
    scores = test_df.select(model.probability("measured")).toArrow()[0].to_numpy()
    assert np.mean((scores > 0.5) == labels[2000:]) > 0.98
    assert len(model.weights) < 60 and " and " in str(model)


def test_held_out_accuracy(spark, sample_corpus):
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_corpus, "labels")
    }
    rows = quality_scores(spark, sample_corpus).collect()
    assert len(rows) == len(read_rows(sample_corpus, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= 0.97


def test_handles_edge_case_documents_and_labels(spark):
    texts = [
        (i, prose(i, 50) if i % 3 else make_low_quality_text(i)) for i in range(90)
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(60)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    edge_cases = list(enumerate(EDGE_CASE_TEXTS, 100))
    df = make_dataframe(
        spark,
        [
            *texts,
            *edge_cases,
            texts[1],
            (None, prose(0, 50)),
            (200, make_low_quality_text(1) * 20_000),
        ],
    )
    model = fit_quality(
        df, make_dataframe(spark, labels, LABELS_SCHEMA), max_examples=50
    )
    scores = dict(score_quality(df, model).select("doc_id", "score").collect())
    assert all((scores[i] >= 0.7) == (i % 3 > 0) for i in range(90))
    assert [scores[i] for i in range(100, 104)] == [0, 0, 0, 0]
    assert scores[200] < 0.7 <= scores[None]
    filtered_df = drop_low_quality(df, model, 0.7)
    assert filtered_df.columns == df.columns
    assert filtered_df.filter("doc_id = 1 and score = 'extra'").count() == 2


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    # Document 5 is held out (the CRC-32 of "5" is 2 modulo 4); document 1 is not.
    corpus_dir = write_corpus(tmp_path, labels=[(5, 0, 0), (1, 1, 0)])
    df = make_dataframe(spark, [(5, make_low_quality_text(1)), (1, prose(1, 50))])
    scored_df = score_quality(df, train_quality_model(spark, corpus_dir, df))
    assert [row.score for row in scored_df.collect()] == [1, 1]
