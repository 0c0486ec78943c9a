import numpy as np
import pytest

from placekin.llm.byte_network import WINDOW_BYTES, ByteNetwork
from placekin.llm.jobs import document_languages
from placekin.llm.language_id import fit_languages, identify_languages
from tests.llm.corpus import make_dataframe, prose, read_rows

# Three synthetic languages. The first two use the same letters in different orders.
SYLLABLES = {
    "xa": ["ta", "ki", "mo"],
    "xb": ["to", "ka", "mi"],
    "xc": ["да", "не", "ту"],
}
EXAMPLES_SCHEMA = "lang string, text string"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = [rng.normal(0, 0.3, shape) for shape in ((5, 257, 6), (6, 3), (3,))]
    network = ByteNetwork(*parameters)
    labels = np.array([0, 2, 1, 1])
    windows = rng.integers(0, 9, (WINDOW_BYTES + 4, 4))

    def compute_loss() -> float:
        return -np.log(
            network.softmax(network.convolve(windows).max(0))[range(4), labels]
        ).mean()

    for param, gradient in zip(parameters, network.gradients(windows, labels)):
        delta = rng.normal(0, 1e-7, param.shape)
        base_loss = compute_loss()
        param += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_classifies_full_text_and_handles_edge_cases(spark):
    examples = [
        (lang, prose(i, 30, SYLLABLES[lang])) for lang in SYLLABLES for i in range(30)
    ]
    edge_cases = [(None, "abc"), ("xd", None), ("xd", "12 !"), examples[0]]
    model = fit_languages(
        make_dataframe(spark, examples + edge_cases, EXAMPLES_SCHEMA),
        max_examples=60,
        steps=80,
    )
    assert model.languages == tuple(SYLLABLES)
    cases = [
        *((lang, prose(99, 6, syllables)) for lang, syllables in SYLLABLES.items()),
        ("xb", f"{prose(1, 500, SYLLABLES['xa'])} {prose(2, 40_000, SYLLABLES['xb'])}"),
        *(("und", text) for text in (None, None, "", " \n", "12 + 3 😀")),
    ]
    rows = identify_languages(
        make_dataframe(spark, cases, EXAMPLES_SCHEMA), model
    ).collect()
    assert len(rows) == len(cases) and all(row.lang_pred == row.lang for row in rows)
    assert all(
        row.score == 0 if row.lang == "und" else 0.8 < row.score <= 1 for row in rows
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_languages(make_dataframe(spark, [], EXAMPLES_SCHEMA))
    predictions_df = identify_languages(make_dataframe(spark, [(1, "abc")]), model)
    assert predictions_df.select("lang_pred", "score").collect() == [("und", 0.0)]


def test_held_out_accuracy(spark, sample_corpus):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_corpus, "documents")
    }
    rows = document_languages(spark, sample_corpus).collect()
    assert len(rows) == len(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
