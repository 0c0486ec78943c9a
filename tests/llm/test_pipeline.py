import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from placekin.llm import __main__ as command_line
from placekin.llm import jobs
from placekin.llm.scratch import ScratchSpace
from placekin.llm.tables import SCHEMAS
from placekin.llm.tokenizing import default_tokenizer
from tests.llm.corpus import make_dataframe, prose, write_corpus


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_texts = {i: prose(i, 80) for i in range(40)}
    texts = {
        i: f"{text}\nShare this page" if i < 12 else text
        for i, text in clean_texts.items()
    }
    texts |= {i: prose(i, 60).upper().replace(" ", "$$$ ") for i in range(40, 70)}
    # Document 70 is a near duplicate of document 3 only after boilerplate removal.
    texts |= {
        70: prose(3, 65),
        71: clean_texts[20],
        72: prose(72, 80),
        73: None,
        74: "",
    }
    labels = [(i, int(i < 40), 0) for i in range(70)]
    corpus_dir = write_corpus(tmp_path, labels=labels, benchmark=[(1, prose(72, 20))])
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    input_df = df = make_dataframe(
        spark, [*rows, rows[30], (None, prose(99, 80))], SCHEMAS["documents"]
    )

    dropped_by_stage, remaining_ids = [], set(texts)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        df = ScratchSpace(spark).table(stage(spark, df, corpus_dir))
        assert df.dtypes == input_df.dtypes
        dropped_by_stage.append(remaining_ids - {row.doc_id for row in df.collect()})
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [{*range(40, 70), 73, 74}, set(), {70, 71}, {72}]
    assert df.count() == 42 and all(
        row.n_chars == len(row.text) for row in df.collect()
    )

    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, df, corpus_dir).orderBy("start").collect()
    )
    ids = np.frombuffer(
        b"".join(piece.ids for piece in pieces if piece.doc_id == 3), "<u4"
    )
    assert (
        Tokenizer.from_file(default_tokenizer()).decode(ids[:-1].tolist())
        == clean_texts[3]
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.quality_scores,
        jobs.url_verdicts,
        jobs.repeated_substrings,
        jobs.document_languages,
        jobs.nearest_embeddings,
        corpus_pipeline.run,
    ],
)
def test_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_command_line_saves_the_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    corpus_dir = write_corpus(tmp_path, documents=[(1, "one\ntwo")])
    command_line.main(["boilerplate_lines", corpus_dir, f"{corpus_dir}/out"])
    assert spark.read.parquet(f"{corpus_dir}/out").first()[:3] == (1, 2, 0)
