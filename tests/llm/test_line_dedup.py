from collections import defaultdict

from placekin.llm.jobs import boilerplate_lines
from placekin.llm.line_dedup import drop_frequent_lines
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_rows, make_dataframe


def brute_force(rows, min_documents):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[line.encode().strip().lower()] |= {doc_id} - {None}
    frequent = {
        key for key, ids in doc_ids_by_line.items() if key and len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            x
            for x in lines
            if doc_id is None or x.encode().strip().lower() not in frequent
        ]
        yield doc_id, "\n".join(retained), len(lines), len(lines) - len(
            retained
        ), "extra"


def test_edge_cases_match_brute_force(spark):
    texts = [
        "Share this\nfirst\n\nshare this",
        "\x0b SHARE THIS\r\nsecond\n",
        "share this",
        "share this\u00a0\nÉté",
        "été\ntwice\ntwice\ntwice",
        "été\ntwice",
        "\n".join(f"line {i}\nshare this" for i in range(50_000)),
        *EDGE_CASE_TEXTS * 3,
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "share this\nété")]
    result_df = drop_frequent_lines(make_dataframe(spark, rows), min_documents=3)
    actual = result_df.select("doc_id", "text", "n_lines", "n_dropped", "key").collect()
    assert_same_rows(actual, brute_force(rows, 3))


def test_job_matches_reference_without_python_udfs(spark, sample_corpus, capsys):
    result_df = boilerplate_lines(spark, sample_corpus)
    assert_same_rows(
        result_df.collect(), reference_rows("boilerplate_lines", sample_corpus)
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan
