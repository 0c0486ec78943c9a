import math
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from placekin.llm.jobs import URL_RULES, url_verdicts
from placekin.llm.segmentation import count_words, viterbi
from placekin.llm.url_filter import BLOCKLIST_WORDS, classify_urls
from tests.llm.corpus import make_dataframe

# Each case is (url, host, path, rule, verdict). All URLs are synthetic.
CASES = [
    (
        "https://WWW.Example.ORG/es/7?a=/b#c",
        "www.example.org",
        "/es/7",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://casino.com/fr/", "casino.com", "/fr/", "com/fr/", "allow"),
    ("x://com/de/\n", "com", "/de/\n", "com/de/", "block"),
    ("http://garden.org?to=http://a.com/de/", "garden.org", "", None, "allow"),
    ("http://ÉCOLE.com:80/de/", "École.com:80", "/de/", None, "allow"),
    ("http://bestcasinoonline.test/", "bestcasinoonline.test", "/", None, "block"),
    ("http://garden.test/cheappills", "garden.test", "/cheappills", None, "block"),
    ("http://gardenroads.test/", "gardenroads.test", "/", None, "allow"),
    (
        "http://long.test/" + "garden" * 5000,
        "long.test",
        "/" + "garden" * 5000,
        None,
        "allow",
    ),
    ("casino.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]
PAGES_SCHEMA = "page_id bigint, url string"


@pytest.fixture(scope="module")
def word_counts(spark):
    return count_words(
        make_dataframe(
            spark, [(1, "Best cheap garden roads, online test! " * 9), (2, None)]
        )
    )


@given(
    st.text("abc", min_size=1, max_size=8),
    st.dictionaries(st.text("abc"), st.integers(1, 30)),
)
def test_viterbi_finds_most_likely_segmentation(text, counts):
    def likelihood(words):
        return math.prod(counts.get(word, 10.0 ** -len(word)) / 1001 for word in words)

    cuts = (
        cut
        for size in range(len(text))
        for cut in combinations(range(1, len(text)), size)
    )
    segmentations = (
        [text[a:b] for a, b in zip((0, *cut), (*cut, None))] for cut in cuts
    )
    actual = viterbi(text, counts, 1000)
    assert "".join(actual) == text
    assert math.isclose(likelihood(actual), max(map(likelihood, segmentations)))


def test_url_rules_take_precedence_over_blocklist_words(spark, word_counts):
    pages = [
        *enumerate(case[0] for case in CASES),
        (0, CASES[0][0]),
        (None, CASES[8][0]),
    ]
    pages_df = make_dataframe(spark, pages, PAGES_SCHEMA).selectExpr(
        "*", "1 as address", "2 as odds"
    )
    results = classify_urls(pages_df, word_counts, URL_RULES).collect()
    assert len(results) == len(pages)
    assert {
        (row.url, row.host, row.path, row.rule, row.verdict) for row in results
    } == set(CASES)
    assert {(row.address, row.odds) for row in results} == {(1, 2)}


def test_classifier_generalizes_to_unseen_hosts(spark, word_counts):
    hosts = {
        "cheaponline": True,
        "bestcheap": True,
        "gardenroads": False,
        "bestgarden": False,
    }
    examples = [(f"http://{host}.test/", blocked) for host, blocked in hosts.items()]
    pages_df = make_dataframe(
        spark,
        [(1, "http://onlinecheap.test/"), (2, "http://roadsbest.test/")],
        PAGES_SCHEMA,
    )
    examples_df = make_dataframe(
        spark, [*examples, (None, None)], "url string, blocked boolean"
    )
    result_df = classify_urls(pages_df, word_counts, examples=examples_df)
    # With balanced classes, a word seen n times in only one class multiplies the odds by 1 + 2n.
    assert dict(result_df.select("page_id", "block_score").collect()) == pytest.approx(
        {1: 15 / 16, 2: 1 / 4}
    )


def test_sample_pages_without_matching_rule_are_classified_by_host(
    spark, sample_corpus
):
    rows = url_verdicts(spark, sample_corpus).filter("rule is null").collect()
    expected_blocked = [
        any(word in row.host for word in BLOCKLIST_WORDS) for row in rows
    ]
    assert (
        any(expected_blocked)
        and [row.verdict == "block" for row in rows] == expected_blocked
    )
