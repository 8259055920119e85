"""Test URL rules on hand-written cases and the URL model on held-out data. All URLs are fictional."""

import numpy as np
import pytest

from closeout.errors import CloseoutError
from closeout.llm.queries import URL_RULES
from closeout.llm.starter_labels import generate_labelled_urls
from closeout.llm.url_filter import Rule, classify_urls, train_url_model
from tests.llm.samples import to_multiset, with_conflicting_columns
from tests.support.tables import create_df, to_tuples

PAGES_SCHEMA = "page_id long, url string"


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(generate_labelled_urls(spark))


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    expected = {
        "https://casino.com/": ("casino.com", "/", "com/", "allow"),
        "http://Blog.EXAMPLE.com/en/A?x=/1": (
            "blog.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/#top": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/1": ("myexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "x://net/fr/://y\n/": ("net", "/fr/://y\n/", "net/fr/", "block"),
        "http://news.com?q=/": ("news.com", "", None, "allow"),
        "http://news.net:80/es/": ("news.net:80", "/es/", None, "allow"),
        "http://ÉCOLE-news.org/": ("École-news.org", "/", None, "allow"),
        "http://grand-casino-poker.org/en/": (
            "grand-casino-poker.org",
            "/en/",
            None,
            "block",
        ),
        "http://news.org/buy-viagra-pills": (
            "news.org",
            "/buy-viagra-pills",
            None,
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        create_df(spark, PAGES_SCHEMA, list(enumerate(expected))), model, URL_RULES
    )
    assert [row[1:5] for row in sorted(to_tuples(classified_df))] == list(
        expected.values()
    )


def test_rule_ties_prefer_longer_host_then_block(spark, model):
    rules = [
        Rule("block", "org", "/ab"),
        Rule("allow", "a.org"),
        Rule("allow", "b.org"),
        Rule("block", "b.org"),
    ]
    classified_df = classify_urls(
        create_df(spark, PAGES_SCHEMA, [(1, "http://a.org/ab"), (2, "http://b.org/")]),
        model,
        rules,
    )
    assert sorted(to_tuples(classified_df.select("rule", "verdict"))) == [
        ("a.org/", "allow"),
        ("b.org/", "block"),
    ]


def test_handles_empty_and_edge_case_inputs(spark, model):
    long_path = "/" + "é😀" * 100_000
    rows = [(None, None), (1, ""), (1, ""), (2, f"http://a.com{long_path}")]
    classified_df = classify_urls(
        with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows)), model, URL_RULES
    ).drop("block_score")
    empty_url_rows = [(page_id, "", "", None, "allow") for page_id in (None, 1, 1)]
    assert to_multiset(classified_df) == to_multiset(
        [*empty_url_rows, (2, "a.com", long_path, "com/", "allow")]
    )
    assert to_tuples(classify_urls(create_df(spark, PAGES_SCHEMA, []), model)) == []
    with pytest.raises(CloseoutError, match="Training needs"):
        train_url_model(
            create_df(
                spark,
                "url string, blocked boolean",
                [(None, False), ("http://a", True), ("b", None)],
            )
        )


def test_held_out_accuracy(spark, model):
    pages_df = generate_labelled_urls(spark, 1000, seed=99).withColumnRenamed(
        "blocked", "page_id"
    )
    rows = to_tuples(classify_urls(pages_df, model).select("page_id", "verdict"))
    assert (
        np.mean([(verdict == "block") == blocked for blocked, verdict in rows]) > 0.95
    )
