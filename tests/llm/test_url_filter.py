"""Tests for URL filtering and rule mining. All sites and labels are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from furrowcast.llm.url_filter import (
    MINED_RULE_SCHEMA,
    SITE_RULE_SCHEMA,
    filter_urls,
    mine_url_rules,
    url_tokens,
)
from furrowcast.sources.tables import create_local_df
from tests.support import evaluate_expression

LABELLED_URL_SCHEMA = "url string, unwanted boolean"
SITE_RULES = [
    ("net", "/", "block"),
    ("Example.net", "/en/", "allow"),
    ("tie.org", "/a", "allow"),
    ("org", "/a/b/c", "block"),
    ("bare.io", None, "block"),
    (None, "/", "block"),
    ("com", "/", None),
]


def labelled_urls(seed, count):
    """Yield URLs labelled unwanted for "casino" or both "free" and "download", with 2% noise."""
    rng = random.Random(seed)
    for i in range(count):
        site = rng.choice(["casino", "free", "farm", "news", "shop"])
        section = rng.choice(["download", "blog", "about"])
        unwanted = site == "casino" or (site, section) == ("free", "download")
        url = f"https://{site}.{rng.choice(['com', 'org'])}/{section}/{seed}{i}"
        yield url, unwanted != (rng.random() < 0.02)


def classify_urls(spark, urls, mined_rules, site_rules=SITE_RULES):
    extra_cols = {
        name: lit("mine")
        for name in ("page", "site", "mined", "tokens", "items", "Host")
    }
    pages = create_local_df(spark, urls, "page_id long, url string").withColumns(
        extra_cols
    )
    rows = filter_urls(
        pages, create_local_df(spark, site_rules, SITE_RULE_SCHEMA), mined_rules
    ).collect()
    assert len(rows) == len(urls) and all(
        row.page == row.mined == "mine" for row in rows
    )
    return {row.url: row for row in rows}


@pytest.fixture(scope="module")
def mined(spark):
    rows = [*labelled_urls(1, 500), (None, True), ("http://farm.com/", None)]
    return mine_url_rules(
        create_local_df(
            spark, rows + [("http://once.biz/", True)] * 9, LABELLED_URL_SCHEMA
        )
    )


def test_tokens_are_prefixed_with_url_component(spark):
    urls = ["HTTP://Www.A-b.com:80/x/Année2024/x?q=1#frag", "no scheme", None]
    host_tokens = ["host:www", "host:a", "host:b", "host:com", "host:0"]
    expected = [[*host_tokens, "path:x", "path:année0", "query:q", "query:0"], [], []]
    assert evaluate_expression(spark, urls, "string", url_tokens(col("x"))) == expected


def reference_mined_rules(spark, rows):
    urls, labels = zip(*rows)
    itemset_labels = {}
    for tokens, unwanted in zip(
        evaluate_expression(spark, urls, "string", url_tokens(col("x"))), labels
    ):
        for size in range(1, len(tokens) + 1):
            for items in combinations(sorted(tokens), size):
                itemset_labels.setdefault(items, []).append(unwanted)
    strong_rules = {
        items: v
        for items, v in itemset_labels.items()
        if sum(v) >= 3 and sum(v) / len(v) >= 0.9
    }
    return {
        items: (sum(v), sum(v) / len(v))
        for items, v in strong_rules.items()
        if not any(set(other) < set(items) for other in strong_rules)
    }


def test_mined_rules_match_brute_force_reference(spark, mined):
    expected = reference_mined_rules(spark, labelled_urls(1, 500))
    assert set(expected) == {("host:casino",), ("host:free", "path:download")}
    assert {
        tuple(r["items"]): (r.support, r.confidence) for r in mined.collect()
    } == expected


def test_mines_all_rules_from_long_urls_including_low_confidence_tokens(spark):
    template = "a/b/c/d/e/f/g/h"
    rng = random.Random(5)
    paths = [(f"{template}/free/film", True)] * 6 + [(template, False)] * 4
    paths += [("free", False), ("film", False)] * 14
    paths += [
        ("/".join(rng.sample("ijklmnopqrst", 8)), rng.random() < 0.5) for _ in range(40)
    ]
    rows = [
        (f"http://x/{path}/{n}", unwanted) for n, (path, unwanted) in enumerate(paths)
    ]
    expected = reference_mined_rules(spark, rows)
    assert expected["path:film", "path:free"] == (6, 1) and max(map(len, expected)) > 3
    rules = mine_url_rules(create_local_df(spark, rows, LABELLED_URL_SCHEMA))
    assert {
        tuple(r["items"]): (r.support, r.confidence) for r in rules.collect()
    } == expected


def test_mined_rules_classify_held_out_urls_accurately(spark, mined):
    labels = dict(labelled_urls(2, 400))
    actual = classify_urls(spark, [*enumerate(labels)], mined, [])
    assert (
        np.mean([(actual[url].verdict == "block") == labels[url] for url in labels])
        > 0.96
    )


def test_longest_matching_site_rule_takes_precedence_over_mined_rules(spark, mined):
    expected = {
        "http://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/?to=http://b.org/": ("net", "/", "net/", "block"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://É.planet/": ("É.planet", "/", None, "allow"),
        "http://tie.org/a/b/c": ("tie.org", "/a/b/c", "org/a/b/c", "block"),
        "http://bare.io": ("bare.io", "", "bare.io", "block"),
        "http://casino.com/": ("casino.com", "/", None, "block"),
        f"http://{'x.' * 50_000}net/": (f"{'x.' * 50_000}net", "/", "net/", "block"),
        "casino.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = classify_urls(
        spark, [*enumerate(expected), *[(None, url) for url in expected] * 2], mined
    )
    assert {
        url: (r.host, r.path, r.rule, r.verdict) for url, r in actual.items()
    } == expected
    assert actual["http://casino.com/"].mined_rule == ["host:casino"]


def test_urls_with_many_tokens_avoid_combinatorial_explosion(spark):
    long_path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    rows = [(f"http://a.com/{long_path}/{n}", True) for n in range(5)] + [
        ("http://a.com/1", False)
    ]
    rules = mine_url_rules(create_local_df(spark, rows, LABELLED_URL_SCHEMA))
    assert [len(row["items"]) for row in rules.collect()] == [1] * 64
    rows += [(f"http://a.com/{long_path}/{n}", False) for n in range(5, 9)]
    assert (
        mine_url_rules(create_local_df(spark, rows, LABELLED_URL_SCHEMA)).collect()
        == []
    )


def test_empty_input_returns_no_rules_or_verdicts(spark):
    assert (
        mine_url_rules(create_local_df(spark, [], LABELLED_URL_SCHEMA)).collect() == []
    )
    assert classify_urls(spark, [], create_local_df(spark, [], MINED_RULE_SCHEMA)) == {}
