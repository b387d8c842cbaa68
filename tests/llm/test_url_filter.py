"""Tests for URL rules, canonicalization and the Bloom filter. All URLs are synthetic."""

import re

import pytest
from pyspark.sql.functions import avg, col

from starsift.llm.queries import URL_RULES, url_report
from starsift.llm.url_filter import (
    UrlRule,
    build_bloom_filter,
    canonicalize_url,
    filter_urls,
    probe,
)
from tests.llm.corpus import NO_BROADCAST_SETTINGS, documents
from tests.support import assert_same_rows, create_df, plan_of

PAGES_SCHEMA = "page_id bigint, url string"
RULES = [UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/")]
LISTED_URLS = [
    "HTTP://www.Bad.example:80/a/?b=2&utm_source=x&a=1#top",
    "http://example.net/en/1",
]
LISTED_URLS += [None, "", "no scheme", LISTED_URLS[0]]

# Each case is a URL followed by its expected host, path, rule and verdict.
CASES = [
    ("https://bad.example/a?a=1&b=2", "bad.example", "/a", None, "block"),
    ("https://bad.example/A?a=1&b=2", "bad.example", "/A", None, "allow"),
    ("https://bad.example/a", "bad.example", "/a", None, "allow"),
    ("http://Example.NET/en/1", "example.net", "/en/1", "example.net/en/", "allow"),
    (
        "http://a.b.example.net/en/#x",
        "a.b.example.net",
        "/en/",
        "example.net/en/",
        "allow",
    ),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://planet/", "planet", "/", None, "allow"),
    ("http://example.net?to=/en/", "example.net", "", None, "allow"),
    ("http://example.net:8080/", "example.net:8080", "/", None, "allow"),
    ("x?y=a://É.net/p\n://q/r", "É.net", "/p\n://q/r", "net/", "block"),
    ("://", "", "", None, "allow"),
    ("no scheme", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("http://a.org/" + "p/" * 100_000, "a.org", "/" + "p/" * 100_000, None, "allow"),
]


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_verdicts_for_edge_case_and_duplicate_pages(spark, configure, settings):
    configure(settings)
    indexed_cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[0])]
    pages_df = documents(
        spark, [(i, case[0]) for i, case in indexed_cases], PAGES_SCHEMA
    )
    result_df = filter_urls(
        pages_df, documents(spark, enumerate(LISTED_URLS), PAGES_SCHEMA), RULES
    )
    assert_same_rows(
        result_df.select(result_df.columns[:5]),
        [(i, *case[1:]) for i, case in indexed_cases],
    )
    assert not re.search("Python|Arrow|Pandas|SortMerge", plan_of(result_df))


def test_url_report_matches_brute_force(spark, typical_folder):
    pages_df = spark.read.parquet(f"{typical_folder}/pages.parquet")
    urls = dict(pages_df.select("page_id", "url").collect())
    url_parts = {
        page_id: re.search("://([^/?#]*)([^?#]*)", url).groups()
        for page_id, url in urls.items()
    }
    # Blocklist every page of the selected hosts so that all variants of each URL are included.
    blocklist_ids = {
        page_id
        for page_id, (host, _) in url_parts.items()
        if len(host.removeprefix("www.")) % 3 == 0
    }
    expected = []
    for page_id, (host, path) in url_parts.items():
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        fallback = None, "block" if page_id in blocklist_ids else "allow"
        expected.append(
            (
                page_id,
                host,
                path,
                *max(matching_rules, key=lambda x: len(x[0]), default=fallback),
            )
        )
    assert {(None, "block"), (None, "allow"), ("net/", "block")} < {
        row[3:] for row in expected
    }
    report_df = url_report(
        pages_df,
        create_df(spark, [(urls[page_id],) for page_id in blocklist_ids], "url string"),
    )
    assert_same_rows(report_df.select(report_df.columns[:5]), expected)


def test_filter_urls_handles_empty_pages_or_blocklist(spark):
    pages_df = documents(spark, [(1, CASES[0][0])], PAGES_SCHEMA)
    empty_df = documents(spark, [], PAGES_SCHEMA)
    assert filter_urls(empty_df, pages_df).collect() == []
    assert [row.verdict for row in filter_urls(pages_df, empty_df).collect()] == [
        "allow"
    ]


def test_canonicalize_url(spark):
    expected = {
        "https://user:pw@WWW.Example.org.:443/a//?z=1&&gclid=9&a#f": "example.org/a?a&z=1",
        "http://example.org:8080/?utm_medium=x": "example.org:8080",
        "http://wwwx.example.org/Path": "wwwx.example.org/Path",
        "example.org/a": None,
    }
    urls_df = create_df(spark, zip(expected), "url string")
    assert (
        dict(urls_df.select("url", canonicalize_url(col("url"))).collect()) == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = spark.range(24_000).selectExpr(
        "id < 4000 AS listed", "'a.org/' || id AS canonical"
    )
    probed_df = probe(urls_df, build_bloom_filter(urls_df.where("listed"), 125), 125)
    hit_rates = dict(
        probed_df.groupBy("listed").agg(avg(col("possible").cast("int"))).collect()
    )
    assert hit_rates[True] == 1 and hit_rates[False] < 0.005
