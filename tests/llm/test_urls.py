"""Tests for URL rules, canonicalization and blocklist matching with a Bloom filter and an exact join."""

import pytest
from pyspark.sql import functions as F

from placekin.llm import urls
from placekin.llm.urls import (
    UrlRule,
    build_bloom_filter,
    canonical_url,
    classify_urls,
    probe,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_df, get_physical_plan, with_clashing_columns

RULES = [
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("allow", "a.example.org", "/es/ok"),
]


def make_url_df(spark, raw_urls):
    return make_df(spark, [(url,) for url in raw_urls], "url string")


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    long_path = "/" + "x" * 1_000_000
    expected = [
        (
            "https://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://b.a.example.org/es/okay",
            "b.a.example.org",
            "/es/okay",
            "a.example.org/es/ok",
            "allow",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://É.example.net#a/b", "É.example.net", "", None, "allow"),
        ("a\nb://example.net/c://d\n", "example.net", "/c://d\n", None, "allow"),
        (f"http://example.net{long_path}", "example.net", long_path, None, "allow"),
        *[
            (
                "https://www.example.net/bad/?utm_source=x",
                "www.example.net",
                "/bad/",
                None,
                "block",
            )
        ]
        * 2,
        ("example.net/bad", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    blocklist = [
        "http://example.net/bad",
        "http://example.net/bad#again",
        "http://notexample.org/es/",
        None,
        "",
    ]
    pages_df = with_clashing_columns(
        make_url_df(spark, [row[0] for row in expected]), "Host", "verdict"
    )
    classified_df = classify_urls(
        pages_df, with_clashing_columns(make_url_df(spark, blocklist)), RULES
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_equivalent_urls_have_same_canonical_url(spark):
    variants = [
        "HTTP://user@WWW.Example.org.:80//a/b/?z=1&utm_medium=x&a=2#top",
        "https://example.org:443/a/b?a=2&&z=1",
    ]
    canonical_df = make_url_df(
        spark, [*variants, "http://example.org:8080/A?", "/a"]
    ).select(canonical_url(F.col("url")))
    assert [url for (url,) in canonical_df.collect()] == [
        "example.org/a/b?a=2&z=1"
    ] * 2 + ["example.org:8080/A", None]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = spark.range(60_000).withColumn(
        "canonical_url", F.concat(F.lit("example.org/"), "id")
    )
    candidates_df = probe(
        urls_df, build_bloom_filter(urls_df.filter("id < 9600"), 300), 300
    ).filter("possible_hit")
    assert candidates_df.filter("id < 9600").count() == 9_600
    assert 0 < candidates_df.filter("id >= 9600").count() < 0.002 * 50_400


@pytest.mark.parametrize("table_bytes", [1 << 20, 20_000, 1])
def test_saturated_bloom_filter_preserves_verdicts_across_join_strategies(
    spark, monkeypatch, table_bytes
):
    monkeypatch.setattr(urls, "HASH_TABLE_BYTES", table_bytes)
    pages_df = spark.range(3_000).withColumn(
        "url", F.concat(F.lit("http://example.org/"), "id")
    )
    classified_df = classify_urls(
        pages_df, pages_df.filter("id % 3 = 0"), max_filter_bytes=64
    )
    assert sorted(
        row.id for row in classified_df.collect() if row.verdict == "block"
    ) == list(range(0, 3_000, 3))
    assert ("ShuffledHashJoin" in get_physical_plan(classified_df)) == (
        table_bytes == 20_000
    )


def test_handles_empty_pages_or_blocklist(spark):
    pages_df = make_url_df(spark, ["http://example.net/"])
    empty_df = make_url_df(spark, [])
    assert classify_urls(empty_df, pages_df, RULES).collect() == []
    assert classify_urls(pages_df, empty_df).first().verdict == "allow"
