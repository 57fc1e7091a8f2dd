"""Test the Bloom filter, URL canonicalisation, site rules and the exact-match join. All URLs are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from flawmill.llm.bloom import BlockedBloomFilter
from flawmill.llm.url_filter import canonicalise_url, classify_urls
from tests.llm.corpus import create_corpus_df, collect_row_counts

RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


def create_urls_df(spark, rows):
    return create_corpus_df(spark, rows, ("page_id", "url"))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(spark.range(5_000), col("id"), 2 * 5_000)
    candidates_df = spark.range(105_000).filter(bloom.might_contain(col("id")))
    assert candidates_df.filter("id < 5000").count() == 5_000
    assert candidates_df.filter("id >= 5000").count() < 300


def test_canonicalises_urls(spark):
    expected = {
        "HTTPS://user:pw@WWW.Example.COM.:443//a//B/?utm_source=x&z=1&a=2#top": "example.com/a/B?a=2&z=1",
        "http://example.com:8080/": "example.com:8080",
        "http://example.com?gclid=1": "example.com",
        "http://example.com#a?b": "example.com",
        "example.com/a": None,
        "file:///a": None,
    }
    canonical_df = create_urls_df(spark, list(enumerate(expected))).select(
        "url", canonicalise_url(col("url"))
    )
    assert dict(canonical_df.collect()) == expected


def test_rules_override_blocklist_and_edge_case_rows_are_classified(spark):
    long_path = "/" + "a" * 100_000
    cases = [
        (
            1,
            "http://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
            True,
        ),
        (2, "http://example.net/EN/1", "example.net", "/EN/1", "net/", "block", False),
        (
            3,
            "http://badexample.net/en/",
            "badexample.net",
            "/en/",
            "net/",
            "block",
            False,
        ),
        (4, "http://net/", "net", "/", "net/", "block", False),
        (5, "http://example.net", "example.net", "", None, "allow", False),
        (6, "http://internet/x", "internet", "/x", None, "allow", False),
        (
            7,
            "https://www.bad.example.com/p/?utm_term=a",
            "www.bad.example.com",
            "/p/",
            None,
            "block",
            True,
        ),
        (
            7,
            "https://www.bad.example.com/p/?utm_term=a",
            "www.bad.example.com",
            "/p/",
            None,
            "block",
            True,
        ),
        (
            None,
            "http://bad.example.com/p2",
            "bad.example.com",
            "/p2",
            None,
            "allow",
            False,
        ),
        (8, "a?u=x://É.com/a\nb?c://d", "É.com", "/a\nb", None, "allow", False),
        (
            9,
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            None,
            "allow",
            False,
        ),
        *(
            (10, url, "", "", None, "allow", False)
            for url in (None, "", "example.net/")
        ),
    ]
    blocklist = [
        "http://bad.example.com/p",
        "http://bad.example.com/p",
        "ftp://a.example.net/en/1?x",
        None,
        "",
    ]
    classified_df = classify_urls(
        create_urls_df(spark, cases),
        create_urls_df(spark, list(enumerate(blocklist))),
        RULES,
    )
    assert collect_row_counts(classified_df) == Counter(
        (page_id, *rest) for page_id, _, *rest in cases
    )


def test_join_removes_false_positives_from_saturated_bloom_filter(spark):
    pages = [
        (page_id, f"http://example.com/{min(page_id, 2000)}") for page_id in range(3000)
    ]
    classified_df = classify_urls(
        create_urls_df(spark, pages),
        create_urls_df(spark, pages[:2001:2]),
        max_filter_bytes=64,
    )
    assert collect_row_counts(classified_df, "page_id", "listed") == Counter(
        (n, n % 2 == 0 or n > 2000) for n in range(3000)
    )
    assert (
        "ShuffledHashJoin"
        in classified_df._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    page_df = create_urls_df(spark, [(1, "http://example.com/")])
    assert classify_urls(create_urls_df(spark, []), page_df, RULES).isEmpty()
    assert classify_urls(page_df, create_urls_df(spark, [])).first().verdict == "allow"
    with pytest.raises(ValueError, match="rule"):
        classify_urls(page_df, page_df, {"net/": "deny"})
