"""Test URL filtering with rules and blocklists. All URLs are synthetic."""

import itertools
import re

import pytest
from pyspark.sql.functions import concat, expr, lit

from namesake.llm import urls
from namesake.llm.bloom import BlockedBloomFilter
from namesake.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, build_rule_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

PAGE_SCHEMA = "page_id long, url string"
RULES = [
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/e"),
    Rule(BLOCK, "org"),
]
RESULT_COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def reference_verdict(url: str | None, blocklist: set[str]) -> tuple:
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        rule
        for rule in RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    if not matching_rules:
        return host, path, None, BLOCK if url in blocklist else ALLOW
    rule = max(matching_rules, key=lambda rule: len(rule.host + rule.path))
    return host, path, rule.host + rule.path, rule.verdict


@pytest.mark.parametrize(
    "bits_per_key", [16, 0.01], ids=["sparse filter", "full filter"]
)
def test_verdicts_are_exact_despite_bloom_filter_false_positives(
    spark, either_join, bits_per_key
):
    hosts = [
        "com",
        "Example.COM",
        "a.www.example.com",
        "notexample.com",
        "É.net",
        "a.net:80",
        "a.org",
        ".org",
        "",
    ]
    paths = ["", "/", "/en", "/en/x", "/EN/", "?/en/", "#/en/", "/es/?a=http://b.org/"]
    page_urls = [
        f"https://{host}{path}" for host, path in itertools.product(hosts, paths)
    ]
    page_urls += [None, "", "a.org/", f"http://a.io/{'x' * 100_000}"]
    page_urls += [f"http://a.io/{i}" for i in range(900)]
    pages = [*enumerate(page_urls), (None, page_urls[1]), (1, page_urls[1])]
    blocklist = set(page_urls[-900::3])
    blocklist_df = make_df(spark, "url string", zip(blocklist))
    result_df = classify_urls(
        make_df(spark, PAGE_SCHEMA, pages),
        blocklist_df,
        build_rule_table(spark, RULES),
        bits_per_key,
    )
    assert to_multiset(result_df.select(*RESULT_COLUMNS)) == to_multiset(
        (page_id, *reference_verdict(url, blocklist)) for page_id, url in pages
    )


def test_blocklist_matches_canonical_url_unless_allow_rule_applies(spark):
    equivalent_urls = [
        "http://a.io/x?b=2&a=1",
        "HTTPS://me@WWW.A.io.:443/x/?a=1&utm_source=feed&b=2#top",
    ]
    distinct_urls = [
        "http://a.io/x?a=1",
        "http://a.io/X?a=1&b=2",
        "http://m.a.io/x?a=1&b=2",
        "http://a.io:81/x?a=1&b=2",
    ]
    pages_df = with_conflicting_columns(
        make_df(
            spark,
            PAGE_SCHEMA,
            enumerate([*equivalent_urls, *distinct_urls, "http://b.com/", None]),
        ),
        "Host",
        "verdict",
    )
    blocklist_df = make_df(
        spark,
        "url string",
        zip(
            [equivalent_urls[0], equivalent_urls[0], "http://b.com/", None, "nonsense"]
        ),
    )
    result_df = classify_urls(pages_df, blocklist_df, build_rule_table(spark, RULES))
    expected = (
        [(BLOCK, True)] * 2 + [(ALLOW, False)] * 4 + [(ALLOW, True), (ALLOW, False)]
    )
    assert (
        result_df.orderBy("page_id").select("verdict", "listed").collect() == expected
    )
    assert pages_df.select(urls.canonicalize_url("url")).first()[0] == "a.io/x?a=1&b=2"
    assert_conflicting_columns_preserved(result_df)


def test_block_rule_wins_ties_and_incomplete_rules_are_ignored(spark):
    rules = [
        (ALLOW, "a.io", "/"),
        (BLOCK, "A.io", "/"),
        (BLOCK, "b.io", None),
        (None, "c.io", "/"),
        (BLOCK, None, "/"),
    ]
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        enumerate(["http://a.io/", "http://b.io", "http://c.io/", "file:///"]),
    )
    result_df = classify_urls(
        pages_df,
        rules=make_df(spark, "verdict string, host string, path string", rules),
    ).orderBy("page_id")
    assert result_df.select("rule", "verdict").collect() == [
        ("a.io/", BLOCK),
        ("b.io", BLOCK),
        *[(None, ALLOW)] * 2,
    ]


def test_handles_empty_inputs(spark):
    assert (
        classify_urls(
            make_df(spark, PAGE_SCHEMA, []), rules=build_rule_table(spark, RULES)
        ).collect()
        == []
    )
    assert (
        classify_urls(make_df(spark, PAGE_SCHEMA, [(1, "http://a.io")])).first().verdict
        == ALLOW
    )


@pytest.mark.parametrize(("max_blocks", "most_false"), [(10**6, 0.003), (200, 0.3)])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_blocks, most_false
):
    df = spark.range(120_000).withColumn("key", concat(lit("page/"), "id"))
    bloom = BlockedBloomFilter.of(df.filter("id < 20000"), "key", max_blocks=max_blocks)
    hits_by_membership = dict(
        bloom.possible_hits(df, "key").groupBy(expr("id < 20000")).count().collect()
    )
    assert (
        hits_by_membership[True] == 20_000
        and hits_by_membership[False] < most_false * 100_000
    )
    assert bloom.blocks.count() == min(625, max_blocks)
