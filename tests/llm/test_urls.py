"""Tests for URL classification on synthetic URLs and for the Bloom filter that prefilters them."""

from __future__ import annotations

from random import Random

import duckdb
import numpy as np
import pytest

from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    create_df,
    collect_operator_row_counts,
)
from tests.llm import plain
from tests.llm.corpus import (
    assert_passthrough_columns,
    create_documents_df,
    with_conflicting_columns,
)
from wedgework.llm import queries
from wedgework.llm.bloom import BlockedBloomFilter
from wedgework.llm.urls import classify_urls, build_prefix_rules
from wedgework.plans.sizes import SizedFrame
from wedgework.session import overridden

PAGES = "page_id bigint, url string"
LISTED = "url string, verdict string, is_prefix boolean"
LONG_PATH = "/es/" + "x" * 100_000
CASES = [
    (
        "http://a.example.org/es/1?x#y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("HTTP://EXAMPLE.ORG/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/EN/12", "example.org", "/EN/12", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://com/de/\n", "com", "/de/\n", "com/de/", "block"),
    ("://É.com/fr/?u=http://b.com/de/", "É.com", "/fr/", "com/fr/", "allow"),
    ("http://a.com/de", "a.com", "/de", None, "allow"),
    (
        f"http://example.org{LONG_PATH}",
        "example.org",
        LONG_PATH,
        "example.org/es/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("file:///es/", "", "/es/", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_matching_prefix_takes_precedence(any_plan):
    rows = [*enumerate(CASES), *[(None, CASES[0])] * 9]
    pages_df = create_documents_df(any_plan, [(i, case[0]) for i, case in rows], PAGES)
    classified_df = classify_urls(
        pages_df, build_prefix_rules(any_plan, queries.URL_RULES)
    )
    assert_rows_equal(classified_df, [(i, *case, case[3] and True) for i, case in rows])


def test_exact_rules_match_canonical_urls_and_conflicts_are_resolved(spark):
    rules = [
        ("https://www.a.org/page/?b=2&a=1", "block", False),
        ("://a.org/page/and/more", "allow", True),
        ("://a.org/p", "allow", True),
        *(("://b.org/", verdict, True) for verdict in ("allow", "block")),
        ("://c.org/", "allow", True),
        ("://org/xy", "block", True),
        (None, "block", None),
        ("://d.org/", None, True),
    ]
    expected = {
        "http://user@A.org:80/page?a=1&utm_source=x&b=2#top": (
            "a.org/page?a=1&b=2",
            "block",
        ),
        "http://a.org/page?a=1": ("a.org/p", "allow"),
        "http://m.a.org/page?a=1&b=2": ("a.org/p", "allow"),
        "http://b.org/": ("b.org/", "block"),
        "http://c.org/xy": ("c.org/", "allow"),
        "http://d.org/": (None, "block"),
        None: (None, "block"),
    }
    pages_df = create_documents_df(spark, enumerate(expected), PAGES)
    classified_df = classify_urls(
        pages_df, create_df(spark, rules, LISTED), default="block"
    )
    assert_rows_equal(
        classified_df.select("url", "rule", "verdict"),
        [(u, *v) for u, v in expected.items()],
    )


@pytest.mark.parametrize("prefixes_first", [False, True])
def test_random_urls_and_rules_match_reference(spark, prefixes_first):
    rng = Random(0)
    url_components = (
        ["http://", "HTTPS://", "://", "http://me@", ""],
        ["", "", "www.", "M."],
        ["a.org", "b.a.org", "ba.org", "org", "É.net", ""],
        ["", "", "", ".", ":80", ":8080"],
        ["", "/", "/x", "/x/", "/xy", "/X//"],
        ["", "", "?", "?a=1&b", "?b&utm_x=1&a=1", "?gclid"],
        ["", "", "#?a"],
    )
    urls = ["".join(map(rng.choice, url_components)) for _ in range(700)]
    rules = [
        (url, rng.choice(["allow", "block"]), i < 15) for i, url in enumerate(urls[:80])
    ]
    pages_df = create_documents_df(spark, enumerate(urls), PAGES)
    rules_df = create_df(spark, rules, LISTED)
    assert_rows_equal(
        classify_urls(pages_df, rules_df, prefixes_first=prefixes_first).drop(
            "page_id", "is_prefix"
        ),
        [
            (u, *plain.parse_url(u)[:2], *plain.url_verdict(u, rules, prefixes_first))
            for u in urls
        ],
    )


def test_bloom_filter_negatives_skip_the_join(spark):
    pages_df = spark.range(20_000).selectExpr(
        "id", "'http://h' || id % 7 || '.net/' || id AS url"
    )
    rules_df = pages_df.where("id % 100 = 0").selectExpr(
        "url", "'block' verdict", "false is_prefix"
    )
    with overridden(spark, NO_BROADCAST_CONF):
        classified_df = classify_urls(pages_df, rules_df)
        (n_joined,) = (
            n_rows
            for name, n_rows in collect_operator_row_counts(classified_df)
            if "Join" in name
        )
        assert_rows_equal(
            classified_df.groupBy("verdict").count(),
            [("allow", 19_800), ("block", 200)],
        )
    assert 200 <= n_joined < 300


@pytest.mark.parametrize("max_filter_bytes", [64, 1 << 20])
def test_bloom_filter_false_positives_are_not_blocked(spark, max_filter_bytes):
    pages_df = spark.range(6000).selectExpr(
        "id", "'http://h' || id % 7 || '.net/' || id AS url"
    )
    rules_df = pages_df.where("id % 3 = 0").selectExpr(
        "url", "'block' verdict", "false is_prefix"
    )
    classified_df = classify_urls(pages_df, rules_df, max_filter_bytes=max_filter_bytes)
    assert_rows_equal(
        classified_df.where("verdict = 'block'").select("id"), zip(range(0, 6000, 3))
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(100_000).selectExpr("id", "xxhash64(id) AS hash")
    bloom = BlockedBloomFilter.of(
        SizedFrame(hashes_df.where("id < 10000"), 10_000), 16, 1 << 20
    )
    matches = bloom.may_contain(hashes_df.toArrow()["hash"].to_numpy())
    assert matches[:10_000].all() and np.mean(matches[10_000:]) < 0.003
    assert bloom.blocks.nbytes <= 20_000


def test_handles_empty_inputs_and_preserves_extra_columns(spark):
    rules = build_prefix_rules(spark, queries.URL_RULES)
    pages_df = create_documents_df(spark, [(1, CASES[0][0])], PAGES)
    assert_rows_equal(classify_urls(pages_df.limit(0), rules), [])
    unmatched_df = classify_urls(pages_df, build_prefix_rules(spark, []))
    assert_rows_equal(unmatched_df.select("rule", "verdict"), [(None, "allow")])
    assert_passthrough_columns(
        classify_urls(with_conflicting_columns(pages_df), rules), "host", "verdict"
    )


def test_url_verdicts_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/pages.parquet").create_view("pages")
        expected = conn.sql(queries.URL_VERDICTS_SQL).fetchall()
    assert_rows_equal(queries.url_verdicts(spark, medium_dir), expected)
