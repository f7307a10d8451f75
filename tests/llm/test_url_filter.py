import pytest
from pyspark.sql import functions as F

from scoped_retrieval.llm import url_filter
from scoped_retrieval.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    canonicalize_url,
    classify_urls,
)
from scoped_retrieval.plans import sizing
from tests.support.sessions import configured, get_executed_plan

RULES = [
    SiteRule(ALLOW, "org"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(ALLOW, "tie.example"),
    SiteRule(BLOCK, "tie.example"),
]


def make_urls_df(spark, *urls):
    return spark.createDataFrame([(url,) for url in urls], "url STRING")


def test_canonicalizes_url_variants(spark):
    # The credentials are dummy test values.
    expected = {
        " HTTPS://me:secret@WWW.Example.com.:443//a//b/?utm_source=x&z=1&&a=2#top": (
            "example.com/a/b?a=2&z=1"
        ),
        "http://example.com/?ref=feed": "example.com",
        "http://example.com:8080/A#x?y": "example.com:8080/A",
        "example.com/a": None,
        "file:///etc/hosts": None,
        None: None,
    }
    result_df = make_urls_df(spark, *expected).select(
        "url", canonicalize_url(F.col("url"))
    )
    assert dict(result_df.collect()) == expected


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    expected = [
        (
            "http://A.Example.ORG/es/1?q",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            False,
            BLOCK,
        ),
        ("http://example.org/ES/1", "example.org", "/ES/1", "org/", False, ALLOW),
        ("http://myexample.org/es/1", "myexample.org", "/es/1", "org/", False, ALLOW),
        ("http://example.org/bad", "example.org", "/bad", "org/", True, ALLOW),
        ("http://example.org?/es/", "example.org", "", None, False, ALLOW),
        ("http://tie.example/", "tie.example", "/", "tie.example/", False, BLOCK),
        (
            "http://www.example.net/bad/#x",
            "www.example.net",
            "/bad/",
            None,
            True,
            BLOCK,
        ),
        (
            "http://www.example.net/bad/#x",
            "www.example.net",
            "/bad/",
            None,
            True,
            BLOCK,
        ),
        ("x://É.example/a\nb://c", "É.example", "/a\nb://c", None, False, ALLOW),
        ("no address", "", "", None, False, ALLOW),
        (None, "", "", None, False, ALLOW),
    ]
    blocklist_df = make_urls_df(
        spark, "https://example.org/bad", *["ftp://example.net/bad"] * 2, None, ""
    )
    result_df = classify_urls(
        make_urls_df(spark, *(row[0] for row in expected)), blocklist_df, RULES
    )
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("filter_bytes", [0, 1 << 20])
def test_result_is_exact_regardless_of_bloom_filter_saturation(spark, filter_bytes):
    pages_df = spark.range(20_000).selectExpr(
        "id", "concat('http://example.com/', id) AS url"
    )
    with configured(spark, {sizing.BROADCAST_BYTES: filter_bytes}):
        result_df = classify_urls(pages_df, pages_df.filter("id % 7 = 0"))
    counts_df = result_df.groupBy(F.col("id") % 7 == 0, "verdict").count()
    assert sorted(counts_df.collect()) == [(False, ALLOW, 17_142), (True, BLOCK, 2858)]
    plan = get_executed_plan(counts_df)
    assert "ShuffledHashJoin" in plan and "Python" not in plan and "Arrow" not in plan


def test_few_false_positives_reach_exact_join(spark, monkeypatch):
    candidate_counts = []
    original_probe = url_filter._probe

    def probe_spy(df, blocklist_df, key, flag_col, filter_bytes):
        flagged_df = original_probe(df, blocklist_df, key, flag_col, filter_bytes)
        candidate_counts.append(flagged_df.filter(flag_col).count())
        return flagged_df

    monkeypatch.setattr(url_filter, "_probe", probe_spy)
    pages_df = spark.range(55_000).selectExpr(
        "id", "concat('http://example.com/', id) AS url"
    )
    classify_urls(pages_df.filter("id >= 5000"), pages_df.filter("id < 5000"))
    assert 0 < candidate_counts[0] < 0.003 * 50_000


def test_site_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="verdict"):
        SiteRule("deny", "example.org")
