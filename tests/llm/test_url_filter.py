"""Test URL filtering. All URLs and rules are synthetic."""

from itertools import product

from quillrank import workspace
from quillrank.llm.queries import SITE_RULES
from quillrank.llm.url_filter import (
    index_rules,
    classify_urls,
    build_site_rules,
    build_wildcard_rules,
)
from tests.llm.brute_force import site_verdict
from tests.llm.samples import with_clashing_columns
from tests.support.compare import assert_rows

RULES = [*SITE_RULES, ("a.b+c.net", "/(x)\\E$", "block"), ("例", "/", "block")]
RULES += [("net", "", "block"), ("net", "", "allow")]
HOSTS = [
    "org",
    "example.org",
    "WWW.Example.ORG",
    "notexample.org",
    "example.org.evil.com",
    "example.org:80",
    "a.com",
]
HOSTS += ["a.b+c.net", "axb+c.net", "x.network", "É.例", "", "line\nbreak.org"]
URL_SUFFIXES = [
    "",
    "/",
    "/es",
    "/es/1",
    "/ES/1",
    "/en/1",
    "/en/12?x#y",
    "/fr/",
    "/de/x",
]
URL_SUFFIXES += ["?/de/", "#/es/", "/(x)\\E$/", "/a.org/"]
URLS = [f"https://{host}{suffix}" for host, suffix in product(HOSTS, URL_SUFFIXES)]
URLS += [
    None,
    "",
    "example.org/es/",
    "x?to=http://example.org/es/://a.com",
    "http://a.org/" + "long/" * 20_000,
]


def make_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id bigint, url string")
    )


def make_wildcard_rules(spark, *rows):
    return build_wildcard_rules(
        spark.createDataFrame(rows, "pattern string, verdict string")
    )


def make_site_rules(spark, rows):
    return build_site_rules(
        spark.createDataFrame(rows, "host string, path string, verdict string")
    )


def test_longest_matching_site_rule_takes_precedence(spark):
    rows = [*enumerate(URLS), (None, URLS[16]), (16, URLS[16])]
    classified_df = classify_urls(
        make_pages_df(spark, rows),
        make_site_rules(spark, [*RULES, (None, "/", "block"), ("com", "", None)]),
        "unknown",
    )
    expected = [(page_id, *site_verdict(url, RULES)) for page_id, url in rows]
    assert_rows(
        classified_df.selectExpr(
            "page_id", "host", "path", "rule", "nullif(verdict, 'unknown')"
        ),
        expected,
    )


def test_wildcard_rules_apply_when_no_site_rule_matches(spark):
    block_rules = [
        (pattern, "block") for pattern in ("^casino^", "/ads/*.gif", "track")
    ]
    rules_df = make_wildcard_rules(spark, *block_rules, ("^casino^*/help", "allow"))
    expected = {
        "http://CASINO.net": ("^casino^", "block"),
        "http://casinos.net/": (None, "allow"),
        "http://a.net/?q=casino": ("^casino^", "block"),
        "http://a.net/#casino": (None, "allow"),
        "http://big-casino.net/en/help": ("^casino^*/help", "allow"),
        "http://a.net/ads/1/b.gif": ("/ads/*.gif", "block"),
        "http://a.net/ads/bxgif": (None, "allow"),
        "http://backtracking.net": ("track", "block"),
        "http://casino.org/": ("org/", "allow"),
    }
    classified_df = classify_urls(
        make_pages_df(spark, list(enumerate(expected))),
        rules_df.union(make_site_rules(spark, SITE_RULES)),
    )
    assert_rows(
        classified_df.select("url", "rule", "verdict"),
        [(url, *outcome) for url, outcome in expected.items()],
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        [(token,) for token in ["org"] * 5 + ["example"] * 9 + ["en"] * 7 + ["es"]],
        ["token"],
    )
    rules_df = make_site_rules(spark, SITE_RULES[:3]).union(
        make_wildcard_rules(spark, ("track", "block"), ("x/org/y*z/", "block"))
    )
    expected = [("org/", "org"), ("example.org/es/", "es"), ("example.org/en/1", "org")]
    expected += [("track", ""), ("x/org/y*z/", "org")]
    assert_rows(index_rules(rules_df, tokens_df).select("rule", "token"), expected)


def test_uses_no_python_udfs_and_falls_back_to_default_verdict(spark, monkeypatch):
    plans, original_store = [], workspace._store

    def spy_store(df, *args):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_store(df, *args)

    monkeypatch.setattr(workspace, "_store", spy_store)
    classified_df = workspace.materialize(
        classify_urls(
            make_pages_df(spark, [(1, "http://a.org/")]), make_site_rules(spark, [])
        )
    )
    assert_rows(classified_df.select("rule", "verdict"), [(None, "allow")])
    assert len(plans) > 1 and not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow", "Pandas")
    )
