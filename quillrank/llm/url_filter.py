"""Classify URLs against large lists of pattern rules, using only DataFrame functions.

A *token* is a maximal run of ASCII letters and digits. Each rule is indexed by the rarest token that
every matching URL must contain. Joining on token gives each URL a few candidate rules, and only their
regular expressions are evaluated.

Rules have the columns ``rule, verdict, is_site_rule, regex, literal``. Create them with :func:`build_site_rules`
and :func:`build_wildcard_rules`, whose results can be unioned. ``regex`` is searched for in the URL's host,
path and query. ``literal`` is the rule's fixed text, with ``*`` wherever arbitrary characters may adjoin it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    format_string,
    length,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
)

from quillrank.llm.frames import staged, text_or_empty
from quillrank.llm.urls import lower_ascii, url_host, url_path, url_query
from quillrank.workspace import materialize

ALLOW, BLOCK = "allow", "block"
_MATCH_ALL_TOKEN = ""


def build_site_rules(rules: DataFrame) -> DataFrame:
    """Build rules from ``host, path, verdict`` that match a path prefix on the host and all its subdomains.

    A rule's name is its host followed by its path. A null path matches every path; rules without a host are skipped.
    """
    host = lower_ascii(col("host"))
    path = text_or_empty("path")
    return rules.filter(length("host") > 0).select(
        concat(host, path).alias("rule"),
        "verdict",
        lit(True).alias("is_site_rule"),
        format_string(
            r"^(?:[^/?]*\.)?%s(?![^/?])(?=[^?]{%d})%s",
            _escape_regex(host),
            length(path),
            _escape_regex(path),
        ).alias("regex"),
        concat(host, lit("/"), path, lit("*")).alias("literal"),
    )


def build_wildcard_rules(rules: DataFrame) -> DataFrame:
    """Build rules from ``pattern, verdict`` that match anywhere in a URL's host, path and query, ignoring ASCII case.

    As in ad-blocking lists, ``*`` matches any text and ``^`` matches a separator: one character that is not an ASCII
    letter or digit, or the start or end of the string. Null and empty patterns are skipped.
    """
    pattern = col("pattern")
    regex = replace(
        _escape_regex(pattern, unless="*^"), lit("^"), lit(r"(?:\A|\z|[^A-Za-z0-9])")
    )
    return rules.filter(length(pattern) > 0).select(
        pattern.alias("rule"),
        "verdict",
        lit(False).alias("is_site_rule"),
        concat(lit("(?is)"), replace(regex, lit("*"), lit(".*"))).alias("regex"),
        concat(lit("*"), pattern, lit("*")).alias("literal"),
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id, url, host, path, rule, is_site_rule, verdict`` for each ``page_id, url`` row.

    When several rules match, site rules take precedence over wildcards, then the longest rule, then block rules.
    When none matches, ``rule`` is null and the verdict is ``default``. A null URL, or one without ``://``, has an
    empty host and path. Duplicate rows get the same verdict, and rules without a verdict are skipped.
    """
    url = text_or_empty("url")
    parsed = pages.select(
        "page_id", "url", url_host(url).alias("host"), url_path(url).alias("path")
    )
    parsed = parsed.withColumn("target", concat("host", "path", url_query(url)))
    classified = parsed.join(
        _deciding_rules(parsed.select("target"), rules), "target", "left"
    )
    verdict = coalesce("verdict", lit(default)).alias("verdict")
    return classified.select(
        "page_id", "url", "host", "path", "rule", "is_site_rule", verdict
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Assign each rule a join key, ``token``: its least frequent token in ``url_tokens``, preferring the longest.

    A rule without a complete token gets the empty token, which every URL has.
    """
    fragments = regexp_extract_all(
        lower_ascii(col("literal")), lit("[a-z0-9*]+"), lit(0)
    )
    tokens = array_distinct(
        F.filter(fragments, lambda fragment: ~fragment.contains("*"))
    )
    rule_columns = ["rule", "verdict", "is_site_rule", "regex"]
    candidates = rules.filter("verdict IS NOT NULL").select(
        *rule_columns, explode_outer(tokens).alias("token")
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return (
        candidates.join(
            materialize(url_tokens.groupBy("token").count()), "token", "left"
        )
        .groupBy(*rule_columns)
        .agg(coalesce(F.min(sort_key)["token"], lit(_MATCH_ALL_TOKEN)).alias("token"))
    )


@staged
def _deciding_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``target, is_site_rule, verdict, rule`` with the highest-precedence rule for each distinct matched URL."""
    tokens = regexp_extract_all(lower_ascii(col("target")), lit("[a-z0-9]+"), lit(0))
    url_tokens = materialize(urls.distinct()).withColumn(
        "token", explode(array_union(tokens, array(lit(_MATCH_ALL_TOKEN))))
    )
    precedence = struct(
        "is_site_rule", length("rule"), col("verdict") == BLOCK, "verdict", "rule"
    )
    return (
        url_tokens.join(materialize(index_rules(rules, url_tokens)), "token")
        .filter(regexp_like("target", "regex"))
        .groupBy("target")
        .agg(F.max(precedence).alias("best"))
        .select("target", "best.is_site_rule", "best.verdict", "best.rule")
    )


def _escape_regex(text: Column, unless: str = "") -> Column:
    """Escape the regex metacharacters in ``text``, except those listed in ``unless``."""
    metacharacters = "".join(
        f"\\{character}" for character in r"\.[]{}()*+?^$|" if character not in unless
    )
    return regexp_replace(text, f"[{metacharacters}]", r"\\$0")
