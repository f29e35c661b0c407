"""Extract the main text of web pages by inferring each site's template.

The method follows Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (SIGMOD 2003).
A page's tokens are the roles of its elements and the texts in those roles. Tokens that occur equally
often on every page of a host form an *equivalence class*. Large, frequent classes with a consistent
token order come from the site's template; the remainder is page-specific content.
Each layout of a host also gets its own template, however small its share of the host's pages.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    col,
    collect_list,
    count,
    length,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from quillrank.llm.frames import (
    broadcast_if_small,
    make_arrow_udf,
    map_text_batches,
    staged,
    text_or_empty,
)
from quillrank.llm.markup import get_declared_language, parse_page
from quillrank.llm.page_templates import (
    Template,
    Token,
    extract_text,
    infer_template,
    compute_page_layout,
    iter_page_tokens,
)
from quillrank.llm.urls import url_host
from quillrank.workspace import materialize

MIN_PAGES = 4
MIN_SHARE = 0.3
_ORDERED_SHARE = 0.8
_SITE_KEY = ["host", "layout", "core"]
_WHOLE_HOST = -1
_TOKEN_SCHEMA = (
    "host string, page bigint, layout bigint, core bigint, token bigint, parent bigint, tag binary, name binary, "
    "count bigint, position bigint, chars bigint"
)


def extract_main_text(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return ``page_id, url, text, n_chars, by_site_template`` for every ``page_id, url, html`` row.

    ``text`` holds the article's blocks, one per line, with character references decoded and whitespace
    collapsed. Boilerplate such as menus, adverts and comments is removed where the template or its markup
    identifies it. Null html produces empty text. Pages with no host, or whose host has too few pages, fall
    back to their own structure. Duplicate rows get the same text and count once in template inference.
    """
    normalized_pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        url_host(text_or_empty("url")).alias("host"),
        text_or_empty("html").cast("binary").alias("text"),
    )
    templates = deduce_templates(pages, min_pages, min_share).dropna(subset="slot")
    host_templates = (
        templates.filter(col("layout") == _WHOLE_HOST)
        .drop("layout")
        .toDF("host", "host_slot", "host_fixed")
    )
    pages_with_templates = (
        normalized_pages.withColumn(
            "layout", make_arrow_udf(_compute_layouts, "bigint")("text")
        )
        .join(broadcast_if_small(templates), ["host", "layout"], "left")
        .join(broadcast_if_small(host_templates), "host", "left")
        .selectExpr(
            *("page_id", "url", "text"),
            "coalesce(slot, host_slot) AS slot",
            "array_union(coalesce(fixed, array()), coalesce(host_fixed, array())) AS fixed",
        )
    )
    schema = "page_id bigint, url string, text string, by_site_template boolean"
    return map_text_batches(pages_with_templates, _extract_text_batch, schema).select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "by_site_template",
    )


@staged
def deduce_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Infer ``host, layout, slot, fixed`` templates from frequent equivalence classes.

    A class is frequent if it occurs on at least ``min_pages`` and ``min_share`` of a layout's distinct pages.
    Layout -1 represents all pages of a host and is the fallback for layouts with too few pages.

    Occurrence vectors are never built explicitly. Each is fingerprinted as the XOR of its (page, count) hashes,
    which Spark aggregates map-side, so a large host's pages stay distributed. A task collects only a layout's
    frequent tokens, at most ``1 / min_share`` times the number of tokens on an average page.
    """
    markup = text_or_empty("html")
    hashed_pages = pages.select(
        url_host(text_or_empty("url")).alias("host"),
        xxhash64(markup).alias("page"),
        markup.cast("binary").alias("text"),
    )
    occurrences = materialize(
        map_text_batches(
            hashed_pages.filter("host <> ''"), _extract_tokens, _TOKEN_SCHEMA
        ).distinct()
    )
    host_occurrences = occurrences.withColumns(
        dict.fromkeys(("layout", "core"), lit(_WHOLE_HOST))
    )
    occurrences = occurrences.union(host_occurrences)
    page_counts = materialize(
        occurrences.filter("parent IS NULL")
        .groupBy(*_SITE_KEY)
        .agg(count("*").alias("pages"))
    )
    vectors = occurrences.groupBy(*_SITE_KEY, "token", "parent", "tag", "name").agg(
        bit_xor(xxhash64("page", "count")).alias("vector"),
        count("*").alias("support"),
        F.min("position").alias("position"),
        *(F.sum(name).alias(name) for name in ("count", "chars")),
    )
    frequent_tokens = vectors.filter(col("support") >= min_pages).join(
        page_counts, _SITE_KEY
    )
    frequent_tokens = materialize(
        frequent_tokens.filter(col("support") >= min_share * col("pages"))
    )

    # Drop classes without markup: they are just co-occurring text, such as duplicates of an article.
    classes = (
        frequent_tokens.groupBy(*_SITE_KEY, "vector")
        .agg(
            collect_list(struct(*Token._fields)).alias("tokens"),
            F.max(length("tag")).alias("markup"),
        )
        .filter("markup > 0")
        .join(
            _find_ordered_classes(occurrences, frequent_tokens),
            [*_SITE_KEY, "vector"],
            "left_semi",
        )
    )
    template_udf = arrow_udf(_build_templates, "slot bigint, fixed array<bigint>")
    site_classes = classes.groupBy(*_SITE_KEY).agg(
        collect_list("tokens").alias("classes")
    )
    return site_classes.withColumn("template", template_udf("classes", "core")).select(
        "host", "layout", "template.*"
    )


def _find_ordered_classes(
    occurrences: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Return ``host, layout, core, vector`` for classes whose tokens first occur in one order on nearly all pages."""
    ordered_tokens = sort_array(collect_list(struct("position", "token")))["token"]
    return (
        occurrences.join(
            frequent_tokens.select(*_SITE_KEY, "token", "vector"), [*_SITE_KEY, "token"]
        )
        .groupBy(*_SITE_KEY, "vector", "page")
        .agg(xxhash64(ordered_tokens).alias("order"))
        .groupBy(*_SITE_KEY, "vector", "order")
        .count()
        .groupBy(*_SITE_KEY, "vector")
        .agg((F.max("count") / F.sum("count")).alias("agreement"))
        .filter(col("agreement") >= _ORDERED_SHARE)
    )


def _extract_tokens(batch: pa.RecordBatch) -> Iterable:
    rows = []
    for host, page_hash, markup in zip(*batch.to_pydict().values()):
        page = parse_page(markup)
        layout = compute_page_layout(page, get_declared_language(markup))
        rows.extend(
            (host, page_hash, *layout, *token) for token in iter_page_tokens(page)
        )
    return zip(*rows)


def _compute_layouts(markups: pa.Array) -> pa.Array:
    layouts = [
        compute_page_layout(parse_page(markup), get_declared_language(markup))[0]
        for markup in markups.to_pylist()
    ]
    return pa.array(layouts, pa.int64())


def _build_templates(sites: pa.Array, cores: pa.Array) -> pa.Array:
    templates = (
        infer_template(
            [[Token(**token) for token in tokens] for tokens in site.as_py()],
            core.as_py(),
        )
        for site, core in zip(sites, cores)
    )
    rows = [
        (template.slot, sorted(template.fixed)) if template else (None, None)
        for template in templates
    ]
    return pa.array(
        rows, pa.struct({"slot": pa.int64(), "fixed": pa.list_(pa.int64())})
    )


def _extract_text_batch(batch: pa.RecordBatch) -> list:
    results = [
        extract_text(
            parse_page(markup),
            None if slot is None else Template(slot, frozenset(fixed)),
        )
        for markup, slot, fixed in zip(
            *batch.select(["text", "slot", "fixed"]).to_pydict().values()
        )
    ]
    texts = [text.decode(errors="replace") for text, _ in results]
    return [
        batch["page_id"],
        batch["url"],
        texts,
        [used_template for _, used_template in results],
    ]
