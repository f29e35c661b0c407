"""Tests for HTML main text extraction. All sites and pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quillrank.llm import frames
from quillrank.llm.html_extraction import extract_main_text
from quillrank.llm.markup import parse_page
from quillrank.llm.page_templates import Token, extract_text, infer_template
from tests.llm.samples import random_sentence, with_clashing_columns
from tests.support.compare import assert_rows


def extract_single_page(markup):
    return extract_text(parse_page(markup.encode()), None)[0].decode()


def make_article_blocks(seed):
    return [
        random_sentence((seed, "title"), 4),
        *(
            random_sentence((seed, number), 30)
            for number in range(2 + len(str(seed)) % 3)
        ),
    ]


def as_markup(blocks):
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:])


def bare_site(number):
    """Build a page whose markup does not distinguish site boilerplate from the article."""
    blocks = make_article_blocks(10**number)
    return blocks, (
        f"<div>Welcome to the Gazette</div><div><div>{as_markup(blocks)}<p>Tell a friend about us.</p></div>"
        f"<div><p>Tip of the day: {random_sentence(number, 5)}</p></div></div><div>All rights reserved</div>"
    )


def marked_site(number):
    blocks = [
        *make_article_blocks(("marked", number)),
        *["A line that many articles have."] * (number % 3),
    ]
    return blocks, (
        f"<body class='page-{number} has-sidebar'><header><h1>Daily</h1></header><nav><a href='/'>Home</a></nav>"
        f"<div id='cookieNotice'>We use cookies {number}</div><main><article>{as_markup(blocks)}"
        f"<div class='ad slot-{number}'>{random_sentence(number)}</div><form><p>Sign up {number}</p></form></article>"
        f"<section class='comments'><article><p>{random_sentence(-number, 400)}</p></article></section></main>"
        f"<aside>{random_sentence(number, 200)}</aside><footer>Page {number}</footer>"
    )


def mirror_site(number):
    blocks = [*make_article_blocks("mirrored"), random_sentence(number, 20)]
    return (
        blocks,
        f"<div class='ad'>{number}</div><article>{as_markup(blocks)}</article>",
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("", ""),
        ("just  text &amp;amp; 1 < 2", "just text &amp; 1 < 2"),
        (
            "<p>a<b>b\n\t c<br><p>&#x41;&#66;&eacute;&lt;i&gt;</p><p>&nbsp;</p>",
            "ab c\nABé<i>",
        ),
        (
            '<title>T</title><script>var t="</p>";</script><style>p{}</style><!-- <p>x --><p title="a>b">kept',
            "kept",
        ),
        (
            "<ARTICLE><H1>A</H1><ul><li>b<li><a href=x>c</a></ul><p hidden>no</p>d</ARTICLE><p>outside",
            "A\nb\nc\nd",
        ),
        (
            "<article><header><h1>A</h1><p>By me</p></header><section>b</section><section>ccccc</section>",
            "A\nb\nccccc",
        ),
        (
            "<form><div class='menu-open'><main><p>inside wrappers</p></main></div></form>",
            "inside wrappers",
        ),
        (
            "<p>a <span class='ad'>buy <span>now</span>!</span>b<svg><text>x</text></svg></p>",
            "a b",
        ),
        (
            "<div class='sidebar-left'><div class='post-header'><h1>A</h1>By me</div><p>b c d</p></div>",
            "A\nb c d",
        ),
        (
            "<div class='col c1'><h1>A</h1><p>b c d e f</p></div><div class='col c2'><p>side</p></div>",
            "A\nb c d e f",
        ),
        (
            "<article><section>a</section><section><h2>3 Comments</h2><p>first!</p></section></article>",
            "a",
        ),
        ("<nav>only a menu</nav><script>never closed <p>x", ""),
        (
            "<div><ul><li><a href=a>Home</a><li><a href=b>News</a></ul><h1>A</h1><p>b c d</p></div>",
            "A\nb c d",
        ),
    ],
)
def test_extracts_text_without_template(markup, text):
    assert extract_single_page(markup) == text


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<,>,</,=,',div,p,article,main,h1,a,li,header,script,!--,&#0;,class=ad, ".split(
                ","
            )
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_single_page("".join(fragments)).split("\n")
    )


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert (
        extract_single_page("<div>" * 20_000 + "deep &#" + "9" * 5000 + ";") == "deep �"
    )
    assert extract_single_page(
        "<article>" + "<p>line" * 50_000 + "<button>" * 20_000
    ) == "\n".join(["line"] * 50_000)


def test_template_excludes_orphaned_token_classes():
    root = Token(0, None, b"body", b"", 5, 0, 100)
    body = Token(1, 0, b"div", b"", 5, 1, 100)
    orphan = Token(3, 2, b"article", b"", 5, 2, 90)
    assert infer_template([[root, body], [orphan]]).slot == 1
    assert infer_template([[orphan]]) is None


@pytest.mark.parametrize("broadcast_limit", [frames.MAX_BROADCAST_BYTES, 0])
def test_extraction_uses_per_site_templates(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_limit)
    assert "Tell a friend" in extract_single_page(bare_site(0)[1])
    pages = [
        (f"https://{site.__name__}.example.invalid/{number}", *site(number), True)
        for site in (bare_site, marked_site, mirror_site)
        for number in range(9)
    ]
    pages += [("http://repeated.example.invalid/", *mirror_site(0), False)] * 6
    pages += [
        (url, *marked_site(1), False)
        for url in (None, "no scheme", "http://small.example.invalid")
    ]
    pages += [
        (
            "https://BARE_SITE.example.invalid/other",
            ["Other layout"],
            "<section>Other layout</section>",
            False,
        )
    ]
    shifted = f"<div>Sale</div><div><div>Today only</div></div><div>{as_markup(make_article_blocks('shifted'))}</div>"
    pages += [
        (
            "https://bare_site.example.invalid/shifted",
            make_article_blocks("shifted"),
            shifted,
            False,
        )
    ]
    pages += [("https://bare_site.example.invalid/null", [], None, False)]
    rows = [
        (number or None, url, markup)
        for number, (url, _, markup, _) in enumerate(pages)
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )
    expected = [
        (number or None, url, "\n".join(blocks), len("\n".join(blocks)), by_template)
        for number, (url, blocks, _, by_template) in enumerate(pages)
    ]
    assert_rows(extract_main_text(pages_df), expected)


def test_infers_separate_template_for_rare_layout_or_language(spark):
    pages = [bare_site(number) for number in range(40)]
    for number in range(5):
        blocks = make_article_blocks(("blog", number))
        pages.append(
            (
                blocks,
                f"<div class='blog'>{as_markup(blocks)}<p>Views are the writer's own.</p></div>",
            )
        )
        blocks, markup = bare_site(40 + number)
        pages.append(
            (
                blocks,
                "<html lang='de'>"
                + markup.replace("Tell a friend about us.", "Empfehlen Sie uns."),
            )
        )
        blocks = make_article_blocks("reprinted")
        pages.append(
            (
                blocks,
                f"<div class='reprint'>{as_markup(blocks)}</div><div>{random_sentence(number, 3)}</div>",
            )
        )
    rows = [
        (number, "http://large.example.invalid/", markup)
        for number, (_, markup) in enumerate(pages)
    ]
    extracted = extract_main_text(
        spark.createDataFrame(rows, ["page_id", "url", "html"])
    )
    assert_rows(
        extracted.select("page_id", "text"),
        [(n, "\n".join(blocks)) for n, (blocks, _) in enumerate(pages)],
    )


def test_infers_no_template_when_token_order_varies(spark):
    parts = ["<p>first</p>", "<p>second</p>"]
    rows = [
        (
            n,
            "http://shuffled.example.invalid/",
            f"{parts[n % 2]}{parts[1 - n % 2]}<p>{n}</p>",
        )
        for n in range(8)
    ]
    extracted = extract_main_text(
        spark.createDataFrame(rows, ["page_id", "url", "html"])
    )
    assert extracted.filter("by_site_template").isEmpty()
