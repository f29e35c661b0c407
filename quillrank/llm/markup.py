"""Parse possibly malformed HTML into a tree of roles and a list of text blocks.

A *role* is an element's DOM path from the root: the tag and class names of each block-level ancestor.
Unnamed containers are distinguished by sibling index, so the same part of a layout has the same role
on every page of a site.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Standard HTML elements, grouped into block containers, text blocks and line breaks.
_CONTAINERS = frozenset(
    b"article aside blockquote center details dialog div dl fieldset figure footer form header hgroup main menu nav "
    b"ol section table tbody td tfoot th thead tr ul".split()
)
_HEADINGS = frozenset(b"h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCKS = _HEADINGS | frozenset(
    b"address caption dd dt figcaption legend li p pre summary".split()
)
_BREAKS = frozenset((b"br", b"hr"))
_LANDMARKS = frozenset((b"article", b"main"))
# Void elements, and the elements each start tag implicitly closes when their end tag is omitted.
_VOID_TAGS = frozenset(
    b"area base col embed img input link meta source track wbr".split()
)
_CLOSED_BY = {
    b"li": b"li",
    b"dd": b"dd dt",
    b"dt": b"dd dt",
    b"td": b"td th",
    b"th": b"td th",
    b"tr": b"td th tr",
}
# Elements whose content is never part of a page's text.
_SKIPPED_ELEMENT_END_PATTERNS = {
    name: re.compile(rb"</%b\s*>" % name, re.IGNORECASE)
    for name in (
        b"audio button canvas iframe noscript object script select style svg template textarea title video".split()
    )
}
# Tags, and keywords in class names, ids and ARIA roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(b"aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    b"ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    b"contentinfo cookie cookies dialog disqus footer masthead menu modal nav navbar navigation newsletter notice "
    b"pagination popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe "
    b"toolbar widget".split()
)
# Headings of comment sections (English, French, German and Spanish) and related-article lists (English).
_BOILERPLATE_HEADING = re.compile(
    rb"(?i)[\d\W]*(?:(?:readers?'? )?comments?|leave a (?:reply|comment)|related (?:articles|posts|stories)"
    rb"|commentaires?|kommentare?|comentarios?)[\d\W]*"
)

_TAG = re.compile(
    rb"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    rb"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(rb"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(rb"\s(?:class|id|role|hidden|style)\b", re.IGNORECASE)
_STATE_CLASS = re.compile(rb"\b(?:has|with|no|is|tag|category)[-_]\S*")
_PAGE_NUMBER = re.compile(
    rb"(?:article|entry|item|node|page|post|story)[-_]?\d+|[-_]\d{3,}"
)
_HEADER_NAME = re.compile(rb"(?:^|[ _-])header(?: |$)")
_ARTICLE_HEADER_NAME = re.compile(rb"(?:article|entry|post|story)[-_]+header")
_LANGUAGE = re.compile(
    rb"""<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""", re.IGNORECASE
)
_WORD = re.compile(rb"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(rb"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Role:
    """All elements of a page that share a DOM path. ``chars`` and ``link_chars`` exclude text in child roles."""

    token: int
    parent: Role | None
    tag: bytes
    name: bytes
    position: int
    is_furniture: bool = False
    count: int = 0
    chars: int = 0
    link_chars: int = 0


class Block(NamedTuple):
    """Text between block-level tags. ``token`` hashes the text and its role; ``chars`` excludes link text."""

    role: Role
    text: bytes
    token: int
    position: int
    chars: int


class Page(NamedTuple):
    """A parsed page without boilerplate: roles (root first, parents before children) and blocks in page order."""

    roles: list[Role]
    blocks: list[Block]


def is_container(tag: bytes) -> bool:
    return tag in _CONTAINERS


def get_declared_language(markup: bytes) -> bytes:
    match = _LANGUAGE.search(markup)
    return match[1].lower() if match else b""


def parse_page(markup: bytes) -> Page:
    parser, offset = _PageParser(), 0
    while tag_match := _TAG.search(markup, offset):
        if tag_match.start() > offset:
            parser.text(markup[offset : tag_match.start()])
        offset = tag_match.end()
        is_end_tag, name, attributes = tag_match.groups()
        if not name:
            continue
        name = name.lower()
        if is_end_tag:
            parser.end(name)
        elif name not in _SKIPPED_ELEMENT_END_PATTERNS:
            parser.start(name, attributes)
        elif not attributes.endswith(b"/") and name not in parser.never_closed:
            if end_match := _SKIPPED_ELEMENT_END_PATTERNS[name].search(markup, offset):
                offset = end_match.end()
            elif name in (b"script", b"style"):
                offset = len(markup)
            else:
                parser.never_closed.add(name)
    parser.text(markup[offset:])
    return parser.page()


@dataclass
class _Element:
    role: Role
    first_block: int = 0
    unnamed_children: dict[bytes, int] = field(default_factory=dict)


class _PageParser:
    def __init__(self) -> None:
        root = Role(0, None, b"body", b"", 0, count=1)
        self.never_closed: set[bytes] = set()
        self._roles, self._blocks = {root.token: root}, []
        self._open = [_Element(root)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._muted_by, self._muted_depth = None, 0

    def text(self, fragment: bytes) -> None:
        if not self._muted_by:
            self._pieces.append(fragment)
            self._link_chars += len(fragment) * self._in_link

    def start(self, tag: bytes, attributes: bytes) -> None:
        if tag in _CONTAINERS or tag in _TEXT_BLOCKS:
            self._end_block()
            tags_to_close = [b"p", *_CLOSED_BY.get(tag, b"").split()]
            while self._open[-1].role.tag in tags_to_close:
                self._pop()
            self._push(tag, *_read_attributes(attributes))
        elif tag in _BREAKS:
            self._end_block()
        elif self._muted_by:
            self._muted_depth += tag == self._muted_by
        elif (
            tag not in _VOID_TAGS
            and tag not in (b"html", b"body")
            and _read_attributes(attributes)[1]
        ):
            self._muted_by, self._muted_depth = tag, 1
        elif tag == b"a":
            self._in_link = True

    def end(self, tag: bytes) -> None:
        if self._open_tags[tag]:
            self._end_block()
            self._muted_by, self._in_link = None, False
            while self._pop() != tag:
                pass
        elif tag == self._muted_by:
            self._muted_depth -= 1
            self._muted_by = tag if self._muted_depth else None
        elif tag == b"a":
            self._in_link = False

    def page(self) -> Page:
        self._end_block()
        roles = list(self._roles.values())
        _propagate_boilerplate_flags(roles)
        content_roles = [role for role in roles if not role.is_furniture]
        return Page(
            content_roles,
            [
                block
                for block in self._blocks
                if block.role.chars and not block.role.is_furniture
            ],
        )

    def _push(self, tag: bytes, name: bytes, is_boilerplate: bool) -> None:
        parent = self._open[-1]
        path_segment = tag if tag in _LANDMARKS else b"%b.%b" % (tag, name)
        if not name and tag in (b"div", b"section", b"table", b"tr", b"td"):
            parent.unnamed_children[tag] = sibling_index = (
                parent.unnamed_children.get(tag, 0) + 1
            )
            path_segment += b"%d" % sibling_index
        token = (
            xxh3_64_intdigest(path_segment + b"!" * is_boilerplate, parent.role.token)
            >> 1
        )
        if not (role := self._roles.get(token)):
            role = Role(
                token,
                parent.role,
                tag,
                name,
                self._position(),
                is_boilerplate or tag in _BOILERPLATE_TAGS,
            )
            self._roles[token] = role
        role.count += 1
        self._open.append(_Element(role, len(self._blocks)))
        self._open_tags[tag] += 1

    def _pop(self) -> bytes:
        tag = self._open.pop().role.tag
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        raw = b"".join(self._pieces)
        role = self._open[-1].role
        text = b" ".join((_decode_references(raw) if b"&" in raw else raw).split())
        if text.replace("\N{NO-BREAK SPACE}".encode(), b"").strip():
            if role.tag in _HEADINGS and self._open[-2].first_block == len(
                self._blocks
            ):
                self._open[-2].role.is_furniture |= role.tag != b"h1" and bool(
                    _BOILERPLATE_HEADING.fullmatch(text)
                )
            token = xxh3_64_intdigest(text, role.token + 1) >> 1
            link_chars = len(text) * self._link_chars // len(raw)
            self._blocks.append(
                Block(role, text, token, self._position(), len(text) - link_chars)
            )
            role.chars += len(text)
            role.link_chars += link_chars
        self._pieces, self._link_chars = [], 0

    def _position(self) -> int:
        return len(self._roles) + len(self._blocks)


def _decode_references(raw: bytes) -> bytes:
    # Avoid Python's digit limit on int conversion; numeric references this long are out of range anyway.
    return html.unescape(
        re.sub(r"&#\d{100,};?", "�", raw.decode(errors="replace"))
    ).encode()


def _read_attributes(attributes: bytes) -> tuple[bytes, bool]:
    """Return an element's normalised role name and whether its attributes mark it as boilerplate or hidden."""
    if not _RELEVANT_ATTRIBUTE.search(attributes):
        return b"", False
    values = {
        key.lower(): b"".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    labels = _STATE_CLASS.sub(
        b"", b" ".join(values.get(key, b"") for key in (b"class", b"id", b"role"))
    )
    words = {word.lower() for word in _WORD.findall(labels)}
    is_hidden = b"hidden" in values or _HIDDEN_STYLE.search(values.get(b"style", b""))
    name = b" ".join(_PAGE_NUMBER.sub(b"", labels.lower()).split())
    return name, bool(is_hidden or words & _BOILERPLATE_WORDS)


def _propagate_boilerplate_flags(roles: list[Role]) -> None:
    """Propagate boilerplate flags from parents to children.

    Wrappers of the main content are unflagged first. Article headers retain only their headings.
    """
    for wrapper in _find_content_wrappers(roles):
        wrapper.is_furniture = False
    article_roles, header_roles = set(), set()
    for role in roles[1:]:
        if (
            role.tag in _LANDMARKS
            or role.parent in article_roles
            or _ARTICLE_HEADER_NAME.search(role.name)
        ):
            article_roles.add(role)
        if (
            role.tag == b"header"
            or role.parent in header_roles
            or _HEADER_NAME.search(role.name)
        ):
            header_roles.add(role)
            role.is_furniture |= role not in article_roles
            if role.tag not in _HEADINGS:
                role.chars = role.link_chars = 0
        role.is_furniture |= role.parent.is_furniture


def _find_content_wrappers(roles: list[Role]) -> set[Role]:
    """Return the roles that wrap the main content, including their ancestors.

    A role qualifies if it is ``<main>``, or if it contains an ``<h1>`` and either is an ``<article>``
    or holds most of the page's text.
    """
    wrappers = {roles[0]}
    h1_ancestors = set()
    subtree_chars = Counter()
    half_page_chars = sum(role.chars for role in roles) / 2
    for role in reversed(roles[1:]):
        subtree_chars[role] += role.chars
        subtree_chars[role.parent] += subtree_chars[role]
        if role.tag == b"h1" or role in h1_ancestors:
            h1_ancestors.add(role.parent)
        contains_article = role in h1_ancestors and (
            role.tag == b"article" or subtree_chars[role] > half_page_chars
        )
        if role.tag == b"main" or role in wrappers or contains_article:
            wrappers.update((role, role.parent))
    return wrappers
