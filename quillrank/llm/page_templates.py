"""Infer a site's template from its valid equivalence classes and use it to extract each page's main content."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from quillrank.llm.markup import Block, Page, is_container

_PROSE_TAGS = frozenset(
    b"blockquote details dl figure header hgroup ol section ul".split()
)
_DOMINANT_SHARE = 0.6
_HEADLINED_SHARE = 0.2
_FREE_SHARE = 0.5
_LINK_SHARE = 2 / 3


class Token(NamedTuple):
    """A role, or a text block in the role ``parent`` (with an empty ``tag``), aggregated over a set of pages.

    For a role, ``chars`` counts all non-link text in its subtree.
    """

    token: int
    parent: int | None
    tag: bytes
    name: bytes
    count: int
    position: int
    chars: int


class Template(NamedTuple):
    """A site template: ``slot`` is the role containing the article; ``fixed`` holds the static text tokens."""

    slot: int
    fixed: frozenset[int]


def iter_page_tokens(page: Page) -> Iterator[Token]:
    subtree_chars = Counter()
    for role in reversed(page.roles):
        subtree_chars[role] += role.chars - role.link_chars
        subtree_chars[role.parent] += subtree_chars[role]
        parent = role.parent and role.parent.token
        yield Token(
            role.token,
            parent,
            role.tag,
            role.name,
            role.count,
            role.position,
            subtree_chars[role],
        )
    counts = Counter(block.token for block in page.blocks)
    for block in page.blocks:
        if count := counts.pop(block.token, 0):
            yield Token(
                block.token,
                block.role.token,
                b"",
                b"",
                count,
                block.position,
                count * block.chars,
            )


def compute_page_layout(page: Page, language: bytes) -> tuple[int, int]:
    """Return a hash of the page's language and structure, and its *core*: the role likely to contain the article.

    The structure includes all containers except unnamed ones inside the core, which vary between articles.
    """
    page_template = _infer_single_page_template(page)
    core = page_template.slot if page_template else page.roles[0].token
    core_descendants, layout_tokens = set(), []
    for role in page.roles[1:]:
        if role.parent.token == core or role.parent in core_descendants:
            core_descendants.add(role)
        if is_container(role.tag) and (role.name or role not in core_descendants):
            layout_tokens.append(b"%d" % role.token)
    return (
        xxh3_64_intdigest(b" ".join([language, *sorted(layout_tokens)]), core) >> 1,
        core,
    )


def infer_template(
    classes: list[list[Token]], core: int | None = None
) -> Template | None:
    """Infer a template from a site's ordered, frequent classes. Return None if there is no root or variable text.

    Classes are nested by role: a token belongs to the template if its parent role does.
    The article slot is found by descending the role tree while one child contains most of the text
    that varies between pages. An article duplicated in the role ``core`` is not treated as static text.
    """
    tokens = _collect_nested_tokens(classes)
    roles = {token.token: token for token in tokens if token.tag}
    article_roles = {
        token
        for token, role in roles.items()
        if role.tag == b"article" or token == core
    }
    static_texts = _exclude_shared_content(
        roles, [token for token in tokens if not token.tag], article_roles
    )
    slot = _find_main_slot(roles, _count_non_template_chars(roles, static_texts))
    if not slot:
        return None
    if slot.parent is not None:
        static_texts = _exclude_shared_content(roles, static_texts, {slot.token})
    return Template(slot.token, frozenset(text.token for text in static_texts))


def extract_text(page: Page, template: Template | None) -> tuple[bytes, bool]:
    """Return the non-template text in the article slot and whether the site template's slot was used.

    If the template is missing or does not match, fall back to one inferred from this page alone,
    treating all its roles as one class.
    """
    blocks = _get_slot_blocks(page, template) if template else []
    matches_template = bool(blocks) and not _misses_headline(page, blocks, template)
    if not matches_template and (fallback := _infer_single_page_template(page)):
        blocks = _get_slot_blocks(
            page, fallback._replace(fixed=template.fixed) if template else fallback
        )
        matches_template = bool(blocks and template) and fallback.slot == template.slot
    return b"\n".join(block.text for block in blocks), matches_template


def _infer_single_page_template(page: Page) -> Template | None:
    return infer_template([[token for token in iter_page_tokens(page) if token.tag]])


def _misses_headline(page: Page, blocks: list[Block], template: Template) -> bool:
    """Return whether ``blocks`` omits the page's own ``<h1>``, e.g. because an extra container shifted the layout."""
    headlines = [
        block
        for block in page.blocks
        if block.role.tag == b"h1" and block.token not in template.fixed
    ]
    return bool(headlines) and not any(block.role.tag == b"h1" for block in blocks)


def _collect_nested_tokens(classes: list[list[Token]]) -> list[Token]:
    children = defaultdict(list)
    for members in classes:
        for token in members:
            children[token.parent].append(token)
    reachable = children.pop(None, [])
    for token in reachable:
        reachable.extend(children.pop(token.token, ()))
    return reachable


def _iter_path_to_root(roles: dict[int, Token], role: int | None) -> Iterator[int]:
    while role is not None:
        yield role
        role = roles[role].parent


def _count_non_template_chars(
    roles: dict[int, Token], static_texts: list[Token]
) -> dict[int, int]:
    """Count the characters in each role's subtree, excluding ``static_texts``."""
    content_chars = {token: role.chars for token, role in roles.items()}
    for text in static_texts:
        for role in _iter_path_to_root(roles, text.parent):
            content_chars[role] = max(content_chars[role] - text.chars, 0)
    return content_chars


def _exclude_shared_content(
    roles: dict[int, Token], static_texts: list[Token], slots: set[int]
) -> list[Token]:
    """Filter out ``static_texts`` in ``slots`` that are mostly static, since these indicate a duplicated article."""
    content_chars = _count_non_template_chars(roles, static_texts)
    duplicated_slots = {
        slot for slot in slots if content_chars[slot] < _FREE_SHARE * roles[slot].chars
    }
    return [
        text
        for text in static_texts
        if duplicated_slots.isdisjoint(_iter_path_to_root(roles, text.parent))
    ]


def _find_main_slot(
    roles: dict[int, Token], content_chars: dict[int, int]
) -> Token | None:
    children = defaultdict(list)
    article_roles = set()
    h1_roles = set()
    for role in reversed(roles.values()):
        if content_chars[role.token]:
            children[role.parent].append(role)
            for matching_roles, tags in (
                (article_roles, (b"article", b"main")),
                (h1_roles, (b"h1",)),
            ):
                if role.tag in tags or role.token in matching_roles:
                    matching_roles.update((role.token, role.parent))
    slot = None
    inner = next(iter(children[None]), None)
    while inner:
        slot = inner
        inner = (
            None
            if slot.tag == b"article"
            else _find_inner_slot(
                slot, children[slot.token], content_chars, article_roles, h1_roles
            )
        )
    return slot


def _find_inner_slot(
    slot: Token,
    children: list[Token],
    content_chars: dict[int, int],
    article_roles: set[int],
    h1_roles: set[int],
) -> Token | None:
    """Return the child of ``slot`` that contains the whole article, if any.

    ``children`` lists only those with non-template text. ``article_roles`` and ``h1_roles`` are the roles
    that are, or contain, an article element and a main heading, respectively.
    """

    def text_share(child: Token) -> float:
        return content_chars[child.token] / content_chars[slot.token]

    def has_headline(child: Token) -> bool:
        return child.token in h1_roles and (
            child.token in article_roles or text_share(child) >= _HEADLINED_SHARE
        )

    containers = [child for child in children if is_container(child.tag)]
    if not containers:
        return None
    best = max(
        containers,
        key=lambda child: (
            has_headline(child),
            child.token in article_roles,
            text_share(child),
            child.token,
        ),
    )
    if best.token in article_roles and (
        has_headline(best)
        or slot.token not in h1_roles
        or text_share(best) >= _DOMINANT_SHARE
    ):
        return best
    siblings = [child for child in children if child is not best]
    if any(
        not is_container(child.tag) or (child.tag in _PROSE_TAGS and not child.name)
        for child in siblings
    ):
        return None
    if has_headline(best):
        return best
    loses_headline = slot.token in h1_roles and slot.parent is not None
    return best if text_share(best) >= _DOMINANT_SHARE and not loses_headline else None


def _get_slot_blocks(page: Page, template: Template) -> list[Block]:
    slot_roles, article_roles, link_lists = set(), set(), set()
    for role in page.roles:
        if role.token == template.slot or role.parent in slot_roles:
            slot_roles.add(role)
        if role.tag == b"article" or role.parent in article_roles:
            article_roles.add(role)
        elif role.link_chars > _LINK_SHARE * role.chars and role.tag != b"h1":
            link_lists.add(role)
    slot_roles -= link_lists
    return [
        block
        for block in page.blocks
        if block.role in slot_roles and block.token not in template.fixed
    ]
