"""Tokenize an HTML page into block-level tags and the text blocks between them.

Each token hash includes its *role*, the path of elements from the root, so the same text in a menu
and in an article produces different tokens. Malformed markup is parsed on a best-effort basis.
"""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from enum import IntEnum
from typing import NamedTuple

import xxhash

# Layout containers, followed by the other tags that start a text block.
CONTAINERS = frozenset(
    "html body main article section div center form table tbody tr td".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select fieldset".split()
)
_OTHER_BLOCK_TAGS = """
    header hgroup p pre blockquote address ul ol li dl dt dd
    figure figcaption details summary caption thead tfoot th
""".split()
_BLOCK_TAGS = CONTAINERS | HEADINGS | _BOILERPLATE_TAGS | frozenset(_OTHER_BLOCK_TAGS)
_BREAK_TAGS = frozenset(("br", "hr"))
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_CLOSED_BY_ANY = HEADINGS | {"p"}
_RECORD_DISCOUNT = 4

# Keywords in a class, id or ARIA role that indicate non-article content.
_HEADER_WORDS = frozenset(("header", "masthead"))
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert adverts advertisement advertising banner promo sponsor sponsored
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar search
    sidebar aside complementary widget related recommended share sharing social
    comment comments reply replies disqus
    cookie cookies consent gdpr notice alert dialog modal popup newsletter subscribe signup login
    footer contentinfo copyright disclaimer
    """.split())

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])
          {_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?
        | [!?][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LANGUAGE = re.compile(r"""\blang\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"\d{3,}|[-_]\d+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class ElementKind(IntEnum):
    """Element classification, ordered from article content to boilerplate."""

    CONTENT = 0
    HEADER = 1
    FURNITURE = 2


@dataclass(eq=False)
class Role:
    """All elements of a page that share the same DOM path.

    Attributes:
        kind: Definitive classification, based on the tag or an ancestor.
        hint: Classification suggested by the class, id or ARIA role.
        landmarks: Which of `h1`, `main`, `article` and `first article` the role is or contains.
        elements: Number of elements with this role.
        in_record: Whether the role is inside a repeated multi-field container, such as a comment.
    """

    token: int
    tag: str
    parent: "Role | None"
    is_named: bool = False
    kind: ElementKind = ElementKind.CONTENT
    hint: ElementKind = ElementKind.CONTENT
    children: list["Role"] = field(default_factory=list)
    landmarks: set[str] = field(default_factory=set)
    elements: int = 0
    in_record: bool = False


class TextBlock(NamedTuple):
    """A contiguous block of text. `prose` is the number of characters outside links."""

    token: int
    role: Role
    text: str
    prose: int


def _hash_token(text: str, role: Role) -> int:
    return xxhash.xxh64_intdigest(text.encode(), role.token) >> 1


def _decode_entities(text: str) -> str:
    return html.unescape(_OVERLONG_REFERENCE.sub("&#0;", text)) if "&" in text else text


def _to_plain_text(fragments: list[str]) -> str:
    return " ".join("".join(map(_decode_entities, fragments)).split())


def _classify_element(is_boilerplate: object, is_header: object) -> ElementKind:
    return (
        ElementKind.FURNITURE
        if is_boilerplate
        else ElementKind.HEADER if is_header else ElementKind.CONTENT
    )


def _describe_element(
    tag: str, attributes: str
) -> tuple[str, ElementKind, ElementKind]:
    """Return an element's name (with page-specific numbers stripped), kind and hint."""
    kind = _classify_element(tag in _BOILERPLATE_TAGS, tag == "header")
    if not attributes or tag in ("html", "body"):
        return "", kind, _classify_element(tag == "form", False)
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")):
        kind = ElementKind.FURNITURE
    # A section or heading id is usually its title, so it may contain arbitrary words.
    id_is_title = tag == "section" or tag in HEADINGS
    names = f"{values.get('class', '')} {'' if id_is_title else values.get('id', '')}"
    words = {*map(str.lower, _NAME_WORD.findall(names)), values.get("role")}
    if tag == "section":
        words.add(values.get("id"))
    hint = _classify_element(
        tag == "form" or words & _BOILERPLATE_WORDS, words & _HEADER_WORDS
    )
    return _SERIAL_NUMBER.sub("", "".join(names.split()[:1])), kind, hint


class Page:
    """A parsed page: `tokens` in document order, `roles` with parents first, and text `blocks`."""

    def __init__(self, markup: str) -> None:
        self.root = Role(0, "", None)
        self.tokens = [self.root.token]
        self.blocks: list[TextBlock] = []
        self._roles = {self.root.token: self.root}
        self._open = [self.root]
        self._open_tags: Counter[str] = Counter()
        self._nameless_children: Counter[Role] = Counter()
        self._language = ""
        self._read(markup)
        self.roles = list(self._roles.values())
        self._settle_kinds()

    def totals(self, blocks: Iterable[TextBlock]) -> dict[Role, int]:
        """Sum the prose length of `blocks` for each role, including its descendants.

        Repeated records are down-weighted so a long comment thread doesn't outweigh the article.
        """
        totals = dict.fromkeys(self.roles, 0)
        for _, role, _, prose_length in blocks:
            totals[role] += (
                prose_length // _RECORD_DISCOUNT if role.in_record else prose_length
            )
        for role in reversed(self.roles[1:]):
            totals[role.parent] += totals[role]
        return totals

    def content(self) -> list[TextBlock]:
        """Return the blocks that the markup doesn't classify as header or boilerplate."""
        return [
            block for block in self.blocks if block.role.kind == ElementKind.CONTENT
        ]

    def marks(self) -> set[int]:
        """Return layout signature tokens: language, named roles and containers outside articles."""
        signature = {
            self.root.token,
            _hash_token(f"\nlang {self._language}", self.root),
        }
        article_roles = set()
        for role in self.roles[1:]:
            if role.parent.tag == "article" or role.parent in article_roles:
                article_roles.add(role)
            is_container = role.tag in CONTAINERS or role.kind > role.parent.kind
            if role.is_named or (is_container and role not in article_roles):
                signature.add(role.token)
        return signature

    def _read(self, markup: str) -> None:
        parts = _MARKUP.split(markup)
        fragments = [parts[0]]
        link_fragments = []
        in_link = False
        for slash, tag, attributes, text in zip(
            *(parts[offset::5] for offset in range(2, 6)), strict=True
        ):
            tag = tag and tag.lower()
            if tag == "a":
                in_link = not slash and "href" in attributes.lower()
            elif tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
                if fragments:
                    self._add_block(fragments, link_fragments)
                    fragments, link_fragments = [], []
                if slash:
                    self._end(tag)
                    in_link = False
                elif tag in _BLOCK_TAGS:
                    self._start(tag, attributes)
            if text:
                fragments.append(text)
                if in_link:
                    link_fragments.append(text)
        self._add_block(fragments, link_fragments)

    def _add_block(self, fragments: list[str], link_fragments: list[str]) -> None:
        if text := _to_plain_text(fragments):
            role = self._open[-1]
            prose_length = max(len(text) - sum(map(len, link_fragments)), 0)
            self.blocks.append(
                TextBlock(_hash_token(text, role), role, text, prose_length)
            )
            self.tokens.append(self.blocks[-1].token)

    def _start(self, tag: str, attributes: str) -> None:
        tags_to_close = _CLOSED_BY.get(tag, ())
        while (
            parent := self._open[-1]
        ).tag in _CLOSED_BY_ANY or parent.tag in tags_to_close:
            self._end(parent.tag)
        if tag == "html" and (lang_match := _LANGUAGE.search(attributes)):
            self._language = lang_match[1].lower()
        name, kind, hint = _describe_element(tag, attributes)
        # Unnamed layout containers can only be distinguished by position.
        position = 0
        if not name and tag in ("div", "td"):
            self._nameless_children[parent] += 1
            position = self._nameless_children[parent]
        token = _hash_token(f"\n{tag} {name} {position} {int(max(kind, hint))}", parent)
        if (role := self._roles.get(token)) is None:
            role = self._roles[token] = Role(token, tag, parent, bool(name), kind, hint)
            parent.children.append(role)
        role.elements += 1
        self.tokens.append(token)
        self._open.append(role)
        self._open_tags[tag] += 1
        self._nameless_children[role] = 0

    def _end(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._open_tags[self._open.pop().tag] -= 1

    def _settle_kinds(self) -> None:
        """Propagate kinds to descendants, applying hints except on page-level wrappers."""
        first_article = next(
            (role for role in self.roles if role.tag == "article"), None
        )
        for role in reversed(self.roles[1:]):
            if role.tag in ("h1", "main", "article") and role.elements == 1:
                role.landmarks.add(role.tag)
            if role is first_article:
                role.landmarks.add("first article")
            if role.kind == ElementKind.CONTENT:
                role.parent.landmarks |= role.landmarks
        prose_lengths = self.totals(self.blocks)
        roles_with_text = {block.role for block in self.blocks}
        for role in self.roles[1:]:
            num_fields = len(role.children) + (role in roles_with_text)
            is_record = (
                role.elements > 1
                and num_fields > 1
                and role.tag in ("div", "li", "article")
            )
            role.in_record = is_record or role.parent.in_record
            is_wrapper = (
                role.landmarks - {"article"}
                and 2 * prose_lengths[role] > prose_lengths[self.root]
            )
            role.kind = max(
                role.kind,
                role.parent.kind,
                ElementKind.CONTENT if is_wrapper else role.hint,
            )
