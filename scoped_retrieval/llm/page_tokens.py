"""Tokenizes HTML, including malformed markup, into block start, block end and text tokens.

Each token is an integer hash of its *role*: its element path plus, for a text token, its content.
Identical markup under different paths therefore produces different tokens.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

import xxhash

# Token kinds, stored in the lowest bits. The first three open an element: one that can contain an
# article, an h1 outside boilerplate, or any other block element.
CONTAINER, HEADLINE, OPEN, CLOSE, TEXT = range(5)
KIND_MASK = 7

# Element categories, based on the HTML standard.
CONTAINER_TAGS = frozenset("article body div main section td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address aside blockquote caption center dd details dialog dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li menu nav ol p pre summary table tbody
    tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta source track wbr".split()
)
# Each tag closes an open element from its first list, unless one from its second was opened since.
IMPLICIT_CLOSE_RULES = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header menu nav object select svg template
    video""".split()
)
BOILERPLATE_PATTERN = re.compile(
    r"""(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)
    (ads?|adsbygoogle|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner
    |nav|navbar|navigation|menu|breadcrumbs?|pagination|header|masthead|footer|contentinfo
    |sidebar|complementary|widget|related|share|social
    |notice|alert|cookies?|consent|newsletter|subscribe|popup|modal|dialog
    |comments?|replies|reply|disqus)(?![a-z])""",
    re.VERBOSE,
)

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)
    |[!?/][^>]*(?:>|\Z))""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_STABLE_NAME = re.compile(r"[a-z_-]*")


class TokenizedPage(NamedTuple):
    """Parallel lists of tokens, their tag or text, and their prose length in characters.

    Text does not count as prose if it is nearly all links, or is in a hidden or boilerplate element.
    """

    tokens: list[int]
    labels: list[str]
    prose: list[int]


class _Element(NamedTuple):
    tag: str
    role: int
    block_depth: int
    furniture: bool
    link: bool


def token_kind(token: int) -> int:
    """Return the token's kind: ``CONTAINER``, ``HEADLINE``, ``OPEN``, ``CLOSE`` or ``TEXT``."""
    return token & KIND_MASK


def read_page(source: str) -> TokenizedPage:
    """Tokenize an HTML page. Start and end tokens are balanced even if the source omits end tags."""
    tokenizer, position = _PageTokenizer(), 0
    for match in _MARKUP.finditer(source):
        if match.start() > position:
            tokenizer.add_text(source[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            tokenizer.close(tag.lower())
        elif tag:
            tokenizer.open(tag.lower(), attributes)
    tokenizer.add_text(source[position:])
    tokenizer.close_from(1)
    tokenizer.end_block()
    return tokenizer.page


class _PageTokenizer:
    def __init__(self):
        self.page = TokenizedPage([], [], [])
        self._stack = [_Element("", 0, 0, False, False)]
        self._depths = defaultdict(lambda: [0])
        self._texts, self._link_characters = [], 0

    def add_text(self, source: str) -> None:
        current = self._stack[-1]
        if current.furniture and not self._stack[current.block_depth].furniture:
            return
        self._texts.append(text := html.unescape(source))
        if current.link:
            self._link_characters += len(" ".join(text.split())) + 1

    def open(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            if tag in ("br", "hr"):
                self.end_block()
            return
        if tag in BLOCK_TAGS:
            self._close_implied(tag)
            self.end_block()
        parent, depth = self._stack[-1], len(self._stack)
        name, is_boilerplate = self._describe(tag, attributes)
        is_boilerplate = is_boilerplate or (parent.furniture and tag != "main")
        if tag in BLOCK_TAGS:
            role = _number(f"<{tag} {name}", parent.role)
            default_kind = HEADLINE if tag == "h1" and not is_boilerplate else OPEN
            self._emit(
                role | (CONTAINER if tag in CONTAINER_TAGS else default_kind), tag, 0
            )
            self._stack.append(_Element(tag, role, depth, is_boilerplate, parent.link))
        else:
            in_link = parent.link or (tag == "a" and "href" in attributes.lower())
            self._stack.append(
                _Element(tag, parent.role, parent.block_depth, is_boilerplate, in_link)
            )
        self._depths[tag].append(depth)

    def close(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        if depth > (
            0
            if tag in BLOCK_TAGS or tag in BOILERPLATE_TAGS
            else self._stack[-1].block_depth
        ):
            self.close_from(depth)
        elif tag in ("p", "br"):
            self.end_block()

    def close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack[-1]
            if element.tag in BLOCK_TAGS:
                self.end_block()
                self._emit(element.role | CLOSE, element.tag, 0)
            self._depths[self._stack.pop().tag].pop()

    def end_block(self) -> None:
        if not self._texts:
            return
        text = " ".join("".join(self._texts).split())
        block = self._stack[self._stack[-1].block_depth]
        is_menu = self._link_characters >= 0.8 * len(text) and block.tag != "h1"
        self._texts, self._link_characters = [], 0
        if text:
            prose_length = 0 if block.furniture or is_menu else len(text)
            self._emit(_number(text, block.role) | TEXT, text, prose_length)

    def _close_implied(self, tag: str) -> None:
        if self._depths["p"][-1]:
            self.close_from(self._depths["p"][-1])
        if tag in IMPLICIT_CLOSE_RULES:
            sibling_depth, parent_depth = (
                max(self._depths[t][-1] for t in tags)
                for tags in IMPLICIT_CLOSE_RULES[tag]
            )
            if sibling_depth > parent_depth:
                self.close_from(sibling_depth)

    def _describe(self, tag: str, attributes: str) -> tuple[str, bool]:
        """Return the class or id prefix that is stable across pages, and a boilerplate flag."""
        if tag in ("html", "body", "main"):
            return "", False
        in_article = self._depths["article"][-1] > 0
        # A header inside an article holds the headline, so it is not boilerplate.
        is_boilerplate_tag = tag in BOILERPLATE_TAGS and not (
            tag == "header" and in_article
        )
        if not attributes:
            return "", is_boilerplate_tag
        attrs = {
            key: "".join(value)
            for key, *value in _ATTRIBUTE.findall(attributes.lower())
        }
        names = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).strip()
        boilerplate_keywords = set(BOILERPLATE_PATTERN.findall(names)) - (
            {"header"} if in_article else set()
        )
        is_hidden = (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or "display:none" in attrs.get("style", "").replace(" ", "")
        )
        return _STABLE_NAME.match(names)[0], is_boilerplate_tag or is_hidden or bool(
            boilerplate_keywords
        )

    def _emit(self, token: int, label: str, prose_length: int) -> None:
        self.page.tokens.append(token)
        self.page.labels.append(label)
        self.page.prose.append(prose_length)


def _number(text: str, parent_role: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), parent_role) >> 1 & ~KIND_MASK
