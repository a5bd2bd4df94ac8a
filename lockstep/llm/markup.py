"""Tokenize HTML into a flat sequence of tags and text nodes, tolerating malformed markup.

Boilerplate (`Element.is_furniture`) is anything the markup identifies as non-article content: scripts, menus, forms,
ads, comments and so on. It is detected from an element's tag name, label or content statistics, and only its outer
tags are kept in the token sequence.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from operator import sub
from typing import NamedTuple

# HTML void elements, inline elements and block-level text elements.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture
    q rp rt ruby s samp select small source span strike strong sub sup svg time tt u var wbr""".split()
)
PARAGRAPH_TAGS = set(
    """blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead
    tr ul""".split()
)

_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Tags nested inside <svg> or <select> are not part of the page structure.
_OPAQUE_TAGS = {"select", "svg"}

# For elements with optional end tags, maps each start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr
    masthead menu menubar modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

# Names with these prefixes (e.g. "has-sidebar") describe an element's contents or topic rather than its purpose.
_MODIFIERS = set("category has no tag with without".split())

# Outside an article, a block with at least this many links and no other words is treated as a menu.
_MIN_MENU_LINKS = 3

# A form with a heading, multiple paragraphs and at least this fraction of the text is treated as a page wrapper.
_WRAPPER_RATIO = 0.9

# Class, id or role keywords that indicate the main content.
_CONTENT_WORDS = set("article content entry main post story".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closes>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORD_START = re.compile(r"(?<![&#\w])\w")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class _ContentStats(NamedTuple):
    """Content statistics for part of a page. `text_size` is the total length of non-link text nodes containing a word."""

    text_size: int
    n_links: int
    n_headings: int
    n_paragraphs: int


@dataclass(eq=False)
class Element:
    """An HTML element whose contents are `tokens[start:stop]`. `label` is built from its class, id and role."""

    name: str
    label: str = ""
    parent: "Element | None" = None
    is_furniture: bool = False
    in_link: bool = False
    in_article: bool = False
    block_name: str = ""
    start: int = 0
    stop: int = 0


# (element, None) for a start or end tag, or (element, text) for a text node directly inside the element.
Token = tuple[Element, str | None]


def tokenize(html: str) -> list[Token]:
    """Return tags and text nodes in document order, decoding character references and dropping boilerplate contents."""
    tokens = _PageParser().read(html)
    # Keep ancestors of the main content: some sites wrap the page in a form, or name the wrapper after its sidebar.
    protected = set()
    for element, _ in tokens:
        if element.name == "main" or (element.name == "h1" and element.in_article):
            while element and element not in protected:
                protected.add(element)
                element.is_furniture, element = False, element.parent

    filtered_tokens, boilerplate = [], set()
    for element, text in tokens:
        if element.is_furniture or element.parent in boilerplate:
            boilerplate.add(element)
            if text is not None or element.parent in boilerplate:
                continue
        filtered_tokens.append((element, text))
        if text is None:
            element.start, element.stop = (
                element.start or len(filtered_tokens),
                len(filtered_tokens) - 1,
            )
    return filtered_tokens


def find_marked_content(tokens: list[Token]) -> Element | None:
    """Return the element marked up as the main content, provided it contains the headline or enough of the text."""
    cum_words, cum_headlines = [0], [0]
    for element, text in tokens:
        cum_words.append(
            cum_words[-1] + (len(text.split()) if text and not element.in_link else 0)
        )
        cum_headlines.append(cum_headlines[-1] + (element.name == "h1"))

    def count_within(prefix_sums: list[int], element: Element) -> int:
        return prefix_sums[element.stop] - prefix_sums[element.start]

    def rank_key(block: Element) -> tuple[int, int]:
        return count_within(cum_words, block), block.start

    blocks = [
        element
        for element, text in tokens
        if text is None and element.name not in INLINE_TAGS
    ]
    articles, mains = (
        [block for block in blocks if block.name == name]
        for name in ("article", "main")
    )
    keyword_matches = [
        block
        for block in blocks
        if block.name not in PARAGRAPH_TAGS
        and _CONTENT_WORDS & set(block.label.split())
    ]
    for candidates, min_ratio in (
        (articles, 0.3),
        (mains, 0.3),
        (keyword_matches, 0.5),
    ):
        candidates, matched_by_tag = [
            block for block in candidates if count_within(cum_words, block)
        ], candidates is not keyword_matches
        with_headline = [
            block
            for block in candidates
            if matched_by_tag and count_within(cum_headlines, block)
        ]
        best = max(reversed(with_headline or candidates), key=rank_key, default=None)
        if best and (
            with_headline or count_within(cum_words, best) >= min_ratio * cum_words[-1]
        ):
            return _expand_to_headline(tokens, best)
    return None


def _expand_to_headline(tokens: list[Token], content: Element) -> Element:
    """Return the parent if `content` has no leading heading and the parent only adds an <h1> above, else `content`."""

    def blocks_with_text(start: int, stop: int) -> Iterator[str]:
        return (
            element.block_name
            for element, text in tokens[start:stop]
            if text and not text.isspace()
        )

    parent = content.parent
    if (
        parent.name in ("", "html", "body")
        or next(blocks_with_text(content.start, content.stop)) in _HEADING_TAGS
    ):
        return content
    tags_before = set(blocks_with_text(parent.start, content.start))
    tags_after = set(blocks_with_text(content.stop, parent.stop))
    return parent if tags_before == {"h1"} and not tags_after else content


class _PageParser:
    """Stack-based HTML parser. Emits a start and an end tag for every element, even if the source omits one."""

    def __init__(self):
        self.tokens: list[Token] = []
        self.open = [Element("")]
        self.open_blocks = self.open[:]
        self.n_open = Counter()
        self.n_seen = Counter()
        self.text_size = 0
        self.tallies_at_start: list[_ContentStats] = []
        self.forms_with_text: list[tuple[Element, int]] = []
        self.paragraphs_before_article = 0

    def read(self, html: str) -> list[Token]:
        position = 0
        for match in _MARKUP.finditer(html):
            self._text(html[position : match.start()])
            position = match.end()
            name = (match["name"] or "").lower()
            if match["closes"]:
                self._end_tag(name)
            elif name:
                self._start_tag(name, match["attributes"])
        self._text(html[position:])
        while len(self.open) > 1:
            self._close()
        for form, text_size in self.forms_with_text:
            form.is_furniture = text_size < _WRAPPER_RATIO * self.text_size
        return self.tokens

    def _text(self, text: str) -> None:
        if text:
            self.tokens.append(
                (self.open[-1], unescape(_OVERLONG_CHAR_REF.sub("�", text)))
            )
            if not self.open[-1].in_link and _WORD_START.search(text):
                self.text_size += len(text)

    def _start_tag(self, name: str, attributes: str) -> None:
        if self.open[-1].name in _OPAQUE_TAGS and name not in _OPAQUE_TAGS:
            return
        if name not in INLINE_TAGS and name not in _VOID_TAGS:
            while self.open_blocks[-1].name == "p" or self.open_blocks[
                -1
            ].name in _IMPLICITLY_CLOSED_BY.get(name, ()):
                self._close()
        element = self._element(name, attributes)
        if name == "article" and not self.n_open[name]:
            self.paragraphs_before_article = self.n_seen["p"]
        if name not in INLINE_TAGS:
            self.open_blocks.append(element)
            self.tallies_at_start.append(self._tally())
        self.tokens.append((element, None))
        self.open.append(element)
        self.n_open[name] += 1
        self.n_seen["heading" if name in _HEADING_TAGS else name] += 1
        if name in _VOID_TAGS or (name == "svg" and attributes.endswith("/")):
            self._close()

    def _element(self, name: str, attributes: str) -> Element:
        """Create an element with an initial classification based on its start tag and position in the document."""
        parent = self.open[-1]
        words, is_hidden = (
            _read_attributes(name, attributes) if attributes else ([], False)
        )
        if name in INLINE_TAGS and (self.n_open["pre"] or self.n_open["code"]):
            # Ignore syntax highlighting classes such as "comment".
            words = []
        # A nested article that follows paragraphs of the enclosing article is treated as a comment on it.
        is_comment = (
            name == "article"
            and self.n_open[name] > 0
            and self.n_seen["p"] > self.paragraphs_before_article
        )
        is_boilerplate = (
            is_hidden
            or is_comment
            or name in _BOILERPLATE_TAGS
            or not _BOILERPLATE_WORDS.isdisjoint(words)
        )
        is_boilerplate |= (
            name == "header" or "header" in words
        ) and not parent.in_article
        is_page_root = name in ("html", "body")
        is_article = name in ("article", "main") or not (
            is_page_root or is_boilerplate or _CONTENT_WORDS.isdisjoint(words)
        )
        in_link = parent.in_link or name == "a"
        in_article = parent.in_article or is_article
        block_name = parent.block_name if name in INLINE_TAGS else name
        return Element(
            name,
            " ".join(words),
            parent,
            is_boilerplate and not is_page_root,
            in_link,
            in_article,
            block_name,
        )

    def _end_tag(self, name: str) -> None:
        """Close open elements up to and including `name`. Inline end tags do not cross block boundaries."""
        while self.n_open[name] and (
            name not in INLINE_TAGS or self.open[-1].name in INLINE_TAGS
        ):
            if self._close().name == name:
                break

    def _close(self) -> Element:
        element = self.open.pop()
        self.n_open[element.name] -= 1
        if element is self.open_blocks[-1]:
            self.open_blocks.pop()
            self._judge_shape(
                element,
                _ContentStats(*map(sub, self._tally(), self.tallies_at_start.pop())),
            )
        self.tokens.append((element, None))
        return element

    def _tally(self) -> _ContentStats:
        return _ContentStats(
            self.text_size, self.n_seen["a"], self.n_seen["heading"], self.n_seen["p"]
        )

    def _judge_shape(self, block: Element, stats: _ContentStats) -> None:
        """Update a closed block's boilerplate classification from its content statistics."""
        if block.name == "form" and stats.n_headings and stats.n_paragraphs > 1:
            self.forms_with_text.append((block, stats.text_size))
        is_menu = (
            stats.n_links >= _MIN_MENU_LINKS
            and not stats.text_size
            and not block.in_article
        )
        block.is_furniture |= is_menu or (
            block.name == "header" and not stats.n_headings
        )


def _read_attributes(tag: str, attributes: str) -> tuple[list[str], bool]:
    """Return the class, id and role keywords that describe an element's purpose, and whether it is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    if tag in _HEADING_TAGS and len(_NAME_WORD.findall(values.get("id", ""))) > 1:
        # A multi-word heading id is an anchor slug that just repeats the heading text.
        del values["id"]
    names = " ".join(
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    ).split()
    names = ([word.lower() for word in _NAME_WORD.findall(name)] for name in names)
    is_hidden = "hidden" in values or bool(_INVISIBLE.search(values.get("style", "")))
    return [
        word for words in names if _MODIFIERS.isdisjoint(words[:1]) for word in words
    ], is_hidden
